"""Column expressions for parsing CSV lines and validating JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

# Spark's JSON parser accepts single quotes and NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CSV_CELL_PATTERN = r'("?)((?<=")(?:[^"]++|"")*+|[^,]*+)\1,'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields. Enclosing quotes are stripped; escaped quotes stay doubled."""
    parsed_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_CELL_PATTERN), 2
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def truncate_and_pad_csv_line(
    line: Column, max_fields: Column, width: Column
) -> Column:
    """Keep up to ``max_fields`` leading fields verbatim and pad with empty fields to ``width``."""
    fields_with_commas = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_CELL_PATTERN), 0
    )
    padded_fields = concat(
        F.slice(fields_with_commas, 1, max_fields), array_repeat(lit(","), width)
    )
    return regexp_replace(array_join(F.slice(padded_fields, 1, width), ""), r",\z", "")


def is_json(text: Column) -> Column:
    """Check whether the entire text is exactly one valid JSON value. Never returns null.

    Spark's parsers ignore trailing content after the first value, so the text is checked twice:
    wrapped in an array it must be a single element, and wrapped in an object the parser must
    reach a sentinel field after it. Neither check materialises the value.
    """
    wrapped_array = concat(lit("["), text, lit("]"))
    wrapped_object = concat(lit('{"value":'), text, lit(',"reached":true}'))
    sentinel = from_json(wrapped_object, "reached boolean", STRICT_JSON_OPTIONS)[
        "reached"
    ]
    return json_array_length(wrapped_array).eqNullSafe(1) & sentinel.eqNullSafe(True)
