"""Compare Spark results with DuckDB reference results computed from the same tables."""

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugewatch.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str, *extra_tables: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Parquet min/max statistics ignore NaN, so DuckDB would wrongly infer that there are no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in (*TABLE_SCHEMAS, *extra_tables):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by all non-nested columns, floats last, so rounding errors cannot change the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a sorted pandas DataFrame with UTC timestamps."""
    return sort_rows(data).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types, nulls and values in any row order, with a 1e-9 tolerance."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        actual.to_pandas(integer_object_nulls=True),
        expected.to_pandas(integer_object_nulls=True),
        rtol=0,
        atol=1e-9,
    )
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
