"""Apply a Python function to each complete short series, with many series per Arrow batch.

``applyInArrow`` opens a new stream per group, which costs more than processing most series.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType, StructField, StructType

# New double columns keyed by name, each with one value per input row.
NewColumns = Mapping[str, np.ndarray | pa.Array]

_IS_FIRST = "_is_first"


def add_double_fields(schema: StructType, names: Sequence[str]) -> StructType:
    """Return the schema with a double field appended for each name."""
    return StructType([*schema, *[StructField(name, DoubleType()) for name in names]])


def append(table: pa.Table, columns: NewColumns) -> pa.Table:
    """Append columns and cast timezone-aware timestamps to UTC.

    Spark passes timestamps in the session time zone but expects them back in UTC.
    """
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type) and field.type.tz not in (None, "UTC"):
            table = table.set_column(
                index, field.name, table[index].cast(pa.timestamp("us", "UTC"))
            )
    for name, column in columns.items():
        table = table.append_column(name, [column])
    return table


def compute_per_series(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    func: Callable[[pa.Table], NewColumns],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_cols`` by applying ``func`` to each complete series."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_series(batches):
            starts = np.flatnonzero(table[_IS_FIRST]).tolist()
            results = [
                func(table[start:end]) for start, end in pairwise([*starts, len(table)])
            ]
            columns = {
                name: np.concatenate([result[name] for result in results])
                for name in output_cols
            }
            yield from append(table.drop_columns(_IS_FIRST), columns).to_batches()

    is_first = row_number().over(Window.partitionBy(*keys).orderBy(order)) == 1
    flagged_df = df.withColumn(_IS_FIRST, is_first).sortWithinPartitions(*keys, order)
    return flagged_df.mapInArrow(
        process_batches, add_double_fields(df.schema, output_cols)
    )


def _align_batches_to_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables so that no series spans more than one table."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch[_IS_FIRST])
        if len(starts) and pending:
            yield pa.Table.from_batches([*pending, batch[: starts[-1]]])
            pending = [batch[starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)
