"""Helpers for building small test inputs. All readings are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugewatch.operators.cleaning import clean_feed
from gaugewatch.schemas import TABLE_SCHEMAS
from gaugewatch.series import Series

START = datetime(2025, 3, 6, tzinfo=UTC)


def ts_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START``."""
    return START + timedelta(minutes=minutes)


def minutes_since_start(ts: datetime) -> float:
    """Return the minutes from ``START`` to ``ts``; the inverse of :func:`ts_at`."""
    return (ts - START) / timedelta(minutes=1)


def table(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame given an input table name or a DDL schema. Omitted columns are null."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def make_feed(spark: SparkSession, *readings: tuple, first_id: int = 0) -> DataFrame:
    """Create a readings DataFrame from (station, minutes, temperature) tuples in arrival order."""
    rows = [
        {
            "reading_id": reading_id,
            "station_id": station,
            "ts": ts_at(minutes),
            "temperature": value,
        }
        for reading_id, (station, minutes, value) in enumerate(readings, first_id)
    ]
    return table(spark, "readings", rows)


def make_series(spark: SparkSession, **stations: Sequence[float]) -> Series:
    """Create a series from each station's temperatures, spaced ten minutes apart."""
    readings = [
        (station, 10 * index, float(value))
        for station, values in stations.items()
        for index, value in enumerate(values)
    ]
    return clean_feed(make_feed(spark, *readings))


def make_response_body(*readings: tuple) -> str:
    """Build a JSON response body from (minutes, temperature) tuples."""
    records = [
        {"timestamp": ts_at(m).isoformat(), "temperature": value}
        for m, value in readings
    ]
    return json.dumps({"records": records})


def responses(spark: SparkSession, *fetches: tuple, first_id: int = 0) -> DataFrame:
    """Create an API responses DataFrame from (station, status, body) tuples in fetch order."""
    rows = [
        {
            "fetch_id": fetch_id,
            "station_id": station,
            "http_status": status,
            "body": body,
        }
        for fetch_id, (station, status, body) in enumerate(fetches, first_id)
    ]
    return table(spark, "api_responses", rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with timestamps as minutes after ``START``."""
    selected_df = df.select(*columns or df.columns)
    sorted_rows = selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    return [
        tuple(
            minutes_since_start(value) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in sorted_rows
    ]
