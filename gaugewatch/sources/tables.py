"""Read input tables and write the result tables that each run overwrites."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def write_result(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the job's result table ``<folder>/<name>`` and read it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
