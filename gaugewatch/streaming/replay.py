"""Replay a stored table through a streaming job in arrival order, for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugewatch.sources.folder import Folder
from gaugewatch.streaming.job import StreamJob


def replay(job: StreamJob, df: DataFrame, deliveries: int = 2) -> DataFrame:
    """Feed all rows to the job unchanged, in equal arrival id ranges, and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next, so it never
    reads a partially written delivery. A rerun delivers only rows with higher arrival ids.
    """
    arrival = col(job.arrival)
    input_path = f"{job.folder}/inbox"
    if Folder(job.spark, input_path).names("_SUCCESS"):
        max_delivered_id = (
            job.spark.read.parquet(input_path).agg(F.max(arrival)).first()[0]
        )
        df = df if max_delivered_id is None else df.where(arrival > max_delivered_id)
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    for index in range(deliveries):
        start, end = (
            min_id + (max_id - min_id + 1) * n // deliveries for n in (index, index + 1)
        )
        df.where(arrival.between(start, end - 1)).write.mode("append").parquet(
            input_path
        )
        job.catch_up(input_path, input_ended=index == deliveries - 1)
    return job.result()
