"""Base classes for streaming jobs: file ingestion and exactly-once processing of readings."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugewatch.operators.cleaning import READING_KEY, usable
from gaugewatch.operators.quality import with_validity
from gaugewatch.runtime import checkpoint_scope
from gaugewatch.schemas import TABLE_SCHEMAS
from gaugewatch.sources.history import History


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder`` and resumes from them.

    Files must land in the input directory in order of the ``arrival`` column. Every table uses the
    batch id as its commit number, so replaying a micro-batch is idempotent.
    If ``max_batch_bytes`` is set, a backlog is processed in micro-batches of roughly that size.
    """

    source: str
    arrival: str
    max_batch_bytes: int | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, input_dir: str, every: str = "10 minutes") -> StreamingQuery:
        """Start a query that processes new files at the trigger interval ``every``."""
        return self._writer(input_dir).trigger(processingTime=every).start()

    def catch_up(self, input_dir: str, input_ended: bool = False) -> None:
        """Process all available files and stop. If ``input_ended``, also flush buffered results."""
        self._writer(input_dir).trigger(availableNow=True).start().awaitTermination()
        if input_ended:
            self.release_waiting()

    def release_waiting(self) -> None:
        """Publish what the job holds back for late readings. Most jobs hold nothing back."""

    def _writer(self, input_dir: str) -> DataStreamWriter:
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source])
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        stream_df = reader.parquet(input_dir)
        writer = stream_df.writeStream.foreachBatch(checkpoint_scope()(self.process))
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")


class ReadingsStreamingJob(StreamJob):
    """A job that deduplicates the readings stream, keeping the first usable record however late."""

    source = "readings"
    arrival = "reading_id"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.kept = History(spark, f"{folder}/kept_readings")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = [*READING_KEY, self.arrival, "temperature", "is_valid"]
        self.absorb(
            self.admit(with_validity(usable(batch_df)).select(*columns), batch_id),
            batch_id,
        )

    def admit(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the readings that are not duplicates of earlier ones."""
        return self.kept.insert_new(readings_df, [self.arrival], batch_id)

    @abstractmethod
    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the readings first seen in this micro-batch."""
