"""Spark runtime utilities for sessions, shared storage, checkpoints and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

OUTPUT_CONF_KEY = "spark.gaugewatch.output"

_MIN_ROWS_PER_TASK = 50_000

_checkpoint_scope: ContextVar[ExitStack] = ContextVar("checkpoint_scope")


def session_builder(app_name: str = "gaugewatch") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugewatch-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def get_job_folder(spark: SparkSession, name: str) -> str:
    """Return a job's output folder: under ``OUTPUT_CONF_KEY`` if set, else a new run folder."""
    output_root = spark.conf.get(OUTPUT_CONF_KEY, None)
    return f"{output_root}/{name}" if output_root else new_run_folder(spark, name)


def checkpoint(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialise ``rows`` in the shared folder, so the data survives executor loss.

    The data is written as Parquet, so later reads benefit from column pruning. The checkpoint
    is deleted when the application or the enclosing :func:`checkpoint_scope` exits.
    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = rows.sparkSession
    uri = new_run_folder(spark, "checkpoint")
    rows.write.parquet(uri, partitionBy=partition_by)
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if scope := _checkpoint_scope.get(None):
        scope.callback(fs.delete, path, True)
    else:
        fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(uri)


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a :func:`checkpoint` of ``rows`` and its row count, observed during the write."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, count("*").alias("n_rows")))
    return checkpointed, observation.get["n_rows"]


@contextmanager
def checkpoint_scope() -> Iterator[None]:
    """Delete checkpoints created in the block on exit, so they do not accumulate in long runs."""
    with ExitStack() as scope:
        scope.callback(_checkpoint_scope.reset, _checkpoint_scope.set(scope))
        yield


def choose_task_count(spark: SparkSession, n_rows: float = 0) -> int:
    """Choose the number of tasks for work with a high per-row cost.

    Uses at least one task per core, scaling with ``n_rows`` up to the shuffle partition count.
    Adaptive query execution sizes partitions by bytes and would allocate too few for such work.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_tasks = int(min(shuffle_partitions, n_rows / _MIN_ROWS_PER_TASK))
    return max(spark.sparkContext.defaultParallelism, target_tasks)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
