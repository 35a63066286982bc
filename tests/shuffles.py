"""Count the rows an action reads and shuffles, using Spark stage metrics."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total shuffle records written by its Spark jobs."""
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total records its Spark jobs read from files."""
    return _sum_stage_metric(spark, action, "inputRecords")


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    def get_stage_metric(stage_id: int) -> int:
        try:
            return getattr(
                jvm_context.statusStore().lastStageAttempt(stage_id), metric
            )()
        except Py4JJavaError:
            if tracker.getStageInfo(stage_id):
                raise
            # In long sessions the status store evicts skipped stages first; they processed no rows.
            return 0

    previous_job_ids = get_job_ids()
    action()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(map(get_stage_metric, stage_ids))
