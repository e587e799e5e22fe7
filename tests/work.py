"""Collect Spark task and shuffle metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter populated with ``tasks``, ``shuffled_rows`` and ``shuffled_bytes`` on exit."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages may already have been evicted from the status store.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["tasks"] += stage.numCompleteTasks()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
    assert metrics["tasks"]
