"""Helper for counting the Spark tasks that an action runs."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the completed tasks of the jobs it submits from this thread."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numCompletedTasks for stage in stages if stage)
