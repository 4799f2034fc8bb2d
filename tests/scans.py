"""Measure the rows a Spark action reads, using the metrics of its completed stages."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of input rows across all its scans."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Once a session has run many stages, Spark evicts skipped ones first. They read no rows, so they can be ignored.
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
