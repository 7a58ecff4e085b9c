"""Tests that jobs return the same results when Spark recomputes shuffle output, as it does after executor loss."""

from __future__ import annotations

from tests.support import assert_same_rows, run_reference_query
from wayline.cli import find_jobs


def count_recomputed_stages(spark, job_group: str) -> int:
    """Count recomputed stages. AQE runs each stage as its own job, so any extra stage that ran was recomputed."""
    tracker = spark.sparkContext.statusTracker()
    recomputed_count = 0
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        executed_stages = [
            stage
            for stage in map(tracker.getStageInfo, job.stageIds)
            if stage and stage.numCompletedTasks
        ]
        recomputed_count += len(executed_stages[1:])
    return recomputed_count


def test_salted_sliced_iterative_and_upsert_jobs_tolerate_executor_loss(
    spark, messy_dir, losing_executors
):
    jobs = find_jobs()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "disturbed")
    try:
        for job_name in (
            "booking_facts",
            "trip_price_history",
            "duplicate_accounts",
            "lines_merge_upsert",
        ):
            assert_same_rows(
                jobs[job_name](spark, messy_dir),
                run_reference_query(job_name, messy_dir),
            )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_recomputed_stages(spark, "disturbed") > 0
