"""Tests that corpus jobs return the same result after losing shuffle output, as in an executor failure."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from wayline.llm import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_quality,
        jobs.document_copies,
        jobs.repeated_passages,
        jobs.document_near_copies,
        jobs.archive_pages,
        jobs.embedding_near_copies,
        jobs.sequence_layout,
        jobs.document_toxicity,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, data_root, request, job):
    def run_job():
        return job(spark, str(data_root / "sf0.001")).drop("file", "offset").toArrow()

    baseline = run_job()
    request.getfixturevalue("losing_executors")
    assert_same_rows(run_job(), baseline)
