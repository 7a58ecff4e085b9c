"""Tests that apply to all text-processing jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, unhex

from tests.llm.support import create_documents_df
from wayline.cli import get_module_jobs, main
from wayline.llm import jobs


@pytest.fixture(scope="module")
def broken_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with one synthetic document and one page, each ending in an invalid UTF-8 byte."""
    data_dir = tmp_path_factory.mktemp("broken")
    invalid_text = concat("text", unhex(lit("FF")).cast("string"))
    documents = create_documents_df(spark, [(2, "a")]).withColumn("text", invalid_text)
    documents.write.parquet(f"{data_dir}/documents.parquet")
    documents.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    pages = documents.selectExpr(
        "doc_id AS page_id", "'//a.example' AS url", "text AS html"
    )
    pages.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job", sorted(get_module_jobs(jobs).keys() - {"embedding_near_copies"})
)
def test_each_command_handles_invalid_utf8(broken_dir, tmp_path, job):
    assert (
        main(
            [job, broken_dir, "--output", str(tmp_path / "out")], get_module_jobs(jobs)
        )
        == 0
    )
    assert set(pq.read_table(tmp_path / "out").column(0).to_pylist()) == {2}
