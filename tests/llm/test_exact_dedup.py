"""Tests for Grace hash deduplication, using a SQL query as the reference."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.support import create_documents_df, edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_sorted
from wayline.llm import exact_dedup
from wayline.llm.corpus import read_corpus_table
from wayline.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_first_occurrences,
)
from wayline.llm.jobs import DOCUMENT_COPIES_SQL, document_copies


def run_reference_sql(documents: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", documents.select("doc_id", "text").toArrow())
        return connection.sql(DOCUMENT_COPIES_SQL).to_arrow_table()


def test_job_matches_reference_sql(spark, sample_dir):
    documents = read_corpus_table(spark, str(sample_dir), "documents")
    assert_same_rows(
        document_copies(spark, str(sample_dir)), run_reference_sql(documents)
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a b",
        " a b",
        "\n\na b",
        "A b",
        "a b ",
        " ",
        "  ",
        "",
        None,
    ]
    result = exact_duplicates(create_documents_df(spark, enumerate(texts)))
    assert [keep_id for _, keep_id in collect_sorted(result, "doc_id", "keep_id")] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        7,
        9,
        9,
    ]


def test_hash_table_compares_contents_on_collision():
    assert find_first_occurrences(
        [b"a", b"b", b"a", b"", b"b", b"ab"], [7] * 6
    ).tolist() == [0, 1, 0, 3, 1, 5]


def test_deduplicates_large_group_across_multiple_partition_levels(
    spark, as_on_a_cluster, monkeypatch
):
    levels = []
    original_partition = exact_dedup._partition
    monkeypatch.setattr(
        exact_dedup,
        "_partition",
        lambda *args: levels.append(args[-1]) or original_partition(*args),
    )
    rows = [
        (doc_id, generate_text(doc_id % 3 and doc_id % 250, 300))
        for doc_id in range(900)
    ]
    documents = create_documents_df(spark, rows)
    assert_same_rows(
        exact_duplicates(documents, bucket_bytes=2000).drop("row_key"),
        run_reference_sql(documents),
    )
    assert len(levels) >= 3


def test_handles_edge_case_rows(odd):
    assert_same_rows(exact_duplicates(odd).drop("row_key"), run_reference_sql(odd))


def test_prefers_non_null_id(spark):
    result = exact_duplicates(create_documents_df(spark, [(None, "same"), (9, "same")]))
    assert collect_sorted(result, "doc_id", "keep_id", "kept") == [
        (None, 9, False),
        (9, 9, True),
    ]


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_drop_duplicates_keeps_bitmap_false_positives(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr("wayline.operators.copies._BITMAP_WORDS", bitmap_words)
    deduplicated = drop_exact_duplicates(
        create_documents_df(spark, [(i, f"text {i % 300}") for i in range(400)])
    )
    assert collect_sorted(deduplicated, "doc_id") == [(i,) for i in range(300)]


def test_drop_duplicates_preserves_columns_and_keeps_one_row_per_group(odd):
    deduplicated = drop_exact_duplicates(odd)
    assert deduplicated.columns == odd.columns
    assert (
        deduplicated.count() == len(edge_case_documents()) - 2
        and deduplicated.filter("doc_id in (2, 6)").count() == 1
    )


def test_handles_empty_input(no_documents):
    assert exact_duplicates(no_documents).count() == 0
