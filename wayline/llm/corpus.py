"""Corpus table schemas and the row key that identifies rows of `documents`.

A `doc_id` may be null or duplicated, so results are joined back to their rows
on `row_key`, a composite of the id and a hash of the text. Only duplicate rows
share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from wayline.llm.tasks import materialize_and_free_shuffle
from wayline.operators.copies import split_by_candidate_keys
from wayline.session import repartition_if_small
from wayline.storage.scratch import MaterializedResult

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
ROW_KEY = "row_key struct<id: long, content: long>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`, expected to have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def _doc_id_column() -> Column:
    return col("doc_id").cast("long")


def row_key() -> Column:
    content_hash = xxhash64(_doc_id_column(), text_or_empty())
    return struct(
        coalesce(_doc_id_column(), lit(0)).alias("id"), content_hash.alias("content")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `row_key` and non-null `text`, with enough partitions to use the whole cluster."""
    return repartition_if_small(
        documents.select(
            _doc_id_column(), row_key().alias("row_key"), text_or_empty().alias("text")
        )
    )


def join_text_labels(
    documents: DataFrame, labels: DataFrame, label_column: str
) -> MaterializedResult:
    """Inner-join texts and labels on `doc_id`, recording the `bytes` metric. Few unlabelled texts are shuffled.

    If an id has several texts or labels, the maximum of each is used. Null ids and null labels are ignored.
    """
    labels = labels.select(_doc_id_column(), label_column).dropna()
    candidates, _ = split_by_candidate_keys(
        documents.select(_doc_id_column(), text_or_empty().alias("text")),
        labels,
        "doc_id",
    )
    by_id = candidates.unionByName(labels, allowMissingColumns=True).groupBy("doc_id")
    matched = by_id.agg(
        F.max("text").alias("text"), F.max(label_column).alias(label_column)
    ).dropna()
    return materialize_and_free_shuffle(
        matched, "labelled", bytes=F.sum(octet_length("text"))
    )


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Select `row_key` and nest each row in a `document` struct to avoid name collisions with operator columns."""
    return documents.select(row_key().alias("row_key"), struct("*").alias("document"))


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept`, with all their columns, deduplicated by `row_key`.

    `keep_flags` has one row per document. Most documents that are kept and have a unique key are not shuffled.
    """
    flags_by_key = keep_flags.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = flags_by_key.filter("NOT kept OR rows > 1").drop("rows")
    candidates, unaffected = split_by_candidate_keys(
        wrap_documents(documents), affected_keys, "row_key"
    )
    grouped = candidates.unionByName(affected_keys, allowMissingColumns=True).groupBy(
        "row_key"
    )
    resolved = grouped.agg(
        first("document", ignorenulls=True).alias("document"),
        bool_or("kept").alias("kept"),
    )
    return unaffected.union(resolved.filter("kept IS NOT false").drop("kept")).select(
        "document.*"
    )
