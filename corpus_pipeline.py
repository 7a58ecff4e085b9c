"""Convert raw documents to training sequences: `spark-submit corpus_pipeline.py <data_dir> <output_dir>`.

Each stage consumes the full output of the previous stage. Its result is
written as Parquet to the shared checkpoint directory and read back, so losing
an executor recomputes at most the tasks of one stage.

All stages treat null text as empty, process long texts without truncation, and
accept empty input. Duplicate rows are treated identically, and either deduplication
stage keeps one of them. Null IDs sort last, and ties on ID are broken by a hash of
the text. The first four stages preserve all input columns, including null values;
the last stage uses only the ID and text columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wayline.llm.corpus import read_corpus_table
from wayline.llm.exact_dedup import drop_exact_duplicates
from wayline.llm.jobs import decompose_with_checksums, fit_toxicity
from wayline.llm.packing import bucket_sequences
from wayline.llm.simhash import drop_near_duplicates
from wayline.llm.suffix_dedup import drop_repeated_passages
from wayline.llm.toxicity import drop_toxic
from wayline.session import get_session
from wayline.storage.scratch import IterationState


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    documents, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(documents, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, including identical rows, keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of at least 200 bytes, dropping documents this leaves empty."""
    return drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its `token_ids`, bucket and position in the source document."""
    sequences = bucket_sequences(decompose_with_checksums(docs))
    return sequences.select(*sequences.drop("token_ids").columns, "token_ids")


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState("corpus")
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir)).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="new folder for the sequences, with a subfolder per bucket"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.partitionBy("bucket").parquet(
        arguments.output_dir
    )
