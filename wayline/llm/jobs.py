"""Jobs that run the corpus operators with production settings, each on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
)

from wayline.llm.bpe import BytePairTokenizer
from wayline.llm.corpus import join_text_labels, read_corpus_table
from wayline.llm.embedding_dedup import embedding_duplicates
from wayline.llm.exact_dedup import exact_duplicates
from wayline.llm.html_extraction import extract_main_text
from wayline.llm.language_model import train_language_model
from wayline.llm.packing import bucket_sequences, decompose
from wayline.llm.quality import classify_quality
from wayline.llm.simhash import near_duplicates
from wayline.llm.suffix_dedup import remove_repeated_spans
from wayline.llm.token_ids import ID_TYPE
from wayline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from wayline.llm.warc import build_page_index, read_warc, write_warc
from wayline.storage.scratch import create_scratch_folder

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# DuckDB equivalent of `document_copies`.
DOCUMENT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it ranks in the best 90% for its language.

    The model is trained on all documents labelled as good quality and not labelled as toxic.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    with join_text_labels(
        documents, labels.filter("quality = 1 and toxic is distinct from 1"), "quality"
    ) as training_set:
        model = train_language_model(training_set.rows)
    with model:
        return classify_quality(documents, model)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member of the group is kept."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans repeated in the corpus, returning per-document removal counts and a digest of the remaining text."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(
            array_join(col("remains").cast("array<string>"), "").cast("binary"), 256
        ).alias("kept_sha256"),
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read them back and return their page index.

    If `archive_dir` is not set, the files are written to a scratch directory.
    """
    output_dir = archive_dir or create_scratch_folder(spark, "warc").path
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return build_page_index(read_warc(spark, output_dir))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of near neighbours with the same label, and its near-duplicate group."""
    return embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = BytePairTokenizer(
        spark, resolve_vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir)
    )
    return tokenizer.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        expr(f"length(token_ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document chunk assigned to each training sequence, with a checksum in place of its token ids."""
    chunks = decompose_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return bucket_sequences(chunks.drop("token_ids"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the `held_out` third are reserved for model evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_corpus_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity_model(documents, labels.filter(~is_held_out()))


def decompose_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    chunks = decompose(
        documents,
        resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    if not (vocabulary_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "pass tokenizer_dir or set TOKENIZER_DIR to the folder of the vocabulary files"
        )
    return f"{vocabulary_dir}/{name}"
