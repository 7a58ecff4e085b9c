"""Build training sequences by power-of-two decomposition, following Pouransari et al., "Dataset Decomposition" (2024).

Each document is split into chunks according to the binary representation of its length.
Each chunk is one sequence, and sequences of equal length form a bucket from which
batches are drawn. No padding is needed, and no sequence crosses a document boundary.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from wayline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from wayline.llm.corpus import text_or_empty
from wayline.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    materialize_and_free_shuffle,
)
from wayline.llm.token_ids import ID_TYPE, read_vocabulary_file
from wayline.llm.words import TokenizedBlock
from wayline.session import get_shuffle_partitions, repartition_if_small

MAX_LENGTH = 4096

_BLOCK_BYTES = 8 * 2**20
_WORD_CACHE_SIZE = 1_500_000
_ENCODE_BATCH_SIZE = 4096
_WHITESPACE_PROBE_TEXT = " It's  a\ttest,\n\nof 12 3 words . Ünd more "
_SEQUENCES_PER_SHARD = 50_000
_SHARDS_PER_TASK = 4
_MAX_SHARDS = 2**20


class _CachingEncoder:
    """Encodes texts as token ids.

    If the tokenizer treats whitespace only as a word separator, each word is encoded
    once and cached. The cache is reused across tasks while a Python worker keeps the encoder.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        encoded_text, *encoded_words = self._encode(
            pa.array([_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()])
        ).to_pylist()
        self._by_word = encoded_text == b"".join(encoded_words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the texts within them."""
        if self._by_word:
            words = TokenizedBlock.of(texts)
            segments = self._recall(words.distinct).take(words.codes)
            first_segment_indices = lengths_to_offsets(words.counts)
        else:
            segments = self._encode(texts)
            first_segment_indices = np.arange(len(texts) + 1)
        data, offsets = get_bytes_and_offsets(segments)
        return (
            np.frombuffer(data, ID_TYPE),
            offsets[first_segment_indices] // ID_TYPE.itemsize,
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        # Evict the newest cache entries, since the words seen first tend to be the most frequent.
        self._words, self._word_ids = (
            self._words[:_WORD_CACHE_SIZE],
            self._word_ids[:_WORD_CACHE_SIZE],
        )
        block_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode(new_words)])
        return self._word_ids.take(cache_indices)

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            encoded.append(
                to_binary_array(
                    ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy()
                )
            )
        return pa.concat_arrays(encoded)


def decompose(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into power-of-two chunks. This requires no shuffle.

    Returns one row per chunk: `doc_id`, `start`, `length`, `doc_tokens` and `token_ids`.
    Each text is encoded with the `tokenizers` file and terminated with `end_id`,
    then split into chunks of `max_length` followed by decreasing powers of two.
    `start` is the chunk's token offset within its document.

    A null or empty text yields only `end_id`, and long texts are not truncated. Null
    ids are preserved, and duplicate rows produce duplicate chunks. Other columns are
    ignored, and empty input produces an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"the maximum length must be a power of two, not {max_length}")
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(
        _CachingEncoder(read_vocabulary_file(spark, tokenizer_path))
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        # Each task has one core, but by default the tokenizer starts a thread for every core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            ids, offsets = encoder.value(block["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            doc_indices, chunk_lengths = decompose_lengths(doc_lengths, max_length)
            chunk_offsets = lengths_to_offsets(chunk_lengths)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "token_ids": to_binary_array(ids, chunk_offsets),
                }
            )

    texts = repartition_if_small(
        documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, longest first within each document."""
    powers = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // powers
    chunk_counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(powers, len(doc_lengths)), chunk_counts.ravel()
    )


def bucket_sequences(chunks: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Bucket the chunks from `decompose` by length, adding `sequence_id`, `offset`, `bucket` and `batch` columns.

    Each `bucket` holds the sequences of length 2^bucket in pseudo-random order, and
    `batch` numbers consecutive groups of `max_length` tokens within it. Sequence
    ids are contiguous from 0, ordered by bucket. Each chunk fills its sequence,
    so `offset` is always 0. Existing columns with these names are replaced.

    Row numbers are assigned per shard within each bucket; only the shard sizes go to a single task.
    """
    # Salt the hash with the input partition id to avoid skew from heavily duplicated rows.
    shuffle_key = xxhash64("doc_id", "start", spark_partition_id()).alias("draw")
    materialized = materialize_and_free_shuffle(
        chunks.select(struct("*").alias("piece"), "length", shuffle_key), "pieces"
    )
    num_shards = max(
        math.ceil(materialized.count / _SEQUENCES_PER_SHARD),
        _SHARDS_PER_TASK * get_shuffle_partitions(chunks),
    )
    sharded = materialized.rows.withColumn(
        "shard", pmod("draw", lit(min(num_shards, _MAX_SHARDS)))
    )
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select(
            "length",
            "shard",
            (
                F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
                - col("count")
            ).alias("in_bucket"),
            (
                F.sum("count").over(Window.orderBy("length", "shard")) - col("count")
            ).alias("overall"),
        )
    )
    index_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("draw")) - 1
    )
    numbered = sharded.withColumn("in_shard", index_in_shard).join(
        shard_offsets, ["length", "shard"]
    )
    sequence_columns = {
        "sequence_id": col("overall") + col("in_shard"),
        "offset": lit(0).cast("long"),
        "bucket": bit_count(col("length") - 1),
        "batch": expr(f"(in_bucket + in_shard) * length div {max_length}"),
    }
    passthrough_columns = [
        col("piece")[name].alias(name)
        for name in chunks.columns
        if name not in sequence_columns
    ]
    return numbered.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in sequence_columns.items()),
    )
