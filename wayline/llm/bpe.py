"""Byte-level BPE encoding and decoding as column functions, for vocabularies in the tiktoken rank format."""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wayline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    ranges,
)
from wayline.llm.bpe_merges import PairTable, merge_pieces
from wayline.llm.corpus import text_or_empty
from wayline.llm.tasks import Batches, split_batches, make_batched_udf, map_batches
from wayline.llm.token_ids import ID_TYPE, read_vocabulary_file
from wayline.session import repartition_if_small

# GPT-2 pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and numbers added after Unicode 16. tiktoken treats them as symbols when splitting.
_RECENT_CODE_POINTS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 "
    "16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 "
    "1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_RECENT_CHAR_PATTERN = "[{}]".format(
    regex.sub(r"(\w+) ?", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS)
)
_BLOCK_BYTES = 4 * 2**20


class Vocabulary:
    """A byte-level BPE vocabulary that encodes and decodes batches of texts."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)
        self._split = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, piece_offsets = self._pieces(texts)
        ids, offsets = get_bytes_and_offsets(
            self._encode_distinct(pieces.dictionary.cast(pa.binary())).take(
                pieces.indices
            )
        )
        return to_binary_array(ids, offsets[piece_offsets])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(token_ids.fill_null(b""))
        ids = np.frombuffer(data, ID_TYPE)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        if tokens.null_count:
            raise ValueError(
                f"id {ids[pc.index(tokens.is_null(), True).as_py()]} is not in the vocabulary"
            )
        text, token_offsets = get_bytes_and_offsets(tokens)
        return to_binary_array(text, token_offsets[offsets // ID_TYPE.itemsize])

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize the texts, returning dictionary-encoded pieces and the offset of each text's first piece."""
        flagged_texts = zip(
            texts.fill_null("").to_pylist(),
            pc.match_substring_regex(texts, _RECENT_CHAR_PATTERN).to_pylist(),
        )
        text_pieces = [
            pa.array(self._matches(text, has_recent), pa.string())
            for text, has_recent in flagged_texts
        ]
        pieces = (
            pa.chunked_array(text_pieces, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        return pieces, lengths_to_offsets(
            np.fromiter(map(len, text_pieces), np.int64, len(text_pieces))
        )

    def _matches(self, text: str, has_recent: bool) -> list[str]:
        """Split a text, masking post-Unicode 16 characters with a symbol since `regex` may treat them as letters."""
        if not has_recent:
            return self._split.findall(text)
        masked = regex.sub(_RECENT_CHAR_PATTERN, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()] for match in self._split.finditer(masked)
        ]

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pieces)
        tokens, counts = merge_pieces(self._pairs, self._byte_ids[data], offsets)
        # A piece that is in the vocabulary encodes as one token, even if no sequence of merges produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        tokens[offsets[:-1][vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )
        return to_binary_array(
            tokens[ranges(offsets[:-1], counts)].astype(ID_TYPE),
            lengths_to_offsets(counts),
        )


class BytePairTokenizer:
    """Encodes and decodes columns without a shuffle, using a broadcast vocabulary loaded from a rank file.

    See `token_ids` for the id storage format. Nulls are treated as empty in both
    directions, texts are never truncated, and special-token strings are encoded
    as ordinary text. Rows are processed independently, so extra columns,
    duplicate rows and empty tables need no special handling.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        lines = (
            line.split()
            for line in read_vocabulary_file(spark, ranks_path).splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._spark = spark
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids. Merges are applied separately to each match of the split pattern."""
        broadcast_vocab = self._vocabulary
        return make_batched_udf(
            self._spark,
            lambda batch: broadcast_vocab.value.encode(batch),
            "binary",
            _BLOCK_BYTES,
        )(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id fails the job."""
        broadcast_vocab = self._vocabulary
        return make_batched_udf(
            self._spark,
            lambda batch: broadcast_vocab.value.decode(batch),
            "binary",
            _BLOCK_BYTES,
        )(token_ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode `text` in one pass, returning `doc_id`, `token_ids` and the `decoded` bytes."""
        broadcast_vocab = self._vocabulary

        def encode_and_decode(batches: Batches) -> Batches:
            for batch in split_batches(batches, "text", _BLOCK_BYTES):
                ids = broadcast_vocab.value.encode(batch["text"])
                decoded = broadcast_vocab.value.decode(ids)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "token_ids": ids, "decoded": decoded}
                )

        texts = repartition_if_small(
            documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        )
        return map_batches(
            texts, encode_and_decode, "doc_id long, token_ids binary, decoded binary"
        )
