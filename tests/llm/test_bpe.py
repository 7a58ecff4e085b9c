"""Tests for byte-level BPE, using tiktoken as the reference."""

from __future__ import annotations

import base64
import hashlib
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    sort_rows,
    edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_executed_plan, collect_sorted
from wayline.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, Vocabulary
from wayline.llm.jobs import BYTE_BPE_RANKS, token_round_trip, resolve_vocabulary_path


class TokenizerPair:
    """The tokenizer under test and a tiktoken reference built from the same merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ours = Vocabulary(ranks)
        self._theirs = tiktoken.Encoding(
            "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @classmethod
    def from_file(cls, filename: str) -> TokenizerPair:
        lines = map(
            bytes.split,
            Path(resolve_vocabulary_path(filename)).read_bytes().splitlines(),
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def expected(self, text: str | None) -> bytes:
        return np.array(self._theirs.encode_ordinary(text or ""), "<u4").tobytes()

    def assert_agree(self, texts: list[str]) -> None:
        ids = self.ours.encode(pa.array(texts, pa.string()))
        assert [
            text
            for text, actual in zip(texts, ids.to_pylist())
            if actual != self.expected(text)
        ] == []
        assert self.ours.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair.from_file(BYTE_BPE_RANKS)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab e'slL \t\n\r\x1c\x85  1½é漢🙂.-\0", max_size=60), max_size=4)
)
def test_matches_tiktoken_on_arbitrary_text(pair, texts):
    pair.assert_agree(texts)


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_matches_tiktoken_regardless_of_unicode_version(pair, plane):
    characters = map(chr, range(plane << 16, plane + 1 << 16))
    pair.assert_agree(
        [
            f"a{char}'s  {char}1"
            for char in characters
            if unicodedata.category(char) != "Cs"
        ]
    )


def test_matches_tiktoken_on_long_pieces_and_rank_ties(pair):
    runs = [
        unit * count
        for unit in ("a", "ab", " ", "=", "0", "é")
        for count in (3, 127, 255, 256, 257, 20_001)
    ]
    pair.assert_agree(
        [*runs, generate_text("one word", 9000).replace(" ", ""), "<|endoftext|>"]
    )


def test_matches_tiktoken_with_multilingual_vocabulary():
    TokenizerPair.from_file("byte_bpe_multi_50k.tiktoken").assert_agree(
        [generate_text("many", 500), "Привет, мир! 你好，世界"]
    )


def test_handles_non_monotonic_ranks_and_tokens_unreachable_by_merges():
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"aba",
        b"ab",
        b"ba",
        b"abab",
        b"xyz",
    ]
    TokenizerPair({token: rank for rank, token in enumerate(tokens)}).assert_agree(
        ["ababab", "ab" * 300, "xyz", "xyzx"]
    )


def test_decode_rejects_unknown_token_id(pair):
    with pytest.raises(ValueError, match="50256"):
        pair.ours.decode(pa.array([np.array([5, 50256], "<u4").tobytes()]))


def test_handles_edge_case_rows_and_empty_input(spark, odd, no_documents, pair):
    tokenizer = BytePairTokenizer(
        spark, Path(resolve_vocabulary_path(BYTE_BPE_RANKS)).as_uri()
    )
    result = odd.select("doc_id", tokenizer.encode("text").alias("ids")).withColumn(
        "decoded", tokenizer.decode("ids")
    )
    expected = (
        (doc_id, pair.expected(text), (text or "").encode())
        for doc_id, text in edge_case_documents()
    )
    assert get_executed_plan(result).count("ArrowEvalPython") == 2
    assert (
        collect_sorted(result)
        == collect_sorted(tokenizer.round_trip(odd))
        == sort_rows(expected)
    )
    assert (
        collect_sorted(no_documents.select(tokenizer.encode("text")))
        == collect_sorted(tokenizer.round_trip(no_documents))
        == []
    )


def test_job_matches_tiktoken_on_sample_data(spark, sample_dir, pair):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
        for ids in [pair.expected(text)]
    ]
    assert collect_sorted(token_round_trip(spark, str(sample_dir))) == sorted(expected)
