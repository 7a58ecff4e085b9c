"""Tests for the NumPy and Arrow helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from wayline.llm.arrays import to_binary_array, get_bytes_and_offsets, pack, unpack
from wayline.llm.clusters import UnionFind
from wayline.llm.tasks import split_batches
from wayline.llm.words import TokenizedBlock


@settings(deadline=None)
@given(
    st.lists(
        arrays(
            st.sampled_from([np.uint8, np.int32, np.int64, np.float64]),
            st.integers(0, 40),
        )
    )
)
def test_pack_unpack_round_trip_is_bit_exact(columns):
    unpacked = unpack(pack(*columns))
    assert [(col.dtype, col.tobytes()) for col in unpacked] == [
        (col.dtype, col.tobytes()) for col in columns
    ]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=9)), st.integers(0, 3))
def test_sliced_binary_array_round_trips(values, offset):
    assert (
        to_binary_array(
            *get_bytes_and_offsets(pa.array(values, pa.binary())[offset:])
        ).to_pylist()
        == values[offset:]
    )


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\r\x0b\x0c\x1c é", max_size=12)))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = TokenizedBlock.of(pa.array(texts, pa.string()))
    expected = [
        (row, word.decode())
        for row, text in enumerate(texts)
        for word in text.encode().split()
    ]
    assert (
        list(zip(words.rows, words.distinct.take(words.codes).to_pylist())) == expected
    )


def test_split_batches_preserves_rows_and_stays_near_target_size():
    texts = ["a" * 30, None, "b" * 500, "", *["c" * 40] * 10]
    blocks = [
        block["text"].to_pylist()
        for block in split_batches([pa.record_batch({"text": texts})], "text", 100)
    ]
    assert sum(blocks, []) == texts
    assert all(sum(len(text or "") for text in block[1:]) < 150 for block in blocks)


def test_union_find_uses_smallest_member_as_root():
    union_find = UnionFind(7)
    union_find.unite(np.array([5, 4, 6]), np.array([4, 3, 2]))
    union_find.unite(np.array([3]), np.array([1]))
    assert union_find.roots.tolist() == [0, 1, 2, 1, 1, 1, 2]
