"""Tests for repeated passage removal, checked against a brute-force sliding window count."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import records, collect_sorted
from wayline.llm import loser_tree
from wayline.llm.arrays import unpack
from wayline.llm.jobs import repeated_passages
from wayline.llm.loser_tree import front_encode, front_decode, merge_runs
from wayline.llm.suffix_dedup import (
    plan_suffix_ranges,
    remove_repeated_spans,
    drop_repeated_passages,
)
from wayline.llm.suffix_runs import (
    SuffixBlock,
    SuffixOrder,
    find_repeated_spans_in_range,
)


def mask_to_spans(mask: bytes) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\1+", mask)]


def brute_force_spans(texts: list[bytes], window: int) -> list[list[tuple[int, int]]]:
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    spans = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"\1" * window
        spans.append(mask_to_spans(mask))
    return spans


def sort_in_blocks(
    order: SuffixOrder, texts: list[bytes], num_blocks: int
) -> tuple[dict[int, list[bytes]], list]:
    runs, block_repeats = defaultdict(list), []
    for block_index in range(num_blocks):
        block = SuffixBlock(order)
        for doc_index in range(block_index, len(texts), num_blocks):
            if len(texts[doc_index]) >= order.window:
                block.add(doc_index, 0, texts[doc_index], 0)
        block_repeats.append(block.repeats())
        for range_id, packed in order.runs(block.sorted_entries()):
            runs[range_id].append(packed)
    return runs, block_repeats


def assert_spans_match(documents_df, rows, window, **options):
    expected = brute_force_spans([(text or "").encode() for _, text in rows], window)
    result_df = remove_repeated_spans(documents_df, window, **options).select(
        "document.doc_id", "document.text", "spans"
    )
    actual = [
        (
            row["doc_id"],
            row["text"],
            [(span["start"], span["end"]) for span in row["spans"]],
        )
        for row in records(result_df)
    ]
    assert sort_rows(actual) == sort_rows(
        (*row, spans) for row, spans in zip(rows, expected)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=7).map(str.encode), max_size=8).map(sorted),
        max_size=7,
    )
)
def test_merge_yields_sorted_order_and_common_prefix_lengths(runs):
    merged = list(merge_runs([front_decode(*front_encode(run)) for run in runs]))
    iterators = [iter(run) for run in runs]
    strings = [next(iterators[run_index]) for run_index, _ in merged]
    assert strings == sorted(string for run in runs for string in run)
    assert [lcp for _, lcp in merged] == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    start_offsets = []
    original_compare = loser_tree._compare_from
    monkeypatch.setattr(
        loser_tree,
        "_compare_from",
        lambda *args: start_offsets.append(args[-1]) or original_compare(*args),
    )
    runs = [
        [b"p" * 100 + b"%03d" % i for i in range(run_index, 400, 4)]
        for run_index in range(4)
    ]
    assert (
        len(list(merge_runs([front_decode(*front_encode(run)) for run in runs]))) == 400
    )
    assert sum(start < 100 for start in start_offsets) == len(runs) - 1


@settings(deadline=None, max_examples=400)
@given(
    st.integers(0, 10**9),
    st.sampled_from([1, 2, 5, 11, 24, 50]),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_sparse_suffix_spans_match_brute_force(
    seed, window, num_blocks, num_frequent_keys
):
    rng = random.Random(seed)
    source_text = bytes(rng.choices(b"ab\0"[: rng.randint(1, 3)], k=4 * window))

    def sample_passage() -> bytes:
        return source_text[
            (start := rng.randrange(len(source_text))) : start
            + rng.randint(1, 2 * window)
        ]

    texts = [
        b"".join(sample_passage() + rng.randbytes(rng.randint(0, 2)) for _ in range(3))
        for _ in range(6)
    ]
    windows = [
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    ]
    keys = [
        SuffixOrder(window).key_of(substring)
        for substring in windows[:: window // 2 + 1]
    ]
    order = SuffixOrder.cut_at(
        window, keys[::3], windows[::20], keys[:num_frequent_keys]
    )
    runs, repeated_spans = sort_in_blocks(order, texts, num_blocks)
    repeated_spans += [
        spans
        for packed in runs.values()
        for spans in find_repeated_spans_in_range(order, packed)
    ]
    masks = [bytearray(len(text)) for text in texts]
    for doc_index, _, start, end in np.hstack(repeated_spans).T:
        masks[doc_index][start:end] = b"\1" * (end - start)
    assert [mask_to_spans(mask) for mask in masks] == brute_force_spans(texts, window)


def test_passage_shared_by_all_documents_does_not_skew_ranges(spark):
    texts = [
        f"{generate_text(i, 30)} {generate_text('shared', 35)} {generate_text(-i, 30)}".encode()
        for i in range(1, 600)
    ]
    order = plan_suffix_ranges(
        create_documents_df(spark, enumerate(map(bytes.decode, texts))),
        200,
        range_bytes=4000,
    )
    sizes = [
        sum(len(unpack(run)[0]) for run in runs)
        for runs in sort_in_blocks(order, texts, 3)[0].values()
    ]
    assert order.frequent_keys and max(sizes) < sum(sizes) / 50


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    data_dir, expected = data_root / "sf0.001", []
    rows = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    for (doc_id, text), spans in zip(
        rows, brute_force_spans([text for _, text in rows], 200)
    ):
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        retained = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert collect_sorted(repeated_passages(spark, str(data_dir))) == sorted(expected)


def test_digest_includes_bytes_of_split_utf8_characters(spark, tmp_path):
    passage = generate_text("shared", 50)
    create_documents_df(
        spark, [(1, f"aä{passage}é"), (2, f"bɤ{passage}è")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    digests = [
        (hashlib.sha256(retained).hexdigest(),)
        for retained in (b"a\xc3\xa9", b"b\xc9\xa8")
    ]
    assert collect_sorted(
        repeated_passages(spark, str(tmp_path)), "kept_sha256"
    ) == sorted(digests)


def test_min_length_is_exact_and_matches_do_not_cross_documents(spark):
    source_text = random.Random(1).randbytes(500).hex()
    texts = [
        f"<{source_text[:200]}>",
        f"[{source_text[:200]}]",
        f"<{source_text[300:499]}>",
        f"[{source_text[300:499]}]",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                source_text[600:750],
                source_text[750:900],
                source_text[600:900],
                "z" * 200,
                "y" * 201,
            ]
        )
    )
    assert_spans_match(create_documents_df(spark, rows), rows, 200)


def test_frequent_passages_and_duplicates_across_many_ranges(spark, as_on_a_cluster):
    shared = generate_text("shared", 40)
    duplicate = generate_text("copy", 90)
    rows = [
        (
            n,
            (
                f"{generate_text(n, 25)} {shared[n % 30 :]} {generate_text(-n, n % 9)}"
                if n % 3
                else duplicate
            ),
        )
        for n in range(240)
    ]
    assert_spans_match(
        create_documents_df(spark, rows), rows, 200, range_bytes=4000, fan_out=6
    )


def test_edge_case_documents_match_brute_force(odd):
    assert_spans_match(odd, edge_case_documents(), 200)


def test_drop_repeated_passages_preserves_valid_utf8_and_unaffected_rows(spark):
    passage = generate_text("shared", 50)
    rows = [
        (1, f"aä{passage}éz"),
        (2, f"bɤ{passage}è"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "short"),
    ]
    actual = collect_sorted(
        drop_repeated_passages(create_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_chars",
    )
    assert actual == [
        (1, "az", 2),
        (2, "b", 1),
        (4, None, 0),
        (5, "", 0),
        (6, "short", 5),
    ]


def test_empty_input_and_invalid_min_bytes(no_documents):
    assert remove_repeated_spans(no_documents).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_spans(no_documents, min_bytes=0)
