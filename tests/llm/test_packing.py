"""Tests for sequence packing, using whole-document tokenization as the reference."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    read_sample_rows,
)
from tests.support import records, collect_sorted
from wayline.llm.jobs import PACKING_TOKENIZER, sequence_layout, resolve_vocabulary_path
from wayline.llm.packing import decompose_lengths, bucket_sequences, decompose

PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "token_ids")


def expected_pieces(
    rows, tokenizer_name: str = PACKING_TOKENIZER, max_length: int = 4096
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while remaining := len(ids) - start:
            length = min(max_length, 1 << remaining.bit_length() - 1)
            pieces.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    np.array(ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length
    return sort_rows(pieces)


def test_decomposes_lengths_into_powers_of_two():
    row_indices, lengths = decompose_lengths(np.array([1, 8, 21, 7]), 8)
    assert list(zip(row_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
        (3, 4),
        (3, 2),
        (3, 1),
    ]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    pieces = expected_pieces(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    layout = sequence_layout(spark, str(sample_dir)).toArrow()
    assert collect_sorted(layout, *PIECE_COLUMNS[:-1], "ids_crc32") == [
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    ]
    assert collect_sorted(layout, "sequence_id", "offset") == [
        (i, 0) for i in range(len(pieces))
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_whole_document_encoding(spark, name):
    texts = [
        "ΟΔΟΣ ΟΔΟΣ. İ",
        "e ́é a b\x1cc\x85d",
        "it 's  it's\n\n12 3",
        "a <|endoftext|>b<|endoftext |>",
    ]
    pieces = decompose(
        create_documents_df(spark, enumerate(texts)),
        resolve_vocabulary_path(name),
        end_id=2,
        max_length=4,
    )
    assert collect_sorted(pieces, *PIECE_COLUMNS) == expected_pieces(
        enumerate(texts), name, max_length=4
    )


def test_packs_edge_case_rows_into_batches_of_equal_length_sequences(
    odd, as_on_a_cluster
):
    pieces = decompose(
        odd, resolve_vocabulary_path(PACKING_TOKENIZER), end_id=2, max_length=64
    )
    sequences = bucket_sequences(
        pieces.withColumns({"shard": lit("own"), "bucket": lit("old")}), 64
    ).toArrow()
    assert collect_sorted(sequences, *PIECE_COLUMNS) == expected_pieces(
        edge_case_documents(), max_length=64
    )
    tokens_per_bucket = Counter()
    for i, row in enumerate(records(sequences.sort_by("sequence_id"))):
        assert (row["sequence_id"], row["length"], row["shard"]) == (
            i,
            2 ** row["bucket"],
            "own",
        )
        assert row["batch"] == tokens_per_bucket[row["bucket"]] // 64 and row[
            "bucket"
        ] >= max(tokens_per_bucket, default=0)
        tokens_per_bucket[row["bucket"]] += row["length"]


def test_handles_empty_input_and_rejects_invalid_max_length(no_documents):
    assert (
        bucket_sequences(
            decompose(
                no_documents, resolve_vocabulary_path(PACKING_TOKENIZER), end_id=2
            )
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        decompose(
            no_documents,
            resolve_vocabulary_path(PACKING_TOKENIZER),
            end_id=2,
            max_length=1000,
        )
