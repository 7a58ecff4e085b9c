"""Tests for the document-to-sequence pipeline. The toxic examples are synthetic."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from wayline.llm.corpus import SCHEMAS
from wayline.llm.jobs import PACKING_TOKENIZER, resolve_vocabulary_path
from wayline.sources.tables import create_local_dataframe

ESSAY = generate_text("essay", 2500)
PASSAGE = generate_text("passage", 60)
INJECTED_DOCUMENTS = [
    (200, f"{generate_text(200, 40)} blockhead"),
    (201, ESSAY),
    (202, ESSAY.replace(" ", "\n ")),
    (203, f"{ESSAY} postscript"),
    (204, f"{generate_text(204, 60)}<{PASSAGE}>one"),
    (205, f"{generate_text(205, 60)}[{PASSAGE}]two"),
    (206, PASSAGE),
]
LABELLED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 40) + " blockhead" * (doc_id % 4 == 0))
    for doc_id in range(100, 200)
]


def create_data_dir(spark, tmp_path, documents) -> str:
    create_documents_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in LABELLED_DOCUMENTS]
    create_local_dataframe(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    docs = input_docs = with_conflicting_columns(
        create_documents_df(
            spark, [*edge_case_documents(), *LABELLED_DOCUMENTS, *INJECTED_DOCUMENTS]
        )
    )
    data_dir = create_data_dir(spark, tmp_path, LABELLED_DOCUMENTS)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        previous_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted(
                previous_docs.select("doc_id").exceptAll(docs.select("doc_id"))
            )
        ]
        assert docs.dtypes == input_docs.dtypes
    assert dropped_ids == {
        "toxicity": [*range(100, 201, 4)],
        "exact_dedup": [2, 6, 202],
        "simhash_near_dedup": [3, 203],
        "suffix_array_dedup": [206, 2**63 - 1],
    }
    injected_rows = collect_sorted(docs.filter("doc_id > 200"), "doc_id", "text")
    assert injected_rows == [
        (201, ESSAY),
        (204, f"{generate_text(204, 60)}<>one"),
        (205, f"{generate_text(205, 60)}[]two"),
    ]

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_TOKENIZER))
    num_tokens = sum(
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for (text,) in collect_sorted(docs, "text")
    )
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert (
        sum(len(ids) for (ids,) in collect_sorted(sequences, "token_ids"))
        == 4 * num_tokens
    )


@pytest.mark.parametrize(
    ("rows", "left"), [([*LABELLED_DOCUMENTS, *INJECTED_DOCUMENTS], 78), ([], 0)]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, left):
    assert (
        corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, rows))
        .select("doc_id")
        .distinct()
        .count()
        == left
    )
