"""Tests for the toxicity classifier, evaluated on held-out documents. The insults are synthetic test data."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from xxhash import xxh3_64_intdigest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted
from wayline.llm.arrays import GOLDEN_RATIO
from wayline.llm.corpus import SCHEMAS, read_corpus_table
from wayline.llm.ftrl import FtrlOptimizer
from wayline.llm.jobs import document_toxicity, is_held_out
from wayline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from wayline.sources.tables import create_local_dataframe


def create_labels_df(spark, rows):
    return create_local_dataframe(
        spark, [(doc_id, None, toxic) for doc_id, toxic in rows], SCHEMAS["labels"]
    )


def generate_comment(seed: int) -> str:
    """Generate a comment that is toxic for odd seeds. The classes differ only in word order and distance."""
    filler = generate_text(-seed, 1, vocabulary=10**6)
    phrases = ["away go", "go away", f"turnip {filler} you", f"you {filler} turnip"]
    return (
        f"{generate_text(seed, 20)} {phrases[seed % 4]} {generate_text(seed + 0.5, 20)}"
    )


def reference_feature_indices(text: str | None) -> set[int]:
    """Compute the hashed feature indices of a text without vectorization."""

    def hash_to_index(value: int) -> int:
        return value * int(GOLDEN_RATIO) % 2**64 >> 43

    words = (
        pc.replace_substring_regex(pc.utf8_lower(text or ""), r"[^\pL\pM\pN]", " ")
        .as_py()
        .split()
    )
    hashes = [xxh3_64_intdigest(word) for word in words]
    stems = [
        xxh3_64_intdigest(word[:length]) + salt
        for word in words
        for salt, length in [(1, 4), (2, 6)]
    ]
    pairs = [
        first * int(GOLDEN_RATIO) + second + gap
        for gap in (1, 2)
        for first, second in zip(hashes, hashes[gap:])
    ]
    return {
        *map(hash_to_index, hashes + stems),
        *(2**21 + hash_to_index(pair) for pair in pairs),
    }


@pytest.fixture(scope="module")
def model(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark, [(doc_id, generate_comment(doc_id)) for doc_id in range(1600)]
        )
    )
    return train_toxicity_model(
        documents_df,
        create_labels_df(spark, [(n, n % 2) for n in range(1600)]),
        shard_bytes=300_000,
    )


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.3, beta=1, l1=0.8, l2=0.2, epochs=2)
    examples = [np.flatnonzero(rng.random(12) < 0.3) for _ in range(60)]
    labels = np.array([3 in example for example in examples])
    z = defaultdict(float)
    n = defaultdict(float)
    prior = math.log((labels.sum() + 1) / (61 - labels.sum()))

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.8
            else -(z[i] - math.copysign(0.8, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.2)
        )

    for example, label in [*zip(examples, labels)] * 2:
        weights = {i: compute_weight(i) for i in [*example, 12]}
        gradient = 1 / (1 + math.exp(-prior - sum(weights.values()))) - label
        for i in weights:
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.3 * weights[i]
            )
            n[i] += gradient**2
    fitted_weights, intercept = optimizer.fit(examples, labels, np.ones(12, np.float32))
    assert [*fitted_weights, intercept - prior] == pytest.approx(
        [compute_weight(i) for i in range(13)], abs=1e-4
    )


def test_zero_valued_features_are_not_updated(monkeypatch):
    update_sizes = []
    original_weights = FtrlOptimizer._weights
    monkeypatch.setattr(
        FtrlOptimizer,
        "_weights",
        lambda *args: update_sizes.append(len(args[1])) or original_weights(*args),
    )
    examples = [np.arange(100), np.arange(0)] * 5
    values = (np.arange(100) == 7).astype(np.float32)
    weights, _ = FtrlOptimizer().fit(examples, np.array([True, False] * 5), values)
    assert np.flatnonzero(weights).tolist() == [7] and max(update_sizes) == 2


@pytest.mark.parametrize(
    "optimizer", [FtrlOptimizer(), FtrlOptimizer(l1=0.3, epochs=1)]
)
def test_pruning_zero_weight_features_yields_identical_model(optimizer):
    rng = np.random.default_rng(0)
    has_feature = rng.random((300, 2000)) < 5 / np.arange(20, 2020)
    examples = [np.flatnonzero(row) for row in has_feature]
    labels = has_feature[:, 0]
    values = rng.random(2000, np.float32) ** 3
    counts = np.array([has_feature[~labels].sum(0), has_feature[labels].sum(0)])
    is_pruned = optimizer.stays_at_zero(values, counts, emphasis=2)
    weights, intercept = optimizer.fit(examples, labels, values, emphasis=2)
    pruned_weights, pruned_intercept = optimizer.fit(
        examples, labels, values * ~is_pruned, emphasis=2
    )
    assert has_feature[:, is_pruned].sum() > has_feature.sum() / 5 and weights.any()
    assert (pruned_weights.tolist(), pruned_intercept) == (weights.tolist(), intercept)


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(
        st.none() | st.text() | st.text("aAb1_'- \n\x00\x7fÉİ\u212a\u0301—漢"),
        min_size=1,
    )
)
@hypothesis.example(
    [text for doc_id, text in edge_case_documents() if doc_id != 5]
    + ["a".join(map(chr, range(256)))]
)
def test_score_counts_each_weighted_word_stem_and_pair_once(texts):
    features = [reference_feature_indices(text) for text in texts]
    weights = {
        index: math.sin(index) / 10
        for index in sorted(set().union(*features))
        if index % 3
    }
    scorer = ToxicityModel(
        np.array([*weights], np.int64), np.array([*weights.values()]), -1.0
    )
    expected = [
        1 / (1 + math.exp(1 - sum(weights.get(index, 0) for index in indices)))
        for indices in features
    ]
    assert scorer.score_block(
        pa.array(["left out", *texts], pa.string())[1:]
    ).to_pylist() == pytest.approx(expected)


def test_short_words_and_shared_stems_are_hashed_once(monkeypatch):
    hashed_words = []
    monkeypatch.setattr(
        "wayline.llm.words.xxh3_64_intdigest",
        lambda word: hashed_words.append(word) or 0,
    )
    ToxicityModel(np.array([0]), np.array([1.0]), 0.0).score_block(
        pa.array(["Go, turnips!", "go turniphead"])
    )
    assert sorted(hashed_words) == [
        b"go",
        b"turn",
        b"turnip",
        b"turniphead",
        b"turnips",
    ]


def test_model_learns_bigrams_and_skip_grams_with_sparse_weights(model):
    scores = model.score_block(
        pa.array([generate_comment(seed).upper() for seed in range(2000, 2200)])
    ).to_numpy()
    assert ((scores >= 0.7) == np.arange(2000, 2200) % 2).all()
    assert len(model.slots) < 200


def test_held_out_accuracy_on_sample_data(spark, data_root):
    result = {
        row["doc_id"]: row
        for row in records(document_toxicity(spark, str(data_root / "sf0.1")))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in result.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in result.values()
    )
    labels = read_sample_rows(data_root / "sf0.1", "labels", "doc_id", "toxic")
    labels = [(doc_id, toxic) for doc_id, toxic in labels if result[doc_id]["held_out"]]
    positive_rates = [
        np.mean(
            [result[doc_id]["predicted"] for doc_id, toxic in labels if toxic == label]
        )
        for label in (0, 1)
    ]
    assert (
        len(result) == 10_000 and positive_rates[0] < 0.01 and positive_rates[1] > 0.85
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    documents_df, labels_df = (
        read_corpus_table(spark, str(sample_dir), name)
        for name in ("documents", "labels")
    )
    documents_df.withColumns({"lang": lit("?"), "source": lit("?")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted(document_toxicity(spark, str(tmp_path))) == collect_sorted(
        document_toxicity(spark, str(sample_dir))
    )


def test_keeps_edge_case_documents_and_drops_long_text_ending_in_insult(
    spark, odd, model
):
    assert (
        collect_sorted(
            score_toxicity(odd, model).filter("score between 0 and 1"), "predicted"
        )
        == [(0,)] * odd.count()
    )
    toxic_df = with_conflicting_columns(
        create_documents_df(spark, [(99, "well " * 200_000 + "go, away!")])
    )
    filtered_df = drop_toxic(odd.union(toxic_df), model)
    assert filtered_df.columns == odd.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == collect_sorted(odd, "doc_id")


def test_training_handles_edge_case_documents_and_labels(spark, odd):
    labels_df = create_labels_df(
        spark,
        [
            (None, 1),
            (4, None),
            (6, 0),
            (6, 1),
            *((doc_id, 0) for doc_id, _ in edge_case_documents()),
        ],
    )
    assert (
        score_toxicity(odd, train_toxicity_model(odd, labels_df))
        .filter("score between 0 and 1")
        .count()
        == odd.count()
    )


def test_empty_input(spark, odd, no_documents, model):
    assert score_toxicity(no_documents, model).count() == 0
    untrained_model = train_toxicity_model(no_documents, create_labels_df(spark, []))
    assert set(collect_sorted(score_toxicity(odd, untrained_model), "score")) == {
        (0.5,)
    }
