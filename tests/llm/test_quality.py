"""Tests for the sharded language model, using a dictionary-based implementation as the reference."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import records, collect_sorted
from wayline.llm.corpus import read_corpus_table, row_key
from wayline.llm.jobs import document_quality, is_held_out
from wayline.llm.language_model import train_language_model
from wayline.llm.ngram_counts import NgramCounts, ShardLayout, tokenize_texts
from wayline.llm.quality import classify_quality

TRUSTED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 150, vocabulary=120) + ". The End!")
    for doc_id in range(120)
]
ESCAPED_PUNCTUATION = re.escape(string.punctuation)


class ReferenceLanguageModel:
    def __init__(self, texts: list[str], order: int = 3):
        self.order = order
        counts = {order: Counter(gram for text in texts for gram in self.ngrams(text))}
        for lower_order in range(order - 1, 0, -1):
            counts[lower_order] = Counter(gram[1:] for gram in counts[lower_order + 1])
        self.words = [gram[0] for gram in counts[1]] + ["never seen"]
        self.discounts = {
            n: self.discounts_of(Counter(table.values())) for n, table in counts.items()
        }
        self.following = defaultdict(dict)
        for table in counts.values():
            for gram, count in table.items():
                self.following[gram[:-1]][gram[-1]] = count

    @staticmethod
    def discounts_of(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            if (
                min(
                    estimates := [
                        1 - 2 * y * n[2] / n[1],
                        2 - 3 * y * n[3] / n[2],
                        3 - 4 * y * n[4] / n[3],
                    ]
                )
                > 0
            ):
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = re.findall(
            rf"[{ESCAPED_PUNCTUATION}]+|[^{ESCAPED_PUNCTUATION} \t-\r]+",
            pc.utf8_lower(text or "").as_py(),
        )
        padded = ["start mark"] * (self.order - 1) + tokens + ["end mark"]
        return [tuple(padded[i : i + self.order]) for i in range(len(tokens) + 1)]

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / len(self.words)
        if not (next_counts := self.following.get(gram[:-1])):
            return self.probability(gram[1:])
        discounts = self.discounts[len(gram)]
        count = next_counts.get(gram[-1], 0)
        backoff_mass = sum(discounts[min(freq, 3)] for freq in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.probability(gram[1:])
        ) / sum(next_counts.values())

    def perplexity(self, text: str | None) -> float:
        counts = Counter(self.ngrams(text))
        return math.exp(
            -sum(
                count * math.log(self.probability(gram))
                for gram, count in counts.items()
            )
            / counts.total()
        )


@pytest.fixture(scope="module")
def model(spark):
    with train_language_model(
        create_documents_df(spark, TRUSTED_DOCUMENTS), shard_tokens=800
    ) as trained_model:
        yield trained_model


def test_reference_model_estimates_discounts_and_probabilities_sum_to_one():
    reference = ReferenceLanguageModel([text for _, text in TRUSTED_DOCUMENTS])
    assert reference.discounts[3] != [0, 0.5, 1, 1.5]
    for context in (
        reference.ngrams(TRUSTED_DOCUMENTS[0][1])[5][:2],
        ("start mark", "start mark"),
        ("never", "seen"),
    ):
        assert sum(
            reference.probability((*context, word)) for word in reference.words
        ) == pytest.approx(1)


def test_perplexity_matches_reference_on_edge_case_rows(odd, model):
    reference = ReferenceLanguageModel([text for _, text in TRUSTED_DOCUMENTS])
    expected = sort_rows(
        (id_, len(reference.ngrams(text)), reference.perplexity(text))
        for id_, text in edge_case_documents()
    )
    actual = collect_sorted(
        classify_quality(odd, model), "doc_id", "n_tokens", "perplexity"
    )
    assert actual == [
        (doc_id, num_tokens, pytest.approx(value, rel=1e-9))
        for doc_id, num_tokens, value in expected
    ]


def test_higher_order_model_matches_reference_across_multiple_hops_and_lanes(
    spark, as_on_a_cluster
):
    rows = [
        *TRUSTED_DOCUMENTS[:5],
        *((n, generate_text(n, 90, vocabulary=200)) for n in range(200, 210)),
    ]
    documents = create_documents_df(spark, rows)
    reference = ReferenceLanguageModel([text for _, text in TRUSTED_DOCUMENTS], order=5)
    model_options = {"listed_words": 4000, "shard_tokens": 1500, "fan_out": 3}
    with train_language_model(
        create_documents_df(spark, TRUSTED_DOCUMENTS), order=5, **model_options
    ) as model:
        perplexities = model.perplexities(documents, passes=1, task_bytes=500)
    scored = documents.withColumn("row_key", row_key()).join(perplexities, "row_key")
    expected = [
        (doc_id, pytest.approx(reference.perplexity(text), rel=1e-9))
        for doc_id, text in rows
    ]
    assert collect_sorted(scored, "doc_id", "perplexity") == expected


@pytest.mark.parametrize(
    ("order", "listed_words", "fan_out"), [(3, 50, 256), (3, 0, 256), (5, 50, 3)]
)
def test_perplexity_matches_reference_when_vocabulary_exceeds_listed_words(
    spark, order, listed_words, fan_out
):
    training_rows = [
        (
            n,
            f"first{n % 40} {generate_text(n, 60, vocabulary=400)} rare{n} pair{n // 2}.",
        )
        for n in range(100)
    ]
    rows = [
        *training_rows[:5],
        *(
            (n, f"rare{n - 200} {generate_text(n, 60, vocabulary=900)} pair7")
            for n in range(200, 210)
        ),
    ]
    rows += [(300, None), (301, "rare3 rare3 rare3 pair1 new new pair1")]
    documents = create_documents_df(spark, rows)
    reference = ReferenceLanguageModel([text for _, text in training_rows], order)
    with train_language_model(
        create_documents_df(spark, training_rows), order, listed_words, 1000, fan_out
    ) as model:
        assert model.layout.value.size <= 3 + listed_words < len(reference.words) / 5
        perplexities = model.perplexities(documents, task_bytes=500)
    scored = documents.withColumn("row_key", row_key()).join(perplexities, "row_key")
    expected = [
        (doc_id, pytest.approx(reference.perplexity(text), rel=1e-9))
        for doc_id, text in rows
    ]
    assert collect_sorted(scored, "doc_id", "perplexity") == expected


def test_unseen_word_does_not_inherit_rare_word_probability(spark):
    training_docs = create_documents_df(
        spark, [(1, " ".join(f"common word rare{i}" for i in range(100)))]
    )
    documents = create_documents_df(
        spark, [(1, "common word rare7"), (2, "common word new")]
    )
    with train_language_model(training_docs, listed_words=50) as model:
        assert model.layout.value.size == 3 + 2
        result = classify_quality(documents, model, keep_quantile=0.5)
    assert collect_sorted(result, "doc_id", "kept") == [(1, True), (2, False)]


def test_counts_ngrams_wider_than_one_integer_without_collisions():
    grams = np.random.default_rng(0).choice(
        [3, 4, 2**31 - 1, 2**40, -(2**63)], (5, 4000)
    )
    table = NgramCounts.of(grams)
    assert sorted(zip(zip(*table.grams), table.counts)) == sorted(
        Counter(zip(*grams)).items()
    )


def test_computes_threshold_per_language(spark, model):
    vocab_sizes = {"en": 100, "fr": 3000, None: 600}
    rows = [
        (n, generate_text((lang, n), 60, size), lang)
        for lang, size in vocab_sizes.items()
        for n in range(40)
    ]
    result = classify_quality(
        create_documents_df(spark, rows), model, keep_quantile=0.75
    )
    assert result.filter(
        col("kept") != (col("perplexity") <= col("threshold"))
    ).isEmpty()
    for lang in vocab_sizes:
        lang_scores = sorted(
            (row["perplexity"], row["threshold"])
            for row in records(result)
            if row["lang"] == lang
        )
        perplexity, threshold = lang_scores[29]
        assert len(lang_scores) == 40 and perplexity <= threshold <= perplexity * 1.0011


def test_hot_word_does_not_skew_shards():
    text = " ".join(
        word if i % 3 else "hot"
        for i, word in enumerate(f"w{n * n % 9973}" for n in range(60_000))
    )
    tokens = tokenize_texts(pa.array([text]))
    layout = ShardLayout(
        3, 30, tokens.hashes().view(np.int64), np.bincount(tokens.codes), texts=1
    )
    assert (
        np.bincount(layout.shard_of(layout.ngrams(pa.array([text]))[1])).max()
        < 1.3 * 60_000 / 30
    )


def test_keeps_high_quality_and_rejects_low_quality_held_out_documents(
    spark, data_root, tmp_path
):
    documents, labels = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels.filter(~is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    predictions = document_quality(spark, str(tmp_path)).join(
        labels.filter(is_held_out()), "doc_id"
    )
    rejection_rates = dict(
        collect_sorted(
            predictions.groupBy("quality").agg(avg((~col("kept")).cast("int")))
        )
    )
    assert rejection_rates[1] < 0.01 and rejection_rates[0] > 0.6


def test_handles_empty_scoring_and_training_input(spark, no_documents, model):
    assert classify_quality(no_documents, model).count() == 0
    with train_language_model(no_documents) as empty_model:
        result = classify_quality(
            create_documents_df(spark, [(1, "any words at all")]), empty_model
        )
    assert collect_sorted(result, "perplexity", "kept") == [(pytest.approx(2), True)]


def test_rejects_order_below_three(no_documents):
    with pytest.raises(ValueError):
        train_language_model(no_documents, order=2)
