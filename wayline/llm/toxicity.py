"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

All labelled documents are hash-partitioned into shards of bounded size. One task
fits each shard, and Spark averages the sparse weights. Regardless of corpus size,
the model has at most one weight per hashed feature, so it can be broadcast and
scoring needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from wayline.llm.arrays import GOLDEN_RATIO, run_starts, fibonacci_hash
from wayline.llm.corpus import join_text_labels, text_or_empty
from wayline.llm.ftrl import FtrlOptimizer, sigmoid
from wayline.llm.tasks import (
    Batches,
    split_batches,
    make_batched_udf,
    map_batches,
    materialize_and_free_shuffle,
)
from wayline.llm.words import TokenizedBlock
from wayline.session import repartition_if_small

THRESHOLD = 0.7
SHARD_BYTES = 32 * 2**20

# Unigrams hash into the lower half of the feature space and word pairs into the upper half.
_HASH_BITS = 21
_NUM_FEATURES = 2 << _HASH_BITS
_INTERCEPT = -1
_PAIR_DISTANCES = (1, 2)
_STEM_LENGTHS = (4, 6)
# Word pairs are numerous and most occur only once, so they need more evidence than unigrams to get a nonzero weight.
_PAIR_VALUE = 0.25
_PRIOR_EXAMPLES = 100
_EXAMPLE_OVERHEAD_BYTES = 100
_BLOCK_BYTES = 2 * 2**20
_NON_WORD_PATTERN = r"[^\pL\pM\pN ]+"
_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())
_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    _ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM)
).lower()


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: feature indices (`slots`), their nonzero weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null text is treated as empty and scored by the intercept."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_batched_udf(
            spark,
            lambda texts: broadcast_model.value.score_block(texts),
            "double",
            _BLOCK_BYTES,
        )(text)

    def score_block(self, texts: pa.Array) -> pa.Array:
        feature_mask = np.zeros(_NUM_FEATURES, bool)
        feature_mask[self.slots] = True
        rows, features = _deduplicate_features(
            *_extract_features(texts.fill_null(""), feature_mask)
        )
        margins = np.bincount(
            rows,
            self.weights[np.searchsorted(self.slots, features)],
            minlength=len(texts),
        )
        return pa.array(sigmoid(self.intercept + margins))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on the full `text` of every document whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null labels and null ids are ignored, and conflicting labels resolve to 1. Rows
    that share an id count as one example. With no examples, every score is 0.5.
    """
    with join_text_labels(documents, labels, "toxic") as examples:
        total_bytes = (
            examples.figures["bytes"] or 0
        ) + examples.count * _EXAMPLE_OVERHEAD_BYTES
        num_shards = max(1, math.ceil(total_bytes / shard_bytes))
        id_hash = xxhash64("doc_id")
        sharded_df = examples.rows.repartitionById(
            num_shards, pmod(id_hash, lit(num_shards)).cast("int")
        )
        fit = partial(_fit_shard, optimizer)
        shard_weights = map_batches(
            sharded_df.sortWithinPartitions(id_hash), fit, "slot long, weight double"
        )
        weight_sums = shard_weights.groupBy("slot").agg(
            F.sum("weight").alias("weight"), count("*").alias("shards")
        )
        with materialize_and_free_shuffle(weight_sums, "weights") as model:
            features, weights, shard_counts = (
                column.to_numpy()
                for column in model.rows.toArrow().sort_by("slot").columns
            )
    if not len(features):
        return ToxicityModel(features, weights, 0.0)
    # The intercept sorts first and every fitted shard emits one, so its count is the number of fitted shards.
    return ToxicityModel(
        features[1:], weights[1:] / shard_counts[0], float(weights[0] / shard_counts[0])
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`, otherwise 0) for each input row.

    The score depends only on the full text, so duplicate rows and null ids need
    no special handling. Null text is treated as empty. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = repartition_if_small(
        documents.select("doc_id", text_or_empty().alias("text"))
    )
    scored_df = texts.select(
        "doc_id", model.score(documents.sparkSession, "text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below `threshold`, preserving all columns."""
    return repartition_if_small(documents).filter(
        model.score(documents.sparkSession, text_or_empty()) < threshold
    )


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of every unigram, bigram and 1-skip bigram.

    Word stems are also emitted as features so that the model generalizes to other forms of a word.
    If `feature_mask` is given, only features whose mask entry is true are returned.
    """
    words = TokenizedBlock.of(_normalize_texts(texts))
    hashes = words.hashes()
    stems = [
        _stem_hashes(words, hashes, length) + np.uint64(salt)
        for salt, length in enumerate(_STEM_LENGTHS, 1)
    ]
    rows, features = [], []
    for word_features in map(_hash_to_feature_index, [hashes, *stems]):
        selected = (
            slice(None)
            if feature_mask is None
            else np.flatnonzero(feature_mask.take(word_features).take(words.codes))
        )
        rows.append(words.rows[selected])
        features.append(word_features.take(words.codes[selected]))
    hashes = hashes.take(words.codes)
    for distance in _PAIR_DISTANCES:
        pair_features = _hash_to_feature_index(
            hashes[:-distance] * GOLDEN_RATIO + hashes[distance:] + np.uint64(distance)
        ) + (1 << _HASH_BITS)
        is_same_row = words.rows[:-distance] == words.rows[distance:]
        selected = (
            is_same_row
            if feature_mask is None
            else is_same_row & feature_mask.take(pair_features)
        )
        rows.append(words.rows[distance:][selected])
        features.append(pair_features[selected])
    return np.concatenate(rows), np.concatenate(features)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except Unicode letters, marks and numbers with spaces.

    Regex matches are expensive, so ASCII characters are handled with a translation
    table first. The regex then runs only on texts that contain non-ASCII characters.
    """
    text_bytes = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    translated = pa.array(
        [text.translate(_ASCII_NORMALIZATION_TABLE) for text in text_bytes], pa.binary()
    ).view(pa.string())
    has_non_ascii = pc.invert(pc.string_is_ascii(translated))
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(translated.filter(has_non_ascii)), _NON_WORD_PATTERN, " "
    )
    return pc.replace_with_mask(translated, has_non_ascii, cleaned)


def _stem_hashes(
    words: TokenizedBlock, word_hashes: np.ndarray, length: int
) -> np.ndarray:
    """Hash the first `length` characters of each distinct word.

    Short words are their own stems and reuse `word_hashes`. A stem shared by longer words is hashed only once.
    """
    is_longer = pc.binary_length(words.distinct).to_numpy() > length
    stems = pc.utf8_slice_codeunits(
        words.distinct.filter(is_longer), 0, length
    ).dictionary_encode()
    stem_hashes = word_hashes.copy()
    stem_hashes[is_longer] = (
        replace(words, distinct=stems.dictionary)
        .hashes()
        .take(stems.indices.to_numpy())
    )
    return stem_hashes


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return fibonacci_hash(hashes, _HASH_BITS).astype(np.int32)


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(rows.astype(np.int64) * _NUM_FEATURES + features)
    rows, features = np.divmod(keys[run_starts(keys)], _NUM_FEATURES)
    return rows, features.astype(np.int32)


def _fit_shard(optimizer: FtrlOptimizer, batches: Batches) -> Batches:
    examples, raw_labels = [], []
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        rows, features = _deduplicate_features(*_extract_features(block["text"]))
        examples += np.split(features, np.searchsorted(rows, np.arange(1, len(block))))
        raw_labels += block["toxic"].to_pylist()
    if examples:
        labels = np.array(raw_labels) > 0
        positive_rate = float(labels.sum() + 1) / (len(labels) + 2)
        # Square-root class weighting partially rebalances the rare class, improving recall with few false positives.
        positive_weight = math.sqrt(1 / positive_rate - 1)
        values = _compute_log_count_ratios(
            examples, labels, positive_rate, optimizer, positive_weight
        )
        weights, intercept = optimizer.fit(examples, labels, values, positive_weight)
        features = np.flatnonzero(weights)
        coefficients = np.append(
            weights[features] * values[features], intercept
        ).astype(np.float64)
        yield pa.record_batch(
            {"slot": np.append(features, _INTERCEPT), "weight": coefficients}
        )


def _compute_log_count_ratios(
    examples: list[np.ndarray],
    labels: np.ndarray,
    positive_rate: float,
    optimizer: FtrlOptimizer,
    positive_weight: float,
) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio (Wang and Manning, 2012).

    Features that are rarer in toxic texts than in non-toxic ones are clipped to 0, so
    no amount of benign text can outweigh a rare toxic term. Features too weak to ever
    get a nonzero weight are also set to 0 so that they can be skipped.
    """
    counts = np.zeros((2, _NUM_FEATURES), np.float32)
    for example, label in zip(examples, labels.tolist()):
        counts[int(label), example] += 1
    ratios = (counts[1] / positive_rate + _PRIOR_EXAMPLES) / (
        counts[0] / (1 - positive_rate) + _PRIOR_EXAMPLES
    )
    values = np.log(np.maximum(ratios, 1), out=ratios)
    values[1 << _HASH_BITS :] *= _PAIR_VALUE
    values[optimizer.stays_at_zero(values, counts, positive_weight)] = 0
    return values
