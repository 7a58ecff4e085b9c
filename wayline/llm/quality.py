"""Perplexity-based quality filtering with a model trained on trusted text, following Wenzek et al., "CCNet" (2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, exp, expr, log, struct

from wayline.llm.corpus import row_key
from wayline.llm.language_model import LanguageModel
from wayline.operators.skew import skew_aware_join
from wayline.storage.scratch import materialize

KEEP_QUANTILE = 0.9

_BINS_PER_NAT = 1000


def classify_quality(
    documents: DataFrame, model: LanguageModel, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `kept` for each row of `documents`.

    The model fits some languages better than others, so `threshold` is computed per
    language: the `keep_quantile` of its documents' perplexities, rounded up by
    at most 0.1%. `kept` is true for documents at or below the threshold, so
    ties get the same result.

    A null or blank text is scored on its end marker only, and long texts are not
    truncated. Null languages form their own group, and ids may be null.
    Duplicate rows get the same result, and each counts towards the quantile.
    Other columns are ignored, and empty input produces an empty result.
    """
    keyed_documents = documents.select("doc_id", "lang", row_key().alias("row_key"))
    scored = materialize(
        skew_aware_join(
            keyed_documents, model.perplexities(documents), ["row_key"]
        ).drop("row_key"),
        "scores",
    )
    # Wrap the join key in a struct to make it null-safe: structs with null fields still compare equal.
    scored = scored.withColumns(
        {"language": struct("lang"), "step": ceil(log("perplexity") * _BINS_PER_NAT)}
    )
    thresholds = materialize(
        _compute_quantile_bins(scored, keep_quantile), "thresholds"
    )
    return skew_aware_join(scored, thresholds, ["language"]).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        exp(col("last_step") / _BINS_PER_NAT).alias("threshold"),
        (col("step") <= col("last_step")).alias("kept"),
    )


def _compute_quantile_bins(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the exact quantile bin per language. Spark merges one count per bin, regardless of the number of documents."""
    quantile_bin = expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step)")
    return scored.groupBy("language").agg(quantile_bin.alias("last_step"))
