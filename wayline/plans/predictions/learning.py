"""Generalized linear models on named feature columns: fitted by MLlib, scored as a column expression."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, exp, greatest, least, lit, zip_with

from wayline.errors import ConvergenceError
from wayline.storage.scratch import save

_L2_PENALTY = 1e-3


def fit_and_predict(
    df: DataFrame,
    *,
    keep: list[str],
    features: Mapping[str, Column],
    label: Column,
    is_past: Column,
    family: Literal["gaussian", "binomial"],
    tolerance: float = 1e-5,
    max_iterations: int = 100,
) -> DataFrame:
    """Fit `label` on rows matching `is_past`, and return the `keep` columns and a `prediction` for the other rows.

    String and boolean features are one-hot encoded, with null as its own category.
    Categories not seen in training get a weight of 0. Numeric features are used
    unscaled, with nulls imputed as 0. The result is empty if there are no training rows.

    Fitting stops once all coefficients change by less than `tolerance`.
    Raises `ConvergenceError` if it reaches `max_iterations`.
    """
    feature_exprs = {f"feature_{name}": expr for name, expr in features.items()}
    examples = df.withColumns(
        feature_exprs | {"label": label.cast("double"), "is_past": is_past}
    )
    categorical_cols = [
        name
        for name, dtype in examples.dtypes
        if name in feature_exprs and dtype in ("string", "boolean")
    ]
    numeric_cols = [name for name in feature_exprs if name not in categorical_cols]
    # Hex-encode categories so they are safe in SQL literals and cannot collide with the 'null' sentinel.
    encoded = examples.selectExpr(
        *keep,
        *(
            f"coalesce(hex(string({name})), 'null') AS {name}"
            for name in categorical_cols
        ),
        *(f"coalesce(double({name}), 0) AS {name}" for name in numeric_cols),
        "label",
        "is_past",
    )
    category_aggs = {
        name: F.expr(f"collect_set(if(is_past, {name}, NULL))")
        for name in categorical_cols
    }
    range_aggs = {
        f"{name}_range": _training_range(name) for name in [*numeric_cols, "label"]
    }
    saved = save(encoded, "examples", **category_aggs, **range_aggs)
    train_df = saved.rows.filter("is_past")
    scoring_df = saved.rows.filter("NOT is_past")
    train_stats = saved.figures

    # Drop features that are constant in training: they carry no information and would make the system singular.
    terms = [
        f"double({name} = '{value}')"
        for name in categorical_cols
        for value in _categories_to_encode(sorted(train_stats[name]))
    ]
    terms += [
        name for name in numeric_cols if len(set(train_stats[f"{name}_range"])) > 1
    ]
    min_label, max_label = train_stats["label_range"]
    if min_label == max_label or not terms:
        mean_label = lit(train_df.agg(avg("label")).first()[0]).cast("double")
        return scoring_df.filter(mean_label.isNotNull()).select(
            *keep, mean_label.alias("prediction")
        )

    feature_array = F.expr(f"array({', '.join(terms)})")
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_L2_PENALTY, maxIter=max_iterations, tol=tolerance
    )
    model = estimator.fit(
        train_df.select("label", array_to_vector(feature_array).alias("features"))
    )
    if family != "gaussian" and model.summary.numIterations >= max_iterations:
        raise ConvergenceError(
            f"the weights were still moving after {max_iterations} iterations"
        )
    contributions = zip_with(
        feature_array,
        lit(model.coefficients.toArray()),
        lambda value, weight: value * weight,
    )
    margin = aggregate(contributions, lit(model.intercept), lambda acc, x: acc + x)
    # A linear model extrapolates without limit, so clip to the training label range to guard against outliers.
    clipped = least(greatest(margin, lit(min_label)), lit(max_label))
    return scoring_df.select(
        *keep,
        (clipped if family == "gaussian" else 1 / (1 + exp(-margin))).alias(
            "prediction"
        ),
    )


def _categories_to_encode(categories: list[str]) -> list[str]:
    """Return the categories to one-hot encode, dropping the first as redundant if there are at most two."""
    return categories if len(categories) > 2 else categories[1:]


def _training_range(name: str) -> Column:
    return F.expr(
        f"array(min(if(is_past, {name}, NULL)), max(if(is_past, {name}, NULL)))"
    )
