"""Small helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` uses it."""
    return transform(array(value), body)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    (label, condition), *rest = conditions.items()
    return reduce(
        lambda acc, item: acc.when(item[1], item[0]), rest, when(condition, label)
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def or_zero(name: str) -> Column:
    """Replace nulls with 0, such as a count or sum left null by an outer join or an empty group."""
    return coalesce(col(name), lit(0)).alias(name)
