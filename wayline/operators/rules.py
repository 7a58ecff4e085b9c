"""Configurable data-quality rules and violation detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from wayline.functions.expressions import all_matching_labels
from wayline.model.spec import TableSpec
from wayline.operators.skew import find_hot_keys_by_column, skew_aware_join


@dataclass(frozen=True)
class Rule:
    """A data-quality rule that every row of `table` must satisfy.

    `kind` selects the check:

    - `unique`: the row's primary key is unique.
    - `has_parent`: the foreign key `through` references an existing row.
    - `has_child`: at least one row of the `child` table references the row via its `through` column.
    - `condition`: the SQL expression `holds` is true or null. If `through` is set, it can
      reference parent columns as `parent_<column>`, and rows without a parent pass.
    """

    table: str
    name: str
    kind: str
    holds: str | None = None
    through: str | None = None
    child: str | None = None

    def __post_init__(self) -> None:
        required_fields = {
            "unique": (),
            "has_parent": ("through",),
            "has_child": ("child", "through"),
            "condition": ("holds",),
        }
        if self.kind not in required_fields:
            raise ValueError(f"rule {self.name} has the unknown kind {self.kind}")
        if missing := [
            field for field in required_fields[self.kind] if not getattr(self, field)
        ]:
            raise ValueError(f"rule {self.name} lacks {missing}")


def find_violations(
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
) -> DataFrame:
    """Return rule violations as `table_name`, `rule`, `row_key` and `num_rows`.

    A table's row-level rules that use the same foreign key, or none, share one scan and at most one join.
    """
    violations = []
    for rule in rules:
        if rule.kind == "unique":
            violations.append(
                _find_duplicate_keys(rule, tables[rule.table], specs[rule.table])
            )
        elif rule.kind == "has_child":
            violations.append(
                _find_rows_without_children(
                    rule, tables[rule.table], specs[rule.table], tables[rule.child]
                )
            )

    def get_scan_key(rule: Rule) -> tuple[str, str]:
        return rule.table, rule.through or ""

    row_rules = sorted(
        (rule for rule in rules if rule.kind in ("has_parent", "condition")),
        key=get_scan_key,
    )
    joined_tables = {rule.table for rule in row_rules if rule.through}
    hot_keys = {
        table: find_hot_keys_by_column(tables[table], specs[table].foreign_keys)
        for table in joined_tables
    }
    for (table, foreign_key), rule_group in groupby(row_rules, get_scan_key):
        df, spec = tables[table], specs[table]
        if foreign_key:
            parent_spec = specs[spec[foreign_key].parent]
            parent_df = _prepare_parent_lookup(
                tables[parent_spec.name], parent_spec, foreign_key
            )
            df = skew_aware_join(
                df,
                parent_df,
                [foreign_key],
                "left",
                keys_from=hot_keys[table][foreign_key],
            )
        violations.append(_find_row_violations(list(rule_group), df, spec))
    return reduce(DataFrame.union, violations)


def _format_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    row_key = col(spec.primary_key).alias("row_key")
    return df.select(lit(spec.name).alias("table_name"), "rule", row_key, "num_rows")


def _find_duplicate_keys(rule: Rule, df: DataFrame, spec: TableSpec) -> DataFrame:
    duplicates = (
        df.groupBy(spec.primary_key)
        .agg(count("*").alias("num_rows"))
        .filter(col("num_rows") > 1)
    )
    return _format_violations(duplicates.withColumn("rule", lit(rule.name)), spec)


def _find_rows_without_children(
    rule: Rule, df: DataFrame, spec: TableSpec, child_df: DataFrame
) -> DataFrame:
    key = spec.primary_key
    referenced_keys = child_df.select(col(rule.through).alias(key)).distinct()
    unreferenced = (
        df.groupBy(key)
        .agg(count("*").alias("num_rows"))
        .join(referenced_keys, key, "left_anti")
    )
    return _format_violations(unreferenced.withColumn("rule", lit(rule.name)), spec)


def _prepare_parent_lookup(
    df: DataFrame, spec: TableSpec, foreign_key: str
) -> DataFrame:
    prefixed_cols = [col(name).alias(f"parent_{name}") for name in spec.columns]
    return df.select(
        col(spec.primary_key).alias(foreign_key),
        lit(True).alias("_has_parent"),
        *prefixed_cols,
    )


def _find_row_violations(
    rules: list[Rule], df: DataFrame, spec: TableSpec
) -> DataFrame:
    failure_conditions = {}
    for rule in rules:
        if rule.kind == "has_parent":
            failure_conditions[rule.name] = col("_has_parent").isNull()
        else:
            failure_conditions[rule.name] = ~expr(rule.holds) & (
                col("_has_parent") if rule.through else lit(True)
            )
    violations = df.select(
        spec.primary_key, explode(all_matching_labels(failure_conditions)).alias("rule")
    )
    return _format_violations(
        violations.groupBy("rule", spec.primary_key).agg(count("*").alias("num_rows")),
        spec,
    )
