"""Apply a table spec's defaults, NOT NULL constraints and allowed values to DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from wayline.functions.expressions import first_matching_label
from wayline.model.spec import TableSpec


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast them to their declared types and attach their descriptions.

    As in a SQL INSERT, columns missing from `df` use their defaults, and a null
    in a required column fails the query. The null check is part of the query
    plan, so it needs no extra scan.
    """
    input_columns = set(df.columns)
    if missing := [
        column.name
        for column in spec.fields
        if column.name not in input_columns and column.default is None
    ]:
        raise ValueError(f"rows for {spec.name} lack the columns {missing}")
    select_exprs = []
    for column in spec.fields:
        expr = f"cast({column.name if column.name in input_columns else column.default} AS {column.type.simpleString()})"
        if column.required:
            expr = f"coalesce({expr}, raise_error('{spec.name}.{column.name} is required but null'))"
        select_exprs.append(f"{expr} AS {column.name}")
    return df.selectExpr(select_exprs).to(spec.described_schema)


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace nulls with the declared defaults."""
    default_fields = [column for column in spec.fields if column.default]
    return df.withColumns(
        {
            column.name: coalesce(column.name, column.default_value())
            for column in default_fields
        }
    )


def first_constraint_violation(spec: TableSpec) -> Column:
    """Return `missing_<column>` or `invalid_<column>` for a row's first constraint violation, or null if valid."""
    missing = {f"missing_{name}": col(name).isNull() for name in spec.required}
    invalid = {
        f"invalid_{column.name}": column.outside_domain()
        for column in spec.fields
        if column.allowed
    }
    return first_matching_label(missing | invalid)
