"""Data quality report for the ride-share model. Rules are configured in `model_rules.json`."""

from __future__ import annotations

import json
from functools import reduce
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from wayline.model.rides import RIDE_MODEL
from wayline.model.spec import BIGINT, STRING, Field, TableSpec
from wayline.operators.rules import Rule, find_violations
from wayline.sources.tables import read_table
from wayline.storage.warehouse import Warehouse

_RULE_FIELDS = (
    Field("table_name", STRING, "Table that was checked.", required=True),
    Field("rule", STRING, "Name of the rule.", required=True),
)

RULE_FAILURES = TableSpec(
    name="rule_failures",
    description="The keys of the rows that broke a rule in the latest check.",
    fields=(
        *_RULE_FIELDS,
        Field("row_key", BIGINT, "Primary key of the failing rows."),
        Field("num_rows", BIGINT, "Failing rows with that key.", required=True),
    ),
    key=("table_name", "rule", "row_key"),
)

RULE_REPORT = TableSpec(
    name="rule_report",
    description="The outcome of the latest check, per rule.",
    fields=(
        *_RULE_FIELDS,
        Field("checked_rows", BIGINT, "Rows in the table.", required=True),
        Field("failing_rows", BIGINT, "Rows that broke the rule.", required=True),
    ),
    key=("table_name", "rule"),
)


def load_rules(rules_file: str | None = None) -> list[Rule]:
    """Load rules from a JSON file, defaulting to the bundled `model_rules.json`."""
    source = (
        Path(rules_file)
        if rules_file
        else resources.files(__package__) / "model_rules.json"
    )
    return [
        Rule(**settings) for settings in json.loads(source.read_text(encoding="utf-8"))
    ]


def model_rule_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Validate the model, write the failing keys and the report, and return the report with one row per rule."""
    rules = load_rules(rules_file)
    tables = {
        name: read_table(spark, data_dir, spec) for name, spec in RIDE_MODEL.items()
    }
    warehouse = Warehouse.at(spark, warehouse_dir)
    failures_table = warehouse.table(RULE_FAILURES)
    failures_table.overwrite(find_violations(rules, tables, RIDE_MODEL))

    def count_checked_rows(table_name: str) -> DataFrame:
        rule_names = lit([rule.name for rule in rules if rule.table == table_name])
        row_count = tables[table_name].agg(count("*").alias("checked_rows"))
        return row_count.select(
            lit(table_name).alias("table_name"),
            explode(rule_names).alias("rule"),
            "checked_rows",
        )

    checked_counts = reduce(
        DataFrame.union, map(count_checked_rows, sorted({rule.table for rule in rules}))
    )
    failure_counts = (
        failures_table.read()
        .groupBy(*RULE_REPORT.key)
        .agg(F.sum("num_rows").alias("failing_rows"))
    )
    report_table = warehouse.table(RULE_REPORT)
    report_table.overwrite(
        checked_counts.join(failure_counts, list(RULE_REPORT.key), "left").fillna(0)
    )
    return report_table.read()
