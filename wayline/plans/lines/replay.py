"""Replay manually repaired quarantine entries into the lines table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, struct, when

from wayline.functions.dates import timestamp_literal, utc_now
from wayline.functions.expressions import first_matching_label
from wayline.functions.json_text import is_object
from wayline.model.lines import (
    LINE_VALUE_COLUMNS,
    LINES,
    REPAIR_OUTCOMES,
    REPAIRS,
    RESPONSE_QUARANTINE,
    RESPONSES,
    SOURCE_SYSTEM,
)
from wayline.operators.skew import skew_aware_join
from wayline.operators.upsert import merge_into
from wayline.plans.lines import extract
from wayline.plans.lines.load import lines_extract_and_load
from wayline.session import repartition_if_small
from wayline.sources.tables import open_warehouse, read_table
from wayline.storage.scratch import save
from wayline.storage.warehouse import Warehouse

REPLAY_TIME = datetime(2022, 12, 27)

_ENTRY_KEY = ["response_id", "pk_line_id"]


def replay_repairs(
    warehouse: Warehouse,
    repairs: DataFrame,
    responses: DataFrame,
    replay_time: datetime | None = None,
    source_system: str = SOURCE_SYSTEM,
) -> int:
    """Upsert valid repairs that are the latest record for their line, and return the number merged.

    A repair inherits the delivery order of the response it corrects, so later
    accepted entries in `responses` take precedence. Every repair's outcome is
    recorded. The quarantine is not modified, so the replay can be rerun.
    """
    with save(
        _validate_repairs(
            repairs, warehouse.table(RESPONSE_QUARANTINE).read(), responses
        ),
        "repairs",
    ) as validated:
        outcomes = save(
            extract.with_provenance(
                _add_repair_outcome(validated.rows, responses), source_system
            ),
            "judged-repairs",
        )
    with outcomes:
        timestamped = outcomes.rows.withColumn(
            "load_timestamp", timestamp_literal(replay_time or utc_now())
        )
        result = merge_into(
            warehouse.table(LINES), timestamped.filter("outcome = 'merged'")
        )
        merge_into(
            warehouse.table(REPAIR_OUTCOMES),
            timestamped.withColumnRenamed("load_timestamp", "replayed_at"),
        )
    return result.source_rows


def _validate_repairs(
    repairs: DataFrame, quarantine: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each repair with its parsed values, its response's `delivery` order and any validation error in `defect`."""
    # Wrap each correction in a synthetic response body so it is validated by the same rules as a regular load.
    corrected_json = col("corrected_json")
    synthetic_responses = repairs.select(
        col("repair_id").alias("response_id"),
        lit(200).alias("http_status"),
        when(
            is_object(corrected_json), concat(lit('{"":'), corrected_json, lit("}"))
        ).alias("body"),
    ).to(RESPONSES.schema)
    parsed = extract.flatten(synthetic_responses).select(
        col("response_id").alias("repair_id"), *LINE_VALUE_COLUMNS, "reason"
    )

    deliveries = responses.select(
        "response_id", struct(*extract.DELIVERY_ORDER).alias("delivery")
    ).distinct()
    rejected_responses = (
        quarantine.filter("pk_line_id is null")
        .selectExpr("response_id", "true AS response_refused")
        .distinct()
    )
    enriched = repairs.drop("corrected_json")
    for lookup, join_key in [
        (
            repairs.groupBy(_ENTRY_KEY).agg(F.max("repair_id").alias("last_repair_id")),
            _ENTRY_KEY,
        ),
        (
            quarantine.selectExpr(*_ENTRY_KEY, "true AS entry_refused").distinct(),
            _ENTRY_KEY,
        ),
        (deliveries.join(rejected_responses, "response_id", "left"), ["response_id"]),
    ]:
        enriched = skew_aware_join(
            enriched, lookup, join_key, "left", keys_from=repairs
        )
    rejection_reason = first_matching_label(
        {
            "superseded": col("repair_id") < col("last_repair_id"),
            "unknown_response": isnull("delivery"),
            "not_quarantined": isnull("entry_refused") & isnull("response_refused"),
        }
    )
    validated = enriched.join(parsed, "repair_id").withColumn(
        "defect", coalesce(rejection_reason, "reason")
    )
    return validated.select(
        "repair_id", *_ENTRY_KEY, *LINE_VALUE_COLUMNS, "delivery", "defect"
    )


def _add_repair_outcome(validated: DataFrame, responses: DataFrame) -> DataFrame:
    accepted = extract.flatten(
        repartition_if_small(responses.filter(extract.has_good_status()))
    ).filter(extract.is_accepted())
    latest_deliveries = (
        accepted.select("pk_line_id", struct(*extract.DELIVERY_ORDER).alias("delivery"))
        .union(validated.filter("defect is null").select("pk_line_id", "delivery"))
        .groupBy("pk_line_id")
        .agg(F.max("delivery").alias("latest"))
    )
    outcome = coalesce(
        "defect",
        when(col("delivery") < col("latest"), "delivered_later"),
        lit("merged"),
    )
    return skew_aware_join(
        validated, latest_deliveries, ["pk_line_id"], "left"
    ).withColumn("outcome", outcome)


def lines_quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    replay_time: datetime = REPLAY_TIME,
    source_system: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Replay the repairs and return the lines table. A dry run (no `warehouse_dir`) loads the responses first."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, LINES)
    if not warehouse_dir:
        lines_extract_and_load(
            spark, data_dir, warehouse.location, source_system=source_system
        )
    repairs, responses = (
        read_table(spark, data_dir, spec) for spec in (REPAIRS, RESPONSES)
    )
    if not warehouse.table(RESPONSE_QUARANTINE).exists:
        extract.lines_quarantine(spark, data_dir, warehouse.location)
    replay_repairs(warehouse, repairs, responses, replay_time, source_system)
    return warehouse.table(LINES).read()
