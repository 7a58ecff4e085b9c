"""Operational reports for the lines load: pages to refetch, lines stuck in quarantine and source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    max_by,
    sort_array,
    struct,
    when,
)

from wayline.model.lines import LINE_VALUE_COLUMNS, LINES, RESPONSES
from wayline.plans.lines.extract import (
    flatten,
    is_accepted,
    is_entry,
    get_latest_entries,
    classify_response,
)
from wayline.session import repartition_if_small
from wayline.sources.tables import open_warehouse, read_table


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with no usable response on a run date, with their last HTTP status and last successful date."""
    responses = repartition_if_small(read_table(spark, data_dir, RESPONSES))
    last_attempt = F.max(struct("fetched_at", "response_id", "http_status"))
    pages = (
        responses.withColumn("usable", classify_response() == "usable")
        .groupBy("url", "ds")
        .agg(
            count_distinct("response_id").alias("attempts"),
            bool_or("usable").alias("usable"),
            last_attempt.alias("last"),
        )
    )
    last_usable_date = F.max(when(col("usable"), col("ds"))).over(
        Window.partitionBy("url").orderBy("ds")
    )
    return (
        pages.withColumn("last_usable_ds", last_usable_date)
        .filter(~col("usable"))
        .withColumns(
            {
                "last_attempt_at": col("last.fetched_at"),
                "last_status": col("last.http_status"),
            }
        )
        .select(
            "ds", "url", "attempts", "last_attempt_at", "last_status", "last_usable_ds"
        )
    )


def lines_stuck_in_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that were rejected and have not been accepted since, and therefore need a manual repair."""
    daily_status = (
        flatten(repartition_if_small(read_table(spark, data_dir, RESPONSES)))
        .filter(is_entry())
        .groupBy("pk_line_id", "ds")
        .agg(
            bool_or(is_accepted()).alias("accepted"),
            array_join(sort_array(collect_set("reason")), ",").alias("reasons"),
        )
    )
    last_accepted_date = F.max(when(col("accepted"), col("ds"))).over(
        Window.partitionBy("pk_line_id")
    )
    return (
        daily_status.withColumn("last_accepted", last_accepted_date)
        .filter(col("last_accepted").isNull() | (col("ds") > col("last_accepted")))
        .groupBy("pk_line_id", "last_accepted")
        .agg(
            F.min("ds").alias("refused_since"),
            count("*").alias("days_refused"),
            max_by("reasons", "ds").alias("latest_reasons"),
        )
    )


def lines_source_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the lines table against the latest source record for each line, returning counts per owner.

    After a complete load, no line is `missing` or `outdated`. A line with
    duplicate rows is `in_sync` only if all of them match the source. A line
    with no accepted source record is `unconfirmed`.
    """
    latest_entries = get_latest_entries(
        flatten(repartition_if_small(read_table(spark, data_dir, RESPONSES))),
        per_day=False,
    )
    value_struct = struct(*LINE_VALUE_COLUMNS)
    source_values = col("delivered")
    lines = open_warehouse(spark, data_dir, warehouse_dir, LINES).table(LINES).read()
    target_stats = lines.groupBy("pk_line_id").agg(
        F.min(value_struct).alias("least"), F.max(value_struct).alias("greatest")
    )
    is_in_sync = (source_values == col("least")) & (source_values == col("greatest"))
    return (
        target_stats.join(
            latest_entries.select("pk_line_id", value_struct.alias("delivered")),
            "pk_line_id",
            "full",
        )
        .groupBy(
            coalesce("delivered.data_owner_code", "least.data_owner_code").alias(
                "data_owner_code"
            )
        )
        .agg(
            count_if(is_in_sync).alias("in_sync"),
            count_if(~is_in_sync).alias("outdated"),
            count_if(col("least").isNull()).alias("missing"),
            count_if(source_values.isNull()).alias("unconfirmed"),
        )
    )
