"""Streaming jobs over line service responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, window
from pyspark.sql.streaming import DataStreamWriter

from wayline.model.lines import (
    LINE_VALUE_COLUMNS,
    LINES,
    RESPONSE_QUARANTINE,
    RESPONSES,
    SOURCE_SYSTEM,
)
from wayline.model.spec import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP, Field, TableSpec
from wayline.operators.upsert import merge_into
from wayline.plans.lines import extract
from wayline.sources.landing import CORRUPT_RECORDS, stream_landing
from wayline.sources.tables import stream_table, open_warehouse
from wayline.storage.warehouse import Warehouse
from wayline.streaming.changelog import Changelog
from wayline.streaming.job import StreamJob, deduplicate_stream

RESPONSE_HEALTH = TableSpec(
    name="response_health",
    description="Failures of the line service in one-hour windows that start every quarter of an hour.",
    fields=(
        Field("window_start", TIMESTAMP, "First instant of the window.", required=True),
        Field(
            "responses",
            BIGINT,
            "Different responses fetched in the window.",
            required=True,
        ),
        Field("failures", BIGINT, "Those without status 200.", required=True),
        Field("timeouts", BIGINT, "Those without any status.", required=True),
        Field("failure_rate", DOUBLE, "Share of failures.", required=True),
        Field("alert", BOOLEAN, "Whether more than half failed.", required=True),
    ),
    key=("window_start",),
)


class LinesUpsert(StreamJob):
    """Upserts the latest entry for each line into the lines table.

    The state store holds each line's latest entry, so a late-arriving older entry never overwrites it.
    """

    name = "lines_upsert"
    inputs = (RESPONSES,)

    def __init__(self, warehouse: Warehouse, source_system: str = SOURCE_SYSTEM):
        super().__init__(warehouse)
        self._source_system = source_system

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        valid_df = extract.flatten(
            responses_df.filter(extract.has_good_status())
        ).filter(extract.is_accepted())
        latest_record = F.max(
            struct(*extract.DELIVERY_ORDER, *LINE_VALUE_COLUMNS)
        ).alias("latest")
        return self.each_batch(
            valid_df.groupBy("pk_line_id")
            .agg(latest_record)
            .select("pk_line_id", "latest.*"),
            self.apply,
        )

    def apply(self, latest_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest entry for each line in the batch. Replaying a batch adds no rows."""
        with self.stored(
            extract.with_provenance(latest_df, self._source_system)
        ) as updates_df:
            merge_into(
                self.warehouse.table(LINES),
                updates_df.withColumn("load_timestamp", col("fetched_at")),
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(LINES).read()


class RejectedRecordsQuarantine(StreamJob):
    """Quarantines the responses and entries that `LinesUpsert` filters out."""

    name = "refusals"
    inputs = (RESPONSES,)

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        flattened_df = extract.flatten(responses_df, with_raw_text=True)
        return self.each_batch(
            flattened_df.select(RESPONSE_QUARANTINE.columns).dropna(subset="reason"),
            self.apply,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append rejections for responses not yet quarantined, reading only the partitions for the batch's run dates."""
        with self.stored(batch_df) as rejected_df:
            if run_dates := [
                row.ds for row in rejected_df.select("ds").distinct().collect()
            ]:
                quarantine_table = self.warehouse.table(RESPONSE_QUARANTINE)
                existing_ids_df = (
                    quarantine_table.read(run_dates).select("response_id").distinct()
                )
                quarantine_table.append(
                    extract.refusals(rejected_df).join(
                        existing_ids_df, "response_id", "left_anti"
                    )
                )

    def result(self) -> DataFrame:
        return self.warehouse.table(RESPONSE_QUARANTINE).read()


class CorruptRecordsQuarantine(StreamJob):
    """Quarantines text lines in landing files that cannot be parsed as response records."""

    name = "damaged_records"
    inputs = (CORRUPT_RECORDS,)

    def writer(self, corrupt_df: DataFrame) -> DataStreamWriter:
        return self.each_batch(corrupt_df, partial(self.append_once, CORRUPT_RECORDS))

    def result(self) -> DataFrame:
        return self.warehouse.table(CORRUPT_RECORDS).read()


class ResponseHealth(StreamJob):
    """Maintains line service failure rates over sliding one-hour windows."""

    name = "response_health"
    inputs = (RESPONSES,)

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        status = col("http_status")
        failures = col("failures")
        window_metrics_df = (
            deduplicate_stream(
                responses_df.select("response_id", "fetched_at", status),
                ["response_id"],
            )
            .groupBy(window("fetched_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("responses"),
                count_if(~extract.has_good_status()).alias("failures"),
                count_if(status.isNull()).alias("timeouts"),
            )
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "failure_rate": failures / col("responses"),
                    "alert": failures * 2 > col("responses"),
                }
            )
        )
        return self.each_batch(
            window_metrics_df, Changelog(self.warehouse, RESPONSE_HEALTH).apply
        )

    def result(self) -> DataFrame:
        return Changelog(self.warehouse, RESPONSE_HEALTH).read()


def stream_lines_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    source_system: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Process the available responses from `landing_dir`, or `data_dir` if omitted, and return the lines table."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, LINES)
    if landing_dir:
        landing_streams = stream_landing(spark, landing_dir)
        CorruptRecordsQuarantine(warehouse).catch_up(landing_streams.damaged)
        responses_df = landing_streams.responses
    else:
        responses_df = stream_table(spark, data_dir, RESPONSES)
    RejectedRecordsQuarantine(warehouse).catch_up(responses_df)
    return LinesUpsert(warehouse, source_system).catch_up(responses_df)


def stream_response_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the available responses and return the failure metrics for each window."""
    return ResponseHealth(Warehouse.at(spark, warehouse_dir)).follow(data_dir)
