"""Lines ETL: extract, write files per run date, load staging, merge, drop staging and purge the files.

The target table is updated in a single commit at the end of the merge. All
intermediate output is staged by run date and overwritten on retry, so a run
that fails at any step can be restarted with the same arguments.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayline.errors import NoUsableResponseError
from wayline.functions.dates import date_range, timestamp_literal, utc_now
from wayline.model.lines import (
    LINES,
    RESPONSE_QUARANTINE,
    RUN_AUDIT,
    SOURCE_SYSTEM,
    STAGED_LINES,
    STAGING_TABLE,
)
from wayline.operators.upsert import merge_into, rewrite_day_partitions
from wayline.plans.lines import extract
from wayline.plans.lines.audit import (
    LOADED,
    RunOutcome,
    RunPlan,
    plan_runs,
    record_outcomes,
)
from wayline.plans.lines.merge import last_staged
from wayline.plans.lines.staging import TRANSFORMED_TAG, load_staging_table
from wayline.retries import Retries
from wayline.session import repartition_if_small
from wayline.sources.documents import read_documents
from wayline.sources.landing import Landed, delivery
from wayline.sources.tables import open_warehouse
from wayline.storage.staging import STAGING_TAG, StagingArea
from wayline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The date range of the daily job, and the run time of the one-off load that follows it.
FIRST_RUN_DATE = date(2022, 12, 20)
LAST_RUN_DATE = date(2022, 12, 25)
ONE_OFF_RUN_TIME = datetime(2022, 12, 26)

# Staging tag for entries with their validation results, which feed the quarantine, the staged files and the audit.
RAW_TAG = "raw"


@dataclass(frozen=True)
class LineLoader:
    """Loads line service responses into a warehouse's lines table.

    Every step overwrites its own output, so retries do not create duplicates.
    """

    warehouse: Warehouse
    source_system: str = SOURCE_SYSTEM
    retries: Retries = Retries()

    def run_once(self, responses: DataFrame, run_time: datetime | None = None) -> int:
        """Load the latest record for each line across all run dates, and return the number of lines loaded.

        Raises `NoUsableResponseError` before writing anything if no response has status 200.
        """
        run_time = run_time or utc_now()
        run_dates = [run_time.date()]
        with_retry = self.retries.attempt
        if responses.filter(extract.has_good_status()).isEmpty():
            raise NoUsableResponseError("no response has status 200")
        with self.warehouse.staging_area(f"{LINES.name}_one_off") as staging_area:
            validated, delivery_dates = with_retry(
                self.extract, staging_area, responses
            )
            with_retry(self.add_to_quarantine, validated, delivery_dates)
            latest_entries = extract.get_latest_entries(
                validated, per_day=False
            ).withColumn("ds", lit(run_time.date()))
            return with_retry(
                self.merge_once,
                with_retry(
                    self.stage, staging_area, latest_entries, run_dates, run_time
                ),
            )

    def run_date(self, responses: DataFrame, run_date: date) -> RunOutcome:
        """Run the scheduled load for one date, using the start of that day as the load timestamp."""
        return self.run_dates(responses, run_date, run_date)[0]

    def run_dates(
        self, responses: DataFrame, first: date, last: date
    ) -> list[RunOutcome]:
        """Backfill a date range, with the same result as running each date in order.

        Dates are staged separately but merged together. A later date fully overwrites
        an earlier one's values for a line, so only the latest staged row per line
        is needed, and the target table is rewritten once rather than once per date.
        A date without a usable response is recorded as skipped and leaves the target unchanged.
        """
        run_dates = date_range(first, last)
        with_retry = self.retries.attempt
        with self.warehouse.staging_area(LINES.name) as staging_area:
            validated, _ = with_retry(
                self.extract,
                staging_area,
                responses.filter(col("ds").between(first, last)),
            )
            with_retry(self.quarantine, validated, run_dates)
            staged = with_retry(
                self.stage,
                staging_area,
                extract.get_latest_entries(validated, per_day=True),
                run_dates,
            )
            plan = with_retry(self.merge, validated, staged, run_dates)
            with_retry(record_outcomes, self.warehouse, plan)
            with_retry(self.clean_up, staging_area, run_dates)
        return [plan.outcomes[run_date] for run_date in run_dates]

    def extract(
        self, staging_area: StagingArea, responses: DataFrame
    ) -> tuple[DataFrame, list[date]]:
        """Parse and validate response bodies as they are read, writing files per run date. Later steps deduplicate."""
        validated = extract.flatten(repartition_if_small(responses), with_raw_text=True)
        run_dates = staging_area.replace(RAW_TAG, validated)
        return staging_area.read(RAW_TAG, validated.schema, run_dates), run_dates

    def quarantine(self, validated: DataFrame, run_dates: list[date]) -> None:
        """Overwrite the quarantine partitions for `run_dates`. `validated` must cover all responses for those dates."""
        self.warehouse.table(RESPONSE_QUARANTINE).replace_days(
            extract.refusals(validated), run_dates
        )

    def add_to_quarantine(self, validated: DataFrame, run_dates: list[date]) -> None:
        """Replace the quarantine rows of the validated responses, preserving other rows in the same partitions."""
        quarantine = self.warehouse.table(RESPONSE_QUARANTINE)
        retained = quarantine.read(run_dates).join(
            validated.select("response_id").distinct(), "response_id", "left_anti"
        )
        quarantine.replace_days(
            extract.refusals(validated).unionByName(retained), run_dates
        )

    def stage(
        self,
        staging_area: StagingArea,
        entries: DataFrame,
        run_dates: list[date],
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Write the entries to files per run date, which makes their row IDs stable, then load the staging table."""
        transformed = extract.with_provenance(entries, self.source_system).select(
            STAGED_LINES.columns
        )
        staging_area.replace(TRANSFORMED_TAG, transformed, run_dates)
        load_staging_table(staging_area, run_dates, run_time)
        return staging_area.read(STAGING_TAG, STAGING_TABLE.schema, run_dates)

    def merge(
        self, validated: DataFrame, staged: DataFrame, run_dates: list[date]
    ) -> RunPlan:
        """Merge the dates that were not skipped into the target table, creating it if it does not exist."""
        lines_table = self.warehouse.table(LINES)
        plan = plan_runs(self.warehouse, lines_table, validated, staged, run_dates)
        if any(plan.outcomes[run_date].status == LOADED for run_date in run_dates):
            with last_staged(staged, run_dates) as latest:
                rewrite_day_partitions(lines_table, latest, plan.days, plan.note())
        return plan

    def merge_once(self, staged: DataFrame) -> int:
        return merge_into(self.warehouse.table(LINES), staged).source_rows

    def clean_up(self, staging_area: StagingArea, run_dates: list[date]) -> None:
        for run_date in run_dates:
            log.info(
                "%s: removed %s",
                run_date,
                staging_area.clean_up(run_date, [TRANSFORMED_TAG, RAW_TAG]),
            )


def _load_if_usable_response(
    loader: LineLoader, landed: Landed, run_time: datetime, require_answer: bool
) -> None:
    try:
        log.info("%d lines loaded", loader.run_once(landed.responses, run_time))
    except NoUsableResponseError as error:
        if require_answer:
            raise
        log.warning("nothing was loaded: %s", error)
    else:
        landed.quarantine_damaged(loader.warehouse)


def lines_extract_and_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = ONE_OFF_RUN_TIME,
    landing_dir: str | None = None,
    source_system: str = SOURCE_SYSTEM,
    require_answer: bool = False,
) -> DataFrame:
    """Load all responses in a single run and return the lines table.

    If no response has status 200, nothing is written, and the job fails if `require_answer` is set.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, LINES)
    with delivery(spark, data_dir, landing_dir) as landed:
        _load_if_usable_response(
            LineLoader(warehouse, source_system), landed, run_time, require_answer
        )
    return warehouse.table(LINES).read()


def saved_documents_load(
    spark: SparkSession,
    data_dir: str,
    documents: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
    source_system: str = SOURCE_SYSTEM,
    require_answer: bool = False,
) -> DataFrame:
    """Load a JSON file or a directory of JSON files and return the lines table. `run_time` defaults to now.

    `loaded_now` flags the rows written by this load. Rejected records are quarantined with their source file as the URL.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, LINES)
    run_time = run_time or utc_now()
    with read_documents(spark, documents) as responses:
        _load_if_usable_response(
            LineLoader(warehouse, source_system),
            Landed.intact(responses.rows),
            run_time,
            require_answer,
        )
    return (
        warehouse.table(LINES)
        .read()
        .withColumn(
            "loaded_now", col("load_timestamp").eqNullSafe(timestamp_literal(run_time))
        )
    )


def lines_first_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = ONE_OFF_RUN_TIME,
    landing_dir: str | None = None,
    source_system: str = SOURCE_SYSTEM,
    database: str | None = None,
) -> DataFrame:
    """Create and populate the documented, partitioned lines table, and register it in the catalog under `database`."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    warehouse.table(LINES).name_in(database)
    with delivery(spark, data_dir, landing_dir) as landed:
        _load_if_usable_response(
            LineLoader(warehouse, source_system), landed, run_time, require_answer=False
        )
    return warehouse.table(LINES).create_if_absent().read()


def lines_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    landing_dir: str | None = None,
    source_system: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Run the scheduled load for one date and return the lines table."""
    return lines_backfill(
        spark, data_dir, warehouse_dir, run_date, run_date, landing_dir, source_system
    )


def lines_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
    landing_dir: str | None = None,
    source_system: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Backfill all dates from `first` to `last` and return the lines table."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, LINES)
    with delivery(spark, data_dir, landing_dir, date_range(first, last)) as landed:
        landed.quarantine_damaged(warehouse)
        LineLoader(warehouse, source_system).run_dates(landed.responses, first, last)
    return warehouse.table(LINES).read()


def lines_run_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first: date = FIRST_RUN_DATE,
    last: date = LAST_RUN_DATE,
    landing_dir: str | None = None,
    source_system: str = SOURCE_SYSTEM,
) -> DataFrame:
    """Backfill all dates from `first` to `last` and return their rows from the audit table."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    lines_backfill(
        spark, data_dir, warehouse.location, first, last, landing_dir, source_system
    )
    return (
        warehouse.table(RUN_AUDIT)
        .read()
        .filter(col("ds").between(first, last))
        .drop("status")
    )
