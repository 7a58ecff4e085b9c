"""Audit records for daily runs."""

from __future__ import annotations

import logging
import uuid
from dataclasses import astuple, dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
)

from wayline.model.lines import LINES, RUN_AUDIT
from wayline.plans.lines.extract import is_entry
from wayline.sources.tables import create_local_dataframe
from wayline.storage.table import Day, Progress, StoredTable
from wayline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# A date is loaded only if one of its responses has status 200 and a well-formed body.
LOADED, SKIPPED = "loaded", "skipped"

_LAST_MERGE_KEY = "daily_runs"


@dataclass(frozen=True)
class RunOutcome:
    """Status and row counts for one run date. Fields match the audit table's columns."""

    ds: date
    status: str
    extracted: int
    rejected: int
    staged: int
    inserted: int
    updated: int
    retained: int
    total_rows: int


@dataclass(frozen=True)
class RunPlan:
    """A planned merge: the outcome of each run date and the load-day partitions that gain or lose rows."""

    outcomes: dict[date, RunOutcome]
    days: set[Day]
    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def note(self) -> Progress:
        """Serialize the outcomes as metadata to commit with the merge, since they cannot be recomputed afterwards."""
        outcomes = [
            (str(run_date), *astuple(outcome)[1:])
            for run_date, outcome in self.outcomes.items()
        ]
        return {_LAST_MERGE_KEY: {"id": self.id, "outcomes": outcomes}}


def plan_runs(
    warehouse: Warehouse,
    lines: StoredTable,
    flattened: DataFrame,
    staged: DataFrame,
    run_dates: list[date],
) -> RunPlan:
    """Plan the sequential merge of each date's `staged` lines into `lines`, matching their keys only once.

    `flattened` is the output of `flatten` for these dates' responses. If the previous run
    stopped between its merge and its audit write, its counts are recovered and kept
    for any date that this run only replays.
    """
    metrics = (
        _delivery_counts(flattened)
        .unionByName(_merge_counts(staged, lines), allowMissingColumns=True)
        .collect()
    )
    delivery_counts = {row.ds: row for row in metrics if row.usable}
    merge_counts = {
        row.ds: (row.staged, row.inserted, row.updated) for row in metrics if row.staged
    }
    outcomes = _get_unaudited_outcomes(warehouse, lines)
    total_rows = sum(row.stored or 0 for row in metrics)
    for run_date in run_dates:
        outcome = RunOutcome(run_date, SKIPPED, 0, 0, 0, 0, 0, total_rows, total_rows)
        if row := delivery_counts.get(run_date):
            _, inserted, updated = counts = merge_counts.get(run_date, (0, 0, 0))
            retained = total_rows - updated
            total_rows = total_rows + inserted
            outcome = RunOutcome(
                run_date,
                LOADED,
                row.extracted,
                row.rejected,
                *counts,
                retained,
                total_rows,
            )
        if not _repeats(outcome, outcomes.get(run_date)):
            outcomes[run_date] = outcome
    return RunPlan(outcomes, {row.day for row in metrics if row.touched})


def record_outcomes(warehouse: Warehouse, plan: RunPlan) -> None:
    """Upsert the outcomes into the audit table by run date."""
    audit_table = warehouse.table(RUN_AUDIT)
    retained_rows = audit_table.read().filter(~col("ds").isin(list(plan.outcomes)))
    new_rows = create_local_dataframe(
        warehouse.spark, map(astuple, plan.outcomes.values()), RUN_AUDIT.schema
    )
    audit_table.overwrite(
        retained_rows.union(new_rows),
        progress={
            _LAST_MERGE_KEY: warehouse.table(LINES).progress.get(_LAST_MERGE_KEY)
        },
    )
    for outcome in plan.outcomes.values():
        log.info("%s", outcome)


def _get_unaudited_outcomes(
    warehouse: Warehouse, lines: StoredTable
) -> dict[date, RunOutcome]:
    last_merge = lines.progress.get(_LAST_MERGE_KEY)
    if not last_merge or last_merge == warehouse.table(RUN_AUDIT).progress.get(
        _LAST_MERGE_KEY
    ):
        return {}
    outcomes = (
        RunOutcome(date.fromisoformat(run_date), *counts)
        for run_date, *counts in last_merge["outcomes"]
    )
    return {outcome.ds: outcome for outcome in outcomes}


def _repeats(outcome: RunOutcome, previous: RunOutcome | None) -> bool:
    same_input = previous and (previous.extracted, previous.staged) == (
        outcome.extracted,
        outcome.staged,
    )
    return (
        bool(same_input) and outcome.status == previous.status and not outcome.inserted
    )


def _delivery_counts(flattened: DataFrame) -> DataFrame:
    """Count usable responses and extracted and rejected entries per run date, counting duplicate responses once."""
    is_rejected = col("reason").isNotNull()
    per_response = flattened.groupBy("ds", "response_id").agg(
        count_if("opens_response").alias("copies"),
        bool_or(is_entry() | ~is_rejected).alias("usable"),
        count_if(is_entry()).alias("entries"),
        count_if(is_entry() & is_rejected).alias("refused"),
    )
    return per_response.groupBy("ds").agg(
        count_if("usable").alias("usable"),
        F.sum(expr("entries div copies")).alias("extracted"),
        F.sum(expr("refused div copies")).alias("rejected"),
    )


def _merge_counts(staged: DataFrame, lines: StoredTable) -> DataFrame:
    """Return merge counts per run date, plus a null-`ds` row per stored load `day`. `stored` sums to the table's row count."""
    source_keys = staged.select("pk_line_id", lines.day().alias("day"), "ds")
    target_keys = lines.read().select("pk_line_id", lines.day().alias("day"))
    ds, is_stored = col("ds"), isnull("ds")
    per_line = (
        source_keys.unionByName(target_keys, allowMissingColumns=True)
        .groupBy("pk_line_id")
        .agg(
            count_if(is_stored).alias("stored_rows"),
            F.min(ds).alias("first_staged"),
            collect_set(struct(ds, "day")).alias("sightings"),
        )
    )
    # A new line counts as an insert on the first date it is staged and as a single-row update on later dates.
    match_count = when(
        ~is_stored, greatest("stored_rows", (ds > col("first_staged")).cast("bigint"))
    )
    return (
        per_line.select(
            "stored_rows",
            "first_staged",
            posexplode("sightings").alias("nth", "sighting"),
        )
        .select("*", "sighting.*")
        .groupBy("ds", "day")
        .agg(
            count(match_count).alias("staged"),
            count_if(match_count == 0).alias("inserted"),
            F.sum(match_count).alias("updated"),
            F.sum(when(col("nth") == 0, col("stored_rows"))).alias("stored"),
            bool_or(isnotnull("first_staged")).alias("touched"),
        )
    )
