"""Expose the lines table to SQL users through the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wayline.model.lines import LINES
from wayline.plans.lines.load import lines_backfill
from wayline.plans.lines.merge import lines_latest_per_key, lines_merge_upsert
from wayline.sources.tables import open_warehouse

_STAGES = {
    "merged": lines_merge_upsert,
    "loaded": lines_backfill,
    "repaired": lines_latest_per_key,
}
_STAGE_SUMMARY_SQL = """
    SELECT :stage AS stage, load_date, transport_type, count(*) AS num_rows,
           count(DISTINCT pk_line_id) AS num_lines, count(DISTINCT line_public_number) AS num_public_numbers
    FROM IDENTIFIER(:name)
    GROUP BY load_date, transport_type
"""


def lines_named_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the lines table in the catalog, then merge, backfill and deduplicate it. Return a SQL summary per stage.

    Each query is pinned to the table version that was current when it was issued, so later stages do not affect its result.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, LINES)
    view_name = warehouse.table(LINES).name_in(database)

    def summarize_stage(stage: str) -> DataFrame:
        return spark.sql(_STAGE_SUMMARY_SQL, {"stage": stage, "name": view_name})

    summaries = [summarize_stage("created")]
    for stage, job in _STAGES.items():
        job(spark, data_dir, warehouse.location)
        summaries.append(summarize_stage(stage))
    return reduce(DataFrame.union, summaries)
