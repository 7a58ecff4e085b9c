"""Tests for the warehouse maintenance jobs."""

from __future__ import annotations

from datetime import date

from tests.support import booking, create_df, line, collect_sorted
from wayline.model.lines import LINES, STAGED_LINES
from wayline.model.rides import BOOKINGS
from wayline.plans.maintenance import (
    drop_staging,
    recluster_tables,
    refresh_catalog,
    superseded_folders,
)


def test_reclustering_preserves_rows_and_updates_catalog(spark, warehouse):
    for number in 3, 2, 1:
        warehouse.table(BOOKINGS).append(
            create_df(spark, BOOKINGS, [booking(number, number, number, number)])
        )
    assert collect_sorted(refresh_catalog(spark, warehouse.location, "maintained")) == [
        ("`maintained`.bookings", 3)
    ]
    appended_rows = collect_sorted(spark.table("maintained.bookings"))
    assert len(appended_rows) == 3

    assert (
        collect_sorted(recluster_tables(spark, warehouse.location, max_appends=2)) == []
    )
    assert collect_sorted(
        recluster_tables(spark, warehouse.location, max_appends=1)
    ) == [("bookings", 1)]
    assert collect_sorted(spark.table("maintained.bookings")) == appended_rows
    assert (
        spark.sql("SELECT DISTINCT input_file_name() FROM maintained.bookings").count()
        == 1
    )
    assert superseded_folders(spark, warehouse.location).count() == 3


def test_staging_partitions_are_discovered_from_storage_and_dropped_by_dataset_and_date(
    spark, warehouse
):
    days = [date(2022, 12, day) for day in (17, 18, 19)]
    for dataset in LINES.name, "other":
        warehouse.staging_area(dataset).replace(
            "raw", create_df(spark, STAGED_LINES, [line("A", ds=day) for day in days])
        )

    assert collect_sorted(
        drop_staging(spark, warehouse.location, days[0], days[1])
    ) == [("raw", day) for day in days[:2]]
    assert (
        collect_sorted(drop_staging(spark, warehouse.location, days[0], days[1])) == []
    )
    assert collect_sorted(
        warehouse.staging_area(LINES.name).read("raw", STAGED_LINES.schema), "ds"
    ) == [(days[2],)]
    assert warehouse.staging_area("other").run_dates("raw") == days
    superseded_partitions = [
        path.rsplit("/", 1)[1]
        for _, path in collect_sorted(superseded_folders(spark, warehouse.location))
    ]
    assert superseded_partitions == [f"ds={day}" for day in days[:2]]
