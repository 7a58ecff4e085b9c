"""Test dropping partitions from a staging directory shared by multiple loads."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import collect_sorted
from wayline.cli import main
from wayline.plans.maintenance import drop_shared_staging, superseded_shared_staging
from wayline.sources.tables import create_local_dataframe
from wayline.storage.shared_staging import DropRequest, SharedStaging

DAYS = [date(2023, 1, day) for day in (1, 2, 3)]
STAGING_TARGETS = [
    ("rides", "trips", "clean"),
    ("rides", "trips", "raw"),
    ("rides_test", "trips", "raw"),
]


@pytest.fixture
def location(spark, tmp_path) -> str:
    df = create_local_dataframe(
        spark, [(7, day) for day in [*DAYS, DAYS[0]]], "value bigint, ds date"
    )
    for dataset, table, tag in STAGING_TARGETS:
        SharedStaging(spark, f"{tmp_path}/shared").area(dataset, table).replace(tag, df)
    return f"{tmp_path}/shared"


def test_cleanup_drops_only_matching_partitions(spark, location):
    report = SharedStaging(spark, location).clean_up(
        [DropRequest("rides", "trips", ["raw", "other"], *DAYS[:2])]
    )
    expected = {
        (*target, day): (count, count, False)
        for target in STAGING_TARGETS
        for day, count in zip(DAYS, (2, 1, 1))
    }
    expected |= {
        (*STAGING_TARGETS[1], DAYS[0]): (2, 0, True),
        (*STAGING_TARGETS[1], DAYS[1]): (1, 0, True),
    }
    assert collect_sorted(report) == [
        (*partition, *counts) for partition, counts in expected.items()
    ]
    superseded = [
        path.rsplit("/", 1)[1]
        for (path,) in collect_sorted(superseded_shared_staging(spark, location))
    ]
    assert superseded == [f"ds={day}" for day in DAYS[:2]]


def test_drop_requires_exact_name_match(spark, location, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    for dataset, table, tag in [
        ("rides", "trip", "raw"),
        ("Rides", "trips", "raw"),
        ("rides*", "trips", "raw"),
        ("../shared/rides", "trips", "raw"),
        ("rides", "trips", "../../rides_test/trips/raw"),
    ]:
        assert drop_shared_staging(
            spark, location, dataset, table, [tag], DAYS[0], DAYS[-1]
        ).isEmpty()
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_cli_reports_dropped_partitions_and_rerun_is_noop(spark, location, tmp_path):
    options = f"--dataset rides --table trips --tags raw clean --first {DAYS[2]} --last {DAYS[2]}".split()
    for run, expected in enumerate(
        [[(*target, DAYS[2]) for target in STAGING_TARGETS[:2]], []]
    ):
        assert (
            main(
                [
                    "drop_shared_staging",
                    location,
                    *options,
                    "--output",
                    f"{tmp_path}/{run}",
                ]
            )
            == 0
        )
        assert collect_sorted(spark.read.parquet(f"{tmp_path}/{run}")) == expected


def test_cleanup_of_missing_directory_is_noop(spark, tmp_path):
    staging = SharedStaging(spark, f"{tmp_path}/absent")
    assert staging.clean_up(
        [DropRequest("rides", "trips", ["raw"], *DAYS[:2])]
    ).isEmpty()
