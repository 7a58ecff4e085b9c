"""Helpers for building small tables and comparing results. All rows built here are synthetic test data."""

from __future__ import annotations

import json
import math
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import wayline
from wayline.model import INPUT_TABLES, rides
from wayline.model.spec import TableSpec
from wayline.portable_sql import portable_sql
from wayline.session import get_session

# Disable automatic broadcast joins so that small test tables exercise the code paths used at cluster scale.
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Tests run many short queries and write many tiny files, and Hadoop spawns a `chmod` process for each file.
_TEST_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
]

UUID4_PATTERN = re.compile(
    "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)

_PACKAGE_DIR = Path(wayline.__file__).parent
SQL_PACKAGES = {
    file.stem: ".".join(file.relative_to(_PACKAGE_DIR).parts[:-2])
    for file in _PACKAGE_DIR.rglob("*.sql")
}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local SparkSession with a non-UTC time zone to verify that results do not depend on it."""
    spark = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(_TEST_JVM_OPTIONS),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        }
    )
    spark.sparkContext.setLogLevel("FATAL")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return spark


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


class InputTables:
    """A directory of Parquet input tables, each empty until a test populates it."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self.dir = str(folder)
        self.put(**{spec.name: [] for spec in INPUT_TABLES})

    def put(self, **rows_by_table: Iterable[Mapping]) -> str:
        specs = {spec.name: spec for spec in INPUT_TABLES}
        for name, rows in rows_by_table.items():
            pq.write_table(
                create_arrow_table(specs[name], rows), self.folder / f"{name}.parquet"
            )
        return self.dir


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(job_name: str, data_dir: str | Path) -> pa.Table:
    """Run the job's reference SQL in DuckDB and return the expected result."""
    return run_sql(portable_sql(SQL_PACKAGES[job_name], job_name), data_dir)


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in records(result)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the `with` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance.

    Reference SQL cannot reproduce random row IDs, so `uuid_line` is compared only if `expected` includes it.
    """
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if "uuid_line" in table.column_names and "uuid_line" not in expected.column_names:
        table = table.drop_columns("uuid_line")
        assert sorted(table.column_names) == sorted(expected.column_names)
        expected = expected.select(table.column_names)
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    actual_rows = collect_sorted(table, *sort_columns)
    expected_rows = collect_sorted(expected, *sort_columns)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def make_point_json(lat: float, lon: float) -> str:
    return json.dumps({"type": "Point", "coordinates": [lat, lon]})


def make_line_entry(name: str | None = "Ring", **fields: object) -> dict:
    """Build a line entry in the API response format, with valid defaults that `fields` can override."""
    return {
        "LineName": name,
        "DataOwnerCode": "OWN",
        "LinePlanningNumber": "1",
        "LineDirection": 1,
    } | fields


def response(
    response_id: int, body: Mapping | str | None, day: int = 20, **values: object
) -> dict:
    return {
        "response_id": response_id,
        "ds": date(2022, 12, day),
        "url": "http://transit.example/line/",
        "http_status": 200,
        "fetched_at": datetime(2022, 12, day, 6),
        "body": json.dumps(body) if isinstance(body, Mapping) else body,
    } | values


def repair(
    repair_id: int, response_id: int, line_id: str, corrected: Mapping | str | None
) -> dict:
    corrected_json = (
        json.dumps(corrected) if isinstance(corrected, Mapping) else corrected
    )
    return {
        "repair_id": repair_id,
        "response_id": response_id,
        "pk_line_id": line_id,
        "corrected_json": corrected_json,
    }


def line(line_id: str, **values: object) -> dict:
    """Build a row for the lines table, or for the staging table if `ds` is provided."""
    return {
        "uuid_line": f"id-{line_id}",
        "pk_line_id": line_id,
        "line_name": "Stored",
        "data_owner_code": "OWN",
        "line_planning_number": "1",
        "line_direction": 1,
        "load_timestamp": datetime(2022, 12, 1, 3),
        "source_system": "http://old.example/",
    } | values


def user(user_id: int | None, **values: object) -> dict:
    return {
        "pk_user_id": user_id,
        "first_name": "Sam",
        "last_name": f"Tester{user_id}",
        "email": f"user{user_id}@mail.example",
        "birthdate": date(1990, 6, 15),
        "phone": "",
        **dict.fromkeys(rides.CONFIRMATIONS, True),
        **{rides.level_column(preference): 2 for preference in rides.PREFERENCE_LEVELS},
        "created_at_date": datetime(2022, 1, 1),
        "last_updated_at_date": datetime(2022, 1, 1),
    } | values


def trip(trip_id: int | None, driver: int | None = 1, **values: object) -> dict:
    return {
        "pk_trip_id": trip_id,
        "fk_driver_id": driver,
        "departure_display_name": "Aby",
        "departure_country": "North",
        "departure_gps_coordinate": make_point_json(50, 4),
        "departure_date": date(2022, 12, 10),
        "departure_time": "08:00:00",
        "arrival_display_name": "Bree",
        "arrival_country": "North",
        "arrival_gps_coordinate": make_point_json(51, 4),
        "favourite_route": "R1",
        "number_of_seats": 3,
        "booking_without_approval": True,
        "price_per_seat": 10,
        "return_trip": False,
        "insured_trip": False,
        "created_at_date": datetime(2022, 12, 1),
        "last_updated_at_date": datetime(2022, 12, 1),
    } | values


def step(
    step_id: int,
    trip_id: int,
    start: str = make_point_json(50, 4),
    end: str = make_point_json(51, 4),
    price: int = 10,
) -> dict:
    return dict(zip(rides.STEPS.columns, (step_id, trip_id, start, end, price)))


def booking(
    booking_id: int,
    trip_id: int,
    step_id: int,
    passenger_id: int,
    seats: int = 1,
    total: int = 10,
) -> dict:
    return dict(
        zip(
            rides.BOOKINGS.columns,
            (booking_id, trip_id, step_id, passenger_id, seats, total),
        )
    )


def delivered(feed_id: int, row: Mapping, received_at: str = "2023-01-02") -> dict:
    return {"feed_id": feed_id, "received_at": at(received_at), **row}
