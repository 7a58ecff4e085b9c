"""The line service's landing zone: JSON Lines files partitioned by run date.

Fetching is the responsibility of the service client, which lands every response,
successful or not, as a record with the `line_responses` columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import StructType

from wayline.functions.expressions import any_null
from wayline.functions.json_text import parse_object
from wayline.model.lines import RUN_DATE_PARTITIONING, RESPONSES, RUN_DATE
from wayline.model.spec import STRING, Field, TableSpec
from wayline.operators.copies import deduplicate_with_counts
from wayline.sources.tables import (
    MAX_BATCH_BYTES,
    create_file_stream_reader,
    read_table,
)
from wayline.storage.files import Folder
from wayline.storage.scratch import MaterializedResult, save
from wayline.storage.warehouse import Warehouse

CORRUPT_RECORDS = TableSpec(
    name="damaged_records",
    description="Lines of landed files that are no response record.",
    fields=(
        RUN_DATE,
        Field("file_name", STRING, "File in which the line was found.", required=True),
        Field("record", STRING, "The line as it was read.", required=True),
    ),
    key=("file_name", "record"),
    partitioning=RUN_DATE_PARTITIONING,
)

# The run date comes from the partition directory name, so records omit it.
_RECORD_FIELDS = [field for field in RESPONSES.fields if field.name != RUN_DATE.name]
_FILE_SCHEMA = StructType().add("value", STRING)


@dataclass(frozen=True)
class Landed:
    """Parsed landing records. `record` holds the raw text of corrupt lines and is null for valid responses."""

    lines: DataFrame
    run_dates: Sequence[date] = ()

    @classmethod
    def intact(cls, responses: DataFrame) -> Landed:
        return cls(responses.withColumn("record", lit(None)))

    @property
    def responses(self) -> DataFrame:
        return self.lines.filter(isnull("record")).select(RESPONSES.columns)

    @property
    def damaged(self) -> DataFrame:
        return self.lines.filter(isnotnull("record")).select(CORRUPT_RECORDS.columns)

    def quarantine_damaged(self, warehouse: Warehouse) -> None:
        """Write corrupt records to the quarantine table, overwriting the partitions for the run dates read."""
        if self.run_dates:
            warehouse.table(CORRUPT_RECORDS).replace_days(self.damaged, self.run_dates)


def to_records(responses: DataFrame) -> DataFrame:
    """Serialize responses to `ds` and a JSON `value`, preserving microsecond timestamp precision."""
    record = struct(*(field.name for field in _RECORD_FIELDS))
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return responses.select("ds", to_json(record, options).alias("value"))


def write_to_landing(records: DataFrame, landing_dir: str) -> None:
    """Append records to the landing zone, partitioned by run date."""
    records.write.mode("append").partitionBy("ds").text(landing_dir)


def _open_landing_zone(spark: SparkSession, landing_dir: str) -> Folder:
    """Return the landing directory, which may be empty but must exist."""
    landing_zone = Folder(spark, landing_dir)
    if not landing_zone.exists():
        raise FileNotFoundError(f"there is no landing zone at {landing_dir}")
    return landing_zone


def list_landed_dates(spark: SparkSession, landing_dir: str) -> list[date]:
    names = _open_landing_zone(spark, landing_dir).names()
    return [
        date.fromisoformat(name.removeprefix("ds="))
        for name in names
        if name.startswith("ds=")
    ]


def _materialize_landed_records(
    spark: SparkSession, landing_dir: str, run_dates: list[date]
) -> MaterializedResult:
    """Parse and materialize the records for `run_dates` without listing files in other partitions."""
    paths = [
        f"{landing_dir}/ds={day}"
        for day in list_landed_dates(spark, landing_dir)
        if day in run_dates
    ]
    return save(_parse(spark.read.text(paths)), "landed")


def stream_landing(
    spark: SparkSession, landing_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> Landed:
    """Stream records from the landing zone as files arrive."""
    return Landed(
        _parse(
            create_file_stream_reader(spark, _FILE_SCHEMA, max_batch_bytes).text(
                f"{_open_landing_zone(spark, landing_dir).path}/ds=*"
            )
        )
    )


def _parse(raw_lines: DataFrame) -> DataFrame:
    """Parse lines, flagging any that are not one JSON object, have a type mismatch or lack a required value."""
    field_names = [field.name for field in _RECORD_FIELDS]
    raw_fields = parse_object(
        col("value"), *(f"{name}: string" for name in field_names)
    )
    # Derive the run date from the path, since Spark's partition discovery fails on an empty landing zone.
    file_path = col("_metadata.file_path")
    run_date = substring_index(substring_index(file_path, "/ds=", -1), "/", 1).try_cast(
        "date"
    )
    records = raw_lines.filter(trim("value") != "").select(
        run_date.alias("ds"),
        "value",
        file_path.alias("file_name"),
        explode(array(raw_fields)).alias("texts"),
    )
    typed_df = records.withColumns(
        {
            name: col("texts")[name].try_cast(RESPONSES[name].type)
            for name in field_names
        }
    )
    is_corrupt = any_null(RESPONSES.required)
    for name in field_names:
        is_corrupt |= col("texts")[name].isNotNull() & col(name).isNull()
    return typed_df.select(
        *RESPONSES.columns, "file_name", when(is_corrupt, col("value")).alias("record")
    )


def ingest_landing(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Return deduplicated responses with a `copies` count, and quarantine corrupt records with their file names."""
    run_dates = list_landed_dates(warehouse.spark, landing_dir)
    landed = Landed(
        _materialize_landed_records(warehouse.spark, landing_dir, run_dates).rows,
        run_dates,
    )
    landed.quarantine_damaged(warehouse)
    return deduplicate_with_counts(landed.responses, "response_id")


@contextmanager
def delivery(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    run_dates: list[date] | None = None,
) -> Iterator[Landed]:
    """Yield a load's input: landed records for `run_dates` (default: all), or responses from `data_dir`.

    `data_dir` is used when `landing_dir` is unset. Only scratch data is written, and it is deleted on exit.
    """
    if not landing_dir:
        yield Landed.intact(read_table(spark, data_dir, RESPONSES))
        return
    run_dates = run_dates or list_landed_dates(spark, landing_dir)
    with _materialize_landed_records(spark, landing_dir, run_dates) as parsed:
        yield Landed(parsed.rows, run_dates)
