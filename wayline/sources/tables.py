"""Read input tables from a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wayline.model.spec import TableSpec
from wayline.storage.files import Folder
from wayline.storage.table import StoredTable
from wayline.storage.warehouse import Warehouse

MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`, falling back to a stored table.

    This lets every report run on either raw exports or a warehouse maintained by
    the load jobs. The explicit schema avoids a schema inference job.
    """
    df = find_table(spark, data_dir, spec)
    if df is None:
        raise FileNotFoundError(
            f"{data_dir} holds neither {spec.name}.parquet nor a stored table {spec.name}"
        )
    return df


def open_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, spec: TableSpec
) -> Warehouse:
    """Open the warehouse to modify a table. Until stored there, the table falls back to any copy in `data_dir`."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    initial_df = find_table(spark, data_dir, spec)
    return (
        warehouse if initial_df is None else warehouse.starting_with(spec, initial_df)
    )


def get_or_create_stored_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, spec: TableSpec
) -> StoredTable:
    """Return the stored table in its declared layout, creating it from `data_dir` if it does not exist."""
    table = Warehouse(spark, warehouse_dir or data_dir).table(spec)
    if not table.exists:
        table = Warehouse.at(spark, warehouse_dir).table(spec)
        table.overwrite(read_table(spark, data_dir, spec))
    return table


def find_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame | None:
    """Like `read_table`, but return None if the table is not in `data_dir`."""
    export = Folder(spark, f"{data_dir}/{spec.name}.parquet")
    if export.exists():
        return (
            spark.read.schema(spec.schema).parquet(export.path).selectExpr(spec.columns)
        )
    table = StoredTable(spark, f"{data_dir}/{spec.name}", spec)
    return table.read() if table.exists else None


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, max_batch_bytes: int
) -> DataStreamReader:
    """Create a stream reader that processes a backlog in size-limited micro-batches without skipping old files."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .option("maxFileAge", "36500d")
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from `<data_dir>/<name>.parquet`, including newly arriving files if it is a directory."""
    if not Folder(spark, f"{data_dir}/{spec.name}.parquet").exists():
        raise FileNotFoundError(f"{data_dir} holds no {spec.name}.parquet to follow")
    # Spark can only stream a single file if its path is a glob pattern.
    glob_pattern = f"{data_dir}/{{{spec.name}.parquet}}"
    return create_file_stream_reader(spark, spec.schema, max_batch_bytes).parquet(
        glob_pattern
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of job metadata, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
