"""Publish the ride-share model for analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wayline.errors import RefusedInput
from wayline.model.rides import BOOKINGS, RIDE_MODEL
from wayline.plans.quality.keys import count_required_nulls
from wayline.sources.rides import once
from wayline.sources.tables import read_table
from wayline.storage.table import StoredTable
from wayline.storage.warehouse import Warehouse


def manifest(table: StoredTable) -> DataFrame:
    """Return the row count, soft-deleted row count and key range of each non-empty partition of a stored table."""
    spec = table.spec
    partition_date = (
        spec.partitioning.day() if spec.partitioning else lit(None).cast("date")
    )
    is_deleted = (
        col("deleted_at_date").isNotNull()
        if "deleted_at_date" in spec.columns
        else lit(False)
    )
    return (
        table.read()
        .groupBy(
            lit(spec.name).alias("table_name"), partition_date.alias("partition_date")
        )
        .agg(
            count("*").alias("num_rows"),
            count_if(is_deleted).alias("num_deleted"),
            F.min(spec.primary_key).alias("min_key"),
            F.max(spec.primary_key).alias("max_key"),
        )
    )


def ride_model_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the warehouse's four ride-share tables using their storage layouts, and return a manifest.

    All four are checked for nulls in required columns before any is written. They are
    also registered in the catalog under `database`, with their types and descriptions.
    """
    sources = {
        name: read_table(spark, data_dir, spec) for name, spec in RIDE_MODEL.items()
    }
    null_counts = reduce(
        DataFrame.union,
        (
            count_required_nulls(df, name, RIDE_MODEL[name])
            for name, df in sources.items()
        ),
    )
    if violations := null_counts.filter(col("null_rows") > 0).collect():
        columns = ", ".join(f"{row.table_name}.{row.column_name}" for row in violations)
        raise RefusedInput(f"required values are missing in {columns}")
    sources[BOOKINGS.name] = once(sources[BOOKINGS.name])

    warehouse = Warehouse.at(spark, warehouse_dir)
    tables = [warehouse.table(spec) for spec in RIDE_MODEL.values()]
    for table in tables:
        table.publish(sources[table.spec.name], database)
    return reduce(DataFrame.union, map(manifest, tables))
