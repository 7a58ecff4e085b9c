"""Constraint checks derived from the table specs: required values, domains, primary keys and foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    when,
)

from wayline.model.lines import LINES, STAGED_LINES
from wayline.model.rides import (
    BOOKING_FEED,
    BOOKINGS,
    RIDE_MODEL,
    STEPS,
    TRIP_FEED,
    TRIPS,
    USER_FEED,
    USERS,
)
from wayline.model.spec import TableSpec
from wayline.operators.skew import find_hot_keys_by_column, skew_aware_join
from wayline.sources.tables import read_table
from wayline.storage.scratch import save

# Each unvalidated source paired with its target table.
_SOURCE_TARGET_SPECS = (
    (STAGED_LINES, LINES),
    (USER_FEED, USERS),
    (TRIP_FEED, TRIPS),
    (BOOKING_FEED, BOOKINGS),
)

_RELATIONS = {
    "trip_driver": (TRIPS, "fk_driver_id"),
    "step_trip": (STEPS, "fk_trip_id"),
    "booking_trip": (BOOKINGS, "fk_trip_id"),
    "booking_step": (BOOKINGS, "fk_step_id"),
    "booking_passenger": (BOOKINGS, "fk_passenger_id"),
}


def count_required_nulls(
    df: DataFrame, table_name: str, target_spec: TableSpec
) -> DataFrame:
    """Count the nulls in `df` for each column required by `target_spec`, in a single pass."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            (count("*") - count(name)).alias("null_rows"),
            lit(target_spec[name].default is not None).alias("has_default"),
        )
        for name in target_spec.required
    ]
    return df.agg(array(*counts).alias("counts")).select(
        lit(table_name).alias("table_name"), inline("counts")
    )


def required_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column of the unvalidated sources, before defaults are applied."""
    counts = (
        count_required_nulls(read_table(spark, data_dir, source), source.name, target)
        for source, target in _SOURCE_TARGET_SPECS
    )
    return reduce(DataFrame.union, counts)


def preference_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user preference level that is outside its declared range."""
    invalid_levels = [
        when(
            field.outside_domain(),
            struct(lit(field.name), col(field.name).alias("level")),
        )
        for field in USERS.fields
        if field.allowed
    ]
    violations = inline(array_compact(array(*invalid_levels))).alias(
        "column_name", "bad_level"
    )
    return read_table(spark, data_dir, USERS).select("pk_user_id", violations)


def primary_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys with their row count and number of distinct row versions.

    Duplicates are detected by scanning only the key columns. Full rows are then read
    only from tables with duplicates, and shuffled only for those keys.
    """
    specs = {spec.name: spec for spec in (LINES, *RIDE_MODEL.values())}
    tables = {name: read_table(spark, data_dir, spec) for name, spec in specs.items()}

    def find_duplicate_keys(name: str) -> DataFrame:
        key = col(specs[name].primary_key)
        duplicates = (
            tables[name]
            .groupBy(key)
            .agg(count("*").alias("num_rows"))
            .filter(col("num_rows") > 1)
        )
        return duplicates.select(
            lit(name).alias("table_name"),
            key.cast("string").alias("key_value"),
            "num_rows",
        )

    all_duplicates = reduce(DataFrame.union, map(find_duplicate_keys, specs))
    saved_duplicates = save(
        all_duplicates, "repeated-keys", tables=collect_set("table_name")
    )

    def count_versions(name: str) -> DataFrame:
        df = tables[name].withColumn(
            "key_value", col(specs[name].primary_key).cast("string")
        )
        versions = skew_aware_join(
            df, saved_duplicates.rows.filter(col("table_name") == name), ["key_value"]
        ).distinct()
        return versions.groupBy(*saved_duplicates.rows.columns).agg(
            count("*").alias("num_versions")
        )

    return reduce(
        DataFrame.union,
        map(count_versions, sorted(saved_duplicates.figures["tables"]) or [LINES.name]),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows in the ride-share model whose foreign key has no matching parent row, per relation."""
    tables = {
        name: read_table(spark, data_dir, spec) for name, spec in RIDE_MODEL.items()
    }
    hot_keys = {
        name: find_hot_keys_by_column(df, RIDE_MODEL[name].foreign_keys)
        for name, df in tables.items()
    }

    def find_orphans(relation: str) -> DataFrame:
        child_spec, foreign_key = _RELATIONS[relation]
        parent_spec = RIDE_MODEL[child_spec[foreign_key].parent]
        child_df = tables[child_spec.name].select(
            col(child_spec.primary_key).alias("child_id"),
            col(foreign_key).alias("missing_id"),
        )
        parent_df = tables[parent_spec.name].select(
            col(parent_spec.primary_key).alias("missing_id")
        )
        hot_ids = hot_keys[child_spec.name][foreign_key].renamed("missing_id")
        orphans = skew_aware_join(
            child_df, parent_df, ["missing_id"], "left_anti", keys_from=hot_ids
        )
        return orphans.select(lit(relation).alias("relation"), "child_id", "missing_id")

    return reduce(DataFrame.union, map(find_orphans, _RELATIONS)).distinct()
