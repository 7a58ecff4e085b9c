"""Jobs that apply change feeds to the stored ride-share tables.

Each job quarantines rejected rows, updates its table in a single commit, and
is idempotent: replaying the same feed changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from wayline.functions.expressions import any_null, first_matching_label
from wayline.model.rides import (
    BOOKING_FEED,
    BOOKING_OUTCOMES,
    BOOKINGS,
    RIDE_MODEL,
    STEPS,
    TRIP_FEED,
    TRIPS,
    USER_FEED,
    USERS,
    build_quarantine_spec,
)
from wayline.model.spec import TableSpec
from wayline.operators.constraints import first_constraint_violation, fill_defaults
from wayline.operators.ranking import latest_per_key
from wayline.operators.skew import (
    find_hot_keys_by_column,
    skew_aware_join,
    hint_sort_merge_join,
)
from wayline.operators.upsert import merge_into
from wayline.sources.rides import (
    key_by_step,
    key_by_trip,
    key_by_user,
    expected_price,
    once,
    read_keyed_steps,
)
from wayline.sources.tables import open_warehouse, read_table
from wayline.storage.scratch import materialize, save
from wayline.storage.warehouse import Warehouse

_VERSION_COLUMN = "last_updated_at_date"


def _quarantine(
    warehouse: Warehouse, feed_spec: TableSpec, rejected_rows: DataFrame
) -> None:
    """Upsert rejected rows into the quarantine table by feed id, so reruns add no duplicates."""
    table = warehouse.table(build_quarantine_spec(feed_spec))
    if table.exists:
        merge_into(table, rejected_rows)
    else:
        table.overwrite(rejected_rows)


def apply_change_feed(
    warehouse: Warehouse,
    spec: TableSpec,
    feed_spec: TableSpec,
    feed: DataFrame,
    rejection_reason: Column | None = None,
) -> DataFrame:
    """Upsert a feed of full-row versions into a stored table. Return each row's `feed_id`, `row_id` and `outcome`.

    Defaults are filled in first. Rows that still violate a constraint, or have a
    non-null `rejection_reason`, are quarantined. The latest valid version of
    each key replaces the stored row only if it is strictly newer.
    """
    violation = first_constraint_violation(spec)
    validated = fill_defaults(feed, spec).withColumn(
        "reason", coalesce(violation, lit(rejection_reason))
    )
    _quarantine(warehouse, feed_spec, validated.filter(col("reason").isNotNull()))

    table = warehouse.table(spec)
    latest_records = latest_per_key(
        validated.filter(col("reason").isNull()), spec.key, [_VERSION_COLUMN, "feed_id"]
    )
    stored_versions = table.read().select(
        *spec.key, col(_VERSION_COLUMN).alias("stored_version")
    )
    action = first_matching_label(
        {
            "inserted": isnull("stored_version"),
            "updated": col(_VERSION_COLUMN) > col("stored_version"),
        }
    )
    classified = latest_records.join(
        hint_sort_merge_join(stored_versions), list(spec.key), "left"
    ).withColumn("action", action.otherwise("stale"))
    with save(
        classified.select("feed_id", "action", *spec.columns), "versions"
    ) as staged:
        merge_into(table, staged.rows.filter("action != 'stale'"))
        actions = materialize(staged.rows.select("feed_id", "action"), "actions")

    outcome = coalesce(
        when(violation.isNotNull(), "invalid"), "reason", "action", lit("superseded")
    )
    with_actions = validated.join(actions, "feed_id", "left")
    return with_actions.select(
        "feed_id", col(spec.primary_key).alias("row_id"), outcome.alias("outcome")
    )


def _upsert_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    spec: TableSpec,
    feed_spec: TableSpec,
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, spec)
    apply_change_feed(
        warehouse, spec, feed_spec, read_table(spark, data_dir, feed_spec)
    )
    return warehouse.table(spec).read()


def users_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the feed of sign-ups, edits and soft deletes, and return the updated users table."""
    return _upsert_feed(spark, data_dir, warehouse_dir, USERS, USER_FEED)


def trips_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the feed of new, edited, soft-deleted and restored trips, and return the updated trips table."""
    return _upsert_feed(spark, data_dir, warehouse_dir, TRIPS, TRIP_FEED)


def user_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user feed row's flags and preference levels with defaults applied, and the number defaulted."""
    columns_with_defaults = [column.name for column in USERS.fields if column.default]
    null_count = sum(col(name).isNull().cast("int") for name in columns_with_defaults)
    feed = read_table(spark, data_dir, USER_FEED).withColumn(
        "num_defaulted", null_count
    )
    return fill_defaults(feed, USERS).select(
        "feed_id", "pk_user_id", *columns_with_defaults, "num_defaulted"
    )


def validate_bookings(
    feed: DataFrame,
    stored_bookings: DataFrame,
    trips: DataFrame,
    steps: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Add an `outcome` to each incoming booking: 'appended', or the first validation rule it fails.

    `steps` must have the schema returned by `read_keyed_steps`. Seat availability is not checked here.
    """
    is_incomplete = any_null(BOOKINGS.columns)
    complete_rows = feed.filter(~is_incomplete)
    stored_ids = stored_bookings.select(
        "pk_booking_id", lit(True).alias("is_stored")
    ).distinct()
    booking_lookup = (
        complete_rows.groupBy("pk_booking_id")
        .agg(F.max("feed_id").alias("last_feed_id"))
        .join(hint_sort_merge_join(stored_ids), "pk_booking_id", "left")
    )
    lookups = {
        "pk_booking_id": booking_lookup,
        "fk_trip_id": key_by_trip(trips, lit(True).alias("trip_exists")),
        "fk_step_id": steps,
        "fk_passenger_id": key_by_user(
            users, "fk_passenger_id", lit(True).alias("passenger_exists")
        ),
    }
    enriched = complete_rows
    hot_keys = find_hot_keys_by_column(complete_rows, list(lookups))
    for join_key, lookup in lookups.items():
        enriched = skew_aware_join(
            enriched,
            lookup,
            [join_key],
            "left",
            keys_from=hot_keys[join_key],
            shuffle=True,
        )
    violation = first_matching_label(
        {
            "already_stored": col("is_stored").isNotNull(),
            "superseded": col("feed_id") < col("last_feed_id"),
            "unknown_trip": col("trip_exists").isNull(),
            "unknown_step": col("step_trip_id").isNull(),
            "unknown_passenger": col("passenger_exists").isNull(),
            "wrong_trip": col("step_trip_id") != col("fk_trip_id"),
            "bad_seats": col("number_of_seats") < 1,
            "wrong_total": ~col("total_price").eqNullSafe(expected_price()),
        }
    )
    validated = enriched.select(
        *feed.columns, coalesce(violation, lit("appended")).alias("outcome")
    )
    return validated.unionByName(
        feed.filter(is_incomplete).withColumn("outcome", lit("missing_value"))
    )


def append_bookings(
    warehouse: Warehouse,
    feed: DataFrame,
    trips: DataFrame,
    steps: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Append valid bookings from the feed, quarantine the rest, and return every row's outcome.

    Outcomes depend on the stored table, so a rerun reports previously appended bookings
    as 'already_stored'. Only rows that no earlier run has processed are quarantined.
    """
    bookings_table = warehouse.table(BOOKINGS)
    validated = materialize(
        validate_bookings(feed, bookings_table.read(), trips, steps, users),
        "judged-bookings",
    )

    is_accepted = col("outcome") == "appended"
    outcomes_table = warehouse.table(BOOKING_OUTCOMES)
    new_outcomes = validated.join(
        hint_sort_merge_join(outcomes_table.read()), "feed_id", "left_anti"
    )
    _quarantine(
        warehouse,
        BOOKING_FEED,
        new_outcomes.filter(~is_accepted).withColumnRenamed("outcome", "reason"),
    )
    outcomes_table.append(new_outcomes)
    bookings_table.append(validated.filter(is_accepted))
    return validated.select("feed_id", "pk_booking_id", "outcome")


def bookings_validated_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the booking feed, append the valid rows, and return every row's outcome."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, BOOKINGS)
    feed, trips, users = (
        read_table(spark, data_dir, spec) for spec in (BOOKING_FEED, TRIPS, USERS)
    )
    return append_bookings(
        warehouse, feed, trips, read_keyed_steps(spark, data_dir), users
    )


def refresh_model(
    warehouse: Warehouse,
    user_feed: DataFrame,
    trip_feed: DataFrame,
    booking_feed: DataFrame,
) -> DataFrame:
    """Apply all three feeds in dependency order. Return `feed_name`, `feed_id`, `row_id` and `outcome`.

    Each table is validated against its refreshed parent tables and committed after them,
    so readers never see a new row without its parent. If a run is interrupted
    between tables, rerun it to complete the refresh.
    """
    outcomes = {
        USER_FEED.name: apply_change_feed(warehouse, USERS, USER_FEED, user_feed)
    }
    users = warehouse.table(USERS).read()

    drivers = key_by_user(users, "fk_driver_id", lit(True).alias("driver_exists"))
    with_drivers = skew_aware_join(trip_feed, drivers, ["fk_driver_id"], "left")
    rejection_reason = when(isnull("driver_exists"), "unknown_driver")
    outcomes[TRIP_FEED.name] = apply_change_feed(
        warehouse, TRIPS, TRIP_FEED, with_drivers, rejection_reason
    )

    trips = warehouse.table(TRIPS).read()
    steps = key_by_step(warehouse.table(STEPS).create_if_absent().read())
    outcomes[BOOKING_FEED.name] = append_bookings(
        warehouse, booking_feed, trips, steps, users
    )
    tagged_outcomes = (
        df.select(lit(feed_name).alias("feed_name"), "*")
        for feed_name, df in outcomes.items()
    )
    return reduce(DataFrame.union, tagged_outcomes)


def ride_model_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the ride-share model from all three feeds in one run, and return every feed row's outcome."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    for spec in RIDE_MODEL.values():
        if not warehouse.table(spec).exists:
            initial_rows = read_table(spark, data_dir, spec)
            warehouse = warehouse.starting_with(
                spec, once(initial_rows) if spec is BOOKINGS else initial_rows
            )
    feeds = (
        read_table(spark, data_dir, spec)
        for spec in (USER_FEED, TRIP_FEED, BOOKING_FEED)
    )
    return refresh_model(warehouse, *feeds)
