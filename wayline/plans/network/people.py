"""User graph analytics: duplicate accounts, co-travellers, trust scores and community detection."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    length,
    min_by,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from wayline.functions.expressions import or_zero
from wayline.model.rides import BOOKINGS, USERS
from wayline.operators.communities import find_communities
from wayline.operators.components import connected_components
from wayline.operators.cooccurrence import find_recurring_pairs
from wayline.operators.pagerank import pagerank
from wayline.operators.ranking import top_per_group
from wayline.operators.skew import skew_aware_join, hint_sort_merge_join
from wayline.sources.rides import DEPARTURE_PLACE, count_passenger_driver_rides
from wayline.sources.tables import read_table
from wayline.storage.scratch import materialize

_MIN_PHONE_DIGITS = 7


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts transitively linked by a shared email or phone number, with their group and its oldest account.

    Each account is linked only to the lowest user ID with the same contact, so the edge count
    stays linear rather than quadratic, even when millions share a placeholder number.
    """
    users = read_table(spark, data_dir, USERS)
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]", "")
    # Emails contain '@' and normalized phone numbers contain only digits, so the two cannot collide.
    valid_contacts = array(
        when(col("email").contains("@"), email),
        when(length(phone) >= _MIN_PHONE_DIGITS, phone),
    )
    contacts = users.select(
        col("pk_user_id").alias("a"), explode(valid_contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        skew_aware_join(contacts, shared_contacts, ["contact"])
    ).toDF("pk_user_id", "group_id")

    oldest_user_id = min_by("pk_user_id", struct("created_at_date", "pk_user_id"))
    groups = (
        components.join(users.select("pk_user_id", "created_at_date"), "pk_user_id")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), oldest_user_id.alias("oldest_user_id"))
    )
    return skew_aware_join(components, groups, ["group_id"]).select(
        "pk_user_id", *groups.columns
    )


def co_traveller_pairs(
    spark: SparkSession, data_dir: str, crowd_limit: int = 64
) -> DataFrame:
    """Return pairs of passengers who shared a step on at least two different trips."""
    bookings = read_table(spark, data_dir, BOOKINGS)
    occurrences = bookings.withColumnsRenamed(
        {"fk_passenger_id": "member", "fk_trip_id": "occasion", "fk_step_id": "slot"}
    )
    return find_recurring_pairs(occurrences, crowd_limit).toDF(
        "passenger_a", "passenger_b", "shared_trips", "shared_steps"
    )


def driver_trust_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each rider's PageRank over passenger-to-driver edges weighted by ride count."""
    rides = materialize(count_passenger_driver_rides(spark, data_dir), "rides")
    rides_per_driver = rides.groupBy(col("driver").alias("user_id")).agg(
        F.sum("rides").alias("rides_given")
    )
    scores = pagerank(rides.toDF("src", "dst", "weight"), damping).withColumnRenamed(
        "node", "user_id"
    )
    return scores.join(
        hint_sort_merge_join(rides_per_driver), "user_id", "left"
    ).select("user_id", "score", or_zero("rides_given"))


def ride_communities(
    spark: SparkSession, data_dir: str, min_gain: float = 0.002
) -> DataFrame:
    """Detect communities of riders who mostly ride with each other, each identified by its lowest user ID.

    Each rider's initial label is their most frequent departure town. Riders are then
    reassigned iteratively until the modularity gain falls below `min_gain`.
    """
    rides = materialize(
        count_passenger_driver_rides(
            spark, data_dir, xxhash64(*DEPARTURE_PLACE).alias("label")
        ),
        "rides",
    )
    departure_counts = (
        rides.select(
            explode(array("passenger", "driver")).alias("node"), "label", "rides"
        )
        .groupBy("node", "label")
        .agg(F.sum("rides").alias("rides"))
    )
    initial_labels = top_per_group(
        departure_counts, ["node"], [desc("rides"), "label"], 1, "nth"
    ).select("node", "label")
    edges = rides.selectExpr("passenger AS a", "driver AS b", "rides AS weight")
    members = find_communities(edges, initial_labels, min_gain).toDF(
        "user_id", "num_rides", "community_id"
    )
    community_sizes = members.groupBy("community_id").agg(
        count("*").alias("community_size")
    )
    return skew_aware_join(members, community_sizes, ["community_id"], shuffle=True)
