"""Find pairs of members that co-occur on multiple occasions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    struct,
    xxhash64,
)

from wayline.operators.skew import skew_aware_join
from wayline.storage.scratch import materialize, save

_SLOT_KEY = ["occasion", "slot"]


def find_recurring_pairs(visits: DataFrame, crowd_limit: int = 64) -> DataFrame:
    """Return member pairs (`a` < `b`) that share a slot on at least two occasions.

    `visits` must have `member`, `occasion` and `slot` columns. The result
    includes the number of `occasions` and `slots` each pair shares.
    """
    counts = [count_distinct("occasion").alias("occasions"), count("*").alias("slots")]
    return (
        find_candidate_cooccurrences(visits, crowd_limit)
        .groupBy("a", "b")
        .agg(*counts)
        .filter("occasions >= 2")
    )


def find_candidate_cooccurrences(visits: DataFrame, crowd_limit: int) -> DataFrame:
    """Return every co-occurrence (`a`, `b`, `occasion`, `slot`) of pairs that may share two or more occasions.

    Only slots with at most `crowd_limit` members are self-joined, which keeps
    the cost linear. A pair in a larger slot is a candidate only if it also
    shares a small slot or a second large slot. Frequent members, who appear in
    more than `crowd_limit` large slots, would generate too many slot pairs, so
    they are joined directly to the members of each of their large slots.
    """
    visits = materialize(visits.select("member", *_SLOT_KEY).distinct(), "visits")
    large_slots = save(
        visits.groupBy(_SLOT_KEY)
        .count()
        .filter(col("count") > crowd_limit)
        .select(_SLOT_KEY),
        "crowds",
    )
    if not large_slots.count:
        return _self_join_pairs(visits, _SLOT_KEY)

    small_slot_pairs = materialize(
        _self_join_pairs(
            skew_aware_join(visits, large_slots.rows, _SLOT_KEY, "left_anti"), _SLOT_KEY
        ),
        "meetings",
    )
    with large_slots, save(
        skew_aware_join(visits, large_slots.rows, _SLOT_KEY, "left_semi"), "crowded"
    ) as large_slot_visits:
        member_flags = large_slot_visits.rows.groupBy("member").agg(
            (count("*") > crowd_limit).alias("is_regular")
        )
        flagged_visits = materialize(
            skew_aware_join(
                large_slot_visits.rows.select(*_SLOT_KEY, "member"),
                member_flags,
                ["member"],
            ),
            "crowded",
        )
    return small_slot_pairs.unionByName(
        _frequent_member_cooccurrences(flagged_visits)
    ).unionByName(
        _infrequent_member_cooccurrences(
            flagged_visits.filter("NOT is_regular"), small_slot_pairs.select("a", "b")
        )
    )


def _self_join_pairs(df: DataFrame, on: list[str]) -> DataFrame:
    left, right = (df.select(col("member").alias(side), *on) for side in ("a", "b"))
    return skew_aware_join(left, right, on).filter("a < b")


def _frequent_member_cooccurrences(visits: DataFrame) -> DataFrame:
    frequent_members = visits.filter("is_regular").select(
        col("member").alias("regular"), *_SLOT_KEY
    )
    joined = skew_aware_join(
        visits.select("member", "is_regular", *_SLOT_KEY), frequent_members, _SLOT_KEY
    )
    pair_cols = least("member", "regular").alias("a"), greatest(
        "member", "regular"
    ).alias("b")
    return joined.filter("NOT is_regular OR member < regular").select(
        *pair_cols, *_SLOT_KEY
    )


def _infrequent_member_cooccurrences(
    visits: DataFrame, small_slot_pairs: DataFrame
) -> DataFrame:
    """Return large-slot co-occurrences of `small_slot_pairs` and of pairs that share large slots on two occasions."""
    member_slots = visits.groupBy("member").agg(
        collect_list(struct(*_SLOT_KEY)).alias("crowds")
    )
    member_slots = materialize(member_slots, "crowd-lists")
    slot_combinations = member_slots.withColumn("first", explode("crowds")).withColumn(
        "second", explode("crowds")
    )
    recurring_pairs = _self_join_pairs(
        slot_combinations.filter("first.occasion < second.occasion"),
        ["first", "second"],
    )
    pairs = candidates = materialize(
        recurring_pairs.select("a", "b").union(small_slot_pairs).distinct(), "pairs"
    )
    pairs = pairs.select(xxhash64("a", "b").alias("pair"), "a", "b")
    for side in "a", "b":
        pairs = skew_aware_join(
            pairs,
            member_slots.toDF(side, f"crowds_of_{side}"),
            [side],
            keys_from=candidates,
        )
    return pairs.select("a", "b", inline(array_intersect("crowds_of_a", "crowds_of_b")))
