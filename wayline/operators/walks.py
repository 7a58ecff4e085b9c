"""Order the legs of each route by graph traversal."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    nvl,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wayline.functions.expressions import let
from wayline.operators.ranking import top_per_group
from wayline.operators.skew import skew_aware_join
from wayline.session import get_shuffle_partitions
from wayline.storage.scratch import IterationState, materialize, save

_LEG_COLUMNS = ["leg", "departure", "arrival", "price", "length"]
_POINT_KEY = ["route", "departure"]
# Traversing a route within a single row is quadratic in the number of legs.
_SHORT_ROUTE_THRESHOLD = 500


def walk_routes(
    routes: DataFrame, legs: DataFrame, leg_counts: DataFrame, legs_per_task: int = 5000
) -> DataFrame:
    """Traverse each `route` from `start` until it reaches `goal` or no unused leg departs from the current point.

    `legs` has `route`, `leg`, `departure`, `arrival` and `price`. If several legs depart
    from a point, the smallest `leg` is chosen. Null points never match, so legs with
    a null endpoint are never traversed. Returns every leg of a known route with
    `complete` and, if traversed, its `number` and `running_price`.

    `leg_counts` gives each route's `count` of legs. Short routes are traversed within a
    single row. In longer routes, non-branching chains are first numbered by pointer
    doubling and contracted to one leg each. The result is traversed in batches of at
    most `legs_per_task` legs near the current point, which bounds the row size.
    """
    has_endpoints = col("departure").isNotNull() & col("arrival").isNotNull()
    legs = legs.select(
        "leg",
        "route",
        when(has_endpoints, col("departure")).alias("departure"),
        "arrival",
        "price",
    )
    legs = legs.withColumn("length", lit(1))
    route_states = routes.selectExpr(
        "route", "start AS at", "goal", "0 AS count", "0L AS spent"
    )
    long_routes = save(
        leg_counts.filter(
            col("count") > min(_SHORT_ROUTE_THRESHOLD, legs_per_task)
        ).select("route"),
        "long-routes",
    )
    if not long_routes.count:
        return _explode_legs(_walk(route_states, legs))

    short_results = _explode_legs(
        _walk(
            route_states,
            skew_aware_join(legs, long_routes.rows, ["route"], "left_anti"),
        )
    )
    long_states = materialize(
        route_states.join(long_routes.rows, "route", "left_semi"), "walkers"
    )
    long_legs = materialize(
        skew_aware_join(legs, long_states.select("route"), ["route"], "left_semi"),
        "legs",
    )
    return short_results.unionByName(
        _walk_by_chains(long_states, long_legs, legs_per_task)
    )


def _numbered_leg_struct(leg: Column, number: Column, running_price: Column) -> Column:
    return struct(
        leg["leg"].alias("leg"),
        number.alias("number"),
        running_price.alias("running_price"),
    )


def _walk(route_states: DataFrame, legs: DataFrame) -> DataFrame:
    """Advance each route as far as `legs` allow. The `walk` struct holds its position and the legs `taken` and `left`."""

    def build_state(*values: Column) -> Column:
        names = ("at", "count", "spent", "taken", "left", "complete", "stopped")
        return struct(
            *(value.alias(name) for name, value in zip(names, values, strict=True))
        )

    def traverse_leg(state: Column, leg: Column) -> Column:
        count = state["count"] + leg["length"]
        running_price = state["spent"] + leg["price"]
        traversed_legs = array_append(
            state["taken"], _numbered_leg_struct(leg, count, running_price)
        )
        remaining_legs = F.filter(
            state["left"], lambda other: other["leg"] != leg["leg"]
        )
        reached_goal = leg["arrival"].eqNullSafe(col("goal"))
        next_state = build_state(
            leg["arrival"],
            count,
            running_price,
            traversed_legs,
            remaining_legs,
            reached_goal,
            reached_goal,
        )
        return when(leg.isNotNull(), next_state).otherwise(
            state.withField("stopped", lit(True))
        )

    def advance(state: Column, _leg: Column) -> Column:
        next_leg = get(
            F.filter(state["left"], lambda leg: leg["departure"] == state["at"]), 0
        )
        return when(state["stopped"], state).otherwise(
            let(next_leg, lambda leg: traverse_leg(state, leg))
        )

    empty_path = F.slice(
        array(_numbered_leg_struct(col("legs")[0], col("count"), col("spent"))), 1, 0
    )
    initial_state = build_state(
        col("at"),
        col("count"),
        col("spent"),
        empty_path,
        col("legs"),
        lit(False),
        lit(False),
    )
    legs_by_route = legs.groupBy("route").agg(
        sort_array(collect_list(struct(*_LEG_COLUMNS))).alias("legs")
    )
    # Wrap the aggregate in a generator so it is evaluated once, however many of its fields are referenced.
    final_state = explode(array(aggregate("legs", initial_state, advance)))
    return legs_by_route.join(route_states, "route").select(
        *route_states.columns, final_state.alias("walk")
    )


def _explode_legs(walks: DataFrame) -> DataFrame:
    def to_unnumbered_leg(leg: Column) -> Column:
        return _numbered_leg_struct(
            leg, lit(None).cast("int"), lit(None).cast("bigint")
        )

    return walks.select(
        "route",
        "walk.complete",
        inline(concat("walk.taken", transform("walk.left", to_unnumbered_leg))),
    )


def _walk_by_chains(
    route_states: DataFrame, legs: DataFrame, legs_per_task: int
) -> DataFrame:
    """Traverse contracted chains, each keyed by its first leg, then number the legs within the traversed chains."""
    chain_legs = _number_chains(route_states, legs)
    chains = chain_legs.groupBy("route", col("head").alias("leg")).agg(
        min_by("departure", "length").alias("departure"),
        max_by("arrival", "length").alias("arrival"),
        max_by("price", "length").alias("price"),
        F.max("length").alias("length"),
    )
    chains = materialize(chains, "chains")
    offsets = _walk_in_batches(route_states, chains, legs_per_task).join(
        chains.drop("route"), "leg"
    )
    offsets = offsets.selectExpr(
        "leg AS head",
        "complete",
        "number - length AS count",
        "running_price - price AS spent",
    )
    return skew_aware_join(
        chain_legs, materialize(offsets, "walked-chains"), ["head"]
    ).selectExpr(
        "leg",
        "route",
        "complete",
        "count + length AS number",
        "spent + price AS running_price",
    )


def _number_chains(route_states: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each leg with its chain's `head` and the cumulative `length` and `price` from the head through that leg.

    A chain's interior points have exactly one incoming and one outgoing leg and are neither the route's start nor its goal.
    """
    valid_legs = legs.filter(col("departure").isNotNull())
    endpoints = route_states.select(
        "route", explode(array("at", "goal")).alias("departure")
    )
    incoming = valid_legs.groupBy("route", col("arrival").alias("departure"))
    incoming = incoming.agg(F.count("*").alias("count"), F.min("leg").alias("before"))
    interior_points = (
        incoming.join(valid_legs.groupBy(_POINT_KEY).count(), [*_POINT_KEY, "count"])
        .filter("count = 1")
        .drop("count")
    )
    initial_links = skew_aware_join(
        legs,
        interior_points.join(endpoints, _POINT_KEY, "left_anti"),
        _POINT_KEY,
        "left",
    )
    initial_links = initial_links.withColumns(
        {"head": nvl("before", "leg"), "done": isnull("before")}
    ).drop("before")

    state = IterationState("chain-legs")
    links = state.advance(initial_links, going_on=~bool_and("done"))
    while links.figures["going_on"]:
        predecessors = links.rows.select(
            col("leg").alias("head"),
            struct("head", "length", "price", "done").alias("far"),
        )
        sum_exprs = [
            "length + far.length AS length",
            "try_add(price, far.price) AS price",
        ]
        updated = links.rows.filter("NOT done").join(predecessors, "head")
        updated = updated.selectExpr(
            "leg",
            *_POINT_KEY,
            "arrival",
            *sum_exprs,
            "far.head",
            "far.done",
            "far.done AS just_done",
        )
        next_links = (
            links.rows.filter("done")
            .withColumn("just_done", lit(False))
            .unionByName(updated)
        )
        links = state.advance(
            next_links, going_on=bool_or("just_done") & ~bool_and("done")
        )
    # Legs that never resolve to a head form an isolated cycle, which is unreachable.
    is_resolved = col("done")
    return links.rows.withColumns(
        {
            "head": when(is_resolved, col("head")).otherwise(col("leg")),
            "departure": when(is_resolved, col("departure")),
        }
    )


def _walk_in_batches(
    route_states: DataFrame, legs: DataFrame, legs_per_task: int
) -> DataFrame:
    routes = route_states.select("route")
    unused_legs = legs.filter(col("departure").isNotNull())
    batches = []
    active_routes = route_states.filter(col("at").isNotNull())
    leg_state = IterationState("legs")
    while True:
        walks = _walk(
            active_routes, _prefetch_legs(active_routes, unused_legs, legs_per_task)
        ).filter(size("walk.taken") > 0)
        walks = walks.withColumn("walk", col("walk").dropFields("left"))
        batch = save(walks, "stretch", going_on=bool_or(~col("walk.complete")))
        batches.append(batch.rows)
        if not batch.figures["going_on"]:
            break
        # A batch may end just because the next leg was not prefetched, so routes stay active until they make no progress.
        active_routes = batch.rows.filter("NOT walk.complete").select(
            "route", "walk.at", "goal", "walk.count", "walk.spent"
        )
        traversed_legs = batch.rows.select(explode("walk.taken.leg").alias("leg"))
        active_legs = skew_aware_join(
            unused_legs, active_routes.select("route"), ["route"], "left_semi"
        )
        unused_legs = leg_state.advance(
            active_legs.join(traversed_legs, "leg", "left_anti")
        ).rows

    all_walks = reduce(DataFrame.union, batches)
    completion_flags = all_walks.groupBy("route").agg(
        bool_or("walk.complete").alias("complete")
    )
    route_completion = routes.join(completion_flags, "route", "left").fillna(False)
    numbered_legs = legs.select("leg", "route").join(
        all_walks.select(inline("walk.taken")), "leg", "left"
    )
    return skew_aware_join(numbered_legs, route_completion, ["route"], keys_from=legs)


def _prefetch_legs(
    route_states: DataFrame, unused_legs: DataFrame, limit: int
) -> DataFrame:
    """Select at most `limit` legs per route, prioritizing those the traversal needs next.

    Legs on the lookahead path rank first, then other legs departing from its points, then the rest.
    Each point keeps its smallest leg ids, so the traversal makes the same choices as with all legs.
    """
    first_leg = col("first_leg")
    order_by = [
        when(col("leg") == first_leg, 0).when(first_leg.isNotNull(), 1).otherwise(2),
        "leg",
    ]
    candidates = skew_aware_join(
        unused_legs,
        _find_lookahead_path(route_states, unused_legs, limit),
        _POINT_KEY,
        "left",
    )
    # Take the top N over progressively fewer salt buckets so that no task sorts an entire route.
    for num_buckets in (
        get_shuffle_partitions(unused_legs),
        math.isqrt(get_shuffle_partitions(unused_legs)),
        1,
    ):
        salted = candidates.withColumn("lane", pmod(xxhash64("leg"), lit(num_buckets)))
        candidates = top_per_group(salted, ["route", "lane"], order_by, limit, "nth")
    return candidates


def _find_lookahead_path(
    route_states: DataFrame, unused_legs: DataFrame, limit: int
) -> DataFrame:
    """Use pointer doubling to find up to `limit` points on the path that follows each point's `first_leg`."""
    current_points = route_states.select(
        "route", col("at").alias("departure"), lit(True).alias("ahead")
    )
    first_legs = unused_legs.groupBy(*_POINT_KEY).agg(
        F.min("leg").alias("first_leg"), min_by("arrival", "leg").alias("jump")
    )
    state = IterationState("points")
    points = state.advance(
        first_legs.join(current_points, _POINT_KEY, "left"), ahead=F.count("ahead")
    )
    previous_count, depth = 0, 1
    while previous_count < points.figures["ahead"] and 2 * depth <= limit:
        previous_count = points.figures["ahead"]
        depth = 2 * depth
        reached = (
            points.rows.filter("ahead")
            .selectExpr("route", "jump AS departure", "true AS reached")
            .distinct()
        )
        successors = points.rows.selectExpr(
            "route", "departure AS jump", "jump AS double_jump"
        )
        next_points = (
            skew_aware_join(
                points.rows.select("first_leg", *_POINT_KEY, "jump", "ahead"),
                successors,
                ["route", "jump"],
                "left",
            )
            .join(reached, _POINT_KEY, "left")
            .selectExpr(
                *_POINT_KEY,
                "first_leg",
                "double_jump AS jump",
                "coalesce(ahead, reached) AS ahead",
            )
        )
        points = state.advance(next_points, ahead=F.count("ahead"))
    return points.rows.filter("ahead").select(*_POINT_KEY, "first_leg")
