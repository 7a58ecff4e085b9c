"""Data profiling for line service payloads and the transport network they describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wayline.functions.expressions import or_zero
from wayline.functions.json_text import (
    clear_string_values,
    is_object,
    json_type,
    map_members,
    object_members,
)
from wayline.model.lines import LINES, PAYLOAD_FIELDS, RESPONSES
from wayline.operators.ranking import latest_per_key
from wayline.plans.lines.extract import get_successful_responses, flatten, is_entry
from wayline.plans.lines.merge import STORED_ORDER_COLUMNS
from wayline.sources.tables import read_table


def transport_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and lines by owner, raw transport type and the type that the allow-list maps it to."""
    return (
        flatten(get_successful_responses(read_table(spark, data_dir, RESPONSES)))
        .filter(is_entry())
        .groupBy("data_owner_code", "raw_type", "transport_type")
        .agg(
            count("*").alias("num_entries"),
            count_distinct("pk_line_id").alias("num_lines"),
        )
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields and JSON types per day, to detect schema drift that the load would silently ignore."""
    stripped_body = when(is_object(col("body")), clear_string_values(col("body")))
    # Exploding a one-element array clears string values once per body, however often the parser references it.
    fields = (
        get_successful_responses(read_table(spark, data_dir, RESPONSES))
        .select("ds", explode(array(stripped_body)).alias("body"))
        .select(
            "ds",
            explode(object_members(col("body"), "map<string,string>")["value"]).alias(
                "fields"
            ),
        )
        .select("ds", inline(map_members(col("fields"))))
    )
    return (
        fields.groupBy(
            "ds",
            col("name").alias("field_name"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(count("*").alias("num_entries"))
        .withColumn(
            "first_ds", F.min("ds").over(Window.partitionBy("field_name", "json_type"))
        )
        .withColumn("is_known", col("field_name").isin(*PAYLOAD_FIELDS))
    )


def owner_network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, routes, one-way routes and public numbers by owner and transport type, by owner and in total."""
    owner = col("data_owner_code")
    transport_type = col("transport_type")
    null_string = lit(None).cast("string")
    group_key = ["group_level", "data_owner_code", "transport_type"]
    levels = [
        (lit("type"), owner, transport_type),
        (lit("owner"), owner, null_string),
        (lit("total"), null_string, null_string),
    ]
    level_structs = [
        struct(*(value.alias(name) for name, value in zip(group_key, level)))
        for level in levels
    ]
    exploded = latest_per_key(
        read_table(spark, data_dir, LINES), LINES.key, STORED_ORDER_COLUMNS
    ).select(
        inline(array(*level_structs)),
        owner.alias("route_owner"),
        "line_planning_number",
        "line_direction",
        "line_public_number",
    )
    # Routes and public numbers both need distinct counts, so each gets its own grouping set.
    route_key = ["route_owner", "line_planning_number"]
    number_key = ["line_public_number"]
    aggregated = exploded.groupingSets(
        [group_key + route_key, group_key + number_key],
        *group_key,
        *route_key,
        *number_key,
    ).agg(
        count("*").alias("lines"),
        (F.min("line_direction") == F.max("line_direction")).alias("one_way"),
    )
    is_route = col("route_owner").isNotNull()
    # Ensure the grand total row exists even when the table is empty.
    total_placeholder = spark.range(1, numPartitions=1).select(
        lit("total").alias("group_level")
    )
    return (
        aggregated.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(*group_key)
        .agg(
            F.sum(when(is_route, col("lines"))).alias("num_lines"),
            count_if(is_route).alias("num_routes"),
            count_if(is_route & col("one_way")).alias("one_way_routes"),
            count("line_public_number").alias("num_public_numbers"),
        )
        .withColumn("num_lines", or_zero("num_lines"))
    )
