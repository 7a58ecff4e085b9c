"""Parse raw responses into typed line entries.

A response is usable if its status is 200 and its body is a single JSON object. Each
member of that object is an entry. An entry is accepted if it has an owner, a
planning number and an integer direction, which the target table requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode_outer,
    when,
)

from wayline.functions.expressions import first_matching_label, let
from wayline.functions.json_text import (
    is_object,
    object_members,
    quote_decimals,
    unquote_decimals,
    parse_strict_long,
)
from wayline.model.lines import (
    LINE_VALUE_COLUMNS,
    PAYLOAD_FIELDS,
    RESPONSE_QUARANTINE,
    RESPONSES,
    SOURCE_SYSTEM,
    TRANSPORT_TYPES,
)
from wayline.operators.copies import deduplicate_with_counts
from wayline.operators.ranking import latest_per_key
from wayline.session import repartition_if_small
from wayline.sources.tables import read_table
from wayline.storage.warehouse import Warehouse

# Deduplication order: for each line, keep the entry that sorts last by these columns.
DELIVERY_ORDER = ["ds", "fetched_at", "response_id"]

_PAYLOAD_SCHEMA = (
    "struct<" + ", ".join(f"{name}: string" for name in PAYLOAD_FIELDS) + ">"
)


def has_good_status() -> Column:
    return col("http_status").eqNullSafe(200)


def classify_response() -> Column:
    """Classify a response as 'usable', 'bad_status' or 'bad_body'."""
    return (
        when(~has_good_status(), "bad_status")
        .when(is_object(col("body")), "usable")
        .otherwise("bad_body")
    )


def is_entry() -> Column:
    """Check whether a row from `flatten` is a line entry rather than a response-level placeholder."""
    return col("pk_line_id").isNotNull()


def is_accepted() -> Column:
    return is_entry() & col("reason").isNull()


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the deduplicated responses with status 200."""
    return repartition_if_small(
        deduplicate_with_counts(responses.filter(has_good_status()), "response_id")
    )


def _rejection_reason(fields: Column) -> Column:
    """Return the first validation failure for an entry's payload fields, or null if they are valid."""
    return first_matching_label(
        {
            "not_object": fields.isNull(),
            "missing_owner": fields["DataOwnerCode"].isNull(),
            "missing_planning_number": fields["LinePlanningNumber"].isNull(),
            "missing_direction": fields["LineDirection"].isNull(),
            "bad_direction": parse_strict_long(
                unquote_decimals(fields["LineDirection"])
            ).isNull(),
        }
    )


def flatten(responses: DataFrame, *, with_raw_text: bool = False) -> DataFrame:
    """Explode responses into entries and validate both in one pass, without a shuffle.

    Entries have a `pk_line_id` and typed values. Each unusable or empty response yields
    one row with a null `pk_line_id`. `opens_response` marks the first row of each
    response. Rejected rows have a `reason` and, if `with_raw_text` is set, their `raw_text`.
    """
    body = col("body")
    fields = col("member.value")
    reason = col("reason")
    keep_text = _is_rejected if with_raw_text else None
    parsed = let(
        quote_decimals(body),
        lambda quoted_body: object_members(quoted_body, _PAYLOAD_SCHEMA, keep_text),
    )
    members = when(has_good_status(), parsed)
    # Represent an unusable response as a single member with a null name and the body as its text.
    placeholder = expr("array(named_struct('name', NULL, 'value', NULL, 'text', body))")
    exploded = responses.select(
        "*",
        posexplode_outer(coalesce(members, placeholder)).alias("position", "member"),
    )

    values = {
        column: unquote_decimals(fields[name])
        for name, column in PAYLOAD_FIELDS.items()
    }
    raw_type = values["transport_type"]
    values["transport_type"] = when(raw_type.isin(*TRANSPORT_TYPES), raw_type)
    values["line_direction"] = parse_strict_long(values["line_direction"])
    response_error = when(~has_good_status(), "bad_status").when(
        col("member.name").isNull(), "bad_body"
    )
    validated = exploded.withColumn(
        "reason",
        when(
            col("member").isNotNull(),
            response_error.otherwise(_rejection_reason(fields)),
        ),
    )
    raw_text = when(reason.isNotNull(), unquote_decimals(col("member.text"))).alias(
        "raw_text"
    )
    return validated.select(
        "response_id",
        "ds",
        "url",
        "fetched_at",
        (coalesce("position", lit(0)) == 0).alias("opens_response"),
        col("member.name").alias("pk_line_id"),
        *(value.alias(column) for column, value in values.items()),
        raw_type.alias("raw_type"),
        reason,
        *([raw_text] if with_raw_text else []),
    )


def _is_rejected(fields: Column) -> Column:
    return _rejection_reason(fields).isNotNull()


def refusals(flattened: DataFrame) -> DataFrame:
    """Return the deduplicated rejected rows for the quarantine table."""
    return (
        flattened.filter(col("reason").isNotNull())
        .select(RESPONSE_QUARANTINE.columns)
        .distinct()
    )


def get_latest_entries(
    flattened: DataFrame, *, per_day: bool, line_first: bool = False
) -> DataFrame:
    """Return the latest accepted entry per line, or per line and run date if `per_day` is set.

    With `line_first`, tasks sort by line and then date, so a window over each line's dates can reuse the sort order.
    """
    accepted = flattened.filter(is_accepted()).select(
        "pk_line_id", *DELIVERY_ORDER, *LINE_VALUE_COLUMNS
    )
    daily_key = ["pk_line_id", "ds"] if line_first else ["ds", "pk_line_id"]
    return latest_per_key(
        accepted, daily_key if per_day else ["pk_line_id"], DELIVERY_ORDER
    )


def with_provenance(
    entries: DataFrame, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Add a row UUID and the source system. UUIDs are nondeterministic, so write the result before reusing it."""
    return entries.withColumns(
        {"uuid_line": expr("uuid()"), "source_system": lit(source_system)}
    )


def lines_extract(
    spark: SparkSession, data_dir: str, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Extract all typed line entries from usable responses, with provenance columns and an `accepted` flag."""
    entries = flatten(
        get_successful_responses(read_table(spark, data_dir, RESPONSES))
    ).filter(is_entry())
    return with_provenance(entries, source_system).select(
        "response_id",
        "ds",
        "fetched_at",
        "uuid_line",
        "pk_line_id",
        *LINE_VALUE_COLUMNS,
        "source_system",
        col("reason").isNull().alias("accepted"),
    )


def response_status_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by classification for each run date. A load may proceed if at least one is usable."""
    responses = repartition_if_small(read_table(spark, data_dir, RESPONSES))
    classified = responses.select(
        "ds", "response_id", classify_response().alias("verdict")
    ).distinct()
    counts = [
        count_if(col("verdict") == name).alias(name)
        for name in ("usable", "bad_status", "bad_body")
    ]
    return (
        classified.groupBy("ds")
        .agg(count("*").alias("responses"), *counts)
        .withColumn("proceed", col("usable") > 0)
    )


def lines_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected responses and entries with their reason and raw text, and return them without the text.

    Only the run dates present in the input are overwritten.
    """
    responses = read_table(spark, data_dir, RESPONSES)
    run_dates = [row.ds for row in responses.select("ds").distinct().collect()]
    quarantine = Warehouse.at(spark, warehouse_dir).table(RESPONSE_QUARANTINE)
    quarantine.replace_days(
        refusals(flatten(repartition_if_small(responses), with_raw_text=True)),
        run_dates,
    )
    return quarantine.read(run_dates).drop("raw_text")
