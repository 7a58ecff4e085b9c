"""Tests comparing column expressions with Python's json, datetime and math. All malformed inputs are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from tests.messy import INVALID_BODIES, INVALID_POINTS
from tests.support import at, make_point_json, records
from wayline.functions import dates
from wayline.functions.geo import distance_km, with_points
from wayline.functions.json_text import (
    clear_string_values,
    is_object,
    object_members,
    parse_strict_long,
)
from wayline.sources.tables import create_local_dataframe


def evaluate(spark, expression, schema: str, rows: list) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row["result"]
        for row in records(
            create_local_dataframe(spark, rows, schema).select(
                expression.alias("result")
            )
        )
    ]


NAMES = st.text('ab"\\{}:, é\n', max_size=3)
SCALARS = st.none() | st.booleans() | st.integers(-(2**70), 2**70) | NAMES
VALUES = (
    SCALARS
    | st.lists(SCALARS, max_size=2)
    | st.dictionaries(NAMES, SCALARS, max_size=2)
)
MEMBERS = st.lists(
    st.tuples(NAMES, VALUES | st.fixed_dictionaries({"a": VALUES})), max_size=5
)


def to_json_text(value: object) -> str | None:
    is_null_or_string = value is None or isinstance(value, str)
    return (
        value
        if is_null_or_string
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(st.lists(MEMBERS, min_size=40, max_size=40))
def test_object_members_matches_python_json_parser(spark, documents):
    json_strings = [
        "{" + " , ".join(f"{json.dumps(k)} : {json.dumps(v)}" for k, v in pairs) + "}"
        for pairs in documents
    ]
    members = object_members(
        col("text"), "struct<a: string>", keep_text=lambda value: lit(True)
    )
    for text, actual in zip(
        json_strings, evaluate(spark, members, "text string", json_strings)
    ):
        expected = [
            {
                "name": name,
                "value": (
                    {"a": to_json_text(v.get("a"))} if isinstance(v, dict) else None
                ),
                "text": to_json_text(v),
            }
            for name, v in sorted(json.loads(text).items())
        ]
        assert sorted(actual, key=lambda member: member["name"]) == expected


def test_only_single_well_formed_json_object_is_accepted(spark):
    invalid = [
        *INVALID_BODIES,
        "{} {}",
        "{},{}",
        "[{}]",
        '{"A": NaN}',
        '{"A": 01}',
        '{"A": {},}',
        '{"A": "\\q"}',
        "{}]",
    ]
    valid = ["{}", ' \n{"A": {"deep": [[{}]]}}\t', '{"__seal__": "1"}']
    text = col("text")
    checks = array(
        is_object(text), object_members(text, "struct<a: string>").isNotNull()
    )
    actual = evaluate(spark, checks, "text string", invalid + valid)
    assert actual == [[False, False]] * len(invalid) + [[True, True]] * len(valid)


def test_clear_string_values_preserves_keys_and_handles_long_strings(spark):
    document = {
        'na"me': '": tricky',
        "long": '\\"' * 200_000,
        "list": ["a", {"b": ":"}],
        "n": 1,
    }
    (cleared,) = evaluate(
        spark, clear_string_values(col("text")), "text string", [json.dumps(document)]
    )
    assert json.loads(cleared) == {
        'na"me': "",
        "long": "",
        "list": ["", {"b": ""}],
        "n": 1,
    }


def test_parse_strict_long_accepts_only_plain_64_bit_integers(spark):
    cases = {"1": 1, "-07": -7, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys([str(2**63), "1.0", " 1", "1\n", "+1", "", "٣"])
    assert evaluate(
        spark, parse_strict_long(col("text")), "text string", list(cases)
    ) == list(cases.values())


def test_with_points_parses_any_json_formatting_and_nulls_invalid_points(spark):
    cases = {
        '{ "type": "Point", "coordinates": [48.6596, -5.40] }': {
            "lat": 48.6596,
            "lon": -5.4,
        },
        '{"coordinates":[-90,180],"type":"Point"}': {"lat": -90, "lon": 180},
        '{"bbox": [1, 2], "type": "\\u0050oint",\n"coordinates": [4.86596e1, 0]}': {
            "lat": 48.6596,
            "lon": 0,
        },
    } | dict.fromkeys(
        [
            *INVALID_POINTS,
            make_point_json(0, 180.1),
            make_point_json(50, 4) + "x",
            '{"type":"Point","coordinates":[05,4]}',
        ]
    )
    df = create_local_dataframe(
        spark, [(text,) for text in cases], "departure_gps_coordinate string"
    )
    assert [row["departure"] for row in records(with_points(df, "departure"))] == list(
        cases.values()
    )


def test_distance_km_handles_antimeridian_and_antipodal_points(spark):
    endpoints = [
        struct(col(f"lat{suffix}").alias("lat"), col(f"lon{suffix}").alias("lon"))
        for suffix in "12"
    ]
    rows = [(50, 4, 50, 4), (0, 179.5, 0, -179.5), (12.3, 10, -12.3, -170)]
    actual = evaluate(
        spark,
        distance_km(*endpoints),
        "lat1 double, lon1 double, lat2 double, lon2 double",
        rows,
    )
    assert actual == pytest.approx([0, 6371 * math.pi / 180, 6371 * math.pi])


@pytest.mark.parametrize(
    "as_of, rolling_start, calendar_start",
    [
        (date(2022, 12, 31), date(2022, 11, 30), date(2022, 11, 1)),
        (date(2024, 3, 31), date(2024, 2, 29), date(2024, 2, 1)),
        (date(2023, 1, 1), date(2022, 12, 1), date(2022, 12, 1)),
    ],
)
def test_rolling_and_calendar_month_boundaries(as_of, rolling_start, calendar_start):
    assert dates.Period.rolling_month(as_of) == dates.Period(rolling_start, as_of)
    assert dates.Period.last_calendar_month(as_of) == dates.Period(
        calendar_start, as_of.replace(day=1)
    )


def test_combine_date_time_ignores_daylight_saving(spark):
    # Midnight on this date falls in a DST gap in the session time zone.
    day = date(2018, 11, 4)
    cases = {
        "00:00:00": at("2018-11-04"),
        "23:59:59": at("2018-11-04 23:59:59"),
        "24:00:00": None,
        "8:30": None,
    }
    timestamp = dates.combine_date_time(col("day"), col("clock"))
    assert evaluate(
        spark, timestamp, "day date, clock string", [(day, text) for text in cases]
    ) == list(cases.values())


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2022, 12, 26, 1, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, dates.timestamp_literal(aware_datetime), "n int", [1]) == [
        at("2022-12-25 23:00")
    ]


def test_age_counts_completed_years(spark):
    birth_date = date(2000, 2, 29)
    rows = [
        (day, birth_date)
        for day in (date(2022, 2, 28), date(2022, 3, 1), birth_date, date(1999, 1, 1))
    ]
    assert evaluate(
        spark, dates.age_in_years(col("day"), col("born")), "day date, born date", rows
    ) == [21, 22, 0, None]
