"""Date and time arithmetic on timezone-naive UTC timestamps.

These functions do not depend on the session time zone, so results are the same
on every cluster and have no daylight-saving gaps.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    floor,
    lit,
    make_dt_interval,
    month,
    substring,
    trunc,
    when,
    year,
)

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal. Dates map to the start of the day; timezone-aware values are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def cast_to_date(timestamp: str | Column) -> Column:
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def start_of_day(day: str | Column) -> Column:
    return cast_to_date(day).cast("timestamp_ntz")


def start_of_month(timestamp: str | Column) -> Column:
    """Return the first day of the month."""
    return trunc(cast_to_date(timestamp), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length `duration` that contains `timestamp`."""
    return floor(
        seconds_between(timestamp_literal(date(1970, 1, 1)), timestamp)
        / int(duration.total_seconds())
    ).cast("bigint")


def combine_date_time(day: Column, time_of_day: Column) -> Column:
    """Combine a date and an HH:mm:ss string into a timestamp, or null if the time is invalid."""
    hours, minutes, seconds = (
        substring(time_of_day, start, 2).cast("int") for start in (1, 4, 7)
    )
    return when(
        time_of_day.rlike(_TIME_OF_DAY_PATTERN),
        start_of_day(day) + make_dt_interval(lit(0), hours, minutes, seconds),
    )


def age_in_years(as_of: Column, birthdate: Column) -> Column:
    """Return the age in completed years, or null if `birthdate` is after `as_of`."""

    def to_month_day(value: Column) -> Column:
        return month(value) * 100 + dayofmonth(value)

    before_birthday = (to_month_day(as_of) < to_month_day(birthdate)).cast("int")
    return when(birthdate <= as_of, year(as_of) - year(birthdate) - before_birthday)


def date_range(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the last day, {end}, is before the first, {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def create_calendar_df(
    spark: SparkSession, start: date, end: date, column_name: str
) -> DataFrame:
    """Create a DataFrame with one row per date from `start` to `end`, inclusive."""
    offsets_df = spark.range(len(date_range(start, end)), numPartitions=1)
    return offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias(column_name)
    )


@dataclass(frozen=True)
class Period:
    """A time interval from 00:00 on `start` to 00:00 on `end`, inclusive."""

    start: date
    end: date

    @classmethod
    def rolling_month(cls, as_of: date) -> Period:
        """Return the month ending at `as_of`, clamping the start to the previous month's last day if needed."""
        prev_month = as_of.replace(day=1) - timedelta(days=1)
        return cls(
            prev_month.replace(
                day=min(
                    as_of.day, calendar.monthrange(prev_month.year, prev_month.month)[1]
                )
            ),
            as_of,
        )

    @classmethod
    def last_calendar_month(cls, as_of: date) -> Period:
        return cls.rolling_month(as_of.replace(day=1))

    def contains(self, timestamp: Column) -> Column:
        return timestamp.between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )
