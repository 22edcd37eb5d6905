"""UTC date and time extraction and ISO 8601 parsing, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatbazaar.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATETIME_MINUTES_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def utc_date(instant: Column | str) -> Column:
    epoch_days = F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(instant: Column | str) -> Column:
    return F.pmod(F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR), 24).cast("int")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(instant), "month")


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight UTC on the given date."""
    return F.lit(datetime.combine(day, time(), timezone.utc))


def hour_label(hour: Column) -> Column:
    """Format an hour as a zero-padded string from '00' to '23'."""
    return F.lpad(hour.cast("string"), 2, "0")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for other input.

    Spark's built-in cast is too lenient for untrusted text: it accepts '2024' and '10:30'.
    """
    seconds_pattern = r":\d\d(?:\.\d+)?"
    normalized = (
        F.when(
            text.rlike(
                rf"\A{_DATETIME_MINUTES_PATTERN}{seconds_pattern}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTES_PATTERN}{seconds_pattern}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTES_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            F.overlay(text, F.lit(":00"), 17, 0),
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTES_PATTERN}\z"),
            F.concat(text, F.lit(":00Z")),
        )
    )
    return normalized.try_cast("timestamp")
