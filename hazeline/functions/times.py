"""Calendar features and timestamp parsing, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    format_string,
    lit,
    minute,
    month,
    regexp_extract,
    second,
    when,
    window,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
FIRST_WEEKEND_DAY = WEEKDAYS.index("Saturday")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_PROVIDER_TIME_PATTERN = rf"\A({_DATE_PATTERN}T\d\d:\d\d(?::\d\d)?)(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
_LOG_TIME_PATTERN = rf"\A({_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?)\z"


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def hour_start(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the hour. Selecting this column drops rows with a null timestamp."""
    return window(ts, "1 hour").start


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Return the calendar features of a timestamp, keyed by column name.

    Monday is day 0. ``time_of_day`` is 1 for morning, 2 for afternoon, 3 for evening and 4 for
    night.
    """
    hour, weekday = F.hour(ts), F.weekday(ts)
    return {
        "hour": hour,
        "day": dayofmonth(ts),
        "month": month(ts),
        "year": year(ts),
        "day_of_week": weekday,
        "is_weekend": (weekday >= FIRST_WEEKEND_DAY).cast("int"),
        "time_of_day": when(hour.between(6, 11), 1)
        .when(hour.between(12, 17), 2)
        .when(hour.between(18, 21), 3)
        .otherwise(4),
    }


def provider_time(text: Column) -> Column:
    """Parse a provider timestamp, dropping its UTC offset without converting; null if invalid."""
    return regexp_extract(text, _PROVIDER_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_log_time(text: Column) -> Column:
    """Parse an ISO timestamp with seconds and an optional fraction; null for any other format."""
    return regexp_extract(text, _LOG_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date; null for any other format."""
    return regexp_extract(text, rf"\A({_DATE_PATTERN})\z", 1).try_cast("date")


def format_version_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as a model version string, such as 20250228_020531."""
    extractors = (year, month, dayofmonth, F.hour, minute, second)
    return format_string(
        "%04d%02d%02d_%02d%02d%02d", *(extract(ts) for extract in extractors)
    )
