"""Hourly and weekly UTC time buckets, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, timestamp_seconds, unix_seconds

_HOUR_SECONDS = 3600
_WEEK_SECONDS = 7 * 24 * _HOUR_SECONDS
_FIRST_MONDAY = date(1970, 1, 5)
_FIRST_MONDAY_SECONDS = 4 * 24 * _HOUR_SECONDS


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )


def week_number(timestamp: str) -> Column:
    """Return a sequential week index, with weeks starting on Monday at 00:00 UTC."""
    return floor(
        (unix_seconds(timestamp) - _FIRST_MONDAY_SECONDS) / _WEEK_SECONDS
    ).cast("int")


def week_start_date(week: int) -> date:
    """Return the start date for a week index from `week_number`."""
    return _FIRST_MONDAY + timedelta(weeks=week)
