"""UTC calendar fields, computed from epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period containing the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")
