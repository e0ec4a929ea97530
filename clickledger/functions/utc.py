"""UTC date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date as the number of days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(utc_day_number(timestamp))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp in UTC with second precision, e.g. `2025-06-15 12:34:56+00:00`."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return concat(timestamp_ntz.cast("string"), lit("+00:00"))
