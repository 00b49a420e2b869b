"""Date and time arithmetic that does not depend on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = MINUTE * MICROS_PER_SECOND


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def calendar_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the local date of ``timestamp`` in ``time_zone``."""
    local_time = (
        timestamp if time_zone == "UTC" else from_utc_timestamp(timestamp, time_zone)
    )
    return date_from_unix_date(period_number(local_time, DAY).cast("int"))


def start_of_day(day: dt.date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return lit(dt.datetime.combine(day, dt.time(), dt.UTC))


def is_before(timestamp: str, day: dt.date) -> Column:
    """Check whether ``timestamp`` is before the start of ``day`` in UTC. Supports Parquet predicate pushdown."""
    return col(timestamp) < start_of_day(day)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
