"""Dates and load timestamps in UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    unix_seconds,
)

# Format of the warehouse load timestamp.
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"

_SECONDS_PER_DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def load_timestamp(run_time: datetime | None = None) -> Column:
    """Return the timestamp literal shared by all rows of a load, defaulting to the current time."""
    return lit(
        as_utc(run_time or datetime.now(timezone.utc)).strftime(TIMESTAMP_FORMAT)
    )


def utc_stamp(instant: Column | str) -> Column:
    """Format a timestamp column as a UTC string in the load timestamp format."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
