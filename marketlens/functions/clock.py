"""Event time parsing and UTC time buckets. Bucketing uses epoch arithmetic, so it ignores the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
)


def event_time(text: Column | str = "timestamp") -> Column:
    """Parse an ISO-8601 timestamp, truncated to microseconds; null if it is invalid or has no time zone."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def floor_to_multiple(micros: Column, interval_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval_micros``."""
    return micros - F.pmod(micros, F.lit(interval_micros))


def period_start(timestamp: Column | str, interval_micros: int) -> Column:
    """Return the start of the time bucket of width ``interval_micros`` that contains ``timestamp``."""
    return F.timestamp_micros(
        floor_to_multiple(F.unix_micros(timestamp), interval_micros)
    )


def time_bucket_index(timestamp: Column | str, interval_micros: int) -> Column:
    """Return the index of the timestamp's bucket of width ``interval_micros``. Bucket 0 starts at the Unix epoch."""
    return F.call_function(
        "div",
        floor_to_multiple(F.unix_micros(timestamp), interval_micros),
        F.lit(interval_micros),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)
