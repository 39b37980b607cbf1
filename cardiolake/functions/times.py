"""Date and time expressions. Timestamps are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_timestamp(time: Column) -> Column:
    """Format a timestamp as ISO 8601 (``2025-01-31T09:00:00.120000``), omitting fractional seconds when zero."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, len("2025-01-31T09:00:00.120000"), "0")
    ).otherwise(text)


def as_utc(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(timestamp)


def utc_now() -> Column:
    """Return the current UTC time, which is constant per query or micro-batch and stable across micro-batch replays."""
    return as_utc(F.current_timestamp())


def week_start(time: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(time.cast("date"), "week")


def period_start(time: str, duration: str) -> Column:
    """Return the start of the tumbling window (e.g. ``1 hour``) for a timestamp. Rows where it is null are dropped."""
    return F.window(time, duration)["start"]


def interval_literal(duration: str) -> Column:
    """Build an interval literal from a string such as ``5 minutes``."""
    return F.expr(f"INTERVAL {duration}")


def to_microseconds(interval: Column) -> Column:
    """Convert a day-time interval to microseconds without losing precision."""
    return (interval.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
