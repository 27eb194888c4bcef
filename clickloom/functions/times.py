"""Calendar arithmetic on timezone-naive timestamps, independent of the session time zone."""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reference timestamp for the lookback windows of the standard reports.
DEFAULT_ANCHOR = datetime(2024, 12, 30, 23, 47, 12)


def subtract_months(anchor: datetime, months: int = 1) -> datetime:
    """Subtract calendar months, clamping the day to the last day of the resulting month."""
    year, month = divmod(anchor.year * 12 + anchor.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return anchor.replace(year=year, month=month + 1, day=min(anchor.day, last_day))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def event_date() -> Column:
    return F.col("event_ts").cast("date").alias("event_date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock difference in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def floor_minutes(ts: Column, minutes: int) -> Column:
    """Round ``ts`` down to the start of its ``minutes``-long bucket, with buckets aligned to midnight."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def to_utc_instant(ts: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC, since watermarks require an instant."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), ts)
    )
