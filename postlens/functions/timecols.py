"""UTC calendar columns computed from epoch microseconds.

They do not depend on the session time zone, so a job gives the same days and
hours wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    us = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(us.cast("bigint"))


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (floored; negative when reversed)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")


def interval_stamp(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned tumbling interval of ``seconds`` holding ``ts``, minus 1 ms."""
    width = seconds * 1_000_000
    start = F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width)
    return F.timestamp_micros((start + F.lit(width - 1000)).cast("bigint"))
