"""Time helpers for timestamp_ntz columns (UTC wall clock, no zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz value, independent of session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, keeping the microsecond fraction."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def time_bucket(col: Column | str, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``col``."""
    return F.floor(epoch_micros(col) / F.lit(bucket_seconds * 1_000_000))


def year_range(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar year ``year`` (a sargable range the scan can push down)."""
    c = F.col(col) if isinstance(col, str) else col
    lo = F.expr(f"TIMESTAMP_NTZ'{year:04d}-01-01 00:00:00'")
    hi = F.expr(f"TIMESTAMP_NTZ'{year + 1:04d}-01-01 00:00:00'")
    return (c >= lo) & (c < hi)
