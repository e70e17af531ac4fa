"""Time expressions. Event times are epoch milliseconds; the session zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
HOUR_MS = 3_600_000


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms: str | Column, whole_seconds: bool = False) -> Column:
    """Epoch milliseconds to a timestamp, optionally floored to whole seconds."""
    ts = F.timestamp_millis(as_col(ms))
    return F.date_trunc("second", ts) if whole_seconds else ts


def bucket_start_ms(ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms`` (non-negative remainder)."""
    m = as_col(ms)
    return m - F.pmod(m, F.lit(size_ms))


def render_seconds(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC)."""
    return F.date_format(as_col(ts), "yyyy-MM-dd HH:mm:ss")


def render_with_fraction(ms: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f``: milliseconds with trailing zeros removed, at least one digit."""
    m = as_col(ms)
    digits = F.regexp_replace(F.lpad(F.pmod(m, F.lit(1000)).cast("string"), 3, "0"), "0+$", "")
    frac = F.when(digits == "", F.lit("0")).otherwise(digits)
    return F.concat(render_seconds(F.timestamp_millis(m)), F.lit("."), frac)
