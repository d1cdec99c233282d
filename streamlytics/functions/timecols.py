"""Time and money helpers: epoch milliseconds, exact floor division, window bounds, cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value, divisor: int) -> Column:
    """Exact integer floor division (rounds toward minus infinity, no doubles)."""
    value = _col(value)
    if divisor == 1:
        return value.cast("long")
    return F.floor(value.cast("decimal(20,0)") / F.lit(divisor)).cast("long")


def floor_to(value, size: int, offset: int = 0) -> Column:
    """Largest ``start`` with ``start <= value`` and ``start = offset (mod size)``."""
    value = _col(value)
    return value - F.pmod(value - F.lit(offset), F.lit(size))


def epoch_ms(ts) -> Column:
    """Timestamp to epoch milliseconds, flooring sub-millisecond parts."""
    return F.unix_millis(_col(ts))


def ms_to_ts(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), 86_400_000_000).cast("int"))


def utc_date_of_ms(ms) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(floor_div(_col(ms), MS_PER_DAY).cast("int"))


def cents(price) -> Column:
    """A price with at most two decimals as exact integer cents."""
    return F.round(_col(price) * 100).cast("long")
