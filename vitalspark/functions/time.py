"""Time axis helpers: windows, slices and exact microsecond arithmetic.

All instants are ``TimestampType`` on a UTC session; arithmetic goes through
``unix_micros`` so sample times and durations are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = str | dt.datetime

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_instant(value: Instant) -> dt.datetime:
    """Parse an ISO text or datetime as a UTC instant; naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: Instant) -> Column:
    """A timestamp literal for ``value`` (pushed down to Parquet as a filter)."""
    return F.lit(to_instant(value)).cast("timestamp")


def micros(value: Instant) -> int:
    instant = to_instant(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (instant - epoch) // dt.timedelta(microseconds=1)


def in_window(ts: Column | str, begin: Instant | None, end: Instant | None) -> Column:
    """Half-open ``begin <= ts < end``; a missing bound is no bound."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (ts >= ts_lit(begin))
    if end is not None:
        cond = cond & (ts < ts_lit(end))
    return cond


def in_closed(ts: Column | str, begin: Instant | None, end: Instant | None) -> Column:
    """Closed ``begin <= ts <= end``; a missing bound is no bound."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (ts >= ts_lit(begin))
    if end is not None:
        cond = cond & (ts <= ts_lit(end))
    return cond


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (NULL if either is NULL)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def slice_bounds(begin: Instant, end: Instant, interval: dt.timedelta,
                 clip: bool = True) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive slices of ``interval`` anchored at ``begin`` that cover ``[begin, end)``.

    The last slice ends at ``end`` when ``clip`` is set, otherwise it keeps its full width.
    An empty range still yields one slice. Only the bounds are computed here; the rows of
    every slice are read by one Spark plan.
    """
    if interval <= dt.timedelta(0):
        raise ValueError("slice interval must be positive")
    begin, end = to_instant(begin), to_instant(end)
    slices = []
    start = begin
    while True:
        stop = start + interval
        slices.append((start, min(stop, end) if clip and stop > end else stop))
        if stop >= end:
            return slices
        start = stop


def slice_index(ts: Column | str, begin: Instant, interval: dt.timedelta) -> Column:
    """Index of the fixed-width slice anchored at ``begin`` that holds ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = interval // dt.timedelta(microseconds=1)
    return F.floor((F.unix_micros(ts) - F.lit(micros(begin))) / F.lit(width)).cast("long")
