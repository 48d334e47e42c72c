"""Shared parameters and argument handling of the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Review window used when a job is run without one: two days of the archive, [begin, end).
DEFAULT_BEGIN = "2031-02-10 00:00:00"
DEFAULT_END = "2031-02-12 00:00:00"

#: Vital signs shown side by side in the wide numerics report, in column order.
WIDE_SUB_LABELS = ["HR", "SpO2", "Pulse", "RR", "ABPs"]

#: Waveform channels of the wide waveform report, in request order.
WIDE_CHANNELS = ["II", "ABP", "Pleth"]


def as_list(arg: str | Iterable[str] | None) -> list[str] | None:
    """``None``, ``""`` and ``[]`` all mean "no filter"; a single value becomes a list."""
    if arg is None or arg == "":
        return None
    if isinstance(arg, str):
        return [arg]
    items = list(arg)
    return items or None


def member_of(column: str, arg: str | Iterable[str] | None) -> Column:
    """Equality or ``IN`` filter; no filter when the argument is empty (``isin([])`` would match nothing)."""
    items = as_list(arg)
    if items is None:
        return F.lit(True)
    if len(items) == 1:
        return F.col(column) == F.lit(items[0])
    return F.col(column).isin(items)


def is_measured(value: str = "value") -> Column:
    """A numeric value that is neither NULL nor NaN."""
    return F.col(value).isNotNull() & ~F.isnan(F.col(value))
