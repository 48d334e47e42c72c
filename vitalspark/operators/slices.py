"""Running a user function on every time slice of a range.

The rows of all slices are read by one Spark plan; each slice is cut further by a key (the
patient by default) so no group grows with the archive: a slice of one patient is bounded
by how fast a monitor records. The function receives the group's rows as a pandas frame,
with the slice bounds, and returns rows of a declared schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.time import Instant, in_window, micros, slice_index, to_instant
from vitalspark.operators.sequences import tasks_for


def apply_per_slice(df: DataFrame, begin: Instant, end: Instant, interval: dt.timedelta,
                    fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                    by: tuple[str, ...] = ("patient_id",)) -> DataFrame:
    """Call ``fn`` on the rows of each (slice, ``by``) group of ``[begin, end)`` and return
    the union of its results. ``fn`` sees ``slice_begin`` and ``slice_end`` columns; it is
    not called for empty groups. Slices are anchored at ``begin``; the last one ends at ``end``.
    """
    if interval <= dt.timedelta(0):
        raise ValueError("slice interval must be positive")
    width = interval // dt.timedelta(microseconds=1)
    start_us, end_us = micros(begin), micros(to_instant(end))
    idx = slice_index("ts", begin, interval)
    lo = F.timestamp_micros(F.lit(start_us) + idx * F.lit(width))
    hi = F.timestamp_micros(F.least(F.lit(start_us) + (idx + 1) * F.lit(width), F.lit(end_us)))
    sliced = (df.where(in_window("ts", begin, end))
              .withColumn("slice_begin", lo).withColumn("slice_end", hi))
    spread = sliced.repartition(*tasks_for(sliced, df.count()), "slice_begin", *by)
    return spread.groupBy("slice_begin", *by).applyInPandas(fn, schema)
