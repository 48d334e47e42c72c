"""Variability of the time between heartbeats, from the ECG.

The usual measures hold for normal beats only. An interval counts if a heart can beat that way and
if it is close to the interval before it: extra beats, missed beats and gaps in the record all
break that rule and would otherwise outweigh the variability itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators.sequences import with_neighbors
from vitalspark.plans.models import ecg_beats
from vitalspark.sources.warehouse import open_warehouse

#: Shortest and longest interval in milliseconds, and how far it may be from the one before.
INTERVAL_MS, CHANGE = (300.0, 2000.0), 0.2


def interval_variability(beats: DataFrame, minutes: int = 5) -> DataFrame:
    """``beats(patient_id, ts)`` to a row per patient and stretch of ``minutes`` with at least two normal
    intervals, which belong to the stretch that they end in.

    Returns ``patient_id``, ``begin``, ``n_intervals``, ``mean_ms``, ``sdnn_ms`` (sample standard deviation),
    ``rmssd_ms`` (root mean square of the changes from one interval to the next), ``pnn50`` (share of
    changes above 50 ms) and ``observed`` (share of the stretch that normal intervals cover: measures of
    stretches with a low share are less certain). Repeated beats count once.
    """
    near = with_neighbors(beats.select("patient_id", "ts").distinct(), ["patient_id"], "ts", [])
    length = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1000
    intervals = near.where(F.col("prev_ts").isNotNull()).select("patient_id", "ts", length.alias("ms"))
    ms, before = F.col("ms"), F.col("prev_ms")
    normal = with_neighbors(intervals, ["patient_id"], "ts", ["ms"]).where(
        ms.between(*INTERVAL_MS) & before.between(*INTERVAL_MS) & (F.abs(ms - before) <= CHANGE * before))
    change, span = ms - before, minutes * 60
    return normal.groupBy("patient_id", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / span) * span).alias("begin")).agg(
        F.count("*").alias("n_intervals"), F.avg("ms").alias("mean_ms"), F.stddev_samp("ms").alias("sdnn_ms"),
        F.sqrt(F.avg(change * change)).alias("rmssd_ms"), F.avg((F.abs(change) > 50).cast("int")).alias("pnn50"),
        F.least(F.sum("ms") / (1000 * span), F.lit(1.0)).alias("observed")).where(F.col("n_intervals") > 1)


def heart_rate_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variability of the heartbeat intervals of every patient in every five minutes of ECG."""
    return interval_variability(ecg_beats(open_warehouse(spark, data_dir)))
