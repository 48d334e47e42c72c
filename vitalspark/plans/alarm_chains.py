"""Alarms that often follow one another in the same order.

Sequences grow by one alarm at a time. Of each sequence only the moments at which it can end are
kept for each patient: the next alarm depends on nothing else. A sequence can't occur for more
patients than the one it grew from, so those below the limit are given up at once.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.sources.tables import stage
from vitalspark.sources.warehouse import Warehouse, open_warehouse


def typed_alarms(wh: Warehouse) -> DataFrame:
    """``patient_id``, ``at`` (microseconds) and ``type`` ('source/code') of every alarm with both."""
    alarms = wh.alert_rows.where(F.col("alert_id").isNotNull()).groupBy("alert_id").agg(
        F.max("patient_id").alias("patient_id"), F.min("ts").alias("begin"), F.max("source").alias("source"), F.max("code").alias("code"))
    return alarms.where(F.col("source").isNotNull() & F.col("code").isNotNull()).select(
        "patient_id", F.unix_micros("begin").alias("at"), F.concat_ws("/", "source", "code").alias("type")).distinct()


def frequent_chains(alarms: DataFrame, within: int, least: int = 2, share: float = 0.05) -> DataFrame:
    """Sequences of two and more types that occur for at least ``least`` patients and a ``share`` of all
    who have alarms: ``sequence``, ``patients`` and ``share``. Each alarm begins after the one before,
    by at most ``within`` microseconds."""
    alarms = stage(alarms.withColumn("slot", F.floor(F.col("at") / within)), "alarms")
    total = alarms.select("patient_id").distinct().count()
    least = max(least, math.ceil(share * total - 1e-9))
    # An alarm is looked for in its own slot of time and in the one after the alarm that it follows.
    following = alarms.select(F.col("patient_id").alias("who"), F.col("at").alias("next_at"), F.col("type").alias("next_type"),
                              F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("next_slot"))
    after = (F.col("patient_id") == F.col("who")) & (F.col("slot") == F.col("next_slot")) \
        & (F.col("next_at") > F.col("at")) & (F.col("next_at") <= F.col("at") + within)
    ends = alarms.select("patient_id", F.array("type").alias("sequence"), "at", "slot")
    found = []
    while True:
        longer = stage(ends.join(following, after).select(
            "patient_id", F.concat("sequence", F.array("next_type")).alias("sequence"), F.col("next_at").alias("at"),
            F.floor(F.col("next_at") / within).alias("slot")).distinct(), "chains")
        frequent = stage(longer.select("patient_id", "sequence").distinct().groupBy("sequence").agg(F.count("*").alias("patients"))
                         .where(F.col("patients") >= least), "frequent")
        found.append(frequent)
        if not frequent.limit(1).count():
            break
        ends = longer.join(frequent.select("sequence"), "sequence", "left_semi")
    return reduce(DataFrame.union, found).withColumn("share", F.col("patients") / F.lit(max(total, 1)))


def alarm_sequences(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Sequences of alarms, each within an hour of the one before, that at least 5 % of the patients have."""
    return frequent_chains(typed_alarms(open_warehouse(spark, data_dir)), minutes * 60_000_000)
