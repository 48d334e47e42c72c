"""Trace an infection: who could have caught it in a shared ward, directly or through others.

Exposure spreads in steps, one passing from patient to patient each. In a step the stretches that
exposed patients spent in a unit are laid beside everybody's: somebody is reached when they come
into a unit where an exposed patient is, or when one comes to them. Both moments follow from the
order of arrivals and departures alone, so patients are never paired. A unit's record is split
by day; one row a day carries on who is still there and who comes next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_DAY, Instant, micros
from vitalspark.operators.sequences import with_neighbors
from vitalspark.sources.tables import stage, unstage
from vitalspark.sources.warehouse import Warehouse, open_warehouse


def unit_stretches(wh: Warehouse) -> DataFrame:
    """``patient_id``, ``unit``, ``start`` and ``end`` (microseconds): from each status with a unit to the
    patient's next one."""
    status = wh.patient_log.where(F.col("clinical_unit").isNotNull()) \
        .groupBy("patient_id", "ts").agg(F.max("clinical_unit").alias("unit"))
    return with_neighbors(status, ["patient_id"], "ts", [], previous=False, following=True) \
        .where(F.col("next_ts").isNotNull()) \
        .select("patient_id", "unit", F.unix_micros("ts").alias("start"), F.unix_micros("next_ts").alias("end"))


def first_meetings(stretches: DataFrame, exposed: DataFrame) -> DataFrame:
    """``patient_id`` and ``at``, when each patient is first together with one of ``exposed(patient_id,
    exposed_at)`` after that one's exposure."""
    carried = stretches.join(exposed, "patient_id").where(F.col("end") > F.col("exposed_at")) \
        .select(F.lit(None).cast("string").alias("patient_id"), "unit",
                F.greatest("start", "exposed_at").alias("start"), "end", F.lit(True).alias("carries"))
    rows = carried.unionByName(stretches.withColumn("carries", F.lit(False))) \
        .withColumn("day", F.floor(F.col("start") / MICROS_PER_DAY))
    leaves, comes = F.when(F.col("carries"), F.col("end")), F.when(F.col("carries"), F.col("start"))
    days = Window.partitionBy("unit").orderBy("day")
    edges = rows.groupBy("unit", "day").agg(F.max(leaves).alias("leaves"), F.min(comes).alias("comes")).select(
        "unit", "day", F.max("leaves").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("comes").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    day = Window.partitionBy("unit", "day").orderBy("start")
    met = rows.select("*", F.max(leaves).over(day.rangeBetween(Window.unboundedPreceding, 0)).alias("there_until"),
                      F.min(comes).over(day.rangeBetween(0, Window.unboundedFollowing)).alias("next_comes")) \
        .where(~F.col("carries")).join(edges, ["unit", "day"])
    following = F.least("next_comes", "after")
    at = F.when(F.greatest("there_until", "before") > F.col("start"), F.col("start")) \
        .when(following < F.col("end"), following)
    return met.select("patient_id", at.alias("at")).where(F.col("at").isNotNull()).groupBy("patient_id").agg(F.min("at").alias("at"))


def trace(stretches: DataFrame, unit: str, begin: int, end: int) -> DataFrame:
    """Everybody whom exposure in ``unit`` between ``begin`` and ``end`` can reach: ``patient_id``,
    ``exposed_at``, ``clinical_unit`` (where they were then) and ``hops``, the fewest passings."""
    stretches = stage(stretches, "stretches")
    at_source = (F.col("unit") == unit) & (F.col("start") < end) & (F.col("end") > begin)
    exposed = stage(stretches.where(at_source).groupBy("patient_id").agg(
        F.min(F.greatest("start", F.lit(begin))).alias("exposed_at")).withColumn("hops", F.lit(0)), "exposed")
    hops = 0
    while True:
        hops += 1
        met = first_meetings(stretches, exposed)
        reached = exposed.join(met, "patient_id", "full").select(
            "patient_id", F.least("exposed_at", "at").alias("exposed_at"), F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.coalesce(F.col("at") < F.col("exposed_at"), F.col("exposed_at").isNull()).alias("news"))
        reached = stage(reached, "exposed")
        news = reached.where("news").limit(1).count()
        unstage(exposed)
        exposed = reached.drop("news")
        if not news:
            break
    there = (F.col("start") <= F.col("exposed_at")) & (F.col("exposed_at") < F.col("end"))
    return exposed.join(stretches, "patient_id").where(there).select(
        "patient_id", F.timestamp_micros("exposed_at").alias("exposed_at"), F.col("unit").alias("clinical_unit"), "hops")


def ward_contacts(spark: SparkSession, data_dir: str, unit: str = "ICU-B", begin: Instant = "2031-02-10",
                  end: Instant = "2031-02-17") -> DataFrame:
    """Who could have caught an infection that was in ``unit`` from ``begin`` to before ``end``."""
    return trace(unit_stretches(open_warehouse(spark, data_dir)), unit, micros(begin), micros(end))
