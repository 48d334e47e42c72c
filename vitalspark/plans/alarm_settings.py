"""How many alarms other limits and delays would have given, from the recorded vital signs.

Limits are nested: a reading beyond a strict limit is beyond all milder ones. Each reading therefore
has a depth, the number of limits it is beyond, and runs begin and end only where the depth changes.
Rows are copied for the limits crossed there, not for every reading and limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators.sequences import BUCKET, GROUP, partition_for_sequences, with_neighbors
from vitalspark.plans.vitals import LABELLED_CTE, labelled_numerics
from vitalspark.sources.warehouse import open_warehouse

#: Limits tried, from mild to strict: a low alarm for saturation, a high one for heart rate.
SPO2_BELOW, HR_ABOVE = list(range(94, 79, -1)), list(range(100, 161, 5))
DELAYS_S = [0, 60, 600]


def runs_beyond(readings: DataFrame, limits: dict[str, tuple[bool, list[int]]]) -> DataFrame:
    """``readings(patient_id, sub_label, ts, value)`` to one row per run of consecutive readings beyond a
    limit: ``patient_id``, ``sub_label``, ``limit_value``, ``begin`` and ``end`` (instants of its first and last reading).

    ``limits`` has for each signal whether high values alarm, and its limits from mild to strict; a value
    equal to a limit isn't beyond it. Readings of one instant count once, with their greatest value.
    """
    def by_signal(of) -> Column:
        return F.coalesce(*[F.when(F.col("sub_label") == s, of(high, F.array(*map(F.lit, steps)))) for s, (high, steps) in limits.items()])

    rows = partition_for_sequences(readings.where(F.col("sub_label").isin(list(limits))), ["patient_id", "sub_label"], "ts")
    rows = rows.groupBy(GROUP, BUCKET, "patient_id", "sub_label", "ts").agg(F.max("value").alias("value"))
    depth = by_signal(lambda high, steps: F.size(F.filter(
        steps, lambda x: (F.col("value") > x) if high else (F.col("value") < x))))
    near = with_neighbors(rows.withColumn("depth", depth), ["patient_id", "sub_label"], "ts", ["depth"], following=True)

    def crossed(side: str, ends: bool) -> Column:
        outside = F.coalesce(F.col(side), F.lit(0))
        steps = F.when(F.col("depth") > outside, F.sequence(outside + 1, F.col("depth"))).otherwise(F.array().cast("array<int>"))
        return F.transform(steps, lambda x: F.struct(x.alias("step"), F.lit(ends).alias("ends")))

    edges = near.select("patient_id", "sub_label", "ts", F.explode(F.concat(
        crossed("prev_depth", False), crossed("next_depth", True))).alias("edge")).select("patient_id", "sub_label", "ts", "edge.*")
    # Begins and ends of one limit take turns, so the edge after a begin is the end of its run.
    pairs = with_neighbors(edges, ["patient_id", "sub_label", "step"], "ts", ["ends"], previous=False, following=True)
    limit = by_signal(lambda _, steps: F.element_at(steps, F.col("step")))
    return pairs.where(~F.col("ends")).select("patient_id", "sub_label", limit.alias("limit_value"),
                                              F.col("ts").alias("begin"), F.col("next_ts").alias("end"))


def alarms_by_setting(readings: DataFrame, limits: dict[str, tuple[bool, list[int]]], delays_s: list[int]) -> DataFrame:
    """Alarms and patients with any, for each limit and delay, also for those that give none. A run
    beyond the limit alarms once if it lasts at least the delay."""
    lasted = F.unix_micros("end") - F.unix_micros("begin")
    by_patient = runs_beyond(readings, limits).groupBy("sub_label", "limit_value", "patient_id").agg(
        *[F.count_if(lasted >= d * 1_000_000).alias(f"after_{d}") for d in delays_s])
    found = by_patient.select("sub_label", "limit_value", F.explode(F.array(*[
        F.struct(F.lit(d).alias("delay_s"), F.col(f"after_{d}").alias("n")) for d in delays_s])).alias("x")) \
        .groupBy("sub_label", "limit_value", "x.delay_s").agg(F.sum("x.n").alias("alarms"), F.count_if(F.col("x.n") > 0).alias("patients"))
    settings = readings.sparkSession.createDataFrame(
        [(s, x, d) for s, (_, steps) in limits.items() for x in steps for d in delays_s], "sub_label string, limit_value int, delay_s int")
    none = F.lit(0).cast("long")
    return settings.join(found, ["sub_label", "limit_value", "delay_s"], "left").select(
        "sub_label", "limit_value", "delay_s", F.coalesce("alarms", none).alias("alarms"), F.coalesce("patients", none).alias("patients"))


def alarm_limit_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms that lower saturation limits, higher heart-rate limits and longer delays would have given."""
    value = F.col("value")
    plausible = (value > 0) & F.when(F.col("sub_label") == "HR", value < 300).otherwise(value <= 100)
    readings = labelled_numerics(open_warehouse(spark, data_dir), sub_labels=["SpO2", "HR"]).where(plausible)
    return alarms_by_setting(readings, {"SpO2": (False, SPO2_BELOW), "HR": (True, HR_ABOVE)}, DELAYS_S)


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

ALARM_LIMIT_TUNING_SQL = LABELLED_CTE + """,
r AS (SELECT patient_id, sub_label, ts, max(value) AS value FROM lab
      WHERE value > 0 AND (sub_label = 'SpO2' AND value <= 100 OR sub_label = 'HR' AND value < 300) GROUP BY ALL),
l AS (SELECT 'SpO2' AS sub_label, unnest(range(80, 95)) AS x UNION ALL SELECT 'HR', unnest(range(100, 161, 5))),
b AS (SELECT r.*, x, CASE sub_label WHEN 'HR' THEN value > x ELSE value < x END AS beyond FROM r JOIN l USING (sub_label)),
n AS (SELECT *, count(*) FILTER (WHERE NOT beyond) OVER (PARTITION BY patient_id, sub_label, x ORDER BY ts) AS run FROM b),
g AS (SELECT patient_id, sub_label, x, epoch_us(max(ts)) - epoch_us(min(ts)) AS us FROM n WHERE beyond
      GROUP BY patient_id, sub_label, x, run)
SELECT l.sub_label, CAST(l.x AS INTEGER) AS limit_value, CAST(d AS INTEGER) AS delay_s, count(g.us) AS alarms,
       count(DISTINCT CASE WHEN g.us IS NOT NULL THEN coalesce(g.patient_id, '') END) AS patients
FROM l CROSS JOIN (SELECT unnest([0, 60, 600]) AS d) LEFT JOIN g ON g.sub_label = l.sub_label AND g.x = l.x AND us >= d * 1000000
GROUP BY ALL
"""
