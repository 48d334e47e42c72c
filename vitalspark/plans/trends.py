"""Clinical measures over time: warning scores, pressure burden, a regular grid, waveform pressure.

Each starts from the values labelled by the definition in force at their time, as the
reports of :mod:`vitalspark.plans.vitals` do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, seconds_between
from vitalspark.operators.definitions import wave_definitions_at_latest_stamp
from vitalspark.operators.sequences import BUCKET, tasks_for, with_neighbors
from vitalspark.operators.waves import unfold_chunks
from vitalspark.plans.vitals import LABELLED_CTE, instant_readings, labelled_numerics
from vitalspark.plans.waves import DECODED_CTES, SAMPLE_VALUE
from vitalspark.sources.warehouse import Warehouse, open_warehouse

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

#: Points of the early-warning score by signal: (upper bound, points) in order, then the
#: points above the last bound.
WARNING_POINTS = {
    "rr": ([(8, 3), (11, 1), (20, 0), (24, 2)], 3),
    "spo2": ([(91, 3), (93, 2), (95, 1)], 0),
    "sbp": ([(90, 3), (100, 2), (110, 1), (219, 0)], 3),
    "hr": ([(40, 3), (50, 1), (90, 0), (110, 1), (130, 2)], 3),
    "temp": ([(35, 3), (36, 1), (38, 0), (39, 1)], 2),
}

#: Measurements behind each signal of the score; cuff and arterial pressure count together.
WARNING_SIGNALS = {"rr": ["RR"], "spo2": ["SpO2"], "sbp": ["ABPs", "NBPs"], "hr": ["HR"], "temp": ["Tcore"]}

GRID_SIGNALS = ["HR", "SpO2", "RR", "ABPm"]


def distinct_readings(wh: Warehouse, sub_labels: list[str]) -> DataFrame:
    """Labelled values of some measurements, exact repeats once. Other measurements are dropped
    before the repeats are sought, so they are never shuffled."""
    return (labelled_numerics(wh, sub_labels=sub_labels)
            .dropDuplicates(["ts", "numeric_id", "patient_id", "value"]))


def lower_median(sub_labels: list[str]) -> Column:
    """Median ``value`` of the rows with one of ``sub_labels``, the lower middle one for an even
    count. Spark counts rows by value on the map side, so memory grows with distinct values."""
    listed = ", ".join(f"'{s}'" for s in sub_labels)
    return F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CAST(value AS DOUBLE)) "
                  f"FILTER (WHERE sub_label IN ({listed}))")


def _points(median: str, bounds: list[tuple[int, int]], above: int) -> Column:
    points = F.when(F.col(median).isNull(), F.lit(None))
    for bound, value in bounds:
        points = points.when(F.col(median) <= bound, F.lit(value))
    return points.otherwise(F.lit(above)).cast("int")


def early_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-warning score per patient and hour from the hour's median breathing rate, saturation,
    systolic pressure, pulse and temperature. Signals without values have NULL points."""
    wh = open_warehouse(spark, data_dir)
    rows = distinct_readings(wh, [s for subs in WARNING_SIGNALS.values() for s in subs])
    medians = rows.groupBy("patient_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        *[lower_median(subs).alias(name) for name, subs in WARNING_SIGNALS.items()])
    points = {name: f"{name}_points" for name in WARNING_POINTS}
    scored = medians.select("patient_id", "hour", *[
        _points(name, *WARNING_POINTS[name]).alias(column) for name, column in points.items()])
    score, signals = F.lit(0), F.lit(0)
    for column in points.values():
        score = score + F.coalesce(F.col(column), F.lit(0))
        signals = signals + F.col(column).isNotNull().cast("int")
    return scored.select("*", score.alias("score"), signals.alias("signals"))


def hypotension_burden(spark: SparkSession, data_dir: str, threshold: float = 65.0,
                       longest_s: float = 600.0) -> DataFrame:
    """Time and depth of mean arterial pressure below ``threshold`` per patient. A reading lasts
    until the next one, at most ``longest_s`` seconds; the last one lasts no time."""
    wh = open_warehouse(spark, data_dir)
    positive = labelled_numerics(wh, sub_labels=["ABPm"]).where(F.col("value") > 0)
    readings = with_neighbors(instant_readings(positive, "ABPm", for_sequences=True), ["patient_id"], "ts", [],
                              previous=False, following=True)
    lasts = F.least(F.coalesce(seconds_between(F.col("next_ts"), F.col("ts")), F.lit(0.0)), F.lit(longest_s))
    low = F.col("value") < threshold
    depth = F.lit(threshold) - F.col("value").cast("double")
    totals = readings.withColumn("_s", lasts).groupBy("patient_id").agg(
        F.sum("_s").alias("observed_s"),
        F.sum(F.when(low, F.col("_s")).otherwise(0.0)).alias("below_s"),
        F.sum(F.when(low, depth * F.col("_s") / 60).otherwise(0.0)).alias("burden"))
    return totals.withColumn("mean_depth", F.when(F.col("observed_s") > 0, F.col("burden") / (F.col("observed_s") / 60)))


def vitals_minute_grid(spark: SparkSession, data_dir: str, carry_minutes: int = 10) -> DataFrame:
    """Vital signs at every whole minute, the last value carried on for ``carry_minutes``.

    Only the latest reading between two grid minutes can be carried, and it reaches exactly the
    next ``carry_minutes`` minutes. Readings are placed in each hour that they reach and shuffled
    once, on (patient, hour); both aggregations run on that partitioning.
    """
    wh = open_warehouse(spark, data_dir)
    first = F.ceil(F.unix_micros("ts") / F.lit(MICROS_PER_MINUTE)).cast("long")
    per_hour = MICROS_PER_HOUR // MICROS_PER_MINUTE
    readings = labelled_numerics(wh, sub_labels=GRID_SIGNALS).select(
        "patient_id", "sub_label", F.struct("ts", "value").alias("_r"), first.alias("_first"))
    placed = (readings.withColumn(BUCKET, F.explode(F.sequence(
        F.floor(F.col("_first") / per_hour), F.floor((F.col("_first") + carry_minutes - 1) / per_hour))))
        .repartition(*tasks_for(readings, wh.numeric_values.count()), "patient_id", BUCKET))
    latest = placed.groupBy("patient_id", BUCKET, "_first").agg(
        *[F.max(F.when(F.col("sub_label") == s, F.col("_r"))).alias(s) for s in GRID_SIGNALS])
    reached = latest.withColumn("_minute", F.explode(F.sequence(
        F.greatest(F.col("_first"), F.col(BUCKET) * per_hour),
        F.least(F.col("_first") + carry_minutes - 1, F.col(BUCKET) * per_hour + per_hour - 1))))
    grid = reached.groupBy("patient_id", BUCKET, "_minute").agg(*[F.max(s).alias(s) for s in GRID_SIGNALS])
    return grid.select("patient_id", F.timestamp_micros(F.col("_minute") * MICROS_PER_MINUTE).alias("minute"),
                       *[F.col(f"{s}.value").alias(s) for s in GRID_SIGNALS])


def map_from_waveform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arterial pressure per patient and minute from the arterial waveform, beside the median
    of the monitor's own figures. Samples are shuffled once, on (patient, minute)."""
    wh = open_warehouse(spark, data_dir)
    chunks = wave_definitions_at_latest_stamp(wh.wave_chunks.where(F.octet_length("samples") >= 2), wh.wave_defs)
    samples = unfold_chunks(chunks.where(F.col("label") == "ABP"), ["patient_id"])
    by_instant = (samples.withColumn("minute", F.date_trunc("minute", "ts")).repartition("patient_id", "minute")
                  .groupBy("patient_id", "minute", "ts").agg(F.max("value").alias("value")))
    waves = by_instant.groupBy("patient_id", "minute").agg(
        F.count(F.lit(1)).alias("samples"), F.avg(F.col("value").cast("double")).alias("wave_map"))
    monitor = (distinct_readings(wh, ["ABPm"]).groupBy("patient_id", F.date_trunc("minute", "ts").alias("minute"))
               .agg(lower_median(["ABPm"]).cast("float").alias("monitor_map")))
    return waves.join(monitor, ["patient_id", "minute"], "left")


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

EARLY_WARNING_SCORES_SQL = LABELLED_CTE + """,
d AS (SELECT DISTINCT ts, numeric_id, patient_id, value, sub_label FROM lab),
m AS (
  SELECT patient_id, date_trunc('hour', ts) AS hour,
         quantile_disc(value, 0.5) FILTER (WHERE sub_label = 'RR') AS rr,
         quantile_disc(value, 0.5) FILTER (WHERE sub_label = 'SpO2') AS spo2,
         quantile_disc(value, 0.5) FILTER (WHERE sub_label IN ('ABPs', 'NBPs')) AS sbp,
         quantile_disc(value, 0.5) FILTER (WHERE sub_label = 'HR') AS hr,
         quantile_disc(value, 0.5) FILTER (WHERE sub_label = 'Tcore') AS t
  FROM d WHERE sub_label IN ('RR', 'SpO2', 'ABPs', 'NBPs', 'HR', 'Tcore') GROUP BY ALL
),
p AS (
  SELECT patient_id, hour,
    CASE WHEN rr IS NULL THEN NULL WHEN rr <= 8 THEN 3 WHEN rr <= 11 THEN 1 WHEN rr <= 20 THEN 0 WHEN rr <= 24 THEN 2 ELSE 3 END AS rr_points,
    CASE WHEN spo2 IS NULL THEN NULL WHEN spo2 <= 91 THEN 3 WHEN spo2 <= 93 THEN 2 WHEN spo2 <= 95 THEN 1 ELSE 0 END AS spo2_points,
    CASE WHEN sbp IS NULL THEN NULL WHEN sbp <= 90 THEN 3 WHEN sbp <= 100 THEN 2 WHEN sbp <= 110 THEN 1 WHEN sbp <= 219 THEN 0 ELSE 3 END AS sbp_points,
    CASE WHEN hr IS NULL THEN NULL WHEN hr <= 40 THEN 3 WHEN hr <= 50 THEN 1 WHEN hr <= 90 THEN 0 WHEN hr <= 110 THEN 1 WHEN hr <= 130 THEN 2 ELSE 3 END AS hr_points,
    CASE WHEN t IS NULL THEN NULL WHEN t <= 35 THEN 3 WHEN t <= 36 THEN 1 WHEN t <= 38 THEN 0 WHEN t <= 39 THEN 1 ELSE 2 END AS temp_points
  FROM m
)
SELECT *, coalesce(rr_points, 0) + coalesce(spo2_points, 0) + coalesce(sbp_points, 0) + coalesce(hr_points, 0)
          + coalesce(temp_points, 0) AS score,
       (rr_points IS NOT NULL)::INT + (spo2_points IS NOT NULL)::INT + (sbp_points IS NOT NULL)::INT
          + (hr_points IS NOT NULL)::INT + (temp_points IS NOT NULL)::INT AS signals
FROM p
"""

HYPOTENSION_BURDEN_SQL = LABELLED_CTE + """,
r AS (SELECT patient_id, ts, max(value)::DOUBLE AS v FROM lab WHERE sub_label = 'ABPm' AND value > 0 GROUP BY ALL),
s AS (SELECT *, least(600.0, coalesce((epoch_us(lead(ts) OVER (PARTITION BY patient_id ORDER BY ts)) - epoch_us(ts)) / 1e6, 0.0)) AS s FROM r),
t AS (SELECT patient_id, sum(s) AS observed_s, coalesce(sum(s) FILTER (WHERE v < 65), 0) AS below_s,
             coalesce(sum((65 - v) * s / 60) FILTER (WHERE v < 65), 0) AS burden FROM s GROUP BY patient_id)
SELECT *, CASE WHEN observed_s > 0 THEN burden / (observed_s / 60) END AS mean_depth FROM t
"""

VITALS_MINUTE_GRID_SQL = LABELLED_CTE + """,
k AS (SELECT DISTINCT patient_id, ts, value, sub_label FROM lab WHERE sub_label IN ('HR', 'SpO2', 'RR', 'ABPm')),
g AS (
  SELECT patient_id, sub_label, ts, value,
         unnest(generate_series(date_trunc('minute', ts), ts + INTERVAL 10 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM k
),
h AS (SELECT * FROM g WHERE ts <= minute AND ts > minute - INTERVAL 10 MINUTE
      QUALIFY row_number() OVER (PARTITION BY patient_id, sub_label, minute ORDER BY ts DESC, value DESC) = 1)
SELECT patient_id, minute, max(value) FILTER (WHERE sub_label = 'HR') AS "HR",
       max(value) FILTER (WHERE sub_label = 'SpO2') AS "SpO2", max(value) FILTER (WHERE sub_label = 'RR') AS "RR",
       max(value) FILTER (WHERE sub_label = 'ABPm') AS "ABPm"
FROM h GROUP BY patient_id, minute
"""

# Chunks with every definition of their wave at the latest stamp, decoded to samples.
SAMPLES_AT_LATEST_STAMP = """
pairs AS (
  SELECT c.ts, c.patient_id, c.samples, d.* EXCLUDE (ts, wave_id)
  FROM (SELECT *, row_number() OVER () AS rid FROM wave_chunks WHERE samples IS NOT NULL) c
  JOIN wave_defs d ON c.wave_id = d.wave_id AND d.ts <= c.ts
  QUALIFY rank() OVER (PARTITION BY c.rid ORDER BY d.ts DESC) = 1
)""" + DECODED_CTES

MAP_FROM_WAVEFORM_SQL = LABELLED_CTE + "," + SAMPLES_AT_LATEST_STAMP + f""",
i AS (SELECT patient_id, ts, max({SAMPLE_VALUE}) AS v FROM samples WHERE label = 'ABP' GROUP BY patient_id, ts),
w AS (SELECT patient_id, date_trunc('minute', ts) AS minute, count(*) AS samples, avg(v::DOUBLE) AS wave_map FROM i GROUP BY ALL),
d AS (SELECT DISTINCT ts, numeric_id, patient_id, value FROM lab WHERE sub_label = 'ABPm'),
m AS (SELECT patient_id, date_trunc('minute', ts) AS minute, quantile_disc(value, 0.5) AS monitor_map FROM d GROUP BY ALL)
SELECT patient_id, minute, samples, wave_map, monitor_map FROM w LEFT JOIN m USING (patient_id, minute)
"""
