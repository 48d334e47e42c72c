"""Vital-sign reports over the whole record.

Every report starts from measurements labelled by the definition in force at their time
(:func:`labelled_numerics`); NULL and NaN values and values without a definition are
dropped. Sequence reports use the bucketed operators of :mod:`vitalspark.operators.sequences`
so one patient's long record never sits in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_SECOND, Instant, in_window, seconds_between, ts_lit
from vitalspark.operators.definitions import numeric_definitions_asof
from vitalspark.operators.joins import join_on_keys
from vitalspark.operators.ranges import bucketed_range_join
from vitalspark.operators.reshape import pivot_max
from vitalspark.operators.sequences import (
    BUCKET,
    GROUP,
    number_runs,
    partition_for_sequences,
    trailing_window,
    with_neighbors,
)
from vitalspark.plans.common import is_measured
from vitalspark.sources.warehouse import Warehouse, open_warehouse


def labelled_numerics(wh: Warehouse, begin: Instant | None = None, end: Instant | None = None,
                      sub_labels: list[str] | None = None, distinct: bool = False) -> DataFrame:
    """Measured values with ``label`` and ``sub_label`` of the definition in force at their time.

    ``distinct`` counts exact repeated input rows once and adds their ``hour`` (see
    :func:`without_repeats`). ``sub_labels`` keeps only those measurements (compared exactly as stored).
    """
    values = without_repeats(wh.numeric_values) if distinct else wh.numeric_values
    values = values.where(is_measured() & in_window("ts", begin, end))
    out = numeric_definitions_asof(values, wh.numeric_defs)
    if sub_labels:
        out = out.where(F.col("sub_label").isin(sub_labels))
    return out


def without_repeats(values: DataFrame) -> DataFrame:
    """Measurements without exact repeats, partitioned by patient and ``hour``.

    A patient's long record spreads over many tasks, while rows that lie together stay together,
    which makes the shuffle small. Repeats are found by sorting: once the rows are partitioned,
    ``dropDuplicates`` would hold them in two hash tables at once. Like it, this turns -0.0 into 0.0.
    """
    rows = (values.withColumns({"value": F.col("value") + F.lit(0).cast("float"), "hour": F.date_trunc("hour", "ts")})
            .repartition("patient_id", "hour"))
    equal = Window.partitionBy("ts", "numeric_id", "patient_id", "hour", "value").orderBy("ts")
    return rows.withColumn("_repeated", F.lag("ts").over(equal)).where(F.col("_repeated").isNull()).drop("_repeated")


def instant_readings(labelled: DataFrame, sub_label: str, for_sequences: bool = False) -> DataFrame:
    """Per (patient, ts) the greatest value of one sub-label: one reading per instant.

    ``for_sequences`` partitions the rows by (patient, hour) first, so the sequence
    operators that follow reuse this shuffle.
    """
    rows = labelled.where(F.col("sub_label") == sub_label)
    if not for_sequences:
        return rows.groupBy("patient_id", "ts").agg(F.max("value").alias("value"))
    rows = partition_for_sequences(rows, ["patient_id"], "ts")
    return rows.groupBy(GROUP, BUCKET, "patient_id", "ts").agg(F.max("value").alias("value"))


# -- summaries ------------------------------------------------------------------------------

def hourly_vitals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly n, min, max, mean and population SD of every vital sign per patient.

    Exact repeats count once. They are removed before labelling, on rows partitioned by patient
    and hour. An hour's rows are then in one task already, so the statistics need no other shuffle,
    and a patient with many rows still spreads over as many tasks as there are hours.
    """
    distinct = labelled_numerics(open_warehouse(spark, data_dir), distinct=True)
    return distinct.groupBy("patient_id", "sub_label", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg(F.col("value").cast("double")).alias("mean_value"),
        F.stddev_pop(F.col("value").cast("double")).alias("sd_value"))


def daily_signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, sub-label and day: distinct whole seconds holding a value, first and last
    instant, and the covered share of the day.

    The per-second step is hashed by (patient, sub-label, day, second), so a patient-day of
    any size spreads over all tasks; the daily totals are then combined map-side and shuffle
    one row per group and task.
    """
    wh = open_warehouse(spark, data_dir)
    per_second = (labelled_numerics(wh).withColumn("day", F.to_date("ts"))
                  .groupBy("patient_id", "sub_label", "day", F.date_trunc("second", "ts").alias("_s"))
                  .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    return per_second.groupBy("patient_id", "sub_label", "day").agg(
        F.count(F.lit(1)).alias("seconds_covered"), F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"), (F.count(F.lit(1)) / F.lit(86400.0)).alias("coverage"))


def measurement_gaps(spark: SparkSession, data_dir: str, min_gap_s: float = 300.0) -> DataFrame:
    """Interruptions longer than ``min_gap_s`` between consecutive distinct instants of each
    patient's recording of each sub-label. Rows sharing an instant sit next to each other in
    the ordering, so each gap is found once without de-duplicating first.

    The key travels in the group column alone: the windows and the table of hour edges then need
    the same columns, so they share one scan and one shuffle."""
    wh = open_warehouse(spark, data_dir)
    keys = ["patient_id", "sub_label"]
    instants = partition_for_sequences(labelled_numerics(wh), keys, "ts").select(GROUP, BUCKET, "ts")
    seq = with_neighbors(instants, keys, "ts", [])
    gap = seconds_between(F.col("ts"), F.col("prev_ts"))
    return (seq.where(F.col("prev_ts").isNotNull() & (gap > min_gap_s))
            .select(f"{GROUP}.*", F.col("prev_ts").alias("gap_begin"),
                    F.col("ts").alias("gap_end"), gap.alias("gap_seconds")))


def latest_vitals_snapshot(spark: SparkSession, data_dir: str,
                           at: Instant = "2031-02-20 12:00:00", lookback_s: int = 3600) -> DataFrame:
    """Each patient's latest value of every sub-label at instant ``at``, if measured in the
    preceding ``lookback_s`` seconds (greatest value when several share that instant)."""
    wh = open_warehouse(spark, data_dir)
    t = ts_lit(at)
    labelled = labelled_numerics(wh).where(
        (F.col("ts") > F.timestamp_micros(F.unix_micros(t) - lookback_s * MICROS_PER_SECOND))
        & (F.col("ts") <= t))
    latest = labelled.groupBy("patient_id", "sub_label").agg(F.max(F.struct("ts", "value")).alias("_l"))
    return latest.select("patient_id", "sub_label", F.col("_l.ts").alias("value_ts"),
                         F.col("_l.value").alias("value"),
                         seconds_between(t, F.col("_l.ts")).alias("age_s"))


def shock_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart rate over arterial systolic pressure at every instant where both are positive."""
    wh = open_warehouse(spark, data_dir)
    wide = pivot_max(labelled_numerics(wh), ["ts", "patient_id"], "sub_label", "value", ["HR", "ABPs"])
    return (wide.where((F.col("HR") > 0) & (F.col("ABPs") > 0))
            .select("ts", "patient_id", F.col("HR").alias("hr"), F.col("ABPs").alias("abps"),
                    (F.col("HR").cast("double") / F.col("ABPs").cast("double")).alias("shock_index")))


def desaturation_episodes(spark: SparkSession, data_dir: str, threshold: float = 90.0,
                          min_seconds: float = 30.0) -> DataFrame:
    """Runs of consecutive plausible SpO2 readings below ``threshold`` lasting ``min_seconds``+.

    Readings outside (0, 100] are skipped without breaking a run.
    """
    wh = open_warehouse(spark, data_dir)
    spo2 = labelled_numerics(wh, sub_labels=["SpO2"]).where((F.col("value") > 0) & (F.col("value") <= 100))
    readings = instant_readings(spo2, "SpO2", for_sequences=True).withColumn("_low", F.col("value") < threshold)
    seq = with_neighbors(readings, ["patient_id"], "ts", ["_low"])
    starts = F.col("prev_ts").isNull() | (F.col("_low") != F.col("prev__low"))
    runs = number_runs(seq.withColumn("_start", starts), ["patient_id"], "ts", "_start")
    episodes = runs.where(F.col("_low")).groupBy("patient_id", "run_id").agg(
        F.min("ts").alias("begin"), F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("n_readings"), F.min("value").alias("min_spo2"))
    duration = seconds_between(F.col("end"), F.col("begin"))
    return (episodes.where(duration >= min_seconds)
            .select("patient_id", "begin", "end", "n_readings", "min_spo2", duration.alias("duration_s")))


def rolling_heart_rate(spark: SparkSession, data_dir: str, span_s: int = 300) -> DataFrame:
    """Trailing ``span_s``-second mean of heart rate at every heart-rate reading (one reading
    per instant, the greatest value). The readings are shuffled once, on (patient, hour)."""
    wh = open_warehouse(spark, data_dir)
    hr = labelled_numerics(wh, sub_labels=["HR"]).select("patient_id", "ts", "value")
    rolled = trailing_window(hr, ["patient_id"], "ts", "value", span_s * MICROS_PER_SECOND,
                             greatest_per_instant=True)
    return rolled.select("patient_id", "ts", F.col("value").alias("hr"),
                         F.col("n_window").alias("n_5min"), F.col("mean_window").alias("hr_5min_mean"))


def vital_outliers(spark: SparkSession, data_dir: str, min_rows: int = 10, z_limit: float = 4.0) -> DataFrame:
    """Measurements more than ``z_limit`` population SDs from their patient's own mean for
    that sub-label (groups of at least ``min_rows`` distinct rows with SD > 0)."""
    wh = open_warehouse(spark, data_dir)
    rows = labelled_numerics(wh, distinct=True)
    x = F.col("value").cast("double")
    stats = (rows.groupBy("patient_id", "sub_label")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"))
             .where((F.col("_n") >= min_rows) & (F.col("sd") > 0)))
    joined = join_on_keys(rows, stats, ["patient_id", "sub_label"])
    z = (x - F.col("mean")) / F.col("sd")
    return (joined.where(F.abs(x - F.col("mean")) > F.lit(z_limit) * F.col("sd"))
            .select("ts", "patient_id", "sub_label", "value", "mean", "sd", z.alias("z")))


def signal_correlation(spark: SparkSession, data_dir: str, min_pairs: int = 30) -> DataFrame:
    """Pearson correlation of ECG heart rate and pulse-oximeter pulse per patient, over the
    instants where both were measured (at least ``min_pairs``, both with variance)."""
    wh = open_warehouse(spark, data_dir)
    labelled = labelled_numerics(wh).withColumn(
        "_sig", F.when(F.col("sub_label") == "HR", F.lit("hr"))
        .when((F.col("label") == "SpO2") & (F.col("sub_label") == "Pulse"), F.lit("pulse")))
    pairs = (pivot_max(labelled, ["patient_id", "ts"], "_sig", "value", ["hr", "pulse"])
             .where(F.col("hr").isNotNull() & F.col("pulse").isNotNull())
             .select("patient_id", F.col("hr").cast("double").alias("hr"),
                     F.col("pulse").cast("double").alias("pulse")))
    stats = pairs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.corr("hr", "pulse").alias("pearson_r"),
        F.var_pop("hr").alias("_vh"), F.var_pop("pulse").alias("_vp"))
    return (stats.where((F.col("n_pairs") >= min_pairs) & (F.col("_vh") > 0) & (F.col("_vp") > 0))
            .select("patient_id", "n_pairs", "pearson_r"))


def approx_vitals_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of every sub-label (rank error 1/accuracy)."""
    wh = open_warehouse(spark, data_dir)
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    stats = labelled_numerics(wh).groupBy("sub_label").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return stats.select("sub_label", "n", *[F.col("_q")[i].cast("float").alias(name)
                                            for i, name in enumerate(["p05", "p50", "p95"])])


def approx_daily_patients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients (HyperLogLog++) and exact rows per sub-label and day."""
    wh = open_warehouse(spark, data_dir)
    return (labelled_numerics(wh).groupBy("sub_label", F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("patient_id", rsd).alias("patients_approx"),
                 F.count(F.lit(1)).alias("rows_exact")))


def nbp_abp_agreement(spark: SparkSession, data_dir: str, max_lag_s: int = 60) -> DataFrame:
    """Each cuff systolic pressure paired with the nearest arterial systolic pressure of the
    same patient within ``max_lag_s`` seconds (the earlier on a tie)."""
    wh = open_warehouse(spark, data_dir)
    labelled = labelled_numerics(wh, sub_labels=["NBPs", "ABPs"])
    nbp = instant_readings(labelled, "NBPs").withColumnRenamed("value", "nbps")
    abp = (instant_readings(labelled, "ABPs")
           .select("patient_id", F.col("ts").alias("abps_ts"), F.col("value").alias("abps")))
    span = max_lag_s * MICROS_PER_SECOND
    near = bucketed_range_join(
        nbp, abp, ["patient_id"],
        F.timestamp_micros(F.unix_micros("ts") - span), F.timestamp_micros(F.unix_micros("ts") + span),
        "abps_ts", span)
    lag = F.unix_micros("abps_ts") - F.unix_micros("ts")
    best = (near.withColumn("_rank", F.struct(F.abs(lag).alias("d"), F.col("abps_ts")))
            .groupBy("patient_id", "ts", "nbps")
            .agg(F.min(F.struct("_rank", "abps_ts", "abps")).alias("_b")))
    return best.select(
        "patient_id", "ts", "nbps", F.col("_b.abps_ts").alias("abps_ts"), F.col("_b.abps").alias("abps"),
        (F.col("nbps").cast("double") - F.col("_b.abps").cast("double")).alias("diff"),
        seconds_between(F.col("_b.abps_ts"), F.col("ts")).alias("lag_s"))


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

# Measured values labelled by the definition in force at their time.
LABELLED_CTE = """
WITH lab AS (
  SELECT v.ts, v.numeric_id, v.patient_id, v.value, d.label, d.sub_label
  FROM (SELECT *, row_number() OVER () AS rid FROM numeric_values
        WHERE value IS NOT NULL AND NOT isnan(value)) v
  JOIN numeric_defs d ON d.numeric_id = v.numeric_id AND d.ts <= v.ts
  QUALIFY row_number() OVER (PARTITION BY v.rid ORDER BY d.ts DESC, d.sub_label DESC NULLS LAST,
                                                  d.label DESC NULLS LAST) = 1
)"""

HOURLY_VITALS_SUMMARY_SQL = LABELLED_CTE + """,
d AS (SELECT DISTINCT ts, numeric_id, patient_id, value, sub_label FROM lab)
SELECT patient_id, sub_label, date_trunc('hour', ts) AS hour, count(*) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(CAST(value AS DOUBLE)) AS mean_value,
       stddev_pop(CAST(value AS DOUBLE)) AS sd_value
FROM d GROUP BY patient_id, sub_label, date_trunc('hour', ts)
"""

DAILY_SIGNAL_COVERAGE_SQL = LABELLED_CTE + """
SELECT patient_id, sub_label, CAST(ts AS DATE) AS day,
       count(DISTINCT date_trunc('second', ts)) AS seconds_covered,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT date_trunc('second', ts)) / 86400.0 AS coverage
FROM lab GROUP BY patient_id, sub_label, CAST(ts AS DATE)
"""

MEASUREMENT_GAPS_SQL = LABELLED_CTE + """,
t AS (SELECT DISTINCT patient_id, sub_label, ts FROM lab),
s AS (SELECT patient_id, sub_label, ts,
             lag(ts) OVER (PARTITION BY patient_id, sub_label ORDER BY ts) AS prev FROM t)
SELECT patient_id, sub_label, prev AS gap_begin, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM s WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) / 1e6 > 300
"""

LATEST_VITALS_SNAPSHOT_SQL = LABELLED_CTE + """,
k AS (SELECT * FROM lab WHERE ts > TIMESTAMPTZ '2031-02-20 11:00:00+00' AND ts <= TIMESTAMPTZ '2031-02-20 12:00:00+00'),
m AS (SELECT patient_id, sub_label, max(ts) AS value_ts FROM k GROUP BY patient_id, sub_label)
SELECT m.patient_id, m.sub_label, m.value_ts, max(k.value) AS value,
       (epoch_us(TIMESTAMPTZ '2031-02-20 12:00:00+00') - epoch_us(m.value_ts)) / 1e6 AS age_s
FROM m JOIN k ON k.patient_id = m.patient_id AND k.sub_label IS NOT DISTINCT FROM m.sub_label AND k.ts = m.value_ts
GROUP BY m.patient_id, m.sub_label, m.value_ts
"""

SHOCK_INDEX_SQL = LABELLED_CTE + """,
w AS (SELECT ts, patient_id, max(value) FILTER (WHERE sub_label = 'HR') AS hr,
             max(value) FILTER (WHERE sub_label = 'ABPs') AS abps FROM lab GROUP BY ts, patient_id)
SELECT ts, patient_id, hr, abps, CAST(hr AS DOUBLE) / CAST(abps AS DOUBLE) AS shock_index
FROM w WHERE hr > 0 AND abps > 0
"""

DESATURATION_EPISODES_SQL = LABELLED_CTE + """,
r AS (SELECT patient_id, ts, max(value) AS value FROM lab
      WHERE sub_label = 'SpO2' AND value > 0 AND value <= 100 GROUP BY patient_id, ts),
f AS (SELECT *, value < 90 AS low,
             CASE WHEN lag(value < 90) OVER (PARTITION BY patient_id ORDER BY ts) IS DISTINCT FROM (value < 90)
                  THEN 1 ELSE 0 END AS start FROM r),
g AS (SELECT *, sum(start) OVER (PARTITION BY patient_id ORDER BY ts) AS run FROM f)
SELECT patient_id, min(ts) AS "begin", max(ts) AS "end", count(*) AS n_readings, min(value) AS min_spo2,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
FROM g WHERE low GROUP BY patient_id, run
HAVING (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 >= 30
"""

ROLLING_HEART_RATE_SQL = LABELLED_CTE + """,
r AS (SELECT patient_id, ts, max(value) AS hr FROM lab WHERE sub_label = 'HR' GROUP BY patient_id, ts)
SELECT a.patient_id, a.ts, a.hr, count(*) AS n_5min, avg(CAST(b.hr AS DOUBLE)) AS hr_5min_mean
FROM r a JOIN r b ON a.patient_id = b.patient_id AND b.ts <= a.ts
  AND b.ts > a.ts - INTERVAL 300 SECOND
GROUP BY a.patient_id, a.ts, a.hr
"""

VITAL_OUTLIERS_SQL = LABELLED_CTE + """,
d AS (SELECT DISTINCT ts, numeric_id, patient_id, value, sub_label FROM lab),
s AS (SELECT patient_id, sub_label, count(*) AS n, avg(CAST(value AS DOUBLE)) AS mean,
             stddev_pop(CAST(value AS DOUBLE)) AS sd FROM d GROUP BY patient_id, sub_label)
SELECT d.ts, d.patient_id, d.sub_label, d.value, s.mean, s.sd, (CAST(d.value AS DOUBLE) - s.mean) / s.sd AS z
FROM d JOIN s ON d.patient_id = s.patient_id AND d.sub_label IS NOT DISTINCT FROM s.sub_label
WHERE s.n >= 10 AND s.sd > 0 AND abs(CAST(d.value AS DOUBLE) - s.mean) > 4 * s.sd
"""

SIGNAL_CORRELATION_SQL = LABELLED_CTE + """,
w AS (SELECT patient_id, ts, max(value) FILTER (WHERE sub_label = 'HR') AS hr,
             max(value) FILTER (WHERE label = 'SpO2' AND sub_label = 'Pulse') AS pulse
      FROM lab GROUP BY patient_id, ts),
p AS (SELECT patient_id, CAST(hr AS DOUBLE) AS hr, CAST(pulse AS DOUBLE) AS pulse FROM w
      WHERE hr IS NOT NULL AND pulse IS NOT NULL)
SELECT patient_id, count(*) AS n_pairs, corr(hr, pulse) AS pearson_r FROM p GROUP BY patient_id
HAVING count(*) >= 30 AND var_pop(hr) > 0 AND var_pop(pulse) > 0
"""

NBP_ABP_AGREEMENT_SQL = LABELLED_CTE + """,
n AS (SELECT patient_id, ts, max(value) AS nbps FROM lab WHERE sub_label = 'NBPs' GROUP BY patient_id, ts),
a AS (SELECT patient_id, ts AS abps_ts, max(value) AS abps FROM lab WHERE sub_label = 'ABPs' GROUP BY patient_id, ts),
c AS (SELECT n.patient_id, n.ts, n.nbps, a.abps_ts, a.abps,
             row_number() OVER (PARTITION BY n.patient_id, n.ts
                                ORDER BY abs(epoch_us(a.abps_ts) - epoch_us(n.ts)), a.abps_ts) AS rn
      FROM n JOIN a ON a.patient_id = n.patient_id
       AND a.abps_ts BETWEEN n.ts - INTERVAL 60 SECOND AND n.ts + INTERVAL 60 SECOND)
SELECT patient_id, ts, nbps, abps_ts, abps, CAST(nbps AS DOUBLE) - CAST(abps AS DOUBLE) AS diff,
       (epoch_us(abps_ts) - epoch_us(ts)) / 1e6 AS lag_s
FROM c WHERE rn = 1
"""

APPROX_DAILY_PATIENTS_EXACT_SQL = LABELLED_CTE + """
SELECT sub_label, CAST(ts AS DATE) AS day, count(DISTINCT patient_id) AS patients_approx, count(*) AS rows_exact
FROM lab GROUP BY sub_label, CAST(ts AS DATE)
"""
