"""Alarms: episodes, lookup enrichment and alarm-load reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.text import mask_digits
from vitalspark.functions.time import MICROS_PER_SECOND, Instant, in_window, seconds_between
from vitalspark.operators.episodes import alert_episodes, enrich_episodes, lookup_table
from vitalspark.operators.joins import join_small
from vitalspark.operators.ranges import bucketed_range_join, exact_median
from vitalspark.operators.sequences import number_runs, with_neighbors
from vitalspark.plans.common import DEFAULT_BEGIN, DEFAULT_END, member_of
from vitalspark.sources.lookups import conform_alert_codes
from vitalspark.sources.warehouse import Warehouse, open_warehouse

EPISODE_COLUMNS = ["alert_id", "patient_id", "begin", "end", "alert_label", "source", "code",
                   "source_label", "mdc_alert", "alert_kind", "severity"]


def read_alerts(wh: Warehouse, begin: Instant | None, end: Instant | None, patients=None) -> DataFrame:
    """Alarm episodes from rows in ``[begin, end)`` (so cut to the window), with the
    looked-up source label, MDC code, kind and severity; unknown codes keep the episode."""
    rows = wh.alert_rows.where(in_window("ts", begin, end) & member_of("patient_id", patients))
    return enrich_episodes(alert_episodes(rows), wh.alert_codes).select(*EPISODE_COLUMNS)


def all_episodes(wh: Warehouse) -> DataFrame:
    """Episodes of every non-NULL alarm id over the whole record, enriched."""
    rows = wh.alert_rows.where(F.col("alert_id").isNotNull())
    return enrich_episodes(alert_episodes(rows), wh.alert_codes)


# -- jobs ---------------------------------------------------------------------------------

def alerts(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
           end: Instant = DEFAULT_END) -> DataFrame:
    """Alarm episodes in the window with begin, end, label and looked-up attributes."""
    return read_alerts(open_warehouse(spark, data_dir), begin, end)


def alert_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert-code lookup read by column name, keys typed as nullable 64-bit integers."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/alert_codes.parquet")
    return conform_alert_codes(raw)


def unknown_alert_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, code) pairs seen in alarm rows but missing from the lookup, with their volume."""
    wh = open_warehouse(spark, data_dir)
    rows = wh.alert_rows.where(F.col("source").isNotNull() & F.col("code").isNotNull())
    known = lookup_table(wh.alert_codes).select("source", "code")
    unknown = join_small(rows, known, ["source", "code"], "left_anti")
    return unknown.groupBy("source", "code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("alert_id").alias("n_episodes"),
        F.count_distinct("patient_id").alias("n_patients"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.min("label").alias("example_label"))


def alert_burden_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, alarm seconds and technical episodes per patient, day of onset and severity."""
    episodes = all_episodes(open_warehouse(spark, data_dir))
    return (episodes.groupBy("patient_id", F.to_date("begin").alias("day"),
                             F.coalesce("severity", F.lit("unknown")).alias("severity"))
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.sum(seconds_between(F.col("end"), F.col("begin"))).alias("alarm_seconds"),
                 F.count(F.when(F.col("alert_kind") == "technical", 1)).alias("technical")))


def alert_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode count, total, exact median and maximum duration per source, kind and severity
    (NULL keys form their own groups)."""
    keys = ["source_label", "alert_kind", "severity"]
    episodes = all_episodes(open_warehouse(spark, data_dir)).withColumn(
        "duration", seconds_between(F.col("end"), F.col("begin")))
    stats = episodes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("duration").alias("total_s"),
        F.max("duration").alias("max_s"))
    medians = exact_median(episodes, keys, "duration", "median_s")
    cond = F.lit(True)
    renamed = medians.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "median_s")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_m_{k}"))
    return (stats.join(renamed, cond, "left")
            .select(*keys, "episodes", "total_s", "median_s", "max_s"))


def alert_sessions_by_gap(spark: SparkSession, data_dir: str, gap_s: int = 60) -> DataFrame:
    """Alarm activity per patient and source grouped by gaps: rows at most ``gap_s`` seconds
    after the previous one form one session."""
    wh = open_warehouse(spark, data_dir)
    rows = wh.alert_rows.where(F.col("source").isNotNull())
    keys = ["patient_id", "source"]
    seq = with_neighbors(rows, keys, "ts", [])
    starts = F.col("prev_ts").isNull() | (
        F.unix_micros("ts") - F.unix_micros("prev_ts") > gap_s * MICROS_PER_SECOND)
    runs = number_runs(seq.withColumn("_start", starts), keys, "ts", "_start")
    return runs.groupBy(*keys, "run_id").agg(
        F.min("ts").alias("begin"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("alert_id").alias("n_episodes"),
        F.array_sort(F.collect_set("label")).alias("labels")).drop("run_id")


def top_alert_labels(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent alarm messages with numbers masked as ``#``."""
    rows = open_warehouse(spark, data_dir).alert_rows.where(F.col("label").isNotNull())
    counts = rows.groupBy(mask_digits(F.col("label")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("alert_id").alias("n_episodes"),
        F.count_distinct("patient_id").alias("n_patients"))
    order = [F.col("n_rows").desc(), F.col("pattern").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "pattern", "n_rows", "n_episodes", "n_patients")


def vitals_before_alert(spark: SparkSession, data_dir: str, lookback_s: int = 600) -> DataFrame:
    """Heart rate and saturation last measured in the ``lookback_s`` seconds up to each
    episode's onset (greatest value on a tie of instants)."""
    from vitalspark.plans.vitals import labelled_numerics

    wh = open_warehouse(spark, data_dir)
    episodes = all_episodes(wh).select("alert_id", "patient_id", "begin", "severity")
    readings = labelled_numerics(wh, sub_labels=["HR", "SpO2"]).select("patient_id", "sub_label", "ts", "value")
    span = lookback_s * MICROS_PER_SECOND
    near = bucketed_range_join(episodes.select("alert_id", "patient_id", "begin"), readings, ["patient_id"],
                               F.timestamp_micros(F.unix_micros("begin") - span), F.col("begin"), "ts", span)
    last = near.groupBy("alert_id").agg(*[
        F.max(F.when(F.col("sub_label") == sub, F.struct("ts", "value"))).alias(name)
        for sub, name in (("HR", "_hr"), ("SpO2", "_spo2"))])
    out = episodes.join(last, "alert_id", "left").select(
        "*", F.col("_hr.value").alias("hr"), F.col("_hr.ts").alias("hr_ts"),
        F.col("_spo2.value").alias("spo2"), F.col("_spo2.ts").alias("spo2_ts"))
    return out.select("alert_id", "patient_id", "begin", "severity", "hr", "hr_ts", "spo2", "spo2_ts")


EPISODE_TABLE_COLUMNS = ["alert_id", "patient_id", "begin", "end", "alert_label", "source", "code"]


def _fold_episodes(rows: DataFrame) -> DataFrame:
    """Fold episode rows (or raw alarm rows renamed alike) of one id into one episode."""
    return rows.groupBy("alert_id").agg(
        F.max("patient_id").alias("patient_id"), F.min("begin").alias("begin"), F.max("end").alias("end"),
        F.max("alert_label").alias("alert_label"), F.max("source").alias("source"),
        F.max("code").alias("code"))


def merge_episode_batch(batch_rows: DataFrame, target: str) -> DataFrame:
    """Merge a batch of alarm rows into the keyed episode table at ``target``.

    New ids are inserted; known ids widen their begin and end and keep the greatest
    attributes. The table is partitioned by the day of ``begin``; only partitions holding a
    touched episode are rewritten. Re-merging a batch changes nothing.
    """
    from vitalspark.operators.merge import keyed_rows, merge_rows_by_key
    from vitalspark.sources.tables import read_table

    partial = alert_episodes(batch_rows.where(F.col("alert_id").isNotNull())).select(*EPISODE_TABLE_COLUMNS)
    merge_rows_by_key(partial, target, "alert_id", "day", _fold_episodes,
                      lambda eps: eps.withColumn("day", F.to_date("begin")))
    schema = partial.withColumn("day", F.to_date("begin")).schema
    return keyed_rows(read_table(batch_rows.sparkSession, target, schema), "alert_id").select(*EPISODE_TABLE_COLUMNS)


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

EPISODES_CTE = """
WITH e AS (
  SELECT alert_id, max(patient_id) AS patient_id, min(ts) AS "begin", max(ts) AS "end",
         max(label) AS alert_label, max(source) AS source, max(code) AS code
  FROM alert_rows WHERE alert_id IS NOT NULL GROUP BY alert_id
),
c AS (SELECT DISTINCT ON (source, code) * FROM alert_codes),
ee AS (SELECT e.*, c.source_label, c.mdc_alert, c.alert_kind, c.severity
       FROM e LEFT JOIN c ON e.source = c.source AND e.code = c.code)"""

ALERTS_SQL = """
WITH e AS (
  SELECT alert_id, max(patient_id) AS patient_id, min(ts) AS "begin", max(ts) AS "end",
         max(label) AS alert_label, max(source) AS source, max(code) AS code
  FROM alert_rows
  WHERE ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
  GROUP BY alert_id
),
c AS (SELECT DISTINCT ON (source, code) * FROM alert_codes)
SELECT e.alert_id, e.patient_id, e."begin", e."end", e.alert_label, e.source, e.code,
       c.source_label, c.mdc_alert, c.alert_kind, c.severity
FROM e LEFT JOIN c ON e.source = c.source AND e.code = c.code
"""

ALERT_LOOKUP_LOAD_SQL = """
SELECT CAST(source AS BIGINT) AS source, CAST(code AS BIGINT) AS code, source_label, mdc_alert,
       alert_kind, severity FROM alert_codes
"""

UNKNOWN_ALERT_CODES_SQL = """
SELECT r.source, r.code, count(*) AS n_rows, count(DISTINCT r.alert_id) AS n_episodes,
       count(DISTINCT r.patient_id) AS n_patients, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
       min(r.label) AS example_label
FROM alert_rows r
WHERE r.source IS NOT NULL AND r.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM alert_codes c WHERE c.source = r.source AND c.code = r.code)
GROUP BY r.source, r.code
"""

ALERT_BURDEN_DAILY_SQL = EPISODES_CTE + """
SELECT patient_id, CAST("begin" AS DATE) AS day, coalesce(severity, 'unknown') AS severity,
       count(*) AS episodes, sum((epoch_us("end") - epoch_us("begin")) / 1e6) AS alarm_seconds,
       count(*) FILTER (WHERE alert_kind = 'technical') AS technical
FROM ee GROUP BY patient_id, CAST("begin" AS DATE), coalesce(severity, 'unknown')
"""

ALERT_DURATION_STATS_SQL = EPISODES_CTE + """
SELECT source_label, alert_kind, severity, count(*) AS episodes,
       sum((epoch_us("end") - epoch_us("begin")) / 1e6) AS total_s,
       median((epoch_us("end") - epoch_us("begin")) / 1e6) AS median_s,
       max((epoch_us("end") - epoch_us("begin")) / 1e6) AS max_s
FROM ee GROUP BY source_label, alert_kind, severity
"""

ALERT_SESSIONS_BY_GAP_SQL = """
WITH r AS (SELECT * FROM alert_rows WHERE source IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY patient_id, source ORDER BY ts) IS NULL
                      OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY patient_id, source ORDER BY ts)) > 60000000
                     THEN 1 ELSE 0 END AS start FROM r),
g AS (SELECT *, sum(start) OVER (PARTITION BY patient_id, source ORDER BY ts
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f)
SELECT patient_id, source, min(ts) AS "begin", max(ts) AS "end", count(*) AS n_rows,
       count(DISTINCT alert_id) AS n_episodes,
       list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels
FROM g GROUP BY patient_id, source, run
"""

TOP_ALERT_LABELS_SQL = """
WITH p AS (SELECT regexp_replace(label, '[0-9]+', '#', 'g') AS pattern, alert_id, patient_id
           FROM alert_rows WHERE label IS NOT NULL),
c AS (SELECT pattern, count(*) AS n_rows, count(DISTINCT alert_id) AS n_episodes,
             count(DISTINCT patient_id) AS n_patients FROM p GROUP BY pattern)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, pattern) AS INTEGER) AS rank, pattern, n_rows,
       n_episodes, n_patients
FROM c ORDER BY n_rows DESC, pattern LIMIT 10
"""

VITALS_BEFORE_ALERT_SQL = """
WITH lab AS (
  SELECT v.ts, v.patient_id, v.value, d.sub_label
  FROM (SELECT *, row_number() OVER () AS rid FROM numeric_values
        WHERE value IS NOT NULL AND NOT isnan(value)) v
  JOIN numeric_defs d ON d.numeric_id = v.numeric_id AND d.ts <= v.ts
  QUALIFY row_number() OVER (PARTITION BY v.rid ORDER BY d.ts DESC, d.sub_label DESC NULLS LAST,
                                                  d.label DESC NULLS LAST) = 1
),
e AS (SELECT alert_id, max(patient_id) AS patient_id, min(ts) AS "begin", max(source) AS source, max(code) AS code
      FROM alert_rows WHERE alert_id IS NOT NULL GROUP BY alert_id),
c AS (SELECT DISTINCT ON (source, code) * FROM alert_codes),
ee AS (SELECT e.*, c.severity FROM e LEFT JOIN c ON e.source = c.source AND e.code = c.code),
h AS (SELECT ee.alert_id, arg_max(l.value, (l.ts, l.value)) AS hr, max(l.ts) AS hr_ts
      FROM ee JOIN lab l ON l.patient_id = ee.patient_id AND l.sub_label = 'HR'
       AND l.ts >= ee."begin" - INTERVAL 10 MINUTE AND l.ts <= ee."begin" GROUP BY ee.alert_id),
s AS (SELECT ee.alert_id, arg_max(l.value, (l.ts, l.value)) AS spo2, max(l.ts) AS spo2_ts
      FROM ee JOIN lab l ON l.patient_id = ee.patient_id AND l.sub_label = 'SpO2'
       AND l.ts >= ee."begin" - INTERVAL 10 MINUTE AND l.ts <= ee."begin" GROUP BY ee.alert_id)
SELECT ee.alert_id, ee.patient_id, ee."begin", ee.severity, h.hr, h.hr_ts, s.spo2, s.spo2_ts
FROM ee LEFT JOIN h ON ee.alert_id = h.alert_id LEFT JOIN s ON ee.alert_id = s.alert_id
"""
