"""Alarm review: response times, waveform strips around alarms, alarm rates of wards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, seconds_between
from vitalspark.functions.waves import sample_count
from vitalspark.operators.definitions import wave_definitions_at_latest_stamp
from vitalspark.operators.episodes import alert_episodes
from vitalspark.operators.sequences import nearest_event, with_neighbors
from vitalspark.operators.waves import CALIBRATION, unfold_chunks
from vitalspark.plans.alerts import EPISODES_CTE, all_episodes
from vitalspark.plans.trends import SAMPLES_AT_LATEST_STAMP
from vitalspark.plans.waves import SAMPLE_VALUE
from vitalspark.sources.warehouse import Warehouse, open_warehouse


def _onsets(wh: Warehouse) -> DataFrame:
    """Patient and begin of every alarm episode."""
    return alert_episodes(wh.alert_rows.where(F.col("alert_id").isNotNull())).select("alert_id", "patient_id", "begin")


def _log_changes(wh: Warehouse, column: str, kind: str) -> DataFrame:
    """Instants at which a status column differs from the patient's latest earlier value."""
    readings = (wh.patient_log.where(F.col(column).isNotNull())
                .groupBy("patient_id", "ts").agg(F.max(column).alias("_v")))
    seq = with_neighbors(readings, ["patient_id"], "ts", ["_v"])
    return (seq.where(F.col("prev_ts").isNotNull() & (F.col("_v") != F.col("prev__v")))
            .select("patient_id", F.col("ts").alias("change_ts"), F.lit(kind).alias("_kind")))


def alarm_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each alarm's onset to the patient's next change of bed or admission status."""
    wh = open_warehouse(spark, data_dir)
    changes = (_log_changes(wh, "bed_label", "bed").unionByName(_log_changes(wh, "admit_state", "status"))
               .groupBy("patient_id", "change_ts")
               .agg(F.when(F.min("_kind") != F.max("_kind"), F.lit("both")).otherwise(F.min("_kind")).alias("change_kind")))
    episodes = all_episodes(wh).select("alert_id", "patient_id", "begin", "severity")
    found = nearest_event(episodes, changes, ["patient_id"], "begin", "change_ts", following=True)
    return found.select("alert_id", "patient_id", "begin", "severity", "event.change_ts", "event.change_kind",
                        seconds_between(F.col("event.change_ts"), F.col("begin")).alias("response_s"))


def alarm_wave_strips(spark: SparkSession, data_dir: str, reach_s: int = 10, bucket_s: int = 60) -> DataFrame:
    """Samples of all channels from ``reach_s`` seconds before to ``reach_s`` after each onset.

    Packed chunks and alarms meet in the time buckets that both touch, each pair in the first of
    them only; only chunks near an alarm are decoded.
    """
    wh = open_warehouse(spark, data_dir)
    reach, width = reach_s * MICROS_PER_SECOND, bucket_s * MICROS_PER_SECOND
    begin = F.unix_micros("begin")
    strips = _onsets(wh).withColumn("_lo", begin - reach).withColumn("_hi", begin + reach).select(
        "*", F.floor(F.col("_lo") / width).alias("_lo_bucket"),
        F.explode(F.sequence(F.floor(F.col("_lo") / width), F.floor((F.col("_hi") - 1) / width))).alias("_b"))
    chunks = wave_definitions_at_latest_stamp(
        wh.wave_chunks.where(F.octet_length("samples") >= 2).select("ts", "wave_id", "patient_id", "samples"), wh.wave_defs)
    start = F.unix_micros("ts")
    last = start + (sample_count(F.col("samples")) - 1).cast("long") * F.col("period_ms") * 1000
    spans = chunks.select("ts", "patient_id", "label", "samples", "period_ms", *CALIBRATION, last.alias("_last"),
                          F.floor(start / width).alias("_first_bucket"),
                          F.explode(F.sequence(F.floor(start / width), F.floor(last / width))).alias("_b"))
    near = spans.join(strips, ["patient_id", "_b"]).where(
        (F.col("_b") == F.greatest("_first_bucket", "_lo_bucket"))
        & (F.unix_micros("ts") < F.col("_hi")) & (F.col("_last") >= F.col("_lo")))
    samples = unfold_chunks(near, ["alert_id", "patient_id", "label", "begin"])
    offset = F.unix_micros("ts") - F.unix_micros("begin")
    return (samples.where((offset >= -reach) & (offset < reach))
            .groupBy("alert_id", "patient_id", "label", "ts", offset.alias("offset_us"))
            .agg(F.max("value").alias("value")))


def unit_alarm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms per occupied patient-day in each clinical unit and day. Alarms of patients who were
    in no known unit are counted under a NULL unit, which has no rate."""
    wh = open_warehouse(spark, data_dir)
    units = (wh.patient_log.where(F.col("clinical_unit").isNotNull())
             .groupBy("patient_id", "ts").agg(F.max("clinical_unit").alias("clinical_unit")))
    intervals = with_neighbors(units, ["patient_id"], "ts", [], previous=False, following=True).select(
        "patient_id", "ts", "next_ts", "clinical_unit")
    placed = nearest_event(_onsets(wh), intervals, ["patient_id"], "begin", "ts")
    episodes = placed.select(
        F.when(F.col("event.next_ts").isNotNull(), F.col("event.clinical_unit")).alias("clinical_unit"),
        F.to_date("begin").alias("day"), F.lit(1).alias("_episodes"))
    start, stop = F.unix_micros("ts"), F.unix_micros("next_ts")
    occupied = (intervals.where(F.col("next_ts").isNotNull())
                .select("clinical_unit", start.alias("_s"), stop.alias("_e"), F.explode(F.sequence(
                    F.floor(start / MICROS_PER_DAY), F.floor((stop - 1) / MICROS_PER_DAY))).alias("_d"))
                .select("clinical_unit", F.to_date(F.timestamp_micros(F.col("_d") * MICROS_PER_DAY)).alias("day"),
                        (F.least(F.col("_e"), (F.col("_d") + 1) * MICROS_PER_DAY)
                         - F.greatest(F.col("_s"), F.col("_d") * MICROS_PER_DAY)).alias("_micros")))
    days = F.sum("_micros") / float(MICROS_PER_DAY)
    totals = episodes.unionByName(occupied, allowMissingColumns=True).groupBy("clinical_unit", "day").agg(
        F.coalesce(F.sum("_episodes"), F.lit(0)).alias("episodes"), days.alias("patient_days"))
    return totals.withColumn("rate", F.col("episodes") / F.col("patient_days"))


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

ALARM_RESPONSE_TIMES_SQL = EPISODES_CTE + """,
b AS (SELECT patient_id, ts, max(bed_label) AS v FROM patient_log WHERE bed_label IS NOT NULL GROUP BY ALL),
s AS (SELECT patient_id, ts, max(admit_state) AS v FROM patient_log WHERE admit_state IS NOT NULL GROUP BY ALL),
ch AS (
  (SELECT patient_id, ts, 'bed' AS kind FROM b QUALIFY v <> lag(v) OVER (PARTITION BY patient_id ORDER BY ts))
  UNION ALL
  (SELECT patient_id, ts, 'status' AS kind FROM s QUALIFY v <> lag(v) OVER (PARTITION BY patient_id ORDER BY ts))
),
k AS (SELECT patient_id, ts, CASE WHEN count(*) > 1 THEN 'both' ELSE min(kind) END AS kind FROM ch GROUP BY ALL)
SELECT ee.alert_id, ee.patient_id, ee."begin", ee.severity, k.ts AS change_ts, k.kind AS change_kind,
       (epoch_us(k.ts) - epoch_us(ee."begin")) / 1e6 AS response_s
FROM ee LEFT JOIN k ON k.patient_id = ee.patient_id AND k.ts > ee."begin"
QUALIFY row_number() OVER (PARTITION BY ee.alert_id ORDER BY k.ts) = 1
"""

ALARM_WAVE_STRIPS_SQL = "WITH" + SAMPLES_AT_LATEST_STAMP + f""",
e AS (SELECT alert_id, max(patient_id) AS patient_id, min(ts) AS b FROM alert_rows WHERE alert_id IS NOT NULL GROUP BY alert_id),
v AS (SELECT patient_id, label, ts, max({SAMPLE_VALUE}) AS value FROM samples GROUP BY ALL)
SELECT alert_id, patient_id, label, ts, epoch_us(ts) - epoch_us(b) AS offset_us, value
FROM e JOIN v USING (patient_id) WHERE ts >= b - INTERVAL 10 SECOND AND ts < b + INTERVAL 10 SECOND
"""

UNIT_ALARM_RATES_SQL = """
WITH e AS (SELECT alert_id, max(patient_id) AS patient_id, min(ts) AS b FROM alert_rows WHERE alert_id IS NOT NULL GROUP BY alert_id),
u AS (SELECT patient_id, ts, max(clinical_unit) AS unit FROM patient_log WHERE clinical_unit IS NOT NULL GROUP BY ALL),
i AS (SELECT *, lead(ts) OVER (PARTITION BY patient_id ORDER BY ts) AS n FROM u),
n AS (SELECT i.unit, CAST(e.b AS DATE) AS day, count(*) AS episodes
      FROM e LEFT JOIN i ON i.patient_id = e.patient_id AND e.b >= i.ts AND e.b < i.n GROUP BY ALL),
d AS (SELECT unit, ts, n, unnest(generate_series(date_trunc('day', ts), n, INTERVAL 1 DAY)) AS d FROM i WHERE n IS NOT NULL),
o AS (SELECT unit, CAST(d AS DATE) AS day,
             sum(epoch_us(least(n, d + INTERVAL 1 DAY)) - epoch_us(greatest(ts, d))) / 86400e6 AS patient_days
      FROM d WHERE d < n GROUP BY ALL)
SELECT coalesce(n.unit, o.unit) AS clinical_unit, coalesce(n.day, o.day) AS day, coalesce(episodes, 0) AS episodes,
       patient_days, coalesce(episodes, 0) / patient_days AS rate
FROM n FULL JOIN o ON n.unit = o.unit AND n.day = o.day
"""
