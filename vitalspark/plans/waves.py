"""Waveforms: packed chunks, decoded samples, wide channel views and payload quality.

Chunks are filtered and joined with their definitions while still packed; decoding
(one row per sample) happens after, in built-in expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.time import Instant, in_window, seconds_between
from vitalspark.functions.waves import sample_count
from vitalspark.operators.definitions import (
    join_slice_definitions,
    join_window_definitions,
    wave_definitions_asof,
)
from vitalspark.operators.reshape import discover_names, unique_sorted
from vitalspark.operators.sequences import (
    BUCKET,
    interval_gaps,
    number_runs,
    union_length,
    with_neighbors,
)
from vitalspark.operators.waves import CALIBRATION, align_channels, count_samples, resolve_overlaps, unfold_chunks
from vitalspark.plans.common import DEFAULT_BEGIN, DEFAULT_END, WIDE_CHANNELS, member_of
from vitalspark.sources.warehouse import Warehouse, open_warehouse

DEF_COLUMNS = ["label", "period_ms", *CALIBRATION]
CHUNK_COLUMNS = ["ts", "patient_id", "label", "samples", "period_ms", *CALIBRATION]


def read_wave_chunks(wh: Warehouse, begin: Instant, end: Instant, patients=None,
                     labels=None) -> DataFrame:
    """Undecoded chunks starting in ``[begin, end)``, each paired with every definition of its
    wave stamped in the window (label, period and calibration). NULL payloads are dropped."""
    chunks = wh.wave_chunks.where(in_window("ts", begin, end) & F.col("samples").isNotNull()
                                  & member_of("patient_id", patients))
    defs = wh.wave_defs.where(member_of("label", labels))
    pairs = join_window_definitions(chunks, defs, "wave_id", begin, end, DEF_COLUMNS)
    return pairs.select(*CHUNK_COLUMNS)


def read_wave_samples(wh: Warehouse, begin: Instant, end: Instant, patients=None,
                      labels=None) -> DataFrame:
    """Every decoded sample of the chunks of :func:`read_wave_chunks`, with raw and
    calibrated value; overlaps are not resolved."""
    return unfold_chunks(read_wave_chunks(wh, begin, end, patients, labels))


def read_waves(wh: Warehouse, begin: Instant, end: Instant, patients=None,
               labels=None) -> DataFrame:
    """Calibrated samples, one row per (patient, instant) and one column per channel.

    Without ``labels`` the channels present are found first, from the packed chunks.
    """
    channels = unique_sorted(labels) if labels else channels_present(wh, begin, end, patients)
    samples = read_wave_samples(wh, begin, end, patients, channels)
    return align_channels(samples, channels)


def read_waves_sliced(wh: Warehouse, begin: Instant, end: Instant, labels: list[str],
                      interval: dt.timedelta = dt.timedelta(hours=1), patients=None,
                      clip: bool = True) -> DataFrame:
    """Wide waves evaluated per time slice: a chunk meets only definitions stamped in its
    own slice. ``labels`` is deduplicated and sorted; absent channels are NULL columns."""
    channels = unique_sorted(labels)
    chunks = wh.wave_chunks.where(F.col("samples").isNotNull() & member_of("patient_id", patients))
    defs = wh.wave_defs.where(F.col("label").isin(channels))
    pairs = join_slice_definitions(chunks, defs, "wave_id", begin, end, interval,
                                   DEF_COLUMNS, clip=clip)
    return align_channels(unfold_chunks(pairs), channels)


def channels_present(wh: Warehouse, begin: Instant, end: Instant, patients=None) -> list[str]:
    """Labels with at least one chunk in the window, found before any decoding."""
    return discover_names(read_wave_chunks(wh, begin, end, patients), "label")


# -- jobs ---------------------------------------------------------------------------------

def wave_chunks_read(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                     end: Instant = DEFAULT_END) -> DataFrame:
    """Undecoded chunks in the window with label, sample period and calibration."""
    return read_wave_chunks(open_warehouse(spark, data_dir), begin, end)


def waves_wide(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
               end: Instant = DEFAULT_END, channels: list[str] = WIDE_CHANNELS) -> DataFrame:
    """Calibrated samples of chosen channels, one row per patient and instant."""
    return read_waves(open_warehouse(spark, data_dir), begin, end, labels=list(channels))


def waves_sliced(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                 end: Instant = DEFAULT_END, channels: tuple[str, ...] = ("Pleth", "II", "II"),
                 hours: int = 12) -> DataFrame:
    """Wide waves over the range, each slice with its own definitions and a fixed channel list."""
    return read_waves_sliced(open_warehouse(spark, data_dir), begin, end, list(channels),
                             dt.timedelta(hours=hours))


def wave_samples_long(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                      end: Instant = DEFAULT_END) -> DataFrame:
    """Every decoded sample in the window, one row per sample and definition."""
    samples = read_wave_samples(open_warehouse(spark, data_dir), begin, end)
    return samples.select("ts", "patient_id", "label", "raw", "value")


def wave_samples_resolved(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                          end: Instant = DEFAULT_END) -> DataFrame:
    """One value per patient, channel and instant: the greatest of overlapping samples."""
    samples = read_wave_samples(open_warehouse(spark, data_dir), begin, end)
    return resolve_overlaps(samples).select("patient_id", "label", "ts", "value")


def wave_channels_present(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                          end: Instant = DEFAULT_END) -> DataFrame:
    """The channels with data in the window, found from packed chunks (empty payloads count)."""
    chunks = read_wave_chunks(open_warehouse(spark, data_dir), begin, end)
    return chunks.select("label").distinct()


def wave_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payload quality per patient and wave: missing, empty, odd-length and repeated
    chunks, and the number of whole samples. Chunks without a definition are kept. Payloads are
    told apart by length and SHA-256, so they are hashed where they are read, not shuffled."""
    wh = open_warehouse(spark, data_dir)
    labelled = wave_definitions_asof(wh.wave_chunks, wh.wave_defs, keep_unmatched=True)
    nbytes = F.col("nbytes")
    per_row = (labelled.select("patient_id", "wave_id", "ts", "label", F.to_date("ts").alias("day"),
                               F.octet_length("samples").alias("nbytes"), F.sha2("samples", 256).alias("payload"))
               .groupBy("patient_id", "wave_id", "day", "ts", "nbytes", "payload")
               .agg(F.count(F.lit(1)).alias("_n"), F.max("label").alias("label")))
    return per_row.groupBy("patient_id", "wave_id", "day").agg(
        F.max("label").alias("label"),
        F.sum("_n").alias("chunks"),
        F.sum(F.when(nbytes.isNull(), F.col("_n")).otherwise(0)).alias("null_payload"),
        F.sum(F.when(nbytes == 0, F.col("_n")).otherwise(0)).alias("empty_payload"),
        F.sum(F.when(nbytes % 2 == 1, F.col("_n")).otherwise(0)).alias("odd_length"),
        F.coalesce(F.sum(F.floor(nbytes / 2) * F.col("_n")), F.lit(0)).alias("samples"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def chunk_spans(wh: Warehouse) -> DataFrame:
    """Per chunk holding at least one sample: patient, channel label (definition in force at
    its start), start ``ts`` and ``stop``, the instant after its last sample."""
    chunks = wh.wave_chunks.where(F.octet_length("samples") >= 2)
    labelled = wave_definitions_asof(chunks, wh.wave_defs)
    return labelled.select(
        "patient_id", "label", "ts",
        F.timestamp_micros(F.unix_micros("ts") + sample_count(F.col("samples")).cast("long")
                           * F.col("period_ms").cast("long") * 1000).alias("stop"))


def wave_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time covered by waveform data per patient and channel, overlaps and repeats once."""
    spans = chunk_spans(open_warehouse(spark, data_dir))
    covered = union_length(spans, ["patient_id", "label"], "ts", "stop")
    stats = spans.groupBy("patient_id", "label").agg(
        F.count(F.lit(1)).alias("chunks"), F.min("ts").alias("first_ts"), F.max("stop").alias("last_end"))
    return (stats.join(covered, ["patient_id", "label"], "left")
            .select("patient_id", "label", F.coalesce("covered_seconds", F.lit(0.0)).alias("covered_seconds"),
                    "chunks", "first_ts", "last_end"))


def wave_gap_report(spark: SparkSession, data_dir: str, min_gap_s: float = 10.0) -> DataFrame:
    """Interruptions of each patient's waveform channels longer than ``min_gap_s``: from the
    end of everything recorded so far on the channel to the start of the next chunk.
    Overlapping and repeated chunks count as covered time, so they never open a gap."""
    spans = chunk_spans(open_warehouse(spark, data_dir))
    return interval_gaps(spans, ["patient_id", "label"], "ts", "stop", int(min_gap_s * 1e6))


def wave_second_summary(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                        end: Instant = DEFAULT_END) -> DataFrame:
    """One summary row per patient, channel and second of resolved samples.

    Samples are shuffled once, on (patient, channel, second): overlap resolution and the
    per-second summary then reuse that partitioning.
    """
    samples = (read_wave_samples(open_warehouse(spark, data_dir), begin, end)
               .withColumn("second", F.date_trunc("second", "ts"))
               .repartition("patient_id", "label", "second"))
    resolved = samples.groupBy("patient_id", "label", "second", "ts").agg(F.max("value").alias("value"))
    return resolved.groupBy("patient_id", "label", "second").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg(F.col("value").cast("double")).alias("mean_value"))


def wave_flatlines(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                   end: Instant = DEFAULT_END, max_gap_ms: int = 100,
                   min_seconds: float = 2.0) -> DataFrame:
    """Stretches where a channel stays at one value for ``min_seconds`` or more, with no two
    neighbouring samples more than ``max_gap_ms`` apart."""
    keys = ["patient_id", "label"]
    chunks = read_wave_chunks(open_warehouse(spark, data_dir), begin, end)
    resolved = resolve_overlaps(unfold_chunks(chunks), sequence_keys=keys, rows=count_samples(chunks))
    seq = with_neighbors(resolved, keys, "ts", ["value"])
    starts = (F.col("prev_ts").isNull() | (F.col("value") != F.col("prev_value"))
              | (F.unix_micros("ts") - F.unix_micros("prev_ts") > max_gap_ms * 1000))
    runs = number_runs(seq.withColumn("_start", starts), keys, "ts", "_start")
    flat = runs.groupBy(*keys, "run_id").agg(
        F.min("ts").alias("begin"), F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("n_samples"), F.first("value").alias("value"))
    return (flat.where(seconds_between(F.col("end"), F.col("begin")) >= min_seconds)
            .select(*keys, "begin", "end", "n_samples", "value"))


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

_PAIRS = """
WITH pairs AS (
  SELECT c.ts, c.patient_id, d.label, c.samples, d.period_ms,
         d.abs_upper, d.abs_lower, d.scaled_upper, d.scaled_lower
  FROM wave_chunks c JOIN wave_defs d ON c.wave_id = d.wave_id
  WHERE c.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND c.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
    AND d.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND d.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
    AND c.samples IS NOT NULL
)"""

# Decoding: sample i is the little-endian 16-bit word at byte 2i; value = m * raw + b unless
# a bound is NULL or NaN or the raw range is empty.
DECODED_CTES = """,
idx AS (
  SELECT p.*, hex(samples) AS h, unnest(range(0, octet_length(samples) // 2)) AS i FROM pairs p
),
dec AS (
  SELECT ts + to_microseconds(CAST(i AS BIGINT) * period_ms * 1000) AS ts, patient_id, label,
         CAST(('0x' || substr(h, 4 * i + 3, 2) || substr(h, 4 * i + 1, 2)) AS INTEGER) AS u,
         abs_upper, abs_lower, scaled_upper, scaled_lower
  FROM idx
),
samples AS (
  SELECT ts, patient_id, label, CASE WHEN u >= 32768 THEN u - 65536 ELSE u END AS raw,
         abs_upper, abs_lower, scaled_upper, scaled_lower FROM dec
)"""

_SAMPLES = _PAIRS + DECODED_CTES

SAMPLE_VALUE = """CAST(CASE WHEN abs_upper IS NULL OR abs_lower IS NULL OR scaled_upper IS NULL OR scaled_lower IS NULL
          OR isnan(abs_upper) OR isnan(abs_lower) OR scaled_upper = scaled_lower THEN raw
     ELSE (abs_upper - abs_lower) / (CAST(scaled_upper AS DOUBLE) - scaled_lower) * raw
          + (abs_upper - (abs_upper - abs_lower) / (CAST(scaled_upper AS DOUBLE) - scaled_lower) * scaled_upper)
     END AS FLOAT)"""

WAVE_CHUNKS_READ_SQL = _PAIRS + """
SELECT ts, patient_id, label, samples, period_ms, abs_upper, abs_lower, scaled_upper, scaled_lower FROM pairs
"""

WAVE_SAMPLES_LONG_SQL = _SAMPLES + f"""
SELECT ts, patient_id, label, raw, {SAMPLE_VALUE} AS value FROM samples
"""

WAVE_SAMPLES_RESOLVED_SQL = _SAMPLES + f"""
SELECT patient_id, label, ts, max({SAMPLE_VALUE}) AS value FROM samples GROUP BY patient_id, label, ts
"""

WAVES_WIDE_SQL = _SAMPLES + f"""
SELECT ts, patient_id,
       max({SAMPLE_VALUE}) FILTER (WHERE label = 'ABP') AS "ABP",
       max({SAMPLE_VALUE}) FILTER (WHERE label = 'II') AS "II",
       max({SAMPLE_VALUE}) FILTER (WHERE label = 'Pleth') AS "Pleth"
FROM samples WHERE label IN ('II', 'ABP', 'Pleth') GROUP BY ts, patient_id
"""

WAVE_CHANNELS_PRESENT_SQL = _PAIRS + """
SELECT DISTINCT label FROM pairs
"""

WAVE_SECOND_SUMMARY_SQL = _SAMPLES + f""",
resolved AS (SELECT patient_id, label, ts, max({SAMPLE_VALUE}) AS value FROM samples GROUP BY patient_id, label, ts)
SELECT patient_id, label, date_trunc('second', ts) AS second, count(*) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(CAST(value AS DOUBLE)) AS mean_value
FROM resolved GROUP BY patient_id, label, date_trunc('second', ts)
"""

WAVES_SLICED_SQL = """
WITH pairs AS (
  SELECT c.ts, c.patient_id, d.label, c.samples, d.period_ms,
         d.abs_upper, d.abs_lower, d.scaled_upper, d.scaled_lower
  FROM wave_chunks c JOIN wave_defs d ON c.wave_id = d.wave_id
   AND (epoch_us(c.ts) - epoch_us(TIMESTAMPTZ '2031-02-10 00:00:00+00')) // 43200000000
     = (epoch_us(d.ts) - epoch_us(TIMESTAMPTZ '2031-02-10 00:00:00+00')) // 43200000000
  WHERE c.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND c.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
    AND d.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND d.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
    AND c.samples IS NOT NULL AND d.label IN ('II', 'Pleth')
),
idx AS (SELECT p.*, hex(samples) AS h, unnest(range(0, octet_length(samples) // 2)) AS i FROM pairs p),
dec AS (
  SELECT ts + to_microseconds(CAST(i AS BIGINT) * period_ms * 1000) AS ts, patient_id, label,
         CAST(('0x' || substr(h, 4 * i + 3, 2) || substr(h, 4 * i + 1, 2)) AS INTEGER) AS u,
         abs_upper, abs_lower, scaled_upper, scaled_lower
  FROM idx
),
samples AS (SELECT ts, patient_id, label, CASE WHEN u >= 32768 THEN u - 65536 ELSE u END AS raw,
                   abs_upper, abs_lower, scaled_upper, scaled_lower FROM dec)
SELECT ts, patient_id, max(""" + SAMPLE_VALUE + """) FILTER (WHERE label = 'II') AS "II",
       max(""" + SAMPLE_VALUE + """) FILTER (WHERE label = 'Pleth') AS "Pleth"
FROM samples GROUP BY ts, patient_id
"""

# Chunks labelled by the definition in force at their start (tie: greatest label).
_CHUNKS_ASOF = """
WITH c AS (SELECT *, row_number() OVER () AS rid FROM wave_chunks),
l AS (SELECT c.rid, d.label, d.period_ms FROM c JOIN wave_defs d ON d.wave_id = c.wave_id AND d.ts <= c.ts
      QUALIFY row_number() OVER (PARTITION BY c.rid ORDER BY d.ts DESC, d.label DESC NULLS LAST,
                                 d.period_ms DESC NULLS LAST, d.abs_upper DESC NULLS LAST,
                                 d.abs_lower DESC NULLS LAST, d.scaled_upper DESC NULLS LAST,
                                 d.scaled_lower DESC NULLS LAST) = 1),
cl AS (SELECT c.*, l.label, l.period_ms FROM c LEFT JOIN l ON c.rid = l.rid)"""

WAVE_QUALITY_REPORT_SQL = _CHUNKS_ASOF + """
SELECT patient_id, wave_id, CAST(ts AS DATE) AS day, max(label) AS label, count(*) AS chunks,
       count(*) FILTER (WHERE samples IS NULL) AS null_payload,
       count(*) FILTER (WHERE octet_length(samples) = 0) AS empty_payload,
       count(*) FILTER (WHERE octet_length(samples) % 2 = 1) AS odd_length,
       coalesce(sum(octet_length(samples) // 2), 0) AS samples,
       count(*) - count(DISTINCT {'t': ts, 's': samples}) AS repeated_rows
FROM cl GROUP BY patient_id, wave_id, CAST(ts AS DATE)
"""

WAVE_COVERAGE_SQL = _CHUNKS_ASOF + """,
iv AS (SELECT patient_id, label, ts, epoch_us(ts) AS s,
              epoch_us(ts) + CAST(octet_length(samples) // 2 AS BIGINT) * period_ms * 1000 AS e
       FROM cl WHERE label IS NOT NULL AND octet_length(samples) >= 2),
f AS (SELECT *, max(e) OVER (PARTITION BY patient_id, label ORDER BY s, e
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY patient_id, label ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS isl FROM f),
u AS (SELECT patient_id, label, sum(len) AS covered FROM
        (SELECT patient_id, label, isl, max(e) - min(s) AS len FROM g GROUP BY patient_id, label, isl)
      GROUP BY patient_id, label)
SELECT iv.patient_id, iv.label, max(u.covered) / 1e6 AS covered_seconds, count(*) AS chunks,
       min(iv.ts) AS first_ts, make_timestamp(max(iv.e)) AS last_end
FROM iv JOIN u ON iv.patient_id = u.patient_id AND iv.label = u.label
GROUP BY iv.patient_id, iv.label
"""

WAVE_FLATLINES_SQL = _SAMPLES + f""",
r AS (SELECT patient_id, label, ts, max({SAMPLE_VALUE}) AS value FROM samples GROUP BY patient_id, label, ts),
o AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR lag(value) OVER w <> value
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 100000 THEN 1 ELSE 0 END AS start
      FROM r WINDOW w AS (PARTITION BY patient_id, label ORDER BY ts)),
g AS (SELECT *, sum(start) OVER (PARTITION BY patient_id, label ORDER BY ts) AS run FROM o)
SELECT patient_id, label, min(ts) AS "begin", max(ts) AS "end", count(*) AS n_samples, any_value(value) AS value
FROM g GROUP BY patient_id, label, run
HAVING epoch_us(max(ts)) - epoch_us(min(ts)) >= 2000000
"""

WAVE_GAP_REPORT_SQL = _CHUNKS_ASOF + """,
iv AS (SELECT patient_id, label, ts, epoch_us(ts) AS s,
              epoch_us(ts) + CAST(octet_length(samples) // 2 AS BIGINT) * period_ms * 1000 AS e
       FROM cl WHERE label IS NOT NULL AND octet_length(samples) >= 2),
f AS (SELECT *, max(e) OVER (PARTITION BY patient_id, label ORDER BY s, e
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv)
SELECT patient_id, label, make_timestamp(reach) AS gap_begin, ts AS gap_end, (s - reach) / 1e6 AS gap_seconds
FROM f WHERE reach IS NOT NULL AND s - reach > 10000000
"""
