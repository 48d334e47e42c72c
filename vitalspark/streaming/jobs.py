"""Streaming jobs: results kept current from exports arriving as files.

Every job reads a file stream under the declared schema, keeps its progress in a checkpoint
under the shared checkpoint folder, and can be stopped and restarted at any point. All files
that have arrived since the last micro-batch are taken together: files of one export mostly
cover the same hours, and merging them one by one would rewrite those hours once for each file.
``files_per_trigger`` sets a limit where results must appear while a backlog is worked off.

* Keyed results (wide vitals, patient status, alarm episodes, curated loads, hourly
  statistics) are written by ``foreachBatch`` through the partition-level merges of
  :mod:`vitalspark.operators.merge`. Their combine rules are idempotent and order-free, so
  a micro-batch replayed after a restart leaves the table as it was, and late rows of any
  age still update their keys (no watermark drops them).
* Decoded wave samples are appended through Spark's Parquet file sink, which commits each
  micro-batch exactly once through its own log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.operators.definitions import numeric_definitions_asof
from vitalspark.operators.episodes import enrich_episodes
from vitalspark.operators.merge import (finish_replacement, in_partitions, keyed_rows, merge_distinct,
                                        merge_partitions, partitions_of, replace_partitions)
from vitalspark.operators.reshape import pivot_max
from vitalspark.operators.sequences import hour_bucket
from vitalspark.operators.waves import unfold_chunks
from vitalspark.plans.alerts import merge_episode_batch
from vitalspark.plans.common import WIDE_SUB_LABELS, is_measured
from vitalspark.plans.ingest import NUMERIC_RULES, known_ids, load_rows
from vitalspark.plans.vitals import LABELLED_CTE
from vitalspark.schemas import TABLE_SCHEMAS
from vitalspark.session import checkpoint_root, job_folder
from vitalspark.sources.tables import read_table, table_exists
from vitalspark.sources.warehouse import conform

STATUS_BUCKETS = 64


def read_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one export table under its declared schema: everything that has arrived in
    one micro-batch, or the oldest ``files_per_trigger`` files first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    checkpoint_root(stream.sparkSession)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _static(spark: SparkSession, path: str, table: str) -> DataFrame:
    return conform(table, spark.read.parquet(path))


# -- curated numeric ingestion ---------------------------------------------------------------

def ingest_numerics_stream(spark: SparkSession, source: str, defs_path: str, target: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Validate each arriving batch and merge it into ``target``/curated (by day) and
    ``target``/quarantine; returns the curated table."""
    known = known_ids(spark, defs_path, "numeric_id")

    def handle(batch: DataFrame, _epoch: int) -> None:
        load_rows(batch, NUMERIC_RULES, target, known)

    run_batches(read_stream(spark, source, "numeric_values", files_per_trigger),
                f"{target}/_checkpoint", handle)
    columns = [f.name for f in TABLE_SCHEMAS["numeric_values"].fields]
    schema = StructType(list(TABLE_SCHEMAS["numeric_values"].fields)).add("day", "date")
    return read_table(spark, f"{target}/curated", schema).select(*columns, "day")


# -- wide vital signs -------------------------------------------------------------------------

def wide_numerics_stream(spark: SparkSession, source: str, defs_path: str, target: str,
                         sub_labels: list[str] = WIDE_SUB_LABELS, files_per_trigger: int | None = None) -> DataFrame:
    """Wide vitals (one row per instant and patient) kept current; each column keeps the
    greatest value seen for its key, so late and replayed rows are both harmless."""
    defs = _static(spark, defs_path, "numeric_defs")
    table = f"{target}/table"

    def handle(batch: DataFrame, _epoch: int) -> None:
        labelled = numeric_definitions_asof(batch.where(is_measured()), defs)
        partial = (pivot_max(labelled, ["ts", "patient_id"], "sub_label", "value", sub_labels, "float")
                   .withColumn("part", hour_bucket("ts")))
        merge_partitions(partial, table, "part", lambda rows: rows.groupBy("ts", "patient_id", "part").agg(
            *[F.max(F.col(f"`{c}`")).alias(c) for c in sub_labels]))

    run_batches(read_stream(spark, source, "numeric_values", files_per_trigger), f"{target}/_checkpoint", handle)
    schema = "ts timestamp, patient_id string, " + ", ".join(f"`{c}` float" for c in sub_labels) + ", part bigint"
    return read_table(spark, table, _ddl(spark, schema)).select("ts", "patient_id", *[F.col(f"`{c}`") for c in sub_labels])


def _ddl(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# -- hourly heart rate and saturation ---------------------------------------------------------

def hourly_vitals_stream(spark: SparkSession, source: str, defs_path: str, target: str,
                         sub_labels: tuple[str, ...] = ("HR", "SpO2"), files_per_trigger: int | None = None) -> DataFrame:
    """Hourly n, min, max and mean per patient and sub-label, counting exact repeats once.

    Distinct labelled rows are kept in a table with a partition for each hour; each batch merges into
    it and the statistics of the hours it touched are recomputed from it, so the result is
    exact for late rows of any age and unchanged by a replayed batch.
    """
    defs = _static(spark, defs_path, "numeric_defs")
    rows_table, stats_table = f"{target}/rows", f"{target}/hourly"

    def handle(batch: DataFrame, _epoch: int) -> None:
        labelled = (numeric_definitions_asof(batch.where(is_measured()), defs)
                    .where(F.col("sub_label").isin(list(sub_labels)))
                    .select("ts", "numeric_id", "patient_id", "value", "sub_label")
                    .withColumn("part", hour_bucket("ts")))
        merge_distinct(labelled, rows_table, "part")
        rows = in_partitions(read_table(spark, rows_table, labelled.schema), "part", partitions_of(labelled, "part"))
        stats = (rows.groupBy("patient_id", "sub_label", F.date_trunc("hour", "ts").alias("hour"), "part")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
                      F.max("value").alias("max_value"),
                      F.avg(F.col("value").cast("double")).alias("mean_value")))
        finish_replacement(spark, stats_table)
        replace_partitions(stats, stats_table, "part")

    run_batches(read_stream(spark, source, "numeric_values", files_per_trigger), f"{target}/_checkpoint", handle)
    schema = _ddl(spark, "patient_id string, sub_label string, hour timestamp, n bigint, "
                         "min_value float, max_value float, mean_value double, part bigint")
    return read_table(spark, stats_table, schema).drop("part")


# -- patient status ---------------------------------------------------------------------------

_STATUS_COLUMNS = ["bed_label", "clinical_unit", "admit_state", "gender"]


def _latest(rows: DataFrame) -> DataFrame:
    """Fold status rows (or stored states) per patient: the latest instant, and per column
    the (instant, value) of its latest non-NULL value, ties going to the greatest value."""
    return rows.groupBy("patient_id", "bucket").agg(
        F.max("last_ts").alias("last_ts"), *[F.max(c).alias(c) for c in _STATUS_COLUMNS])


def patient_status_stream(spark: SparkSession, source: str, target: str, files_per_trigger: int | None = None) -> DataFrame:
    """Current bed, unit, admission state and gender of every patient from the status log.

    The state table holds, per patient, the latest (instant, value) of each column; merging
    takes the greatest, which is order-free and idempotent. It is partitioned into hash
    buckets of patient id so a batch rewrites only the buckets it touches.
    """
    table = f"{target}/table"

    def handle(batch: DataFrame, _epoch: int) -> None:
        rows = batch.select(
            "patient_id", F.pmod(F.xxhash64("patient_id"), F.lit(STATUS_BUCKETS)).alias("bucket"),
            F.col("ts").alias("last_ts"),
            *[F.when(F.col(c).isNotNull(), F.struct(F.col("ts").alias("ts"), F.col(c).alias("v"))).alias(c)
              for c in _STATUS_COLUMNS])
        merge_partitions(_latest(rows), table, "bucket", _latest)

    run_batches(read_stream(spark, source, "patient_log", files_per_trigger), f"{target}/_checkpoint", handle)
    schema = _ddl(spark, "patient_id string, last_ts timestamp, bed_label struct<ts:timestamp,v:string>, "
                         "clinical_unit struct<ts:timestamp,v:string>, admit_state struct<ts:timestamp,v:int>, "
                         "gender struct<ts:timestamp,v:int>, bucket bigint")
    state = read_table(spark, table, schema)
    return state.select("patient_id", "last_ts", F.col("bed_label.v").alias("bed_label"),
                        F.col("clinical_unit.v").alias("clinical_unit"),
                        F.col("admit_state.v").alias("admit_state"), F.col("gender.v").alias("gender"),
                        F.col("admit_state.ts").alias("status_ts"))


# -- alarm episodes ---------------------------------------------------------------------------

def alert_episodes_stream(spark: SparkSession, source: str, codes_path: str, target: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Alarm episodes merged batch by batch (late rows widen their episode), then enriched
    from the lookup when read."""
    table = f"{target}/table"

    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_episode_batch(batch, table)

    run_batches(read_stream(spark, source, "alert_rows", files_per_trigger), f"{target}/_checkpoint", handle)
    codes = _static(spark, codes_path, "alert_codes")
    schema = _ddl(spark, "alert_id string, patient_id string, begin timestamp, end timestamp, "
                         "alert_label string, source bigint, code bigint, day date")
    if not table_exists(spark, table):
        episodes = spark.createDataFrame([], schema)
    else:
        episodes = keyed_rows(read_table(spark, table, schema), "alert_id")
    from vitalspark.plans.alerts import EPISODE_COLUMNS

    return enrich_episodes(episodes.drop("day"), codes).select(*EPISODE_COLUMNS)


# -- wave samples -----------------------------------------------------------------------------

def wave_samples_stream(spark: SparkSession, source: str, defs_path: str, target: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Decode arriving chunks into calibrated samples with the channel definitions stamped on
    the chunk's UTC day, appended exactly once to a Parquet sink."""
    defs = _static(spark, defs_path, "wave_defs").select(
        "wave_id", F.to_date("ts").alias("_day"), "label", "period_ms",
        "abs_upper", "abs_lower", "scaled_upper", "scaled_lower")
    chunks = (read_stream(spark, source, "wave_chunks", files_per_trigger)
              .where(F.col("samples").isNotNull()).withColumn("_day", F.to_date("ts")))
    samples = unfold_chunks(chunks.join(defs, ["wave_id", "_day"]))
    table = f"{target}/table"
    query = (samples.select("ts", "patient_id", "label", "raw", "value")
             .writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(_ddl(spark, "ts timestamp, patient_id string, label string, raw int, value float")
                             ).parquet(table)


# -- jobs ---------------------------------------------------------------------------------

def _source(data_dir: str, table: str) -> str:
    """The export's files as a stream source pattern (a file or a folder of part files)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def _static_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_numerics_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Continuous, restartable ingestion of numeric exports with quarantine."""
    return ingest_numerics_stream(spark, _source(data_dir, "numeric_values"), _static_path(data_dir, "numeric_defs"),
                                  target or job_folder(spark, "stream_numerics_ingest"))


def stream_numerics_wide(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Wide vital signs kept current from the measurement stream."""
    return wide_numerics_stream(spark, _source(data_dir, "numeric_values"), _static_path(data_dir, "numeric_defs"),
                                target or job_folder(spark, "stream_numerics_wide"))


def stream_hourly_vitals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hourly heart-rate and saturation statistics from the measurement stream."""
    return hourly_vitals_stream(spark, _source(data_dir, "numeric_values"), _static_path(data_dir, "numeric_defs"),
                                target or job_folder(spark, "stream_hourly_vitals"))


def stream_patient_status(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current status of every patient from the status-log stream."""
    return patient_status_stream(spark, _source(data_dir, "patient_log"),
                                 target or job_folder(spark, "stream_patient_status"))


def stream_alert_episodes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Alarm episodes kept current from the alarm-row stream, enriched from the lookup."""
    return alert_episodes_stream(spark, _source(data_dir, "alert_rows"), _static_path(data_dir, "alert_codes"),
                                 target or job_folder(spark, "stream_alert_episodes"))


def stream_wave_samples(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Calibrated long samples decoded from the chunk stream."""
    return wave_samples_stream(spark, _source(data_dir, "wave_chunks"), _static_path(data_dir, "wave_defs"),
                               target or job_folder(spark, "stream_wave_samples"))


# -- reference SQL (DuckDB) for the final results, used by the tests --------------------------

STREAM_NUMERICS_WIDE_SQL = LABELLED_CTE + """
SELECT ts, patient_id,
       max(value) FILTER (WHERE sub_label = 'HR') AS "HR", max(value) FILTER (WHERE sub_label = 'SpO2') AS "SpO2",
       max(value) FILTER (WHERE sub_label = 'Pulse') AS "Pulse", max(value) FILTER (WHERE sub_label = 'RR') AS "RR",
       max(value) FILTER (WHERE sub_label = 'ABPs') AS "ABPs"
FROM lab WHERE sub_label IN ('HR', 'SpO2', 'Pulse', 'RR', 'ABPs') GROUP BY ts, patient_id
"""

STREAM_HOURLY_VITALS_SQL = LABELLED_CTE + """,
d AS (SELECT DISTINCT ts, numeric_id, patient_id, value, sub_label FROM lab WHERE sub_label IN ('HR', 'SpO2'))
SELECT patient_id, sub_label, date_trunc('hour', ts) AS hour, count(*) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(CAST(value AS DOUBLE)) AS mean_value
FROM d GROUP BY patient_id, sub_label, date_trunc('hour', ts)
"""

STREAM_PATIENT_STATUS_SQL = """
SELECT patient_id, max(ts) AS last_ts,
       arg_max(bed_label, (ts, bed_label)) FILTER (WHERE bed_label IS NOT NULL) AS bed_label,
       arg_max(clinical_unit, (ts, clinical_unit)) FILTER (WHERE clinical_unit IS NOT NULL) AS clinical_unit,
       arg_max(admit_state, (ts, admit_state)) FILTER (WHERE admit_state IS NOT NULL) AS admit_state,
       arg_max(gender, (ts, gender)) FILTER (WHERE gender IS NOT NULL) AS gender,
       max(ts) FILTER (WHERE admit_state IS NOT NULL) AS status_ts
FROM patient_log GROUP BY patient_id
"""

STREAM_ALERT_EPISODES_SQL = """
WITH e AS (
  SELECT alert_id, max(patient_id) AS patient_id, min(ts) AS "begin", max(ts) AS "end",
         max(label) AS alert_label, max(source) AS source, max(code) AS code
  FROM alert_rows WHERE alert_id IS NOT NULL GROUP BY alert_id
),
c AS (SELECT DISTINCT ON (source, code) * FROM alert_codes)
SELECT e.alert_id, e.patient_id, e."begin", e."end", e.alert_label, e.source, e.code,
       c.source_label, c.mdc_alert, c.alert_kind, c.severity
FROM e LEFT JOIN c ON e.source = c.source AND e.code = c.code
"""

STREAM_WAVE_SAMPLES_SQL = """
WITH pairs AS (
  SELECT c.ts, c.patient_id, d.label, c.samples, d.period_ms,
         d.abs_upper, d.abs_lower, d.scaled_upper, d.scaled_lower
  FROM wave_chunks c JOIN wave_defs d ON c.wave_id = d.wave_id AND CAST(c.ts AS DATE) = CAST(d.ts AS DATE)
  WHERE c.samples IS NOT NULL
),
idx AS (SELECT p.*, hex(samples) AS h, unnest(range(0, octet_length(samples) // 2)) AS i FROM pairs p),
dec AS (
  SELECT ts + to_microseconds(CAST(i AS BIGINT) * period_ms * 1000) AS ts, patient_id, label,
         CAST(('0x' || substr(h, 4 * i + 3, 2) || substr(h, 4 * i + 1, 2)) AS INTEGER) AS u,
         abs_upper, abs_lower, scaled_upper, scaled_lower
  FROM idx
),
s AS (SELECT ts, patient_id, label, CASE WHEN u >= 32768 THEN u - 65536 ELSE u END AS raw,
             abs_upper, abs_lower, scaled_upper, scaled_lower FROM dec)
SELECT ts, patient_id, label, raw,
       CAST(CASE WHEN abs_upper IS NULL OR abs_lower IS NULL OR scaled_upper IS NULL OR scaled_lower IS NULL
                 OR isnan(abs_upper) OR isnan(abs_lower) OR scaled_upper = scaled_lower THEN raw
            ELSE (abs_upper - abs_lower) / (CAST(scaled_upper AS DOUBLE) - scaled_lower) * raw
                 + (abs_upper - (abs_upper - abs_lower) / (CAST(scaled_upper AS DOUBLE) - scaled_lower) * scaled_upper)
            END AS FLOAT) AS value
FROM s
"""
