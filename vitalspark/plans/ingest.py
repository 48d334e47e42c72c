"""Loads of raw exports into curated tables, with quarantine of rejected rows.

Each load checks the export against the declared schema before writing anything, tags
every invalid row with the first rule it breaks, and merges the valid rows into a curated
table partitioned by UTC day. The merge is a set union per day, so running a load again on
the same input leaves both tables unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.functions.waves import sample_count
from vitalspark.operators.joins import join_small
from vitalspark.operators.merge import merge_distinct, merge_greatest
from vitalspark.operators.sequences import hour_bucket
from vitalspark.plans.common import is_measured
from vitalspark.schemas import TABLE_SCHEMAS, check_schema
from vitalspark.session import job_folder
from vitalspark.sources.tables import read_table
from vitalspark.sources.warehouse import conform


@dataclass(frozen=True)
class LoadRules:
    """How one fact table is validated: ordered (reason, SQL predicate that marks a row
    invalid) rules, and the id column that must occur in the definition table."""

    table: str
    rules: tuple[tuple[str, str], ...]
    id_col: str | None = None
    defs_table: str | None = None


NUMERIC_RULES = LoadRules(
    "numeric_values",
    (("null_key", "ts IS NULL OR numeric_id IS NULL OR patient_id IS NULL"),
     ("null_value", "value IS NULL"),
     ("nan_value", "isnan(value)")),
    "numeric_id", "numeric_defs")

ENUM_RULES = LoadRules(
    "enum_values",
    (("null_key", "ts IS NULL OR enum_id IS NULL OR patient_id IS NULL"),
     ("null_value", "value IS NULL")),
    "enum_id", "enum_defs")

WAVE_RULES = LoadRules(
    "wave_chunks",
    (("null_key", "ts IS NULL OR wave_id IS NULL OR patient_id IS NULL"),
     ("null_payload", "samples IS NULL"),
     ("short_payload", "octet_length(samples) < 2")),
    "wave_id", "wave_defs")

ALERT_RULES = LoadRules("alert_rows", (("null_key", "ts IS NULL OR alert_id IS NULL OR patient_id IS NULL"),))

PATIENT_LOG_RULES = LoadRules("patient_log", (("null_key", "ts IS NULL OR patient_id IS NULL"),))


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one export and reject it unless its columns and types are exactly the declared ones."""
    raw = spark.read.parquet(path)
    check_schema(table, raw.schema, strict=True)
    return conform(table, raw, strict=True)


def classify(rows: DataFrame, rules: LoadRules, known_ids: DataFrame | None) -> DataFrame:
    """Add ``reason``: the first rule a row breaks (NULL for a valid row)."""
    reason = None
    for name, predicate in rules.rules:
        broken = F.expr(predicate)
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    if known_ids is not None:
        flagged = join_small(rows, known_ids.withColumn("_known", F.lit(True)), rules.id_col, "left")
        reason = reason.when(F.col("_known").isNull(), F.lit("unknown_id"))
        return flagged.withColumn("reason", reason.otherwise(F.lit(None))).drop("_known")
    return rows.withColumn("reason", reason.otherwise(F.lit(None)))


def load_facts(spark: SparkSession, export_path: str, rules: LoadRules, target: str,
               defs_path: str | None = None, extra: dict[str, Column] | None = None) -> DataFrame:
    """Validate ``export_path`` and merge it into ``target``/curated and ``target``/quarantine.

    Returns the curated table as stored. ``extra`` adds derived columns to curated rows.
    """
    rows = read_export(spark, export_path, rules.table)
    known = None
    if rules.defs_table and defs_path:
        known = known_ids(spark, defs_path, rules.id_col)
    return load_rows(rows, rules, target, known, extra)


def known_ids(spark: SparkSession, defs_path: str, id_col: str) -> DataFrame:
    """The distinct ids a definition table defines (at any time)."""
    return spark.read.parquet(defs_path).select(id_col).where(F.col(id_col).isNotNull()).distinct()


def load_rows(rows: DataFrame, rules: LoadRules, target: str, known: DataFrame | None = None,
              extra: dict[str, Column] | None = None) -> DataFrame:
    """Classify ``rows`` and merge them into ``target``/curated and ``target``/quarantine
    (a batch of a file stream goes through here too); returns the curated table."""
    spark = rows.sparkSession
    tagged = classify(rows, rules, known).withColumn("day", F.to_date("ts"))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    for name, expr in (extra or {}).items():
        valid = valid.withColumn(name, expr)
    columns = [f.name for f in TABLE_SCHEMAS[rules.table].fields] + list(extra or {}) + ["day"]
    curated = valid.select(*columns)
    merge_distinct(curated, f"{target}/curated", "day")
    merge_distinct(tagged.where(F.col("reason").isNotNull()), f"{target}/quarantine", "day")
    return read_table(spark, f"{target}/curated", curated.schema).select(*columns)


def quarantine(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The rejected rows of the loads of ``table`` into ``target``, each with its reason."""
    schema = (StructType(list(TABLE_SCHEMAS[table].fields))
              .add("reason", "string").add("day", "date"))
    return read_table(spark, f"{target}/quarantine", schema)


# -- jobs ---------------------------------------------------------------------------------

def _paths(data_dir: str, table: str, defs: str | None) -> tuple[str, str | None]:
    base = data_dir.rstrip("/")
    return f"{base}/{table}.parquet", (f"{base}/{defs}.parquet" if defs else None)


def ingest_numerics(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Numeric exports into a curated day-partitioned table; invalid rows quarantined."""
    export, defs = _paths(data_dir, "numeric_values", "numeric_defs")
    return load_facts(spark, export, NUMERIC_RULES, target or job_folder(spark, "numerics"), defs)


def ingest_enumerations(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Categorical-state exports into a curated day-partitioned table (values kept as stored)."""
    export, defs = _paths(data_dir, "enum_values", "enum_defs")
    return load_facts(spark, export, ENUM_RULES, target or job_folder(spark, "enumerations"), defs)


def ingest_wave_chunks(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Waveform chunks into a curated table with sample count and odd-tail flag."""
    export, defs = _paths(data_dir, "wave_chunks", "wave_defs")
    extra = {"n_samples": sample_count(F.col("samples")),
             "odd_tail": (F.octet_length("samples") % 2) == 1}
    return load_facts(spark, export, WAVE_RULES, target or job_folder(spark, "wave_chunks"), defs, extra)


def ingest_alert_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Alarm rows into a curated table without exact repeats; rows without an id quarantined."""
    export, _ = _paths(data_dir, "alert_rows", None)
    return load_facts(spark, export, ALERT_RULES, target or job_folder(spark, "alert_rows"))


def ingest_patient_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The patient status log into a curated table without exact repeats."""
    export, _ = _paths(data_dir, "patient_log", None)
    return load_facts(spark, export, PATIENT_LOG_RULES, target or job_folder(spark, "patient_log"))


def valid_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid numeric rows (as curated by :func:`ingest_numerics`, without writing them)."""
    export, defs = _paths(data_dir, "numeric_values", "numeric_defs")
    rows = read_export(spark, export, "numeric_values")
    known = spark.read.parquet(defs).select("numeric_id").where(F.col("numeric_id").isNotNull()).distinct()
    return (classify(rows.where(is_measured()), NUMERIC_RULES, known)
            .where(F.col("reason").isNull()).drop("reason"))


MEASUREMENT_KEY = ["ts", "numeric_id", "patient_id"]


def upsert_measurements(batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of measurements into the keyed table at ``target``: a new key is
    inserted, a known key keeps the greater of stored and incoming value (keys repeated in
    the batch likewise). Any split, order or replay of batches gives the same table. It is
    partitioned by hours since 1970, so a batch reads and rewrites only the hours it has rows of."""
    rows = batch.select(*MEASUREMENT_KEY, "value").withColumn("hour", hour_bucket("ts"))
    merge_greatest(rows, target, MEASUREMENT_KEY, "value", "hour")
    return read_table(batch.sparkSession, target, rows.schema).select(*MEASUREMENT_KEY, "value")


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

INGEST_NUMERICS_SQL = """
SELECT DISTINCT ts, numeric_id, patient_id, value, CAST(ts AS DATE) AS day FROM numeric_values
WHERE ts IS NOT NULL AND numeric_id IS NOT NULL AND patient_id IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value)
  AND numeric_id IN (SELECT numeric_id FROM numeric_defs)
"""

INGEST_ENUMERATIONS_SQL = """
SELECT DISTINCT ts, enum_id, patient_id, value, CAST(ts AS DATE) AS day FROM enum_values
WHERE ts IS NOT NULL AND enum_id IS NOT NULL AND patient_id IS NOT NULL AND value IS NOT NULL
  AND enum_id IN (SELECT enum_id FROM enum_defs)
"""

INGEST_WAVE_CHUNKS_SQL = """
SELECT DISTINCT ts, wave_id, patient_id, samples, CAST(octet_length(samples) // 2 AS INTEGER) AS n_samples,
       octet_length(samples) % 2 = 1 AS odd_tail, CAST(ts AS DATE) AS day
FROM wave_chunks
WHERE ts IS NOT NULL AND wave_id IS NOT NULL AND patient_id IS NOT NULL AND samples IS NOT NULL
  AND octet_length(samples) >= 2 AND wave_id IN (SELECT wave_id FROM wave_defs)
"""

INGEST_ALERT_ROWS_SQL = """
SELECT DISTINCT ts, alert_id, patient_id, source, code, label, CAST(ts AS DATE) AS day FROM alert_rows
WHERE ts IS NOT NULL AND alert_id IS NOT NULL AND patient_id IS NOT NULL
"""

INGEST_PATIENT_LOG_SQL = """
SELECT DISTINCT ts, patient_id, bed_label, admit_state, clinical_unit, gender, CAST(ts AS DATE) AS day
FROM patient_log WHERE ts IS NOT NULL AND patient_id IS NOT NULL
"""
