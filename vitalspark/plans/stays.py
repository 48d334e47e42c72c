"""Patient stays: catalogue search, stays derived from the status log, bed history and
catalogue consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.text import fold_name, name_distance
from vitalspark.functions.time import MICROS_PER_DAY, Instant, in_closed, seconds_between, ts_lit
from vitalspark.operators.graph import connected_components
from vitalspark.operators.joins import join_on_keys, join_small
from vitalspark.operators.sequences import number_runs, with_neighbors
from vitalspark.plans.common import DEFAULT_BEGIN, DEFAULT_END, as_list, is_measured
from vitalspark.plans.vitals import LABELLED_CTE
from vitalspark.schemas import LABEL_ARRAY_COLUMNS, STAY_COLUMNS
from vitalspark.session import job_folder
from vitalspark.sources.tables import read_table, write_table
from vitalspark.sources.warehouse import Warehouse, open_warehouse

LOG_STAY_COLUMNS = ["patient_id", "data_begin", "data_end", "bed_label", "admit_state",
                    "clinical_unit", "gender"]


def catalogue(wh: Warehouse) -> DataFrame:
    """Every stay with the label arrays recorded during it (NULL arrays without a label row)."""
    labels = wh.stay_labels.select("patient_id", *LABEL_ARRAY_COLUMNS).dropDuplicates(["patient_id"])
    return wh.stays.join(labels, "patient_id", "left").select(*STAY_COLUMNS, *LABEL_ARRAY_COLUMNS)


def search_stays(wh: Warehouse, patientid: str | None = None, name: str | None = None,
                 firstname: str | None = None, ipp: str | None = None,
                 dtbegin: Instant | None = None, dtend: Instant | None = None,
                 clinicalunit: str | None = None, bedlabel: str | None = None,
                 wavelabels=None, numericlabels=None, numericsublabels=None,
                 limit: int | None = None, clinical_unit: str | None = None) -> DataFrame:
    """Cohort search in the catalogue; every given criterion must hold.

    * ``patientid``, ``ipp`` (lifetime id), ``clinicalunit``, ``bedlabel``: exact equality.
    * ``dtbegin``/``dtend``: the stay touches the closed range; a comparison with a NULL
      bound is false, so an open stay that began before ``dtbegin`` is excluded.
    * ``wavelabels``, ``numericlabels``, ``numericsublabels``: the stay's array holds every
      requested label (a NULL array fails).
    * ``name``/``firstname``: edit distance of the lower-cased name at most 2; adds
      ``d_name``/``d_firstname`` and orders by them, then by ``patient_id``.
    * ``limit``: the first rows only (0 or ``None`` means all).
    """
    unit = clinicalunit if clinicalunit is not None else clinical_unit
    df = catalogue(wh)
    for column, wanted in (("patient_id", patientid), ("lifetime_id", ipp),
                           ("clinical_unit", unit), ("bed_label", bedlabel)):
        if wanted not in (None, ""):
            df = df.where(F.col(column) == F.lit(wanted))
    if dtbegin is not None:
        b = ts_lit(dtbegin)
        df = df.where((F.col("data_begin") >= b) | (F.col("data_end") >= b))
    if dtend is not None:
        e = ts_lit(dtend)
        df = df.where((F.col("data_begin") <= e) | (F.col("data_end") <= e))
    for column, wanted in (("wave_labels", wavelabels), ("numeric_labels", numericlabels),
                           ("numeric_sub_labels", numericsublabels)):
        for label in as_list(wanted) or []:
            df = df.where(F.array_contains(F.col(column), F.lit(label)))
    order = []
    if name not in (None, ""):
        df = df.withColumn("d_name", name_distance(F.col("last_name"), name)).where(F.col("d_name") <= 2)
        order.append("d_name")
    if firstname not in (None, ""):
        df = (df.withColumn("d_firstname", name_distance(F.col("first_name"), firstname))
              .where(F.col("d_firstname") <= 2))
        order.append("d_firstname")
    if order or limit:
        df = df.orderBy(*order, "patient_id")
    if limit:
        df = df.limit(limit)
    return df


def derive_stays_from_log(wh: Warehouse, patientid: str | None = None, dtbegin: Instant | None = None,
                          dtend: Instant | None = None, clinicalunit: str | None = None,
                          bedlabel: str | None = None, limit: int | None = None) -> DataFrame:
    """Stays from the status log: per patient the first and last status time and the
    greatest bed, admission state, unit and gender among the rows that pass the filters
    (the closed range includes both ends). With ``limit``, the smallest patient ids."""
    log = wh.patient_log.where(in_closed("ts", dtbegin, dtend))
    for column, wanted in (("patient_id", patientid), ("clinical_unit", clinicalunit),
                           ("bed_label", bedlabel)):
        if wanted not in (None, ""):
            log = log.where(F.col(column) == F.lit(wanted))
    stays = log.groupBy("patient_id").agg(
        F.min("ts").alias("data_begin"), F.max("ts").alias("data_end"),
        F.max("bed_label").alias("bed_label"), F.max("admit_state").alias("admit_state"),
        F.max("clinical_unit").alias("clinical_unit"), F.max("gender").alias("gender"))
    if limit:
        stays = stays.orderBy("patient_id").limit(limit)
    return stays.select(*LOG_STAY_COLUMNS)


# -- jobs ---------------------------------------------------------------------------------

def stay_search(spark: SparkSession, data_dir: str, clinical_unit: str = "ICU-A",
                begin: Instant = DEFAULT_BEGIN, end: Instant = DEFAULT_END,
                wave_label: str = "II") -> DataFrame:
    """Stays of a unit that touch the range and recorded a waveform channel."""
    return search_stays(open_warehouse(spark, data_dir), clinicalunit=clinical_unit,
                        dtbegin=begin, dtend=end, wavelabels=[wave_label])


def stay_best_match(spark: SparkSession, data_dir: str, name: str = "Bello") -> DataFrame:
    """The one stay whose last name is closest to ``name`` (within two edits), or no row."""
    return search_stays(open_warehouse(spark, data_dir), name=name, limit=1)


def stays_by_name(spark: SparkSession, data_dir: str, name: str = "Rami",
                  firstname: str = "Zofe", top: int = 5) -> DataFrame:
    """Approximate search on last and first name, closest first."""
    return search_stays(open_warehouse(spark, data_dir), name=name, firstname=firstname, limit=top)


def stays_from_log(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                   end: Instant = DEFAULT_END) -> DataFrame:
    """Stays derived from the status log rows in the closed range."""
    return derive_stays_from_log(open_warehouse(spark, data_dir), dtbegin=begin, dtend=end)


def stay_from_log_first(spark: SparkSession, data_dir: str, bed_label: str = "CCU-03") -> DataFrame:
    """The first (smallest patient id) stay of the status log in a given bed, or no row."""
    return derive_stays_from_log(open_warehouse(spark, data_dir), bedlabel=bed_label, limit=1)


def catalogue_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the searchable catalogue (stays with their label arrays) and return it as read back."""
    path = target or job_folder(spark, "catalogue")
    write_table(catalogue(open_warehouse(spark, data_dir)), path)
    return read_table(spark, path)


def stay_labels_from_facts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild each stay's label arrays from its recorded facts and write the label table.

    Numeric values (neither NULL nor NaN) and wave chunks of at least two bytes are labelled
    by the definition in force at their time; labels are trimmed and collected as sets.
    A stay with facts but no defined label gets empty arrays.
    """
    from vitalspark.operators.definitions import attach_definition_asof, wave_definitions_asof

    wh = open_warehouse(spark, data_dir)
    nums = attach_definition_asof(wh.numeric_values.where(is_measured()), wh.numeric_defs, "numeric_id",
                                  ["sub_label", "label"], keep_unmatched=True)
    waves = wave_definitions_asof(wh.wave_chunks.where(F.octet_length("samples") >= 2), wh.wave_defs,
                                  keep_unmatched=True)
    facts = (nums.select("patient_id", F.trim("label").alias("nl"), F.trim("sub_label").alias("ns"),
                         F.lit(None).cast("string").alias("wl"))
             .unionByName(waves.select("patient_id", F.lit(None).cast("string").alias("nl"),
                                       F.lit(None).cast("string").alias("ns"), F.trim("label").alias("wl"))))
    labels = facts.groupBy("patient_id").agg(
        F.collect_set("nl").alias("numeric_labels"), F.collect_set("ns").alias("numeric_sub_labels"),
        F.collect_set("wl").alias("wave_labels"))
    stays = wh.stays.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    out = labels.join(stays, "patient_id", "left_semi")
    path = target or job_folder(spark, "stay_labels")
    write_table(out, path)
    return read_table(spark, path)


def stay_bounds_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last fact instant and fact count per stay, against the catalogue bounds."""
    wh = open_warehouse(spark, data_dir)
    parts = [wh.table(t).groupBy("patient_id").agg(
        F.min("ts").alias("_f"), F.max("ts").alias("_l"), F.count(F.lit(1)).alias("_n"))
        for t in ("numeric_values", "enum_values", "wave_chunks", "alert_rows")]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    facts = merged.groupBy("patient_id").agg(
        F.min("_f").alias("first_fact"), F.max("_l").alias("last_fact"), F.sum("_n").alias("fact_rows"))
    out = wh.stays.join(facts, "patient_id", "left")
    return out.select(
        "patient_id", "first_fact", "last_fact", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.col("data_begin").alias("catalogue_begin"), F.col("data_end").alias("catalogue_end"),
        seconds_between(F.col("first_fact"), F.col("data_begin")).alias("begin_diff_s"),
        seconds_between(F.col("last_fact"), F.col("data_end")).alias("end_diff_s"))


def bed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stays in the same (trimmed) bed whose closed ranges overlap by more than 0 s.

    An overlap begins where the later of the two stays begins, inside the earlier one. So
    each stay probes, with its begin day only, the stays of its bed cut into UTC days
    (an equi-join on (bed, day)) for an earlier-begun stay still running: every pair is met
    once, in the day its overlap begins, and long overlaps are not paired again each day.
    Open stays run to the latest catalogue instant, after which no overlap can begin.
    """
    stays = (open_warehouse(spark, data_dir).stays.where(F.col("data_begin").isNotNull())
             .select("patient_id", F.trim("bed_label").alias("bed"), "data_begin", "data_end"))
    horizon_us = stays.agg(F.max(F.unix_micros(F.greatest("data_begin", "data_end")))).first()[0]
    if horizon_us is None:
        return spark.createDataFrame([], "patient_id_a string, patient_id_b string, bed_label string, "
                                         "overlap_begin timestamp, overlap_end timestamp, overlap_hours double")
    horizon = F.timestamp_micros(F.lit(horizon_us))
    stop = F.least(F.coalesce("data_end", horizon), horizon)
    begin_day = F.floor(F.unix_micros("data_begin") / MICROS_PER_DAY)
    running = stays.withColumn("_day", F.explode(F.sequence(
        begin_day, F.greatest(F.floor(F.unix_micros(stop) / MICROS_PER_DAY), begin_day))))
    a = running.select(*[F.col(c).alias(f"a_{c}") for c in running.columns])
    b = stays.withColumn("_day", begin_day).select(*[F.col(c).alias(f"b_{c}") for c in running.columns])
    earlier = ((F.col("a_data_begin") < F.col("b_data_begin"))
               | ((F.col("a_data_begin") == F.col("b_data_begin")) & (F.col("a_patient_id") < F.col("b_patient_id"))))
    pairs = a.join(b, (F.col("a_bed") == F.col("b_bed")) & (F.col("a__day") == F.col("b__day")) & earlier)
    ob = F.col("b_data_begin")
    oe = F.least("a_data_end", "b_data_end")
    overlaps = pairs.where(oe.isNull() | (oe > ob))
    return overlaps.select(
        F.least("a_patient_id", "b_patient_id").alias("patient_id_a"),
        F.greatest("a_patient_id", "b_patient_id").alias("patient_id_b"),
        F.col("a_bed").alias("bed_label"), ob.alias("overlap_begin"), oe.alias("overlap_end"),
        (seconds_between(oe, ob) / 3600.0).alias("overlap_hours"))


def readmissions(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """Returns of the same person (trimmed lifetime id) within ``within_days`` of the end of
    the previous stay, consecutive stays ordered by begin, then patient id."""
    stays = (open_warehouse(spark, data_dir).stays
             .withColumn("lid", F.trim("lifetime_id"))
             .where(F.col("lid").isNotNull() & (F.col("lid") != "") & F.col("data_begin").isNotNull()))
    seq = with_neighbors(stays, ["lid"], "data_begin", ["data_end"], tie_cols=["patient_id"])
    gap = seconds_between(F.col("data_begin"), F.col("prev_data_end"))
    return (seq.where(F.col("prev_data_end").isNotNull() & (gap >= 0) & (gap <= within_days * 86400.0))
            .select(F.col("lid").alias("lifetime_id"), F.col("prev_patient_id").alias("patient_id"),
                    F.col("patient_id").alias("next_patient_id"), (gap / 3600.0).alias("gap_hours")))


def person_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stays into persons: linked by an equal trimmed lifetime id or an equal folded
    full name, transitively. ``person_id`` is the smallest patient id of the group."""
    stays = open_warehouse(spark, data_dir).stays.where(F.col("patient_id").isNotNull())
    lid = F.trim("lifetime_id")
    last, first = fold_name(F.col("last_name")), fold_name(F.col("first_name"))
    keyed = stays.select("patient_id", lid.alias("_lid"), last.alias("_ln"), first.alias("_fn"))
    by_lid = keyed.where(F.col("_lid").isNotNull() & (F.col("_lid") != "")).select(
        F.col("patient_id").alias("node"), F.concat(F.lit("L:"), "_lid").alias("key"))
    by_name = keyed.where((F.col("_ln") != "") & (F.col("_fn") != "")).select(
        F.col("patient_id").alias("node"), F.concat(F.lit("N:"), "_ln", F.lit("\u0001"), "_fn").alias("key"))
    comps = connected_components(by_lid.unionByName(by_name), stays.select(F.col("patient_id").alias("node")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("person_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("patient_id"), F.col("component").alias("person_id"), "person_size"))


def _bed_readings(wh: Warehouse) -> DataFrame:
    return (wh.patient_log.where(F.col("bed_label").isNotNull())
            .groupBy("patient_id", "ts")
            .agg(F.max("bed_label").alias("bed_label"), F.max("clinical_unit").alias("clinical_unit")))


def bed_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bed transfers per patient: readings whose bed differs from the previous reading's."""
    readings = _bed_readings(open_warehouse(spark, data_dir))
    seq = with_neighbors(readings, ["patient_id"], "ts", ["bed_label", "clinical_unit"])
    return (seq.where(F.col("prev_ts").isNotNull() & (F.col("bed_label") != F.col("prev_bed_label")))
            .select("patient_id", "ts", F.col("prev_bed_label").alias("from_bed"), F.col("bed_label").alias("to_bed"),
                    F.col("prev_clinical_unit").alias("from_unit"), F.col("clinical_unit").alias("to_unit")))


def bed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's time in each bed: maximal runs of readings in one bed, ending at the
    first reading of the next run (open for the last run)."""
    readings = _bed_readings(open_warehouse(spark, data_dir)).drop("clinical_unit")
    seq = with_neighbors(readings, ["patient_id"], "ts", ["bed_label"], following=True)
    starts = F.col("prev_ts").isNull() | (F.col("bed_label") != F.col("prev_bed_label"))
    runs = number_runs(seq.withColumn("_start", starts), ["patient_id"], "ts", "_start")
    return runs.groupBy("patient_id", "run_id").agg(
        F.first("bed_label").alias("bed_label"), F.min("ts").alias("begin"),
        F.max_by("next_ts", "ts").alias("end"), F.count(F.lit(1)).alias("n_readings")).drop("run_id")


def unit_census_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients, admitted patients and status rows per clinical unit and hour."""
    log = open_warehouse(spark, data_dir).patient_log.where(F.col("clinical_unit").isNotNull())
    return log.groupBy("clinical_unit", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct(F.when(F.col("admit_state") == 1, F.col("patient_id"))).alias("admitted"),
        F.count(F.lit(1)).alias("status_rows"))


def cohort_vitals_extract(spark: SparkSession, data_dir: str, clinical_unit: str = "ICU-A",
                          wave_label: str = "II") -> DataFrame:
    """Hourly heart rate and saturation of a searched cohort, within each stay's own range."""
    from vitalspark.plans.vitals import labelled_numerics

    wh = open_warehouse(spark, data_dir)
    cohort = (search_stays(wh, clinicalunit=clinical_unit, wavelabels=[wave_label])
              .where(F.col("data_begin").isNotNull())
              .select("patient_id", F.col("data_begin").alias("_b"), F.col("data_end").alias("_e")))
    values = labelled_numerics(wh, sub_labels=["HR", "SpO2"])
    inside = join_small(values, cohort, "patient_id", "inner").where(
        (F.col("ts") >= F.col("_b")) & (F.col("_e").isNull() | (F.col("ts") <= F.col("_e"))))
    distinct = inside.dropDuplicates(["ts", "numeric_id", "patient_id", "value"])
    return distinct.groupBy("patient_id", F.date_trunc("hour", "ts").alias("hour"), "sub_label").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("value").cast("double")).alias("mean_value"))


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

_CATALOGUE = """
WITH cat AS (
  SELECT s.patient_id, s.last_name, s.first_name, s.lifetime_id, s.bed_label, s.clinical_unit,
         s.data_begin, s.data_end, l.numeric_labels, l.numeric_sub_labels, l.wave_labels
  FROM stays s LEFT JOIN stay_labels l ON s.patient_id = l.patient_id
)"""

CATALOGUE_LOAD_SQL = _CATALOGUE + """
SELECT * FROM cat
"""

STAY_SEARCH_SQL = _CATALOGUE + """
SELECT * FROM cat
WHERE clinical_unit = 'ICU-A'
  AND (data_begin >= TIMESTAMPTZ '2031-02-10 00:00:00+00' OR data_end >= TIMESTAMPTZ '2031-02-10 00:00:00+00')
  AND (data_begin <= TIMESTAMPTZ '2031-02-12 00:00:00+00' OR data_end <= TIMESTAMPTZ '2031-02-12 00:00:00+00')
  AND coalesce(list_contains(wave_labels, 'II'), false)
"""

STAY_BEST_MATCH_SQL = _CATALOGUE + """
SELECT *, CAST(levenshtein(lower(last_name), 'bello') AS INTEGER) AS d_name FROM cat
WHERE levenshtein(lower(last_name), 'bello') <= 2
ORDER BY d_name, patient_id LIMIT 1
"""

STAYS_BY_NAME_SQL = _CATALOGUE + """
SELECT *, CAST(levenshtein(lower(last_name), 'rami') AS INTEGER) AS d_name,
       CAST(levenshtein(lower(first_name), 'zofe') AS INTEGER) AS d_firstname FROM cat
WHERE levenshtein(lower(last_name), 'rami') <= 2 AND levenshtein(lower(first_name), 'zofe') <= 2
ORDER BY d_name, d_firstname, patient_id LIMIT 5
"""

STAYS_FROM_LOG_SQL = """
SELECT patient_id, min(ts) AS data_begin, max(ts) AS data_end, max(bed_label) AS bed_label,
       max(admit_state) AS admit_state, max(clinical_unit) AS clinical_unit, max(gender) AS gender
FROM patient_log
WHERE ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND ts <= TIMESTAMPTZ '2031-02-12 00:00:00+00'
GROUP BY patient_id
"""

STAY_FROM_LOG_FIRST_SQL = """
SELECT patient_id, min(ts) AS data_begin, max(ts) AS data_end, max(bed_label) AS bed_label,
       max(admit_state) AS admit_state, max(clinical_unit) AS clinical_unit, max(gender) AS gender
FROM patient_log WHERE bed_label = 'CCU-03'
GROUP BY patient_id ORDER BY patient_id LIMIT 1
"""

STAY_BOUNDS_FROM_FACTS_SQL = """
WITH f AS (
  SELECT patient_id, ts FROM numeric_values UNION ALL SELECT patient_id, ts FROM enum_values
  UNION ALL SELECT patient_id, ts FROM wave_chunks UNION ALL SELECT patient_id, ts FROM alert_rows
),
a AS (SELECT patient_id, min(ts) AS first_fact, max(ts) AS last_fact, count(*) AS fact_rows FROM f GROUP BY patient_id)
SELECT s.patient_id, a.first_fact, a.last_fact, coalesce(a.fact_rows, 0) AS fact_rows,
       s.data_begin AS catalogue_begin, s.data_end AS catalogue_end,
       (epoch_us(a.first_fact) - epoch_us(s.data_begin)) / 1e6 AS begin_diff_s,
       (epoch_us(a.last_fact) - epoch_us(s.data_end)) / 1e6 AS end_diff_s
FROM stays s LEFT JOIN a ON s.patient_id = a.patient_id
"""

BED_CONFLICTS_SQL = """
WITH s AS (SELECT patient_id, trim(bed_label) AS bed, data_begin, data_end FROM stays WHERE data_begin IS NOT NULL)
SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.bed AS bed_label,
       greatest(a.data_begin, b.data_begin) AS overlap_begin,
       CASE WHEN a.data_end IS NULL THEN b.data_end WHEN b.data_end IS NULL THEN a.data_end
            ELSE least(a.data_end, b.data_end) END AS overlap_end,
       (epoch_us(CASE WHEN a.data_end IS NULL THEN b.data_end WHEN b.data_end IS NULL THEN a.data_end
                      ELSE least(a.data_end, b.data_end) END)
        - epoch_us(greatest(a.data_begin, b.data_begin))) / 3.6e9 AS overlap_hours
FROM s a JOIN s b ON a.bed = b.bed AND a.patient_id < b.patient_id
WHERE coalesce(CASE WHEN a.data_end IS NULL THEN b.data_end WHEN b.data_end IS NULL THEN a.data_end
                    ELSE least(a.data_end, b.data_end) END > greatest(a.data_begin, b.data_begin), true)
"""

READMISSIONS_SQL = """
WITH s AS (SELECT trim(lifetime_id) AS lid, patient_id, data_begin, data_end FROM stays
           WHERE trim(lifetime_id) <> '' AND data_begin IS NOT NULL),
o AS (SELECT *, lag(patient_id) OVER w AS prev_pid, lag(data_end) OVER w AS prev_end FROM s
      WINDOW w AS (PARTITION BY lid ORDER BY data_begin, patient_id))
SELECT lid AS lifetime_id, prev_pid AS patient_id, patient_id AS next_patient_id,
       (epoch_us(data_begin) - epoch_us(prev_end)) / 3.6e9 AS gap_hours
FROM o WHERE prev_end IS NOT NULL AND epoch_us(data_begin) >= epoch_us(prev_end)
  AND epoch_us(data_begin) - epoch_us(prev_end) <= 30 * 86400000000
"""

BED_MOVES_SQL = """
WITH r AS (SELECT patient_id, ts, max(bed_label) AS bed, max(clinical_unit) AS unit FROM patient_log
           WHERE bed_label IS NOT NULL GROUP BY patient_id, ts),
o AS (SELECT *, lag(bed) OVER w AS prev_bed, lag(unit) OVER w AS prev_unit, lag(ts) OVER w AS prev_ts FROM r
      WINDOW w AS (PARTITION BY patient_id ORDER BY ts))
SELECT patient_id, ts, prev_bed AS from_bed, bed AS to_bed, prev_unit AS from_unit, unit AS to_unit
FROM o WHERE prev_ts IS NOT NULL AND bed <> prev_bed
"""

BED_INTERVALS_SQL = """
WITH r AS (SELECT patient_id, ts, max(bed_label) AS bed FROM patient_log
           WHERE bed_label IS NOT NULL GROUP BY patient_id, ts),
o AS (SELECT *, CASE WHEN lag(bed) OVER w IS DISTINCT FROM bed THEN 1 ELSE 0 END AS start,
             lead(ts) OVER w AS next_ts FROM r WINDOW w AS (PARTITION BY patient_id ORDER BY ts)),
g AS (SELECT *, sum(start) OVER (PARTITION BY patient_id ORDER BY ts) AS run FROM o)
SELECT patient_id, any_value(bed) AS bed_label, min(ts) AS "begin",
       CASE WHEN bool_or(next_ts IS NULL) THEN NULL ELSE max(next_ts) END AS "end",
       count(*) AS n_readings
FROM g GROUP BY patient_id, run
"""

UNIT_CENSUS_HOURLY_SQL = """
SELECT clinical_unit, date_trunc('hour', ts) AS hour, count(DISTINCT patient_id) AS patients,
       count(DISTINCT CASE WHEN admit_state = 1 THEN patient_id END) AS admitted, count(*) AS status_rows
FROM patient_log WHERE clinical_unit IS NOT NULL GROUP BY clinical_unit, date_trunc('hour', ts)
"""

# Labels in force: per fact, the definition with the latest stamp at or before it.
STAY_LABELS_FROM_FACTS_SQL = """
WITH nv AS (SELECT *, row_number() OVER () AS rid FROM numeric_values WHERE value IS NOT NULL AND NOT isnan(value)),
nl AS (SELECT nv.rid, d.label, d.sub_label FROM nv JOIN numeric_defs d ON d.numeric_id = nv.numeric_id AND d.ts <= nv.ts
       QUALIFY row_number() OVER (PARTITION BY nv.rid ORDER BY d.ts DESC, d.sub_label DESC NULLS LAST,
                                                          d.label DESC NULLS LAST) = 1),
wc AS (SELECT *, row_number() OVER () AS rid FROM wave_chunks WHERE octet_length(samples) >= 2),
wl AS (SELECT wc.rid, d.label FROM wc JOIN wave_defs d ON d.wave_id = wc.wave_id AND d.ts <= wc.ts
       QUALIFY row_number() OVER (PARTITION BY wc.rid ORDER BY d.ts DESC, d.label DESC NULLS LAST) = 1),
f AS (SELECT nv.patient_id, trim(nl.label) AS nl, trim(nl.sub_label) AS ns, NULL AS wl
      FROM nv LEFT JOIN nl ON nv.rid = nl.rid
      UNION ALL
      SELECT wc.patient_id, NULL, NULL, trim(wl.label) FROM wc LEFT JOIN wl ON wc.rid = wl.rid)
SELECT patient_id,
       coalesce(list(DISTINCT nl) FILTER (WHERE nl IS NOT NULL), []) AS numeric_labels,
       coalesce(list(DISTINCT ns) FILTER (WHERE ns IS NOT NULL), []) AS numeric_sub_labels,
       coalesce(list(DISTINCT wl) FILTER (WHERE wl IS NOT NULL), []) AS wave_labels
FROM f WHERE patient_id IN (SELECT patient_id FROM stays) GROUP BY patient_id
"""

COHORT_VITALS_EXTRACT_SQL = LABELLED_CTE + """,
cohort AS (SELECT s.patient_id, s.data_begin, s.data_end FROM stays s JOIN stay_labels l ON s.patient_id = l.patient_id
           WHERE s.clinical_unit = 'ICU-A' AND coalesce(list_contains(l.wave_labels, 'II'), false)
             AND s.data_begin IS NOT NULL),
k AS (SELECT DISTINCT lab.ts, lab.numeric_id, lab.patient_id, lab.value, lab.sub_label
      FROM lab JOIN cohort c ON lab.patient_id = c.patient_id
      WHERE lab.sub_label IN ('HR', 'SpO2') AND lab.ts >= c.data_begin AND (c.data_end IS NULL OR lab.ts <= c.data_end))
SELECT patient_id, date_trunc('hour', ts) AS hour, sub_label, count(*) AS n, avg(CAST(value AS DOUBLE)) AS mean_value
FROM k GROUP BY patient_id, date_trunc('hour', ts), sub_label
"""
