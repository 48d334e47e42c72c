"""Vital-sign numerics: labelled measurements in a window, long or wide.

``read_numerics`` is the general reader; the ``numerics_*`` jobs bind it to a data folder
and a review window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.time import Instant, in_window
from vitalspark.operators.definitions import (
    join_slice_definitions,
    join_window_definitions,
    numeric_definitions_asof,
)
from vitalspark.operators.reshape import cohort_columns, discover_names, pivot_max
from vitalspark.plans.common import DEFAULT_BEGIN, DEFAULT_END, WIDE_SUB_LABELS, is_measured, member_of
from vitalspark.sources.warehouse import Warehouse, open_warehouse

LONG_COLUMNS = ["ts", "patient_id", "label", "sub_label", "value"]


def _values_in(wh: Warehouse, begin: Instant | None, end: Instant | None, patients) -> DataFrame:
    return (wh.numeric_values
            .where(in_window("ts", begin, end) & is_measured() & member_of("patient_id", patients)))


def read_numerics_long(wh: Warehouse, begin: Instant, end: Instant, patients=None,
                       labels=None, sublabels=None) -> DataFrame:
    """Measurements in ``[begin, end)``, each paired with every definition of its id
    stamped in the same window (NULL and NaN values dropped)."""
    defs = wh.numeric_defs.where(member_of("label", labels) & member_of("sub_label", sublabels))
    pairs = join_window_definitions(_values_in(wh, begin, end, patients), defs, "numeric_id",
                                    begin, end, ["label", "sub_label"])
    return pairs.select(*LONG_COLUMNS)


def read_numerics(wh: Warehouse, begin: Instant, end: Instant, patients=None, labels=None,
                  sublabels=None, pivot: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Labelled vital signs for one, several or all patients.

    With ``pivot`` the result has one row per (ts, patient_id) and one column per
    sub-label (the greatest value wins; labels sharing a sub-label merge). ``columns``
    fixes the column list; otherwise the sub-labels present are discovered first.
    """
    long = read_numerics_long(wh, begin, end, patients, labels, sublabels)
    if not pivot:
        return long
    names = columns if columns is not None else discover_names(long, "sub_label")
    wide = pivot_max(long, ["ts", "patient_id"], "sub_label", "value", names, value_type="float")
    return wide.select("ts", "patient_id", *[F.col(f"`{n}`") for n in names])


def read_numerics_sliced(wh: Warehouse, begin: Instant, end: Instant,
                         interval: dt.timedelta = dt.timedelta(hours=1), patients=None,
                         labels=None, sublabels=None, clip: bool = True) -> DataFrame:
    """Long numerics evaluated slice by slice: a value meets only definitions stamped in its
    own fixed-width slice (anchored at ``begin``). One plan covers every slice."""
    defs = wh.numeric_defs.where(member_of("label", labels) & member_of("sub_label", sublabels))
    values = wh.numeric_values.where(is_measured() & member_of("patient_id", patients))
    pairs = join_slice_definitions(values, defs, "numeric_id", begin, end, interval,
                                   ["label", "sub_label"], clip=clip)
    return pairs.select(*LONG_COLUMNS)


def read_numerics_asof(wh: Warehouse, begin: Instant | None, end: Instant | None,
                       patients=None) -> DataFrame:
    """Measurements in ``[begin, end)`` labelled by the definition in force at their time."""
    values = _values_in(wh, begin, end, patients)
    return numeric_definitions_asof(values, wh.numeric_defs)


# -- jobs ---------------------------------------------------------------------------------

def numerics_long(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                  end: Instant = DEFAULT_END) -> DataFrame:
    """All patients' measurements in the window, one row per value and matching definition."""
    return read_numerics_long(open_warehouse(spark, data_dir), begin, end)


def numerics_wide(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                  end: Instant = DEFAULT_END, sub_labels: list[str] = WIDE_SUB_LABELS) -> DataFrame:
    """One row per patient and instant, one column per requested sub-label."""
    return read_numerics(open_warehouse(spark, data_dir), begin, end, columns=list(sub_labels))


def numerics_sliced(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                    end: Instant = DEFAULT_END, hours: int = 12) -> DataFrame:
    """Long numerics over the range, each value matched with definitions of its own slice."""
    return read_numerics_sliced(open_warehouse(spark, data_dir), begin, end,
                                dt.timedelta(hours=hours))


def numerics_asof_definitions(spark: SparkSession, data_dir: str, begin: Instant = DEFAULT_BEGIN,
                              end: Instant = DEFAULT_END) -> DataFrame:
    """Measurements in the window, each labelled once by the definition in force at its time."""
    labelled = read_numerics_asof(open_warehouse(spark, data_dir), begin, end)
    return labelled.select("ts", "patient_id", "numeric_id", "label", "sub_label", "value")


def numerics_cohort_columns(wh: Warehouse, patients: list[str], begin: Instant = DEFAULT_BEGIN,
                            end: Instant = DEFAULT_END, sub_labels: tuple[str, ...] = ("HR", "SpO2")) -> DataFrame:
    """The original multi-patient layout for patients that the caller names: one row per
    instant, one column per patient and sub-label."""
    long = read_numerics_long(wh, begin, end, patients=patients, sublabels=list(sub_labels))
    return cohort_columns(long, "sub_label", "value", sorted(set(patients)), list(sub_labels))


def duplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement keys reported more than once with conflicting values (data quality).

    Per (ts, numeric_id, patient_id): all rows are counted, but only values that are
    neither NULL nor NaN are compared; -0 and 0 are the same value.
    """
    values = open_warehouse(spark, data_dir).numeric_values
    clean = F.when(is_measured(), F.col("value") + F.lit(0.0).cast("float"))
    return (values.groupBy("ts", "numeric_id", "patient_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(clean).alias("n_values"),
                 F.min(clean).alias("min_value"),
                 F.max(clean).alias("max_value"))
            .where(F.col("n_values") >= 2))


def definition_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity ranges of numeric definitions and whether a re-stamp changed the labels."""
    from vitalspark.operators.definitions import definition_validity as validity

    defs = open_warehouse(spark, data_dir).numeric_defs
    return validity(defs, "numeric_id", ["label", "sub_label"])


# -- reference SQL (DuckDB), used by the tests ---------------------------------------------

NUMERICS_LONG_SQL = """
SELECT v.ts, v.patient_id, d.label, d.sub_label, v.value
FROM numeric_values v JOIN numeric_defs d ON v.numeric_id = d.numeric_id
WHERE v.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND v.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
  AND v.value IS NOT NULL AND NOT isnan(v.value)
  AND d.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND d.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
"""

NUMERICS_WIDE_SQL = """
SELECT v.ts, v.patient_id,
       max(v.value) FILTER (WHERE d.sub_label = 'HR') AS "HR",
       max(v.value) FILTER (WHERE d.sub_label = 'SpO2') AS "SpO2",
       max(v.value) FILTER (WHERE d.sub_label = 'Pulse') AS "Pulse",
       max(v.value) FILTER (WHERE d.sub_label = 'RR') AS "RR",
       max(v.value) FILTER (WHERE d.sub_label = 'ABPs') AS "ABPs"
FROM numeric_values v JOIN numeric_defs d ON v.numeric_id = d.numeric_id
WHERE v.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND v.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
  AND v.value IS NOT NULL AND NOT isnan(v.value)
  AND d.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND d.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
  AND d.sub_label IN ('HR', 'SpO2', 'Pulse', 'RR', 'ABPs')
GROUP BY v.ts, v.patient_id
"""

NUMERICS_SLICED_SQL = """
SELECT v.ts, v.patient_id, d.label, d.sub_label, v.value
FROM numeric_values v JOIN numeric_defs d
  ON v.numeric_id = d.numeric_id
 AND (epoch_us(v.ts) - epoch_us(TIMESTAMPTZ '2031-02-10 00:00:00+00')) // 43200000000
   = (epoch_us(d.ts) - epoch_us(TIMESTAMPTZ '2031-02-10 00:00:00+00')) // 43200000000
WHERE v.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND v.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
  AND v.value IS NOT NULL AND NOT isnan(v.value)
  AND d.ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND d.ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
"""

# Definition in force: per value, the definition of its id with the latest stamp at or
# before it; ties on a stamp go to the greatest sub_label, then the greatest label.
NUMERICS_ASOF_DEFINITIONS_SQL = """
WITH ranked AS (
  SELECT v.ts, v.patient_id, v.numeric_id, d.label, d.sub_label, v.value,
         row_number() OVER (PARTITION BY v.rid ORDER BY d.ts DESC, d.sub_label DESC NULLS LAST,
                            d.label DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM numeric_values
        WHERE ts >= TIMESTAMPTZ '2031-02-10 00:00:00+00' AND ts < TIMESTAMPTZ '2031-02-12 00:00:00+00'
          AND value IS NOT NULL AND NOT isnan(value)) v
  JOIN numeric_defs d ON d.numeric_id = v.numeric_id AND d.ts <= v.ts
)
SELECT ts, patient_id, numeric_id, label, sub_label, value FROM ranked WHERE rn = 1
"""

DUPLICATE_MEASUREMENTS_SQL = """
SELECT ts, numeric_id, patient_id, count(*) AS n_rows,
       count(DISTINCT CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value + 0.0::FLOAT END) AS n_values,
       min(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END) AS min_value,
       max(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END) AS max_value
FROM numeric_values GROUP BY ts, numeric_id, patient_id
HAVING count(DISTINCT CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value + 0.0::FLOAT END) >= 2
"""

DEFINITION_VALIDITY_SQL = """
WITH d AS (SELECT DISTINCT ts, numeric_id, label, sub_label FROM numeric_defs),
s AS (SELECT numeric_id, ts, lag(ts) OVER (PARTITION BY numeric_id ORDER BY ts) AS prev_ts,
             lead(ts) OVER (PARTITION BY numeric_id ORDER BY ts) AS next_ts
      FROM (SELECT DISTINCT numeric_id, ts FROM d))
SELECT d.numeric_id, d.ts AS valid_from, s.next_ts AS valid_to, d.label, d.sub_label,
       s.prev_ts IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM d p WHERE p.numeric_id = d.numeric_id AND p.ts = s.prev_ts
           AND p.label IS NOT DISTINCT FROM d.label AND p.sub_label IS NOT DISTINCT FROM d.sub_label
       ) AS changed
FROM d JOIN s ON d.numeric_id = s.numeric_id AND d.ts = s.ts
"""
