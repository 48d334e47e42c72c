"""The live monitor warehouse and stay catalogue over JDBC.

Tables are read with Spark's JDBC reader and renamed to the declared schema. Fact tables can
be read as time slices: each slice becomes one predicate and so one partition (one query
per slice, run in parallel by the executors), which is how a large archive is pulled without
one giant query. Dirty reads (read-uncommitted isolation) are opt-in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.time import Instant, slice_bounds
from vitalspark.sources.warehouse import Warehouse

#: Warehouse table and column names (source name -> declared name), per declared table.
WAREHOUSE_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "numeric_defs": ("_Export.Numeric_", {"TimeStamp": "ts", "Id": "numeric_id", "Label": "label",
                                          "SubLabel": "sub_label"}),
    "numeric_values": ("_Export.NumericValue_", {"TimeStamp": "ts", "NumericId": "numeric_id",
                                                 "PatientId": "patient_id", "Value": "value"}),
    "enum_defs": ("_Export.Enumeration_", {"TimeStamp": "ts", "Id": "enum_id", "Label": "label"}),
    "enum_values": ("_Export.EnumerationValue_", {"TimeStamp": "ts", "EnumerationId": "enum_id",
                                                  "PatientId": "patient_id", "Value": "value"}),
    "wave_defs": ("_Export.Wave_", {"TimeStamp": "ts", "Id": "wave_id", "Label": "label",
                                    "SamplePeriod": "period_ms", "CalibrationAbsUpper": "abs_upper",
                                    "CalibrationAbsLower": "abs_lower",
                                    "CalibrationScaledUpper": "scaled_upper",
                                    "CalibrationScaledLower": "scaled_lower"}),
    "wave_chunks": ("_Export.WaveSample_", {"TimeStamp": "ts", "WaveId": "wave_id",
                                            "PatientId": "patient_id", "WaveSamples": "samples"}),
    "alert_rows": ("_Export.Alert_", {"TimeStamp": "ts", "AlertId": "alert_id", "PatientId": "patient_id",
                                      "Source": "source", "Code": "code", "Label": "label"}),
    "patient_log": ("_Export.Patient_", {"Timestamp": "ts", "Id": "patient_id", "BedLabel": "bed_label",
                                         "AdmitState": "admit_state", "ClinicalUnit": "clinical_unit",
                                         "Gender": "gender"}),
}

#: Catalogue table and column names (source name -> declared name).
CATALOGUE_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "stays": ("patients", {"patientid": "patient_id", "lastname": "last_name", "firstname": "first_name",
                           "lifetimeid": "lifetime_id", "bedlabel": "bed_label",
                           "clinicalunit": "clinical_unit", "data_begin": "data_begin",
                           "data_end": "data_end"}),
    "stay_labels": ("patientlabels", {"patientid": "patient_id", "numericlabels": "numeric_labels",
                                      "numericsublabels": "numeric_sub_labels", "wavelabels": "wave_labels"}),
}

READ_UNCOMMITTED = "SET TRANSACTION ISOLATION LEVEL READ UNCOMMITTED"


def slice_predicates(ts_column: str, begin: Instant, end: Instant, interval: dt.timedelta) -> list[str]:
    """One half-open time predicate per slice of ``[begin, end)``."""
    def lit(t: dt.datetime) -> str:
        return "'" + t.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"
    return [f"{ts_column} >= {lit(b)} AND {ts_column} < {lit(e)}"
            for b, e in slice_bounds(begin, end, interval)]


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: dict[str, str],
                    options: dict[str, str] | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Read one table and rename its columns; with ``predicates`` one partition per predicate."""
    props = dict(options or {})
    if predicates:
        raw = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        raw = spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return raw.select([F.col(src).alias(dst) for src, dst in columns.items()])


def warehouse_over_jdbc(spark: SparkSession, url: str, options: dict[str, str] | None = None,
                        catalogue_url: str | None = None, catalogue_options: dict[str, str] | None = None,
                        slices: tuple[Instant, Instant, dt.timedelta] | None = None,
                        dirty_reads: bool = False) -> Warehouse:
    """A :class:`Warehouse` over the live warehouse and, if given, the stay catalogue.

    ``slices = (begin, end, interval)`` reads every fact table as time slices of that range.
    """
    opts = dict(options or {})
    if dirty_reads:
        opts["sessionInitStatement"] = READ_UNCOMMITTED
    facts = {"numeric_values", "enum_values", "wave_chunks", "alert_rows"}

    def load(name: str) -> DataFrame:
        if name in CATALOGUE_TABLES:
            if catalogue_url is None:
                raise KeyError(f"{name} lives in the stay catalogue; give catalogue_url")
            table, columns = CATALOGUE_TABLES[name]
            return read_jdbc_table(spark, catalogue_url, table, columns, catalogue_options)
        table, columns = WAREHOUSE_TABLES[name]
        predicates = None
        if slices is not None and name in facts:
            ts_source = next(src for src, dst in columns.items() if dst == "ts")
            predicates = slice_predicates(ts_source, *slices)
        return read_jdbc_table(spark, url, table, columns, opts, predicates)

    return Warehouse(spark, load)
