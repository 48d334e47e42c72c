"""Jobs and readers on small hand-made tables in which each of them finds rows.

All names, readings and waveforms are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vitalspark.operators.definitions import join_slice_definitions
from vitalspark.operators.ranges import exact_median
from vitalspark.plans import  numerics, waves
from vitalspark.schemas import TABLE_SCHEMAS
from vitalspark.sources.jdbc import slice_predicates
from vitalspark.sources.lookups import read_alert_codes_csv
from vitalspark.sources.warehouse import open_warehouse

T0 = dt.datetime(2031, 2, 10, 8)
BEGIN, END = "2031-02-10", "2031-02-12"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def payload(values: list[int]) -> bytes:
    return b"".join(v.to_bytes(2, "little", signed=True) for v in values)


def rows() -> dict[str, list[tuple]]:
    ramp, flat = payload(list(range(256))), payload([7] * 256)
    return {
        "numeric_defs": [(T0, 1, "ECG", "HR"), (T0, 2, "SpO2", "Pulse"), (T0, 3, "SpO2", "SpO2"), (T0, 4, "ABP", "ABPs")],
        "numeric_values": [(at(10 * i), n, p, float(60 + n + (i * i) % 17)) for i in range(40) for n in (1, 2) for p in ("p1", "p2")]
        + [(at(5000), 1, "p1", 80.0), (at(5000), 1, "p1", 82.0), (at(7), 4, "p3", 120.0), (at(7), 3, "p1", None)],
        "enum_defs": [(T0, 1, "Rhythm"), (T0, 2, "Vent Mode")],
        "enum_values": [(at(0), 1, "p1", "Sinus"), (at(0), 1, "p1", "Paced"), (at(0), 2, "p1", "CPAP"),
                        (at(9), 2, "p2", ""), (at(9), 1, "p2", None)],
        "wave_defs": [(T0, 11, "II", 4, 1.0, -1.0, 1000, -1000), (T0, 12, "ABP", 8, 300.0, 0.0, 3000, 0),
                      (T0, 13, "Pleth", 16, None, None, 100, 0)],
        "wave_chunks": [(at(1.024 * i), 11, "p1", flat) for i in range(3)]
        + [(at(1.024 * i), 11, "p3", flat) for i in range(3)]
        + [(at(0.512), 11, "p1", ramp), (at(20), 12, "p1", ramp), (at(20), 12, "p1", ramp), (at(20), 13, "p2", ramp),
           (at(30), 12, "p2", None), (at(30), 12, "p2", b""), (at(31), 12, "p2", b"\x01\x00\x02")],
        "alert_codes": [(1, 2, "HR", "MDC_X", "physiological", "high")],
        "alert_rows": [(at(0), "a1", "p1", 1, 2, "**HR 142 > 120")],
        "patient_log": [(at(i), p, "CCU-03", 1, "CCU", 1) for i, p in enumerate(("p2", "p1"))],
        "stays": [("p1", "Bello", "Zofe", "1", " ICU-01", "ICU-A", T0, at(7200)), ("p2", "RAMI", "Zofe ", "2", "ICU-01", "ICU-A", at(3600), None),
                  ("p3", "Rame", "Zofa", None, "ICU-02", "CCU", T0, at(60))],
        "stay_labels": [("p1", ["ECG"], ["HR"], ["II", "ABP"]), ("p2", ["ECG"], None, ["II"])],
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    out = tmp_path_factory.mktemp("tables")
    for name, values in rows().items():
        given = pq.read_schema(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        names = TABLE_SCHEMAS[name].names
        columns = [pa.array([row[i] for row in values], given.field(n).type) for i, n in enumerate(names)]
        pq.write_table(pa.table(columns, names=names), out / f"{name}.parquet")
    return str(out)


def test_wide_waves_hold_calibrated_values(spark, folder):
    wide = waves.read_waves(open_warehouse(spark, folder), BEGIN, END)
    assert set(wide.columns) == {"patient_id", "ts", "ABP", "II", "Pleth"}
    got = {(r.patient_id, r.ts): r for r in wide.collect()}
    assert got["p1", at(20)].ABP == 0.0 and abs(got["p1", at(20.8)].ABP - 10.0) < 1e-4
    assert abs(got["p1", at(0)].II - 0.007) < 1e-6
    assert abs(got["p1", at(0.512 + 0.4)].II - 0.1) < 1e-6  # of two overlapping samples the greater one


@pytest.mark.parametrize("patients, found", [(None, {"p1", "p2", "p3"}), ([], {"p1", "p2", "p3"}), ("p1", {"p1"}),
                                             (["p1", "p3"], {"p1", "p3"}), (["none"], set())])
def test_reads_by_patient(spark, folder, patients, found):
    long = numerics.read_numerics_long(open_warehouse(spark, folder), BEGIN, END, patients=patients)
    assert {r.patient_id for r in long.select("patient_id").distinct().collect()} == found


@pytest.mark.parametrize("labels, sub_labels, found", [("SpO2", None, {"Pulse"}), (["ECG", "ABP"], None, {"HR", "ABPs"}),
                                                       (None, ["HR", "Pulse"], {"HR", "Pulse"}), ("ECG", "Pulse", set())])
def test_reads_by_label(spark, folder, labels, sub_labels, found):
    long = numerics.read_numerics_long(open_warehouse(spark, folder), BEGIN, END, labels=labels, sublabels=sub_labels)
    assert {r.sub_label for r in long.select("sub_label").distinct().collect()} == found


def test_cohort_columns_for_named_patients(spark, folder):
    wide = numerics.numerics_cohort_columns(open_warehouse(spark, folder), ["p2", "p1"], sub_labels=("HR",))
    assert wide.columns == ["ts", "p1__HR", "p2__HR"]
    assert {r.ts: tuple(r)[1:] for r in wide.collect()}[at(5000)] == (82.0, None)


def test_median_of_mostly_equal_values(spark):
    values = {"tied": [5.0] * 4000 + [1.0, 9.0], "even": [1.0] * 50 + [2.0] * 50, "one": [3.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [("none", None)], "k string, v double")
    got = {r.k: r["median"] for r in exact_median(df, ["k"], "v", accuracy=100).collect()}
    assert got == {"tied": 5.0, "even": 1.5, "one": 3.0}


def test_alert_lookup_from_csv(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("alert_code,physioid,source_label,mdc_alert,alert_kind,severity,note\n"
                                        "7,42,HR,MDC_A,physiological,high,x\n8,42,,,technical,low,\n")
    got = read_alert_codes_csv(spark, str(tmp_path / "codes.csv")).orderBy("code").collect()
    assert [tuple(r) for r in got] == [(42, 7, "HR", "MDC_A", "physiological", "high"), (42, 8, None, None, "technical", "low")]


def test_slice_predicates_cover_the_range_once():
    got = slice_predicates("ts", T0, at(5400), dt.timedelta(hours=1))
    assert got == ["ts >= '2031-02-10 08:00:00.000000' AND ts < '2031-02-10 09:00:00.000000'",
                   "ts >= '2031-02-10 09:00:00.000000' AND ts < '2031-02-10 09:30:00.000000'"]


def test_slices_need_a_positive_interval(spark, folder):
    wh = open_warehouse(spark, folder)
    for clip in (True, False):
        with pytest.raises(ValueError):
            join_slice_definitions(wh.numeric_values, wh.numeric_defs, "numeric_id", T0, at(1), dt.timedelta(0), ["label"], clip)
