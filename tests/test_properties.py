"""Hand-worked cases, error bounds of approximate reports, and plan checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from vitalspark.functions.time import slice_bounds
from vitalspark.operators.waves import resolve_overlaps, unfold_chunks
from vitalspark.plans import numerics, stays, vitals
from vitalspark.sources.warehouse import Warehouse, open_warehouse

T0 = dt.datetime(2031, 2, 10, tzinfo=dt.timezone.utc)
PAIR_SCHEMA = ("ts timestamp, patient_id string, label string, samples binary, period_ms int, "
               "abs_upper double, abs_lower double, scaled_upper int, scaled_lower int")


def _decode(spark, rows):
    df = spark.createDataFrame(rows, PAIR_SCHEMA)
    return [(r.ts, r.raw, r.value) for r in unfold_chunks(df).orderBy("ts").collect()]


def test_byte_order_sign_and_odd_payloads(spark):
    rows = [(T0, "p", "II", bytes.fromhex("0100FFFF0080FF7F"), 4, None, None, None, None)]
    assert [raw for _, raw, _ in _decode(spark, rows)] == [1, -1, -32768, 32767]
    odd = [(T0, "p", "II", bytes.fromhex("0A00FF"), 4, None, None, None, None)]
    assert [raw for _, raw, _ in _decode(spark, odd)] == [10]
    for short in (bytes.fromhex("07"), b"", None):
        assert _decode(spark, [(T0, "p", "II", short, 4, None, None, None, None)]) == []


def test_calibration_and_identity_fallbacks(spark):
    payload = bytes.fromhex("90012003B004")
    calibrated = _decode(spark, [(T0, "p", "ABP", payload, 8, 100.0, 0.0, 1200, 400)])
    assert [v for _, _, v in calibrated] == [0.0, 50.0, 100.0]
    for bounds in ((100.0, 0.0, 400, 400), (None, 0.0, 1200, 400), (float("nan"), 0.0, 1200, 400),
                   (100.0, 0.0, None, 400)):
        got = _decode(spark, [(T0, "p", "ABP", payload, 8, *bounds)])
        assert [v for _, _, v in got] == [400.0, 800.0, 1200.0]


def test_sample_times_are_exact_and_may_pass_the_window(spark):
    start = T0 + dt.timedelta(milliseconds=992)
    got = _decode(spark, [(start, "p", "II", bytes.fromhex("010002000300"), 8, None, None, None, None)])
    offsets = [(ts.replace(tzinfo=None) - T0.replace(tzinfo=None)) / dt.timedelta(milliseconds=1)
               for ts, _, _ in got]
    assert offsets == [992.0, 1000.0, 1008.0]


def test_overlapping_chunks_resolve_to_the_maximum(spark):
    rows = [(T0, "p", "II", bytes.fromhex("01000500"), 8, None, None, None, None),
            (T0 + dt.timedelta(milliseconds=8), "p", "II", bytes.fromhex("03000200"), 8, None, None, None, None)]
    resolved = resolve_overlaps(unfold_chunks(spark.createDataFrame(rows, PAIR_SCHEMA)))
    assert [r.value for r in resolved.orderBy("ts").collect()] == [1.0, 5.0, 2.0]


def test_slices_are_anchored_and_clipped():
    begin = dt.datetime(2031, 2, 10, 0, 20, tzinfo=dt.timezone.utc)
    end = dt.datetime(2031, 2, 10, 2, 30, tzinfo=dt.timezone.utc)
    clipped = slice_bounds(begin, end, dt.timedelta(hours=1))
    assert [s.strftime("%H:%M") for s, _ in clipped] == ["00:20", "01:20", "02:20"]
    assert clipped[-1][1].strftime("%H:%M") == "02:30"
    assert slice_bounds(begin, end, dt.timedelta(hours=1), clip=False)[-1][1].strftime("%H:%M") == "03:20"
    with pytest.raises(ValueError):
        slice_bounds(begin, end, dt.timedelta(0))


def _catalogue(spark, stays_rows, label_rows):
    stays_df = spark.createDataFrame(stays_rows, "patient_id string, last_name string, first_name string, "
                                     "lifetime_id string, bed_label string, clinical_unit string, "
                                     "data_begin timestamp, data_end timestamp")
    labels_df = spark.createDataFrame(label_rows, "patient_id string, numeric_labels array<string>, "
                                      "numeric_sub_labels array<string>, wave_labels array<string>")
    return Warehouse.from_frames(spark, {"stays": stays_df, "stay_labels": labels_df})


def test_name_search_distance_and_label_containment(spark):
    # Invented names and beds, made up for this test.
    names = ["Martin", "Marten", "Matrin", "Dupont", None]
    rows = [(f"p{i}", n, "Ann", None, "B-1", "ICU-A", T0, None) for i, n in enumerate(names)]
    labels = [("p0", None, None, ["ABP", "II", "Resp"]), ("p1", None, None, ["II"]), ("p2", None, None, None)]
    wh = _catalogue(spark, rows, labels)
    found = stays.search_stays(wh, name="MARTIN").collect()
    assert [(r.patient_id, r.d_name) for r in found] == [("p0", 0), ("p1", 1), ("p2", 2)]
    both = stays.search_stays(wh, wavelabels=["II", "ABP"]).collect()
    assert [r.patient_id for r in both] == ["p0"]


def test_open_stay_that_began_before_the_range_is_excluded(spark):
    rows = [("early", "A", "B", None, "B-1", "ICU-A", T0 - dt.timedelta(days=3), None),
            ("inside", "A", "B", None, "B-1", "ICU-A", T0 + dt.timedelta(hours=3), None)]
    wh = _catalogue(spark, rows, [])
    got = stays.search_stays(wh, dtbegin=T0, dtend=T0 + dt.timedelta(days=2)).collect()
    assert [r.patient_id for r in got] == ["inside"]


def test_approximate_quantiles_stay_within_one_percent_of_rank(spark):
    path = data_dir("sf0.01")
    got = {r.sub_label: r for r in vitals.approx_vitals_quantiles(spark, path).collect()}
    con = duck(path)
    exact = con.execute(vitals.LABELLED_CTE + " SELECT sub_label, value FROM lab").df()
    assert got
    for sub, group in exact.groupby("sub_label", dropna=False):
        values = group["value"].astype("float32").to_numpy()
        row = got[sub if isinstance(sub, str) else None]
        n = len(values)
        assert row.n == n
        for q, x in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values <= x).sum() >= (q - 0.01) * n
            assert (values < x).sum() <= (q + 0.01) * n


def test_approximate_daily_patients_within_five_percent(spark):
    path = data_dir("sf0.01")
    got = {(r.sub_label, r.day): r for r in vitals.approx_daily_patients(spark, path).collect()}
    exact = duck(path).execute(vitals.APPROX_DAILY_PATIENTS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for sub, day, patients, rows in exact:
        row = got[(sub, day)]
        assert row.rows_exact == rows
        assert abs(row.patients_approx - patients) <= max(1, 0.05 * patients)


def test_person_linkage_matches_a_brute_force_union_find(spark):
    import unicodedata

    path = data_dir("odd")
    got = {r.patient_id: (r.person_id, r.person_size) for r in stays.person_linkage(spark, path).collect()}
    rows = spark.read.parquet(os.path.join(path, "stays.parquet")).collect()

    def fold(text):
        if text is None:
            return ""
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
        return " ".join(text.split()).lower()

    parent = {r.patient_id: r.patient_id for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            la, lb = (a.lifetime_id or "").strip(), (b.lifetime_id or "").strip()
            same_id = la != "" and la == lb
            same_name = (fold(a.last_name) and fold(a.first_name)
                         and fold(a.last_name) == fold(b.last_name) and fold(a.first_name) == fold(b.first_name))
            if same_id or same_name:
                ra, rb = find(a.patient_id), find(b.patient_id)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for pid in parent:
        members.setdefault(find(pid), []).append(pid)
    expected = {p: (min(m), len(m)) for m in members.values() for p in m}
    assert got == expected


def test_cohort_columns_match_the_long_rows(spark):
    path = data_dir("sf0.01")
    long = numerics.numerics_long(spark, path).where(F.col("sub_label").isin("HR", "SpO2"))
    patients = sorted(r.patient_id for r in long.select("patient_id").distinct().limit(3).collect())
    wide = numerics.numerics_cohort_columns(open_warehouse(spark, path), patients)
    assert patients and len(wide.columns) == 1 + 2 * len(patients)
    for col in wide.columns[1:]:
        patient, sub = col.split("__")
        expected = (long.where((F.col("patient_id") == patient) & (F.col("sub_label") == sub))
                    .groupBy("ts").agg(F.max("value").alias("v")))
        got = wide.select("ts", F.col(f"`{col}`").alias("v")).where(F.col("v").isNotNull())
        assert sorted(got.collect()) == sorted(expected.collect())


def test_plans_push_filters_broadcast_definitions_and_stay_in_the_jvm(spark):
    plan = numerics.numerics_long(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for name in (numerics.numerics_wide, vitals.hourly_vitals_summary, vitals.measurement_gaps):
        text = name(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
