"""Curated loads: schema check, quarantine reasons, idempotent reruns and keyed merges."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from vitalspark.operators import merge
from vitalspark.plans import alerts, ingest
from vitalspark.schemas import SchemaMismatch
from vitalspark.sources.tables import read_table

LOADS = [
    (ingest.ingest_numerics, ingest.INGEST_NUMERICS_SQL, "numeric_values"),
    (ingest.ingest_enumerations, ingest.INGEST_ENUMERATIONS_SQL, "enum_values"),
    (ingest.ingest_wave_chunks, ingest.INGEST_WAVE_CHUNKS_SQL, "wave_chunks"),
    (ingest.ingest_alert_rows, ingest.INGEST_ALERT_ROWS_SQL, "alert_rows"),
    (ingest.ingest_patient_log, ingest.INGEST_PATIENT_LOG_SQL, "patient_log"),
]


def _table(df):
    return sorted(tuple(str(v) for v in row) for row in df.collect())


@pytest.mark.parametrize("job,sql,table", LOADS, ids=[t for _, _, t in LOADS])
def test_load_matches_sql_and_rerun_is_a_no_op(spark, job, sql, table):
    path = data_dir("odd")
    target = tempfile.mkdtemp(prefix="load-")
    first = job(spark, path, target=target)
    expected = duck(path).execute(sql).df()
    assert_same_rows(first, expected, ("value",) if table == "numeric_values" else ())
    curated = _table(read_table(spark, f"{target}/curated", first.schema))
    rejected = _table(ingest.quarantine(spark, target, table))
    job(spark, path, target=target)
    assert _table(read_table(spark, f"{target}/curated", first.schema)) == curated
    assert _table(ingest.quarantine(spark, target, table)) == rejected


def test_quarantine_reasons_are_the_first_rule_broken(spark):
    path = data_dir("odd")
    target = tempfile.mkdtemp(prefix="load-")
    ingest.ingest_numerics(spark, path, target=target)
    got = {r.reason: r.n for r in ingest.quarantine(spark, target, "numeric_values")
           .groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = dict(duck(path).execute("""
        SELECT reason, count(*) FROM (SELECT DISTINCT *, CASE
            WHEN ts IS NULL OR numeric_id IS NULL OR patient_id IS NULL THEN 'null_key'
            WHEN value IS NULL THEN 'null_value' WHEN isnan(value) THEN 'nan_value'
            WHEN numeric_id NOT IN (SELECT numeric_id FROM numeric_defs) THEN 'unknown_id' END AS reason
          FROM numeric_values) WHERE reason IS NOT NULL GROUP BY reason""").fetchall())
    assert got == expected


def test_mismatching_export_is_rejected_before_writing(spark):
    scratch = tempfile.mkdtemp(prefix="bad-export-")
    bad = (spark.read.parquet(os.path.join(data_dir("sf0.001"), "numeric_values.parquet"))
           .withColumn("value", F.col("value").cast("double")))
    bad.write.parquet(os.path.join(scratch, "numeric_values.parquet"))
    target = os.path.join(scratch, "out")
    with pytest.raises(SchemaMismatch):
        ingest.load_facts(spark, os.path.join(scratch, "numeric_values.parquet"), ingest.NUMERIC_RULES, target)
    assert not os.path.exists(target)


def _measurements(spark, rows):
    return spark.createDataFrame(rows, "ts timestamp, numeric_id bigint, patient_id string, value float")


def test_upsert_keeps_the_greatest_value_for_any_order_and_replay(spark):
    t0 = dt.datetime(2031, 2, 10, tzinfo=dt.timezone.utc)
    a = [(t0, 1, "p1", 70.0), (t0, 1, "p1", 72.0), (t0 + dt.timedelta(days=1), 2, "p2", 95.0)]
    b = [(t0, 1, "p1", 71.0), (t0 + dt.timedelta(days=1), 2, "p2", 97.0), (t0 + dt.timedelta(days=2), 1, "p1", 60.0)]
    expected = None
    for order in ([a, b], [b, a], [a, b, a, b]):
        target = tempfile.mkdtemp(prefix="upsert-")
        for batch in order:
            out = ingest.upsert_measurements(_measurements(spark, batch), target)
        got = _table(out)
        expected = expected or got
        assert got == expected
    assert [r[3] for r in expected] == ["72.0", "97.0", "60.0"]


def test_episode_merge_spans_batches_and_replays(spark):
    t0 = dt.datetime(2031, 2, 11, 23, 59, 50, tzinfo=dt.timezone.utc)
    rows = [(t0, "a1", "p1", 1, 3, "**HR 140 > 120"),
            (t0 + dt.timedelta(seconds=20), "a1", "p1", 2, 1, "**HR 150 > 120"),
            (t0 + dt.timedelta(seconds=30), None, "p1", 2, 1, "ignored"),
            (t0 + dt.timedelta(seconds=40), "a2", "p2", None, None, None)]
    schema = "ts timestamp, alert_id string, patient_id string, source bigint, code bigint, label string"
    day1 = spark.createDataFrame(rows[:1], schema)
    day2 = spark.createDataFrame(rows[1:], schema)
    results = []
    for order in ([day1, day2], [day2, day1], [day1, day2, day2]):
        target = tempfile.mkdtemp(prefix="episodes-")
        for batch in order:
            out = alerts.merge_episode_batch(batch, target)
        results.append(_table(out))
    assert results[0] == results[1] == results[2]
    first = [r for r in results[0] if r[0] == "a1"][0]
    assert first[2] == str(t0.replace(tzinfo=None)) and first[5:] == ("2", "3")


def test_late_row_moves_an_episode_to_an_earlier_day(spark):
    schema = "ts timestamp, alert_id string, patient_id string, source bigint, code bigint, label string"
    at = [dt.datetime(2031, 2, day, 12, tzinfo=dt.timezone.utc) for day in (10, 11, 12)]
    days = [spark.createDataFrame([(t, "a1", "p1", 1, 3, "x")], schema) for t in at]
    for order in ([2, 1], [1, 2], [2, 0, 1], [2, 1, 1, 2, 0, 2]):
        target = tempfile.mkdtemp(prefix="episodes-")
        for i in order:
            out = alerts.merge_episode_batch(days[i], target).collect()
        assert [(r.alert_id, r.begin, r.end) for r in out] == [
            ("a1", at[min(order)].replace(tzinfo=None), at[2].replace(tzinfo=None))]


def test_a_crash_between_delete_and_replace_loses_nothing(spark, monkeypatch):
    t0 = dt.datetime(2031, 2, 10, tzinfo=dt.timezone.utc)
    target = tempfile.mkdtemp(prefix="upsert-")
    ingest.upsert_measurements(_measurements(spark, [(t0, 1, "p1", 70.0)]), target)

    def crash(df, path, partition_by=None, mode="overwrite"):
        for folder in os.listdir(path):
            if folder.startswith("hour="):  # the old partition is gone, the new one not yet there
                os.rename(os.path.join(path, folder), os.path.join(path, "_gone"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(merge, "write_table", crash)
        with pytest.raises(KeyboardInterrupt):
            ingest.upsert_measurements(_measurements(spark, [(t0, 2, "p1", 95.0)]), target)
    later = ingest.upsert_measurements(_measurements(spark, [(t0 + dt.timedelta(days=3), 1, "p1", 60.0)]), target)
    assert sorted(r.value for r in later.collect()) == [60.0, 70.0, 95.0]


def test_a_merge_reads_only_the_partitions_it_touches(spark):
    t0 = dt.datetime(2031, 2, 10, tzinfo=dt.timezone.utc)
    target = tempfile.mkdtemp(prefix="upsert-")
    rows = ingest.upsert_measurements(_measurements(spark, [(t0 + dt.timedelta(days=i), 1, "p", 1.0) for i in range(5)]), target)
    assert rows.count() == 5
    table = read_table(spark, target)
    hour = int(t0.timestamp()) // 3600
    touched = merge.in_partitions(table, "hour", [hour])
    assert len(touched.inputFiles()) == 5 and touched.count() == 1
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hour" in plan or "PartitionFilters: [(hour" in plan

    before = set(table.inputFiles())
    late = ingest.upsert_measurements(_measurements(spark, [(t0 + dt.timedelta(minutes=9), 1, "p", 2.0)]), target)
    assert late.count() == 6
    assert {f.split("/hour=")[1].split("/")[0] for f in before ^ set(read_table(spark, target).inputFiles())} == {str(hour)}
