"""Alarm floods from a stream: restarts in mid-flood, late rows, moved alarms and early reports."""

from __future__ import annotations

import os
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from vitalspark.schemas import TABLE_SCHEMAS
from vitalspark.streaming import floods

FIRST = 1_927_000_000_000_000


def arrive(spark, rows, inbox, name):
    """``rows`` of (minute, alarm, patient) as one more file."""
    made = [(FIRST + int(m * 60e6), a, p) for m, a, p in rows]
    table = spark.createDataFrame(made, "t long, alert_id string, patient_id string").select(
        F.timestamp_micros("t").alias("ts"), "alert_id", "patient_id",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["alert_rows"] if f.name in ("source", "code", "label")])
    table.coalesce(1).write.parquet(f"{inbox}/{name}.parquet")


def minutes(found):
    at = lambda t: (int(t.timestamp() * 1e6) - FIRST) / 60e6
    return sorted((r.patient_id, at(r.begin), at(r.detected_at), at(r.end), r.alarms) for r in found.collect())


def test_floods_are_reported_early_and_follow_late_rows(spark):
    inbox, target = tempfile.mkdtemp(prefix="inbox-"), os.path.join(tempfile.mkdtemp(prefix="floods-"), "job")
    run = lambda: minutes(floods.alarm_floods_stream(spark, f"{inbox}/*.parquet", target))
    arrive(spark, [(0, "a", "p"), (4, "b", "p"), (9.5, "c", "p"), (9.6, "c", "p"), (50, "x", "q")], inbox, "1")
    assert run() == [("p", 0, 0 + 9.5, 9.5, 3)]  # under way, and already reported
    arrive(spark, [(12, "d", "p"), (30, "e", "p"), (35, "f", "p"), (40, "g", "p"), (9.5, "c", "p"), (60.5, "y", "q"), (60, "z", "q")], inbox, "2")
    assert run() == [("p", 0, 9.5, 12, 4)]
    arrive(spark, [(39.9, "g", "p"), (55, "w", "q"), (3, "b", "z")], inbox, "3")  # late: one flood begins, one ends as b moves
    assert run() == [("p", 30, 39.9, 39.9, 3), ("q", 55, 60.5, 60.5, 3)]
    assert run() == [("p", 30, 39.9, 39.9, 3), ("q", 55, 60.5, 60.5, 3)]


def test_many_batches_give_the_floods_of_the_whole(spark):
    draw = random.Random(3)
    rows = [(round(draw.uniform(0, 500) + draw.choice([0, 55, 60, 65]), 1), f"a{draw.randrange(150)}", draw.choice("ppq")) for _ in range(200)]
    inbox, target = tempfile.mkdtemp(prefix="inbox-"), os.path.join(tempfile.mkdtemp(prefix="floods-"), "job")
    for i in range(3):
        arrive(spark, rows[i * 70:(i + 1) * 70], inbox, str(i))
        found = floods.alarm_floods_stream(spark, f"{inbox}/*.parquet", target)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW alert_rows AS SELECT * FROM read_parquet('{inbox}/*.parquet/*.parquet')")
    expected = con.execute(floods.STREAM_ALARM_FLOODS_SQL).df()
    assert len(expected) > 5
    assert_same_rows(found, expected)


def test_files_that_wait_together_are_read_at_once(spark):
    inbox, target = tempfile.mkdtemp(prefix="inbox-"), os.path.join(tempfile.mkdtemp(prefix="floods-"), "job")
    for i, at in enumerate([0, 4, 9.5]):
        arrive(spark, [(at, f"a{i}", "p")], inbox, str(i))
    assert minutes(floods.alarm_floods_stream(spark, f"{inbox}/*.parquet", target)) == [("p", 0, 9.5, 9.5, 3)]
    assert [f for f in os.listdir(f"{target}/_checkpoint/commits") if f.isdigit()] == ["0"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_floods_match_the_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(floods.stream_alarm_floods(spark, path), duck(path).execute(floods.STREAM_ALARM_FLOODS_SQL).df())
