"""Streaming jobs: a restart from the checkpoint after more files arrive gives the batch
answer, and a rerun with nothing new changes nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from vitalspark.plans.ingest import INGEST_NUMERICS_SQL
from vitalspark.streaming import jobs

SOURCE = "sf0.01"


def _split_export(spark, table: str, parts: int = 3) -> list[str]:
    """Write a table as ``parts`` files, the oldest rows first, as exports arriving over time.
    The last file also holds a sample of old rows, so late rows arrive after newer ones."""
    rows = spark.read.parquet(os.path.join(data_dir(SOURCE), f"{table}.parquet"))
    scratch = tempfile.mkdtemp(prefix=f"arrivals-{table}-")
    cuts = rows.select(F.percentile_approx(F.unix_micros("ts"), [i / parts for i in range(1, parts)], 1000)).first()[0]
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.unix_micros("ts") > c, 1).otherwise(0)
    late = (F.xxhash64(*rows.columns) % 50) == 0
    tagged = rows.withColumn("_part", F.when(late, F.lit(parts - 1)).otherwise(bucket))
    files = []
    for i in range(parts):
        folder = os.path.join(scratch, f"part{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        files.append(next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")))
    return files


def _arrive(files: list[str], inbox: str) -> None:
    for f in files:
        shutil.copy(f, os.path.join(inbox, os.path.basename(os.path.dirname(f)) + ".parquet"))


CASES = [
    ("numeric_values", lambda s, src, t: jobs.ingest_numerics_stream(
        s, src, os.path.join(data_dir(SOURCE), "numeric_defs.parquet"), t), INGEST_NUMERICS_SQL, ("value",)),
    ("numeric_values", lambda s, src, t: jobs.wide_numerics_stream(
        s, src, os.path.join(data_dir(SOURCE), "numeric_defs.parquet"), t),
     jobs.STREAM_NUMERICS_WIDE_SQL, ("HR", "SpO2", "Pulse", "RR", "ABPs")),
    ("numeric_values", lambda s, src, t: jobs.hourly_vitals_stream(
        s, src, os.path.join(data_dir(SOURCE), "numeric_defs.parquet"), t),
     jobs.STREAM_HOURLY_VITALS_SQL, ("min_value", "max_value", "mean_value")),
    ("patient_log", lambda s, src, t: jobs.patient_status_stream(s, src, t), jobs.STREAM_PATIENT_STATUS_SQL, ()),
    ("alert_rows", lambda s, src, t: jobs.alert_episodes_stream(
        s, src, os.path.join(data_dir(SOURCE), "alert_codes.parquet"), t), jobs.STREAM_ALERT_EPISODES_SQL, ()),
    ("wave_chunks", lambda s, src, t: jobs.wave_samples_stream(
        s, src, os.path.join(data_dir(SOURCE), "wave_defs.parquet"), t), jobs.STREAM_WAVE_SAMPLES_SQL, ("value",)),
]


@pytest.mark.parametrize("table,run,sql,floats", CASES,
                         ids=["ingest", "wide", "hourly", "status", "episodes", "wave_samples"])
def test_restart_after_new_files_gives_the_batch_answer(spark, table, run, sql, floats):
    files = _split_export(spark, table)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    target = os.path.join(tempfile.mkdtemp(prefix="stream-"), "job")
    _arrive(files[:2], inbox)
    run(spark, inbox, target)
    _arrive(files[2:], inbox)
    result = run(spark, inbox, target)
    expected = duck(data_dir(SOURCE)).execute(sql).df()
    assert_same_rows(result, expected, floats)
    again = run(spark, inbox, target)
    assert_same_rows(again, expected, floats)


@pytest.mark.parametrize("table,run,sql,floats", CASES,
                         ids=["ingest", "wide", "hourly", "status", "episodes", "wave_samples"])
def test_files_that_wait_together_are_merged_once(spark, table, run, sql, floats):
    inbox = tempfile.mkdtemp(prefix="inbox-")
    target = os.path.join(tempfile.mkdtemp(prefix="stream-"), "job")
    _arrive(_split_export(spark, table), inbox)
    assert_same_rows(run(spark, inbox, target), duck(data_dir(SOURCE)).execute(sql).df(), floats)
    assert [f for f in os.listdir(f"{target}/_checkpoint/commits") if f.isdigit()] == ["0"]


def test_a_limit_of_files_gives_smaller_batches_and_the_same_rows(spark):
    inbox = tempfile.mkdtemp(prefix="inbox-")
    target = os.path.join(tempfile.mkdtemp(prefix="stream-"), "job")
    _arrive(_split_export(spark, "numeric_values"), inbox)
    found = jobs.hourly_vitals_stream(spark, inbox, os.path.join(data_dir(SOURCE), "numeric_defs.parquet"), target,
                                      files_per_trigger=1)
    expected = duck(data_dir(SOURCE)).execute(jobs.STREAM_HOURLY_VITALS_SQL).df()
    assert_same_rows(found, expected, ("min_value", "max_value", "mean_value"))
    assert len([f for f in os.listdir(f"{target}/_checkpoint/commits") if f.isdigit()]) == 3
