"""Exact repeats of measurements count once, and finding them costs one small shuffle."""

from __future__ import annotations

import math

from tests.conftest import data_dir
from vitalspark.plans import vitals


def test_repeats_go_as_with_drop_duplicates(spark):
    # Made up for this test: repeats in other partitions, no patient, no value, both zeros, two values at one instant.
    rows = [(0, 1, "a", 5.0), (0, 1, "a", 5.0), (0, 1, "a", 6.0), (0, 2, "a", 5.0), (0, 1, None, 5.0), (0, 1, None, 5.0),
            (0, 1, "b", None), (0, 1, "b", None), (7, 1, "b", -0.0), (7, 1, "b", 0.0), (7, 1, "c", -0.0), (3_600_000_000, 1, "a", 5.0)]
    columns = ["ts", "numeric_id", "patient_id", "value"]
    made = (spark.createDataFrame(rows * 3, "at long, numeric_id long, patient_id string, value float").repartition(5)
            .selectExpr("timestamp_micros(at) AS ts", *columns[1:]))
    found, expected = (sorted(df.select(columns).collect(), key=str)
                       for df in (vitals.without_repeats(made), made.dropDuplicates(columns)))
    assert found == expected and len(found) == 8
    assert all(math.copysign(1, r["value"]) == 1 for r in found if r["value"] is not None)


def test_outliers_shuffle_measurements_by_patient_and_hour_once(spark, capsys):
    found = vitals.vital_outliers(spark, data_dir("sf0.01"))
    found.collect()
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "REPARTITION_BY_COL" in plan and "ReusedExchange" in plan
    assert "hashpartitioning(ts" not in plan


def test_hourly_statistics_need_no_second_shuffle(spark, capsys):
    vitals.hourly_vitals_summary(spark, data_dir("sf0.01")).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(patient_id" in plan
    assert not any("hashpartitioning(patient_id" in line and "sub_label" in line for line in plan.splitlines())
