"""Nearest courses against warping every pair, hour by hour."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from vitalspark.plans import similar_stays
from vitalspark.sources.warehouse import open_warehouse


def plain_distance(x, y):
    best = {(0, 0): abs(x[0] - y[0])}
    for i in range(len(x)):
        for j in range(len(y)):
            before = [best[p] for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p in best]
            if before and abs(i - j) <= 2:
                best[i, j] = abs(x[i] - y[j]) + min(before)
    return best[len(x) - 1, len(y) - 1]


def plain_nearest(courses, k):
    found = []
    for a, x in courses.items():
        ranked = sorted((plain_distance(x, y), b) for b, y in courses.items() if b != a)[:k]
        found += [(a, n, b, d) for n, (d, b) in enumerate(ranked, 1)]
    return sorted(found)


def assert_equal(got, expected):
    got = sorted(map(tuple, got))
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected])


@pytest.mark.parametrize("shard, asking", [(2048, 1024), (12, 7)])
def test_neighbours_match_all_pairs(spark, shard, asking):
    draw = np.random.default_rng(2)
    courses = {f"s{i:03d}": np.round(draw.uniform(50, 140) + np.cumsum(draw.normal(0, 4, 24))).tolist() for i in range(90)}
    courses |= {f"t{i}": courses["s001"] for i in range(9)}  # ties
    rows = spark.createDataFrame(list(courses.items()), "patient_id string, course array<double>")
    assert_equal(similar_stays.nearest_courses(rows, 5, shard, asking).collect(), plain_nearest(courses, 5))


def test_few_stays(spark):
    rows = spark.createDataFrame([("a", [1.0] * 24), ("b", [2.0] * 24)], "patient_id string, course array<double>")
    assert_equal(similar_stays.nearest_courses(rows).collect(), [("a", 1, "b", 24.0), ("b", 1, "a", 24.0)])
    assert similar_stays.nearest_courses(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_courses_of_the_first_day(spark, folder):
    wh = open_warehouse(spark, data_dir(folder))
    courses = {r.patient_id: r.course for r in similar_stays.first_day(wh).collect()}
    values = similar_stays.distinct_readings(wh, ["HR"]).select("patient_id", "ts", "value").toPandas()
    values = values[(values.value > 0) & (values.value < 300)]
    expected = {}
    for patient, v in values.groupby("patient_id"):
        after = (v.ts - v.ts.min()).dt.total_seconds() / 3600
        if after.max() < 23:
            continue
        course = []
        for h in range(24):
            inside = sorted(v.value[(after >= h) & (after < h + 1)])
            course.append(inside[(len(inside) - 1) // 2] if inside else course[-1])
        expected[patient] = course
    assert courses == expected and len(expected) > 5
