"""Smoothed vital signs against one solution for all instants of a series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from vitalspark.plans import smoothing
from vitalspark.plans.vitals import labelled_numerics
from vitalspark.sources.warehouse import open_warehouse

MINUTE = 60_000_000


def solved_at_once(at, value, moves, error):
    """Minutes, estimates and deviations from the inverse of the whole series' precision matrix."""
    minutes = np.arange(-(-at[0] // MINUTE) * MINUTE, at[-1] + 1, MINUTE)
    times = np.union1d(at, minutes)
    precision, right = np.zeros((len(times),) * 2), np.zeros(len(times))
    for i, gap in enumerate(np.diff(times) / 1e6):
        precision[i:i + 2, i:i + 2] += np.array([[1, -1], [-1, 1]]) / (gap * moves)
    own = np.searchsorted(times, at)
    precision[own, own] += 1 / error
    right[own] += value / error
    spread = np.linalg.inv(precision)
    asked = np.searchsorted(times, minutes)
    return minutes, (spread @ right)[asked], np.sqrt(np.diag(spread)[asked])


def compare(found: pd.DataFrame, at, value, label):
    minutes, estimate, sd = solved_at_once(at, value, *smoothing.NOISE[label])
    found = found.sort_values("minute")
    assert (found.minute.astype("datetime64[us]").astype("int64").to_numpy() == minutes).all()
    assert found.estimate.to_numpy() == pytest.approx(estimate, rel=1e-6)
    assert found.sd.to_numpy() == pytest.approx(sd, rel=1e-6)


def test_series_over_days_with_gaps(spark):
    draw = np.random.default_rng(3)
    begin = int(dt.datetime(2031, 2, 3, 22, 50, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    rows = []
    series = {
        ("a", "HR"): np.unique(draw.integers(0, 3 * 3600 * 10**6, 150)),
        # Whole minutes, midnight among them.
        ("a", "SpO2"): np.arange(0, 100) * MINUTE,
        # No reading for all of the 4th and the 5th.
        (None, "RR"): np.array([0, 30_000_000, 50 * 3600 * 10**6, 50 * 3600 * 10**6 + 1]) + 7,
        ("b", "ABPm"): np.array([5 * MINUTE]),
        # Less than a minute, with no whole one in it.
        ("c", "HR"): np.array([1_000_000, 2_000_000]),
    }
    for (patient, label), at in series.items():
        rows += [(patient, label, begin + int(t), float(v)) for t, v in zip(at, draw.normal(80, 9, len(at)))]
    # Lower values at the same instants don't count.
    made = spark.createDataFrame(rows + [(p, s, t, v - 20) for p, s, t, v in rows[::3]], "patient_id string, sub_label string, at long, value double")
    found = smoothing.smooth(made.selectExpr("patient_id", "sub_label", "timestamp_micros(at) AS ts", "value")).toPandas()
    for patient, label in series:
        own = [(t, v) for p, s, t, v in rows if (p, s) == (patient, label)]
        same = found.patient_id.isna() if patient is None else found.patient_id == patient
        compare(found[same & (found.sub_label == label)], *map(np.array, zip(*own)), label)
    assert not (found.patient_id == "c").any()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, folder):
    found = smoothing.smoothed_vitals(spark, data_dir(folder)).toPandas()
    assert not found.duplicated(["patient_id", "sub_label", "minute"]).any()
    values = labelled_numerics(open_warehouse(spark, data_dir(folder)), sub_labels=list(smoothing.NOISE)) \
        .where("value > 0 AND value < 300").selectExpr("patient_id", "sub_label", "unix_micros(ts) AS at", "value").toPandas()
    values = values.groupby(["patient_id", "sub_label", "at"]).value.max().reset_index()
    compared = 0
    for (patient, label), own in values.groupby(["patient_id", "sub_label"]):
        theirs = found[(found.patient_id == patient) & (found.sub_label == label)]
        minutes = own["at"].max() // MINUTE - -(-own["at"].min() // MINUTE) + 1
        assert len(theirs) == minutes
        if len(own) + minutes < 2500:
            compare(theirs, own["at"].to_numpy(), own.value.to_numpy().astype(float), label)
            compared += 1
    assert len(found) and (compared or folder == "sf0.001")


def test_condensed_readings_say_what_the_readings_say():
    moved, value, error = np.array([3.0, 0.0, 40.0, 7.0]), np.array([81.0, 84.0, 70.0]), 25.0
    keep, mean, spread, weighted, weight = smoothing.condense(moved, value, error)
    # The level before, at each reading and after; something must be known at first for it to have a solution.
    for known, level in ((1e9, 60.0), (0.5, 90.0)):
        steps = np.where(moved > 0, moved, 1e-9)
        precision = np.diag([known, *[1 / error] * 3, 0.0])
        for i, step in enumerate(steps):
            precision[i:i + 2, i:i + 2] += np.array([[1, -1], [-1, 1]]) / step
        covariance = np.linalg.inv(precision)
        solved = covariance @ np.array([known * level, *value / error, 0.0])
        before = (known * level + weighted) / (known + weight)
        assert solved[0] == pytest.approx(before, rel=1e-6)
        assert solved[-1] == pytest.approx(keep * before + mean, rel=1e-6)
        assert covariance[-1, -1] == pytest.approx(keep * keep / (known + weight) + spread, rel=1e-6)


def test_repeated_rows_change_nothing(spark):
    rows = spark.range(300).selectExpr("IF(id % 2 = 0, 'a', NULL) AS patient_id", "'HR' AS sub_label",
                                       "timestamp_micros(id * 977000000) AS ts", "70D + id % 13 AS value")
    order = ["patient_id", "minute"]
    once, twice = (smoothing.smooth(r).toPandas().sort_values(order, ignore_index=True) for r in (rows, rows.union(rows)))
    assert len(once) > 9000
    pd.testing.assert_frame_equal(once, twice)
