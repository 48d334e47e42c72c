"""Levels against a search of all divisions, and on the given tables."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from vitalspark.plans import change_points


def total_cost(values, begins, price):
    return sum(((v - v.mean()) ** 2).sum() + price for v in np.split(values, begins[1:]))


def least_cost(values, price, shortest):
    """The least cost over all divisions, each pair of ends looked at."""
    best = [0.0] + [np.inf] * len(values)
    for end in range(1, len(values) + 1):
        for begin in range(0, end - shortest + 1):
            part = values[begin:end]
            best[end] = min(best[end], best[begin] + ((part - part.mean()) ** 2).sum() + price)
    return best[-1]


@pytest.mark.parametrize("seed", range(12))
def test_division_has_the_least_cost(seed):
    draw = np.random.default_rng(seed)
    values = np.concatenate([draw.normal(draw.uniform(40, 160), draw.uniform(0, 12), draw.integers(1, 60)) for _ in range(5)])
    price, shortest = draw.choice([30.0, 300.0, 1500.0]), int(draw.integers(1, 14))
    begins = change_points.divide(values, price, shortest)
    assert begins[0] == 0 and all(np.diff([*begins, len(values)]) >= shortest)
    assert total_cost(values, begins, price) == pytest.approx(least_cost(values, price, shortest))


def test_short_and_steady_records():
    assert change_points.divide(np.array([]), 1, 10) == []
    assert change_points.divide(np.array([1.0, 200.0] * 9), 1, 10) == [0]
    assert change_points.divide(np.full(500, 80.0), 1500, 10) == [0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_cover_every_reading_once(spark, folder):
    found = change_points.vitals_change_points(spark, data_dir(folder)).toPandas().sort_values(["patient_id", "begin"])
    whole = change_points.vitals_change_points(spark, data_dir(folder), price=1e18).toPandas()
    assert (whole.patient_id.value_counts() == 1).all()
    per_patient = found.groupby("patient_id")
    assert (per_patient.readings.sum() == whole.set_index("patient_id").readings).all()
    assert (per_patient.begin.min() == whole.set_index("patient_id").begin).all()
    assert (found.begin <= found.end).all() and (found.end < per_patient.begin.shift(-1)).sum() == len(found) - len(whole)
    assert len(found) > len(whole)
