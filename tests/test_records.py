"""Releases, erasure, one patient's events and stay-length predictions keep their promises.

All persons, ids and readings that are written out here are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from vitalspark.plans.stay_length import predict_stay_length
from vitalspark.schemas import TABLE_SCHEMAS
from vitalspark.sources.warehouse import Warehouse

T0 = dt.datetime(2031, 2, 10, 8)


def _stay_tables(spark, stays: list[tuple], values: list[tuple]) -> Warehouse:
    frames = {"stays": [(p, None, None, life, "B", "U", T0, None if hours is None else T0 + dt.timedelta(hours=hours))
                        for p, life, hours in stays],
              "numeric_values": values, "numeric_defs": [(T0, 1, "ECG", "HR")]}
    return Warehouse.from_frames(spark, {n: spark.createDataFrame(r, TABLE_SCHEMAS[n]) for n, r in frames.items()})


def test_stay_length_learns_from_other_persons(spark):
    draw = np.random.default_rng(4)
    stays, values = [], []
    for i in range(120):  # fast hearts stay four times as long; some devices report error codes
        fast = i % 2 == 0
        stays.append((f"p{i}", None, float(draw.normal(160 if fast else 40, 4))))
        rates = [110.0 if fast else 65.0] * 5 + [65535.0] * (i % 3)
        values += [(T0 + dt.timedelta(minutes=m), 1, f"p{i}", r) for m, r in enumerate(rates)]
    rows = predict_stay_length(_stay_tables(spark, stays, values)).collect()
    assert len(rows) == 120
    assert np.mean([abs(r.actual_hours - r.predicted_hours) for r in rows]) < 15  # 60 for their median


def test_stay_length_needs_another_persons_stay(spark):
    wh = _stay_tables(spark, [("p1", "7", 50.0), ("p2", "7", 90.0), ("p3", None, None), ("short", None, 20.0)], [])
    got = {r.patient_id: r.predicted_hours for r in predict_stay_length(wh).collect()}
    assert set(got) == {"p1", "p2", "p3"} and got["p1"] is None and got["p2"] is None
    assert abs(got["p3"] - (50 * 90) ** 0.5) < 1e-6
