"""Breathing rates of made-up waves, and alarm sequences against counting every one."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from vitalspark.plans import alarm_chains, breathing
from vitalspark.sources.warehouse import open_warehouse

MINUTE = 60_000_000


def test_swing_of_a_made_up_pulse_wave(spark):
    second = np.arange(0, 60, 0.016)
    rows = []
    for minute, rate in enumerate([15, 6, 42, 27]):
        wave = 40 * np.sin(2 * np.pi * 1.2 * second) + 900 + 300 * (minute + 1) * np.sin(2 * np.pi * rate / 60 * second + minute)
        rows += [("p", minute * MINUTE + round(s * 1e6), float(v)) for s, v in zip(second, wave)]
    rows += rows[:500] + [("p", rows[9][1], -5.0)]
    rows += [("flat", round(s * 1e6), 1.0) for s in second] + [("short", round(s * 1e6), float(s)) for s in second[second < 49]]
    found = breathing.breathing_rates(spark.createDataFrame(rows, "patient_id string, at long, value double")).collect()
    got = sorted((r.patient_id, r.minute.timestamp() // 60, r.samples, r.breaths) for r in found)
    assert got == [("flat", 0, 3750, None), ("p", 0, 3750, 15), ("p", 1, 3750, 6), ("p", 2, 3750, 42), ("p", 3, 3750, 27)]


def test_pulse_waves_of_the_archive(spark):
    samples = breathing.channel_samples(open_warehouse(spark, data_dir("sf0.1")), "Pleth").toPandas()
    samples = samples.groupby(["patient_id", "at"], as_index=False)["value"].max()
    expected = set()
    for (patient, minute), rows in samples.groupby(["patient_id", samples["at"] // MINUTE]):
        s, x = (rows["at"] % MINUTE) / 1e6, rows["value"] - rows["value"].mean()
        if len(set(s // 1)) >= 50:
            power = [(x * np.cos(2 * np.pi * k * s / 60)).sum() ** 2 + (x * np.sin(2 * np.pi * k * s / 60)).sum() ** 2 for k in range(6, 43)]
            expected.add((patient, minute, len(rows), 6 + int(np.argmax(power))))
    got = breathing.breathing_from_pleth(spark, data_dir("sf0.1")).collect()
    assert {(r.patient_id, r.minute.timestamp() // 60, r.samples, r.breaths) for r in got} == expected


def plain_chains(alarms, within, least):
    """Every sequence of every patient, built alarm by alarm."""
    having = {}
    patients = {p for p, _, _ in alarms}
    for patient in patients:
        own = sorted({(t, k) for p, t, k in alarms if p == patient})
        ends = {((k,), t) for t, k in own}
        while ends:
            ends = {(s + (k,), u) for s, t in ends for u, k in own if t < u <= t + within}
            for s, _ in ends:
                having.setdefault(s, set()).add(patient)
    return {s: len(p) for s, p in having.items() if len(p) >= max(least, 0.05 * len(patients))}


def test_chains_match_counting(spark):
    draw = np.random.default_rng(4)
    alarms = [(f"p{p}", int(t), f"1/{k}") for p in range(12) for t, k in zip(draw.integers(0, 400, 14), draw.integers(0, 3, 14))]
    alarms += [("solo", 5, "1/9"), ("solo", 5, "1/8")]
    rows = spark.createDataFrame(alarms, "patient_id string, at long, type string")
    found = alarm_chains.frequent_chains(rows, 30, least=3).collect()
    assert {tuple(r.sequence): r.patients for r in found} == plain_chains(alarms, 30, 3)
    assert all(r.share == r.patients / 13 for r in found) and max(len(r.sequence) for r in found) > 2
    assert alarm_chains.frequent_chains(rows.limit(0), 30).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_chains_of_the_archive(spark, folder):
    alarms = alarm_chains.typed_alarms(open_warehouse(spark, data_dir(folder)))
    found = alarm_chains.alarm_sequences(spark, data_dir(folder)).collect()
    assert {tuple(r.sequence): r.patients for r in found} == plain_chains(list(map(tuple, alarms.collect())), 60 * MINUTE, 2)
