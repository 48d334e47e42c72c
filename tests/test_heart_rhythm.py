"""Variability of heartbeat intervals against a plain calculation over made-up beats."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from vitalspark.plans import heart_rhythm

T0 = dt.datetime(2031, 2, 10, 7, 50)


def plain(beats: list[int], span: int) -> dict[int, tuple]:
    """Measures by stretch number, from one patient's beats in milliseconds."""
    steps = [(b, b - a) for a, b in zip(beats, beats[1:])]
    stretches = {}
    for (_, before), (at, ms) in zip(steps, steps[1:]):
        if 300 <= before <= 2000 and 300 <= ms <= 2000 and abs(ms - before) <= 0.2 * before:
            stretches.setdefault(at // span, []).append((ms, ms - before))
    return {k: (len(v), statistics.fmean(m for m, _ in v), statistics.stdev(m for m, _ in v),
                statistics.fmean(c * c for _, c in v) ** 0.5, statistics.fmean(abs(c) > 50 for _, c in v),
                min(1, sum(m for m, _ in v) / span))  # the first interval may begin before the stretch
            for k, v in stretches.items() if len(v) > 1}


def test_measures_match_a_plain_calculation(spark):
    draw, patients = random.Random(3), {}
    for patient, spread in (("calm", 8), ("restless", 70), (None, 20)):
        beats = [0]
        while beats[-1] < 40 * 60_000:  # made-up beats over an hour's edge, with extra beats and gaps
            beats.append(beats[-1] + draw.choices([round(draw.gauss(800, spread)), 350, 90_000], [500, 5, 1])[0])
        patients[patient] = beats
    rows = [(p, T0 + dt.timedelta(milliseconds=b)) for p, beats in patients.items() for b in beats]
    table = spark.createDataFrame(rows + rows[:50], "patient_id string, ts timestamp").repartition(5)
    got = {(r.patient_id, round((r.begin - T0).total_seconds()) // 300): tuple(r)[2:]
           for r in heart_rhythm.interval_variability(table).collect()}
    expected = {(p, k): v for p, beats in patients.items() for k, v in plain(beats, 300_000).items()}
    assert got.keys() == expected.keys() and len(got) > 20
    for key, measures in expected.items():
        assert got[key] == pytest.approx(measures), key


def test_too_few_beats(spark):
    rows = [("a", T0), ("a", T0 + dt.timedelta(seconds=1)), ("b", T0)]
    table = spark.createDataFrame(rows, "patient_id string, ts timestamp")
    assert heart_rhythm.interval_variability(table).count() == 0
    assert heart_rhythm.interval_variability(table.where("patient_id = 'c'")).count() == 0
