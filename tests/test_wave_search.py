"""The strip search against comparing every stretch directly, on waves made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from vitalspark.functions.time import MICROS_PER_HOUR
from vitalspark.plans import wave_search
from vitalspark.sources.warehouse import open_warehouse

STEP = 4000


def plain_matches(samples, strip, least=0.9, apart=500_000):
    """Every stretch's correlation by numpy's own function, then the best of each neighbourhood."""
    found = []
    for patient in sorted({p for p, _, _ in samples}):
        value = {}
        for p, t, v in samples:
            if p == patient:
                value[t] = max(v, value.get(t, v))
        scores = {}
        for t in sorted(value):
            stretch = [value.get(t + i * STEP) for i in range(len(strip))]
            if None not in stretch and len(set(stretch)) > 1:
                scores[t] = np.corrcoef(stretch, strip)[0, 1]
        near = {t: s for t, s in scores.items() if s >= least}
        found += [(patient, t, s) for t, s in near.items()
                  if not any(abs(u - t) < apart and (r > s + 1e-9 or abs(r - s) <= 1e-9 and u < t) for u, r in near.items())]
    return sorted(found)


def test_matches_equal_a_direct_comparison(spark):
    draw = np.random.default_rng(1)
    strip = np.sin(np.linspace(0, 9, 50)) + np.linspace(0, 1, 50)
    wave = draw.normal(0, 0.3, 3000)
    for at, gain in ((100, 3), (700, 0.8), (1480, 2), (2000, 900), (2400, -2), (2700, 1)):
        wave[at:at + 50] += gain * strip
    wave[1000:1200] = 5.0
    wave[1100] += 1e-3
    begin = 4 * MICROS_PER_HOUR - 1500 * STEP  # a match lies across the hour's edge
    samples = [("p", begin + i * STEP, float(v)) for i, v in enumerate(wave) if i != 2720]
    samples += [("p", begin + i * STEP, float(wave[i]) - 1) for i in range(90, 300)]  # a repeat with lower values
    samples += [("q", begin + 1000 + i * STEP, float(v)) for i, v in enumerate(strip * 7 - 40)]
    rows = spark.createDataFrame(samples, "patient_id string, at long, value double")
    got = sorted((r.patient_id, round(r.ts.timestamp() * 1e6), r.similarity)
                 for r in wave_search.find_strip(rows, strip, STEP).collect())
    expected = plain_matches(samples, strip)
    assert [g[:2] for g in got] == [e[:2] for e in expected] and len(got) == 4
    assert np.allclose([g[2] for g in got], [e[2] for e in expected], atol=1e-7)


def test_small_stretches_beside_large_ones():
    strip = np.sin(np.arange(40.0))
    values = np.concatenate([np.full(5000, 1e4), 1e-3 * strip, np.full(100, 0.0), 1e7 * strip, np.full(60, 3.0)])
    start, score = wave_search.likeness(values, strip, 0.999)
    assert start.tolist() == [5000, 5140] and np.allclose(score, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_first_strip_finds_itself(spark, folder):
    wh = open_warehouse(spark, data_dir(folder))
    samples = wave_search.channel_samples(wh, "II").toPandas().groupby(["patient_id", "at"])["value"].max()
    starts = []
    for patient, values in samples.groupby(level=0):
        known = dict(zip(values.index.get_level_values(1), values))
        for t in sorted(known):
            stretch = [known.get(t + i * STEP) for i in range(250)]
            if None not in stretch and len(set(stretch)) > 1:
                starts.append((t, patient, stretch))
                break
    got = wave_search.wave_motif_search(spark, data_dir(folder)).collect()
    if not starts:
        assert not got
        return
    t, patient, stretch = min(starts)
    assert wave_search.first_strip(wh, "II", 250, STEP).tolist() == stretch
    assert [r.similarity for r in got if r.patient_id == patient and round(r.ts.timestamp() * 1e6) == t] == [pytest.approx(1)]
