"""Large inputs are dealt to more tasks, which changes no result."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import assert_same_rows, data_dir
from vitalspark.operators import sequences
from vitalspark.plans import heart_rhythm, trends, waves


@pytest.mark.parametrize("query,rows,floats", [
    (heart_rhythm.heart_rate_variability, 1000, ("mean_ms", "sdnn_ms", "rmssd_ms", "pnn50", "observed")),
    (trends.vitals_minute_grid, 500, ()),
])
def test_groups_are_spread_by_the_size_of_the_input(spark, monkeypatch, capsys, query, rows, floats):
    expected = query(spark, data_dir("sf0.01")).toPandas()
    monkeypatch.setattr(sequences, "TASK_ROWS", rows)
    found = query(spark, data_dir("sf0.01"))
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(found, expected, floats)


def test_samples_are_spread_before_flat_stretches_are_sought(spark, monkeypatch, capsys):
    expected = waves.wave_flatlines(spark, data_dir("sf0.1")).toPandas()
    monkeypatch.setattr(sequences, "TASK_ROWS", 2000)
    found = waves.wave_flatlines(spark, data_dir("sf0.1"))
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(found, expected)
