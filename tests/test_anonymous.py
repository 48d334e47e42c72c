"""Groups of stays that nobody can be told apart in: the laws that every grouping has to keep."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from vitalspark.plans import anonymous

PERSONS = 5


def check_groups(rows: pd.DataFrame, columns=("day", "hours"), persons=PERSONS):
    boxes = rows.groupby("group")[list(columns)].agg(["min", "max"])
    for name, own in rows.groupby("group"):
        assert own.person.nunique() >= persons
        inside = np.ones(len(rows), bool)
        for c in columns:
            inside &= rows[c].between(*boxes.loc[name, c]).to_numpy()
            for at in sorted(own[c].unique())[:-1]:
                lower, upper = own[own[c] <= at], own[own[c] > at]
                assert min(lower.person.nunique(), upper.person.nunique()) < persons
        assert set(rows.group[inside]) == {name}


@pytest.mark.parametrize("seed", range(3))
def test_groups_are_large_apart_and_whole(spark, seed):
    draw = np.random.default_rng(seed)
    n = 400
    stays = pd.DataFrame({"person": draw.integers(0, 250, n).astype(str), "day": draw.integers(0, 28, n),
                          "hours": np.floor(draw.exponential(60, n)).astype(int) - 2, "nth": range(n)})
    stays.loc[draw.random(n) < 0.3, ["day", "hours"]] = [5, 20]  # a third of all stays are alike
    found = anonymous.indistinct_groups(spark.createDataFrame(stays), ["day", "hours"], PERSONS).toPandas()
    assert sorted(found.nth) == list(range(n)) and found.group.nunique() > 10
    check_groups(found)


def test_too_few_persons_are_not_released(spark):
    rows = [("a", 1, 5), ("a", 2, 9), ("b", 3, 7), ("c", 3, 7), ("d", 9, 1), ("a", 9, 1)]
    made = spark.createDataFrame(rows, "person string, day long, hours long")
    assert anonymous.indistinct_groups(made, ["day", "hours"], 5).count() == 0
    assert anonymous.indistinct_groups(made, ["day", "hours"], 4).select("group").distinct().count() == 1
    assert anonymous.anonymous_cohort(spark, data_dir("sf0.001")).count() == 0


def test_given_stays(spark):
    stays = spark.read.parquet(f"{data_dir('sf0.1')}/stays.parquet").toPandas()
    alarms = spark.read.parquet(f"{data_dir('sf0.1')}/alert_rows.parquet").select("patient_id", "alert_id").toPandas()
    known = stays.dropna(subset=["data_begin", "data_end"])
    found = anonymous.anonymous_cohort(spark, data_dir("sf0.1")).toPandas()
    assert list(found.columns) == ["day_from", "day_to", "hours_from", "hours_to", "alarms"]
    expected = alarms.dropna().drop_duplicates().groupby("patient_id").size().reindex(known.patient_id, fill_value=0)
    assert sorted(found.alarms) == sorted(expected)
    day, hours = known.data_begin.dt.date, (known.data_end - known.data_begin) // pd.Timedelta(hours=1)
    sizes = found.groupby(["day_from", "day_to", "hours_from", "hours_to"]).size()
    person = known.lifetime_id.str.strip().replace("", None).fillna(known.patient_id)
    for (day_from, day_to, hours_from, hours_to), n in sizes.items():
        inside = (day >= day_from) & (day <= day_to) & (hours >= hours_from) & (hours <= hours_to)
        assert inside.sum() == n and person[inside].nunique() >= PERSONS
