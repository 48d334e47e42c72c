"""Traced contacts against a search moment by moment; survival curves against reference SQL."""

from __future__ import annotations

import random

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from vitalspark.plans import contacts, survival


def plain_trace(stretches, unit, begin, end):
    """Pairs of stretches that overlap, passed over until nothing changes."""
    exposed = {}
    for p, u, a, b in stretches:
        if u == unit and a < end and b > begin:
            exposed[p] = min(max(a, begin), exposed.get(p, max(a, begin)))
    hops = dict.fromkeys(exposed, 0)
    step = 0
    while True:
        step += 1
        now = dict(exposed)
        for p, u, a, b in stretches:
            for q, v, c, d in stretches:
                if u == v and q in exposed and exposed[q] < d:
                    meet = max(a, c, exposed[q])
                    if meet < min(b, d):
                        now[p] = min(meet, now.get(p, meet))
        for p in now:
            hops.setdefault(p, step)
        if now == exposed:
            break
        exposed = now
    where = {p: next(u for q, u, a, b in stretches if q == p and a <= t < b) for p, t in exposed.items()}
    return sorted((p, t, where[p], hops[p]) for p, t in exposed.items())


def traced(found):
    return sorted((r.patient_id, round(r.exposed_at.timestamp() * 1e6), r.clinical_unit, r.hops) for r in found.collect())


def test_contacts_match_a_search_of_all_pairs(spark):
    draw, day, stretches = random.Random(5), 86_400_000_000, []
    for p in range(60):
        at = draw.randrange(20) * day // 4
        for _ in range(draw.randrange(1, 5)):
            end = at + draw.randrange(1, 9) * day // 4
            stretches.append((f"p{p}", f"u{draw.randrange(9)}", at, end))
            at = end
    rows = spark.createDataFrame(stretches, "patient_id string, unit string, start long, end long")
    expected = plain_trace(stretches, "u3", 2 * day, 3 * day)
    assert traced(contacts.trace(rows, "u3", 2 * day, 3 * day)) == expected
    assert max(e[3] for e in expected) > 1 and len(expected) > 10
    assert contacts.trace(rows, "nowhere", 0, day).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_contacts_on_the_given_log(spark, folder):
    log = duck(data_dir(folder)).execute(
        "SELECT patient_id, max(clinical_unit), epoch_us(ts) FROM patient_log WHERE clinical_unit IS NOT NULL GROUP BY patient_id, ts ORDER BY 1, 3").fetchall()
    stretches = [(a[0], a[1], a[2], b[2]) for a, b in zip(log, log[1:]) if a[0] == b[0]]
    begin, end = (contacts.micros(f"2031-02-{d}") for d in (10, 17))
    assert traced(contacts.ward_contacts(spark, data_dir(folder))) == plain_trace(stretches, "ICU-B", begin, end)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_survival_curves(spark, folder):
    assert_same_rows(survival.time_to_alarm(spark, data_dir(folder)),
                     duck(data_dir(folder)).execute(survival.TIME_TO_ALARM_SQL).df(), ("survival",))


def test_a_ward_without_alarms(spark):
    rows = spark.createDataFrame([("a", 5, False), ("a", 9, False), ("b", 0, True), ("b", 0, False)], "clinical_unit string, watched long, event boolean")
    assert sorted(map(tuple, survival.survival_curves(rows).collect())) == [("a", 0, 2, 0, 1.0), ("b", 0, 2, 1, 0.5)]
