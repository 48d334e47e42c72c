"""Bucketed sequence operators agree with a plain ordered scan over small hand-made rows.

The rows cross hour edges, repeat exactly, overlap, tie on the order column and use a NULL
key, which is where splitting a sequence into (key, hour) buckets could go wrong.
"""

from __future__ import annotations

import datetime as dt

from vitalspark.operators.sequences import interval_gaps, nearest_event, with_neighbors

T0 = dt.datetime(2031, 2, 3, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


# (key, start second, stop second): runs across hour edges (3600, 7200), repeats, overlaps,
# a long interval that swallows later ones, a NULL key and a key with a single interval.
SPANS = [
    ("a", 0, 10), ("a", 0, 10), ("a", 5, 20), ("a", 3590, 3605), ("a", 3630, 3640),
    ("a", 3641, 3650), ("a", 4000, 9000), ("a", 5000, 5100), ("a", 9011, 9012),
    ("a", 20000, 20001),
    ("b", 100, 200),
    (None, 7190, 7195), (None, 7206, 7300), (None, 7300, 7301),
]


def brute_gaps(spans, min_gap):
    out = []
    for key in {k for k, _, _ in spans}:
        reach = None
        for _, s, e in sorted((r for r in spans if r[0] == key), key=lambda r: (r[1], r[2])):
            if reach is not None and s - reach > min_gap:
                out.append((key, at(reach), at(s), float(s - reach)))
            reach = e if reach is None else max(reach, e)
    return sorted(out, key=lambda r: (r[0] or "", r[1]))


def test_interval_gaps_match_an_ordered_scan(spark):
    df = spark.createDataFrame([(k, at(s), at(e)) for k, s, e in SPANS], "key string, s timestamp, e timestamp")
    for min_gap in (0, 10, 300):
        got = interval_gaps(df, ["key"], "s", "e", min_gap * 1_000_000).collect()
        got = sorted(((r.key, r.gap_begin, r.gap_end, r.gap_seconds) for r in got),
                     key=lambda r: (r[0] or "", r[1]))
        assert got == brute_gaps(SPANS, min_gap)


# (key, second, value): ties on the instant, values crossing hour edges, a NULL key.
POINTS = [
    ("a", 10, 1.0), ("a", 3599, 2.0), ("a", 3600, 3.0), ("a", 3600, 4.0), ("a", 10800, 5.0),
    ("a", 10801, None), ("b", 1, 7.0), (None, 3590, 8.0), (None, 3610, 9.0),
]


def test_neighbours_follow_a_total_order_across_buckets(spark):
    df = spark.createDataFrame([(k, at(s), v) for k, s, v in POINTS], "key string, ts timestamp, v double")
    got = with_neighbors(df, ["key"], "ts", ["v"], previous=True, following=True).collect()
    got = {(r.key, r.ts, r.v): (r.prev_ts, r.prev_v, r.next_ts, r.next_v) for r in got}

    def order(r):
        return (r[1], r[2] is not None, r[2] if r[2] is not None else 0.0)

    expected = {}
    for key in {k for k, _, _ in POINTS}:
        rows = sorted((p for p in POINTS if p[0] == key), key=order)
        for i, (k, s, v) in enumerate(rows):
            prev = rows[i - 1] if i > 0 else None
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            expected[(k, at(s), v)] = (at(prev[1]) if prev else None, prev[2] if prev else None,
                                       at(nxt[1]) if nxt else None, nxt[2] if nxt else None)
    assert got == expected


def test_nearest_event_matches_a_plain_search(spark):
    asked = [("a", 0), ("a", 10), ("a", 3599), ("a", 3600), ("a", 50000), ("b", 5), (None, 7200), (None, 7200)]
    events = [("a", 10, "x"), ("a", 10, "y"), ("a", 3600, "z"), ("a", 20000, "w"), (None, 90000, "n"), ("c", 1, "c")]
    rows = spark.createDataFrame([(k, at(s)) for k, s in asked], "k string, begin timestamp")
    given = spark.createDataFrame([(k, at(s), v) for k, s, v in events], "k string, ts timestamp, v string")
    for following in (False, True):
        got = nearest_event(rows, given, ["k"], "begin", "ts", following).select("k", "begin", "event.ts", "event.v")
        expected = []
        for k, s in asked:
            near = [(t, v) for key, t, v in events if key == k and (t > s if following else t <= s)]
            t, v = (min(near) if following else max(near)) if near else (None, None)
            expected.append((k, at(s), None if t is None else at(t), v))
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
