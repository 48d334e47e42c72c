"""Vector operators against comparisons of all pairs, with NULL, zero and non-finite vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import smallest_reachable
from vitalspark.llm import embedding_dedup, topk_search

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(8)
    points = draw.standard_normal((900, 24))
    points[100:160] = points[0] + 0.1 * draw.standard_normal((60, 24))
    for i in range(200, 260, 2):
        points[i] = points[i + 1] + 0.2 * draw.standard_normal(24)
    points[300:310] = points[299] * 2
    rows = [(i, p.astype(np.float32).tolist()) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 24, [NAN] + [1.0] * 23, [INF] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)] + [(1010, rows[299][1])]


def sound(v, zero=False):
    return bool(v) and len(v) == 24 and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))


@pytest.mark.parametrize("block", [1024, 20])
def test_near_vectors_match_all_pairs(spark, vectors, block):
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, class int")
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(table.repartition(4), block=block).collect()}
    assert len(got) == len(vectors)
    ids = [i for i, v in vectors if sound(v)]
    unit = np.array([v for _, v in vectors if sound(v)], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    true = dict(zip(ids, linked.sum(axis=1).tolist()))
    found = sum(got[i].n_links for i in ids)
    assert all(got[i].n_links <= true[i] for i in ids) and found >= 0.97 * sum(true.values()) > 3000
    place = {v: n for n, v in enumerate(ids)}
    expected = smallest_reachable(ids[:320], lambda a, b: linked[place[a], place[b]])
    same = sum(got[i].component_id == expected[i] for i in ids[:320])
    assert same >= 318
    for i, r in got.items():
        assert r.kept == (r.component_id == i)
        if i not in true:
            assert (r.n_links, r.component_id) == (0, i)


def test_a_dense_group_keeps_its_links(spark):
    draw = np.random.default_rng(2)
    points = draw.standard_normal((1500, 32))
    points[:500] = points[0] + 0.12 * draw.standard_normal((500, 32))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum() - len(points)
    got = embedding_dedup.near_vectors(table, block=200).collect()
    assert 0.95 * true <= sum(r.n_links for r in got) <= true
    assert {r.component_id for r in got if r.vec_id < 500} == {0}


def test_near_vectors_share_lists_among_many_pivots(spark):
    """As many pivots as a hundred million vectors have, and pairs just above the limit."""
    draw = np.random.default_rng(6)
    one, other, pivots = (draw.standard_normal((n, 64)) for n in (2000, 2000, 40_000))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.951 * one + math.sqrt(1 - 0.951 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([one, other]))], "class long, embedding array<double>")
    near = {r["class"]: r.near for r in embedding_dedup.describe(table, [pivots]).collect()}
    filed, shared = embedding_dedup.FILED, embedding_dedup.SHARED
    met = sum(bool({*near[i][:filed]} & {*near[i + 2000][:filed]}) and len({*near[i]} & {*near[i + 2000]}) >= shared for i in range(2000))
    assert met >= 0.95 * 2000


def test_near_vectors_without_any(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_vectors(empty).count() == 0
    null = spark.createDataFrame([(3, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in embedding_dedup.near_vectors(null).collect()] == [(3, 0, 3, True)]


@pytest.mark.parametrize("scale, shard", [(16, 8192), (4, 100), (1 << 26, 300)])
def test_nearest_match_all_pairs(spark, vectors, monkeypatch, scale, shard):
    monkeypatch.setattr(topk_search, "SHARD", shard)
    monkeypatch.setattr(topk_search, "QUERIES", 4)
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, score int")
    table = table.where(topk_search.finite(F.col("embedding")))
    whole = table.select("vec_id", topk_search.whole_numbers(F.col("embedding"), scale).alias("vector"), "score")
    got = topk_search.nearest(whole, F.col("vec_id") % 50 == 0, k=7).collect()
    numbers = {i: [math.floor(x * scale) for x in v] for i, v in vectors if sound(v, zero=True)}
    expected = []
    for q in (i for i in numbers if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(numbers[q], v)), i) for i, v in numbers.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:7])]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_queries_go_only_to_cells_that_can_reach_their_score(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD", 50)
    draw = np.random.default_rng(4)
    centres = 1000 * np.eye(8)
    points = np.floor(np.repeat(centres, 100, axis=0) + 20 * draw.standard_normal((800, 8)))
    points[100:400] = points[100]  # many copies share a cell
    table = spark.createDataFrame([(i, p.tolist(), i % 25 == 0) for i, p in enumerate(points)], "vec_id long, vector array<double>, asks boolean")
    placed = topk_search.place(table).cache()
    cells = {r.vec_id: r.cell for r in placed.collect()}
    assert len(cells) == 800 and len(set(cells.values())) >= 8 and len({cells[i] for i in range(100, 400)}) == 1
    scores = points @ points.T
    least = {i: float(np.sort(np.delete(scores[i], i))[-5]) for i in range(0, 800, 25)}
    queries = spark.createDataFrame([(i, points[i].tolist(), x) for i, x in least.items()], "query_id long, wanted array<double>, least double")
    sent = {(r.query_id, r.in_cell) for r in topk_search.reachable(queries, placed).collect()}
    assert all((i, cells[int(j)]) in sent for i, x in least.items() for j in np.flatnonzero(scores[i] >= x) if i != j)
    assert len(sent) < 0.5 * len(least) * len(set(cells.values()))
    got = topk_search.nearest(table, F.col("asks"), k=5).collect()
    expected = [(i, n + 1, j, int(scores[i, j])) for i in least
                for n, j in enumerate(sorted((j for j in range(800) if j != i), key=lambda j: (-scores[i, j], j))[:5])]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_nearest_with_few_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (5, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in topk_search.nearest(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 5, 2)]
    assert topk_search.nearest(rows.where("vec_id > 5"), F.col("vec_id") == 0).count() == 0


def test_vectors_meet_others_of_their_length(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.standard_normal(8 if i < 200 else 5).tolist()) for i in range(260)]
    rows += [(1000 + i, v) for i, v in rows[150:230]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    near = {r.vec_id: r.component_id for r in embedding_dedup.near_vectors(table, 0.999999).collect()}
    assert near == {i: i - 1000 if i >= 1000 else i for i, _ in rows}
    whole = [(i, np.floor(np.array(v) * 1024)) for i, v in rows]
    found = topk_search.nearest(table.select("vec_id", topk_search.whole_numbers(F.col("embedding")).alias("vector")),
                                F.col("vec_id") % 50 == 0, k=3).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = {q: sorted(((i, int(v @ w)) for i, w in whole if i != q and len(w) == len(v)), key=lambda x: (-x[1], x[0]))[:3]
                for q, v in whole if q % 50 == 0}
    assert got == expected
