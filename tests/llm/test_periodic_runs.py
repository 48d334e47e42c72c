"""Periodic runs against a search of every start and period, with NULLs, long and monotonous texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import prose, table
from vitalspark.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch with a period, each with its smallest one."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def without_repeats(words, runs):
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(6)
    made = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 3000, "x y " * 700 + "x", "é ü é ü é ü é ü é"]
    made += [" ".join(draw.choice(list("ab"), int(draw.integers(5, 150)))) for _ in range(60)]
    for i in range(60):
        words, q = prose(i, int(draw.integers(20, 400))), int(draw.integers(1, 50))
        at, phrase = int(draw.integers(0, 20)), prose(1000 + i, q)
        made.append(" ".join(words[:at] + phrase * int(draw.integers(3, 7)) + phrase[:q // 2] + words[at:]))
    inner = prose(5, 3) * 5 + prose(6, 4)
    return made + [" ".join(inner * 6), " ".join(prose(7, 20000))]


def test_runs_match_a_search_of_all_periods(spark, texts):
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(table(spark, texts).repartition(3)).collect()}
    assert len(got) == len(texts)
    some = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = plain_runs(words) if len(words) < 5000 else []
        some += len(expected)
        assert [tuple(r) for r in got[i].runs] == expected, i
        assert got[i].collapsed == without_repeats(words, expected)
    assert some > 100


def test_strongest_run(spark):
    runs = [[(9, 12, 3), (20, 8, 2), (40, 9, 2)], [(5, 8, 2), (1, 16, 4), (1, 8, 2)], []]
    rows = spark.createDataFrame([(r,) for r in runs], "runs array<struct<start: long, length: long, period: long>>")
    assert [r[0] and tuple(r[0]) for r in rows.select(periodic_runs.strongest(F.col("runs"))).collect()] == [(40, 9, 2), (1, 8, 2), None]


def test_a_long_text_of_equal_words():
    hashes = np.concatenate([np.full(300_000, 5, np.uint64), np.tile(np.arange(20_000, dtype=np.uint64) * 8, 5)])
    text, start, length, period = periodic_runs.find_runs(hashes, np.array([0, 300_000, 400_000]))
    assert list(zip(text, start, length, period)) == [(0, 0, 300_000, 1), (1, 300_000, 100_000, 20_000)]


def test_equal_texts_between_others():
    """Repeats at the ends of texts whose neighbours have none."""
    phrase, other = np.arange(40, dtype=np.uint64) * 8, np.arange(1000, 1100, dtype=np.uint64) * 8
    hashes = np.concatenate([np.tile(phrase, 6), other, np.tile(phrase, 6), other])
    text, start, length, period = periodic_runs.find_runs(hashes, np.array([0, 240, 340, 580, 680]))
    assert list(zip(text, start, length, period)) == [(0, 0, 240, 40), (2, 340, 240, 40)]


def test_no_documents(spark):
    assert periodic_runs.periodic_runs(table(spark, ["a"]).limit(0)).count() == 0
