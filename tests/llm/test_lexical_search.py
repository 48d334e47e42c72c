"""Ranked search against scoring every document, with NULLs, repeats, ties and long texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.test_text_operators import prose, table
from vitalspark.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    """Every document's score for every item, in whole numbers."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            length = 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length)) for t in set(terms(text)) if c[t])
            if score:
                scores.append((-score, doc is None, doc or 0))
        found += [(item, rank, None if missing else doc, -score)
                  for rank, (score, missing, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=lambda r: r[:2])


@pytest.mark.parametrize("k, block", [(5, 1024), (50, 7)])
def test_ranks_match_scoring_everything(spark, k, block):
    draw = np.random.default_rng(4)
    texts = [" ".join(prose(i, int(draw.integers(1, 300)))) for i in range(400)]
    texts += [None, "", "...", "É-école ÉCOLE", "the " * 700, *texts[:60], " ".join(prose(9, 40000))]
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id = 3")).union(docs.limit(1).selectExpr("null", "text", "source", "key", "word"))
    items = [(i, " ".join(prose(i, 300)[3:20])) for i in range(0, 40, 2)] + [(100, None), (101, "école The"), (102, "zzz")]
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    got = lexical_search.search(docs.repartition(6), asked, k, block).collect()
    expected = plain_search([(r.doc_id, r.text) for r in docs.collect()], items, k)
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected


def test_sketches_never_understate():
    texts = lexical_search.pa.array([" ".join(prose(i, 200)) for i in range(50)] + ["er " * 600, None])
    queries = lexical_search.Queries([0, 1], ["er on an the", "of es ed"])
    hashes, firsts = lexical_search.term_hashes(texts)
    queries.weigh(51, int(firsts[-1]), {0: 5})
    sketch, begins = lexical_search.max_sketches(hashes, firsts)
    bounds = queries.bounds([sketch[a:b] for a, b in zip(begins, begins[1:])], np.diff(firsts))
    assert (bounds >= queries.scores(queries.occurrences(hashes, firsts), np.diff(firsts))).all()


def test_nothing_to_search(spark):
    docs = table(spark, ["a b"])
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
