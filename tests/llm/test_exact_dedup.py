"""Groups of equal texts against a plain grouping, with spills, NULLs, repeats and hash collisions."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from tests.llm.test_text_operators import prose, table
from vitalspark.llm import exact_dedup
from vitalspark.llm.exact_dedup import Copies, distinct_contents


def plain_groups(rows):
    """(doc_id, text) rows to {normalised text: (keep_id, size)}."""
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc is None, doc))
    return {k: (min(v, key=lambda x: (x[0], x[1], x[2] or 0))[2], len(v)) for k, v in groups.items()}


@pytest.mark.parametrize("memory, round_bytes", [(1 << 26, 1 << 24), (3000, 2000)])
def test_groups_match_plain_grouping(spark, memory, round_bytes):
    base = [" ".join(prose(i, 30 + i)) for i in range(60)]
    texts = [None, "", " \n\t", "É ", "É", *base, *base[:20], *[t.replace(" ", "\n") for t in base[:30]],
             *[t.replace(" ", "  ", 3) for t in base[10:40]], *["the same"] * 150, *["thesame "] * 50, " ".join(prose(3, 50000))]
    docs = table(spark, texts)
    repeated = docs.union(docs.where("doc_id < 12")).union(docs.limit(1).selectExpr("null", "'the same'", "source", "key", "word"))
    rows = [(r.doc_id, r.text) for r in repeated.collect()]
    expected = plain_groups(rows)
    got = exact_dedup.exact_groups(repeated.repartition(5), memory, round_bytes).collect()
    normal = {doc: re.sub(r"[\x20\x09-\x0D]", "", text or "") for doc, text in rows}
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == sorted((d is None, d or 0) for d, _ in rows)
    for r in got:
        assert (r.keep_id, r.group_size) == expected[normal[r.doc_id]]
        assert r.digest == sha256(normal[r.doc_id].encode()).digest()
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(expected)


def test_equal_hashes_do_not_join_different_contents():
    rows = [Copies(7, b"%d" % (i % 40) * 50, 1, (0, False, i, i), [i]) for i in range(400)]
    found = list(distinct_contents(iter(rows), memory=500))
    assert len(found) == 40 and all(c.count == 10 == len(c.records) and c.best[3] == min(c.records) for c in found)


def test_buckets_are_dealt_out_until_they_fit():
    rows = [Copies(hash((i % 500, 1)) % (1 << 64), b"%d" % (i % 500) * 20, 1, (0, False, i, i), [i]) for i in range(3000)]
    found = list(distinct_contents(iter(rows), memory=2000))
    assert sorted(int(c.content[:len(c.content) // 20]) for c in found) == list(range(500))
    assert all(c.count == 6 for c in found)


def test_no_documents(spark):
    assert exact_dedup.exact_groups(table(spark, ["a"]).limit(0)).count() == 0
