"""Ranked lexical search with hashed max-sketches.

Every document gets a sketch: its terms are hashed to a few coordinates, and each coordinate
keeps the greatest number of occurrences among the terms that fall on it. As a term's impact on
the score grows with its occurrences, looking up a query's terms in the sketch gives a score
that the document can't exceed.

A search looks up all queries of a block in each sketch, then reads the texts in the order of
these bounds and scores them exactly, until no bound reaches the k-th best score so far. A first
look at a small part of the documents gives every task a k-th score to begin with: the best
scores of a part can't be higher than those of the whole, so nothing is lost by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.llm import text as tx
from vitalspark.sources.tables import stage

#: Queries that are looked up together; more of them are searched block by block.
BLOCK = 1024
#: Coordinates of a sketch for each distinct term of its document, before rounding up to a power of two.
SPREAD = 4
#: Documents that are scored at a time before the k-th scores are looked at again.
STEP = 32
#: The first look reads one document in so many.
FIRST_LOOK = 64
#: No document has this id: it stands for NULL, which comes last.
_LAST = np.iinfo(np.int64).max
#: A sketch counts up to this; a coordinate that holds it stands for any number.
_MANY = 255

_SKETCH = "doc_id long, text string, n_terms long, sketch binary, term long, holders long"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all ``texts``, and for each text the index of its first one."""
    data, offsets = tx.buffers(texts)
    begins, ends, firsts = tx.words(data, offsets, tx.TERM)
    return tx.word_hashes(data, begins, ends), firsts


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's occurrences count, given the document's relative length."""
    return 1_000_000_000 * times // np.maximum(1000 * times + 20 * length, 1)


def max_sketches(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of all texts, one after the other, and where each one begins."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    _, first, times = np.unique(tx.mix(text.astype(np.uint64) + np.uint64(1)) ^ hashes, return_index=True, return_counts=True)
    text, hashes = text[first], hashes[first]
    terms = np.bincount(text, minlength=len(firsts) - 1)
    widths = 1 << np.ceil(np.log2(np.maximum(SPREAD * terms, 1))).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(widths)])
    sketch = np.zeros(begins[-1], np.uint8)
    at = begins[text] + (hashes & (widths[text] - 1).astype(np.uint64)).astype(np.int64)
    np.maximum.at(sketch, at, np.minimum(times, _MANY).astype(np.uint8))
    return sketch, begins


class Queries:
    """A block of queries: their distinct terms and which query asks for which."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        hashes, firsts = term_hashes(pa.array(texts, pa.string()))
        self.ids = ids
        self.terms, term = np.unique(hashes, return_inverse=True)
        self.asks = np.zeros((len(self.terms), len(ids)))
        self.asks[term, np.repeat(np.arange(len(ids)), np.diff(firsts))] = 1

    def occurrences(self, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """How often each text (rows) has each term (columns)."""
        at = np.searchsorted(self.terms, hashes)
        asked = self.terms[np.minimum(at, len(self.terms) - 1)] == hashes
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        cells = text[asked] * len(self.terms) + at[asked]
        return np.bincount(cells, minlength=(len(firsts) - 1) * len(self.terms)).reshape(-1, len(self.terms))

    def weigh(self, documents: int, words: int, holders: dict[int, int]) -> None:
        """Take in the corpus's counts: the documents with terms, all their terms, and the number
        of documents that hold each term."""
        held = np.array([holders.get(t, 0) for t in range(len(self.terms))])
        self.documents, self.words = documents, words
        self.weights = self.asks * np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1)))[:, None]

    def scores(self, times: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """The score of every document (rows) for every query. Whole numbers below 2**53, so
        the product in doubles is exact."""
        length = 50 + 50 * n_terms * self.documents // self.words
        return impact(times, length[:, None]).astype(np.float64) @ self.weights

    def bounds(self, sketches: list[np.ndarray], n_terms: np.ndarray) -> np.ndarray:
        """Scores that the documents can't exceed."""
        widths = np.array([len(s) for s in sketches])
        begins = np.cumsum(widths) - widths
        at = (self.terms & (widths - 1).astype(np.uint64)[:, None]).astype(np.int64) + begins[:, None]
        times = np.concatenate(sketches)[at].astype(np.int64)
        return self.scores(np.where(times == _MANY, 1 << 32, times), n_terms)


def _sketch(queries: Queries):
    """Arrow batches of ``doc_id`` and ``text`` to documents with their sketches, and at the end of
    a task the number of its documents that hold each term of the queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for rows in tx.slices(batch):
                hashes, firsts = term_hashes(rows["text"])
                holders += (queries.occurrences(hashes, firsts) > 0).sum(axis=0)
                sketch, begins = max_sketches(hashes, firsts)
                sketches = pa.Array.from_buffers(pa.binary(), rows.num_rows, [
                    None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(sketch)])
                yield batch_of(rows.num_rows, rows["doc_id"], rows["text"], np.diff(firsts), sketches)
        found = np.flatnonzero(holders)
        yield batch_of(len(found), None, None, None, None, found, holders[found])

    def batch_of(n: int, *columns) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, kind) if c is None else c if isinstance(c, pa.Array) else pa.array(c, kind)
             for c, kind in zip([*columns, None, None], kinds)], [part.split()[0] for part in _SKETCH.split(", ")])

    return run


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of columns query, document and score, the ``k`` best rows of each query."""
    query, doc, score = found
    order = np.lexsort((doc, -score, query))
    query = query[order]
    order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return [x[order] for x in found]


def _search(queries: Queries, k: int, least: np.ndarray, schema: str):
    """Documents with sketches to the ``k`` best of this task for each query; ``least`` has for
    each query a score that ``k`` documents are known to reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        tops, reach = np.zeros((k, len(queries.ids))), np.maximum(least, 1)
        for batch in batches:
            for rows in tx.slices(batch):
                n_terms = rows["n_terms"].to_numpy()
                ids = pc.fill_null(rows["doc_id"], int(_LAST)).to_numpy()
                above = queries.bounds([np.frombuffer(s.as_buffer(), np.uint8) for s in rows["sketch"]], n_terms)
                order = np.argsort(-(above / reach).max(axis=1), kind="stable")
                while len(order := order[(above[order] >= reach).any(axis=1)]):
                    now, order = order[:STEP], order[STEP:]
                    hashes, firsts = term_hashes(rows["text"].take(pa.array(now)))
                    scores = queries.scores(queries.occurrences(hashes, firsts), n_terms[now])
                    doc, query = np.nonzero(scores >= reach)
                    found = [np.concatenate(x) for x in zip(found, (query, ids[now[doc]], scores[doc, query]))]
                    tops = np.sort(np.concatenate([tops, scores]), axis=0)[-k:]
                    reach = np.maximum(reach, tops[0])
                if len(found[0]) > 4 * k * len(queries.ids):
                    found = _best(found, k)
        query, doc, score = _best(found, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(doc, mask=doc == _LAST), pa.array(score.astype(np.int64))],
            [part.split()[0] for part in schema.split(", ")])

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 50, block: int = BLOCK) -> DataFrame:
    """The ``k`` best documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``:
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores by ``doc_id`` (NULL last).

    Terms are letters and digits, A-Z taken as a-z, told apart by 64-bit hashes. Documents with
    none of a query's terms are in no result; NULL texts have no terms. Repeated rows of ``docs``
    are ranked each on its own; rows with equal ``item_id`` are one query. ``doc_id`` must be an
    integer. Other columns are not read; no documents or no items give no rows.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    asked = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).toLocalIterator()
    while rows := list(islice(asked, block)):
        queries = Queries([r.item_id for r in rows], [r.text for r in rows])
        if len(queries.terms):
            found = found.union(_ranked(docs, queries, k, kind))
    return found


def _ranked(docs: DataFrame, queries: Queries, k: int, kind: str) -> DataFrame:
    spark = docs.sparkSession
    sketched = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketch(queries), _SKETCH), "sketches")
    texts = sketched.where(F.col("sketch").isNotNull())
    documents, words = texts.select(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = sketched.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum("holders")).collect()
    queries.weigh(documents, max(words, 1), dict(map(tuple, holders)))

    schema = "query long, doc_id long, score long"
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))

    def best(rows: DataFrame, least: np.ndarray) -> DataFrame:
        rows = rows.where(F.col("n_terms") > 0).select("doc_id", "text", "n_terms", "sketch")
        return (rows.mapInArrow(_search(queries, k, least, schema), schema)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    least = np.zeros(len(queries.ids))
    part = F.pmod(F.xxhash64("doc_id", "n_terms"), F.lit(FIRST_LOOK)) == 0
    for r in best(texts.where(part), least).where(F.col("rank") == k).collect():
        least[r.query] = r.score
    ids = spark.createDataFrame(list(enumerate(queries.ids)), f"_query long, item_id {kind}")
    return (best(texts, least).join(F.broadcast(ids), F.col("query") == F.col("_query"))
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
