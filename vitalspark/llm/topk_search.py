"""Exact top-k search by inner product with a KD-tree for each shard of the vectors.

Space is cut into cells at the medians of a bounded sample, and every vector goes to the shard of its
cell; a cell with many vectors, such as copies, has several shards. A shard's tree splits at the
median of its widest component down to small leaves, and every node has the tight box around its
vectors. No vector in a box scores higher than the product of the query with the box's best corner,
so nodes are visited in the order of these bounds until the next one cannot reach the k-th best score.

A query is first searched in its own shard only. Its k-th score there is passed on: the query goes only
to those other cells whose box can still reach it, and leaves out most of their trees from the start.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.llm.vectors import finite, matrix
from vitalspark.sources.tables import stage

#: Vectors of a shard, queries searched together in it, and vectors of a leaf.
SHARD, QUERIES, LEAF = 8192, 4096, 64
#: Cells that space is cut into at most (their boxes are broadcast), and vectors drawn for each.
CELLS, DRAWN = 4096, 16


@dataclass
class Tree:
    """``order`` has the vectors leaf by leaf. Node i has the vectors ``begin[i]`` to ``end[i]`` of
    it and the box from ``low[i]`` to ``high[i]``; ``child[i]`` is its first child, the second
    follows it, or -1 in a leaf."""

    order: np.ndarray
    begin: list[int]
    end: list[int]
    child: list[int]
    low: np.ndarray
    high: np.ndarray


def build(vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    order = np.arange(len(vectors))
    begin, end, child, low, high = [0], [len(vectors)], [], [], []
    node = 0
    while node < len(begin):
        a, b = begin[node], end[node]
        inside = vectors[order[a:b]]
        low.append(inside.min(axis=0))
        high.append(inside.max(axis=0))
        widest = int(np.argmax(high[-1] - low[-1]))
        if b - a <= leaf or high[-1][widest] == low[-1][widest]:
            child.append(-1)
        else:
            half = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(inside[:, widest], half)]
            child.append(len(begin))
            begin += [a, a + half]
            end += [a + half, b]
        node += 1
    return Tree(order, begin, end, child, np.array(low), np.array(high))


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each of other vectors falls into by the cuts of a tree."""
    child, axis = np.array(tree.child), (tree.high - tree.low).argmax(axis=1)
    at = np.zeros(len(vectors), np.int64)
    while len(inner := np.flatnonzero(child[at] >= 0)):
        first, cut = child[at[inner]], axis[at[inner]]
        at[inner] = first + (vectors[inner, cut] > tree.high[first, cut])
    return at


def corner_scores(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest inner product that each query can have with a vector in each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def search(tree: Tree, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray,
           k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ids and scores of a query, ties to smaller ids, without those below ``least``."""
    best_ids, best = np.zeros(0, ids.dtype), np.zeros(0, vectors.dtype)
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heapq.heappop(waiting)
        if -bound < least:
            break
        if tree.child[node] >= 0:
            for child in (tree.child[node], tree.child[node] + 1):
                if bounds[child] >= least:
                    heapq.heappush(waiting, (-bounds[child], child))
            continue
        rows = tree.order[tree.begin[node]:tree.end[node]]
        scores = vectors[rows] @ query
        good = (scores >= least) & (ids[rows] != own)
        if good.any():
            best_ids, best = np.concatenate([best_ids, ids[rows[good]]]), np.concatenate([best, scores[good]])
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
            if len(best) == k:
                least = max(least, best[-1])
    return best_ids, best


def _search_shard(k: int):
    def run(key: tuple, rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, own, least = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy(), queries["least"].to_numpy()
        found = [(np.zeros(0, np.int64),) * 3]
        if len(ids) and len(own):
            vectors, wanted = matrix(rows["vector"]), matrix(queries["wanted"])
            tree = build(vectors)
            bounds = corner_scores(wanted, tree.low, tree.high)
            if vectors.shape[1] * np.abs(vectors).max() * np.abs(wanted).max() >= 2.0 ** 53:
                # Doubles are no longer exact: score in integers and leave room in the bounds.
                bounds += np.abs(bounds).max() * 1e-12 + 1
                vectors, wanted = vectors.astype(np.int64), wanted.astype(np.int64)
            for i in range(len(own)):
                near, scores = search(tree, vectors, ids, wanted[i], own[i], bounds[i], k, least[i])
                found.append((np.full(len(near), own[i]), near, scores.astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component, taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _lengths(batch: pa.RecordBatch, column: str, numbered: dict) -> Iterator[tuple]:
    """The rows of a batch with vectors of one length, those as a matrix, and what is kept for the length."""
    lengths = pc.list_value_length(batch[column]).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        rows = batch.take(pa.array(np.flatnonzero(lengths == n)))
        yield rows, matrix(rows[column]), numbered[int(n)]


def place(rows: DataFrame) -> DataFrame:
    """``rows(vec_id, vector, asks)`` with the ``cell`` of space that each vector lies in."""
    sizes = rows.groupBy(F.size("vector").alias("n")).count().collect()
    wide = max(SHARD, sum(r["count"] for r in sizes) / CELLS)
    trees, first = {}, 0
    for r in sizes:
        drawn = rows.where(F.size("vector") == r.n).orderBy(F.xxhash64("vec_id"), "vec_id").limit(DRAWN * math.ceil(r["count"] / wide))
        trees[r.n] = build(matrix(drawn.select("vector").toArrow()["vector"]), DRAWN), first
        first += len(trees[r.n][0].child)
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, vectors, (tree, first) in _lengths(batch, "vector", shared.value):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(leaf_of(tree, vectors) + first)], [*part.schema.names, "cell"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, vector array<double>, asks boolean, cell long")


def _box(rows: pa.Table) -> pa.Table:
    low, high = matrix(rows["low"]).min(axis=0), matrix(rows["high"]).max(axis=0)
    return pa.table({"cell": rows["cell"][:1], "low": [low], "high": [high]})


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The box around a task's vectors of each cell."""
    boxes: dict[int, tuple] = {}
    for batch in batches:
        cells, lengths = batch["cell"].to_numpy(), pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            at = at[np.argsort(cells[at], kind="stable")]
            vectors = matrix(batch["vector"].take(pa.array(at)))
            found, begin = np.unique(cells[at], return_index=True)
            for cell, low, high in zip(found.tolist(), np.minimum.reduceat(vectors, begin), np.maximum.reduceat(vectors, begin)):
                before = boxes.get(cell, (low, high))
                boxes[cell] = np.minimum(before[0], low), np.maximum(before[1], high)
    if boxes:
        low, high = ([b[i] for b in boxes.values()] for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(list(boxes)), pa.array(low), pa.array(high)], ["cell", "low", "high"])


def reachable(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """``queries(query_id, wanted, least)`` for each cell of ``rows(vector, cell)`` with a box that can
    reach the score ``least``, as ``in_cell``."""
    boxes = rows.select("vector", "cell").mapInArrow(_boxes, "cell long, low array<double>, high array<double>") \
        .groupBy("cell").applyInArrow(_box, "cell long, low array<double>, high array<double>").toArrow()
    lengths = pc.list_value_length(boxes["low"]).to_numpy()
    numbered = {}
    for n in np.unique(lengths).tolist():
        of_length = boxes.filter(pa.array(lengths == n))
        numbered[n] = of_length["cell"].to_numpy(), matrix(of_length["low"]), matrix(of_length["high"])
    shared = queries.sparkSession.sparkContext.broadcast(numbered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for part, wanted, (cells, low, high) in _lengths(batch.slice(start, 256), "wanted", shared.value):
                    best = corner_scores(wanted, low, high)
                    room = np.abs(best).max() * 1e-12 + 1
                    query, cell = np.nonzero(best + room >= part["least"].to_numpy()[:, None])
                    for a in range(0, len(query), 8192):
                        sent = part.take(pa.array(query[a:a + 8192]))
                        yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cells[cell[a:a + 8192]])], [*sent.schema.names, "in_cell"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in queries.schema.fields)
    return queries.mapInArrow(run, f"{schema}, in_cell long")


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query among ``vectors(vec_id, vector)`` its ``k`` highest integer inner products
    with all other vectors: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to
    smaller ids, and fewer candidates give fewer rows.

    Components are whole numbers. Vectors that are NULL or empty, have a NULL or non-finite
    component or have no id take no part. Vectors of different lengths have no product: a query
    meets those of its own length. Repeated rows count once; a query is never its own candidate.
    """
    sound = vectors.where(finite(F.col("vector")) & F.col("vec_id").isNotNull())
    distinct = stage(sound.select("vec_id", F.col("vector").cast("array<double>").alias("vector"),
                                  F.coalesce(is_query, F.lit(False)).alias("asks")).distinct(), "vectors")
    placed = stage(place(distinct), "cells")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    rows = placed.join(F.broadcast(sizes), "cell").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"),
                                        F.col("cell").alias("home"), F.col("shard").alias("home_shard"))

    def look(rows: DataFrame, queries: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", "vector", "cell", "shard", "part")
        queries = queries.select("query_id", "wanted", "least", "in_cell", "in_shard", "in_part")
        return rows.groupBy("cell", "shard", "part").cogroup(queries.groupBy("in_cell", "in_shard", "in_part")) \
            .applyInArrow(_search_shard(k), "query_id long, vec_id long, score long")

    lowest = float(-(2 ** 63))
    at_home = queries.withColumns({"least": F.lit(lowest), "in_cell": F.col("home"), "in_shard": F.col("home_shard"), "in_part": F.lit(0)})
    near = stage(look(rows.withColumn("part", F.lit(0)), at_home), "home")
    reached = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    waiting = queries.join(reached, "query_id", "left").withColumn("least", F.coalesce(F.col("least").cast("double"), F.lit(lowest)))
    sent = stage(reachable(waiting, placed), "sent")
    parts = F.broadcast(sent.groupBy(F.col("in_cell").alias("cell")).agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts")))
    others = (sent.join(parts, F.col("in_cell") == F.col("cell")).drop("cell")
              .join(F.broadcast(sizes.withColumnRenamed("cell", "of")), F.col("in_cell") == F.col("of"))
              .withColumn("in_part", F.pmod(F.xxhash64("query_id"), "parts").cast("int"))
              .withColumn("in_shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
              .where((F.col("in_cell") != F.col("home")) | (F.col("in_shard") != F.col("home_shard"))))
    wanted = rows.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.union(look(wanted, others)).withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding with all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = rows.where(finite(F.col("embedding"))).select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
