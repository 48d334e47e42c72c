"""Near-duplicate embeddings, found through a pivot-permutation index.

Reference vectors (pivots) that lie well apart are drawn from the data, and each vector is described by its
nearest pivots in order. Near vectors see the pivots in nearly the same order, so a vector is
filed under its first few pivots, and within such an inverted list only vectors that share
enough of their nearest pivots are compared. The number of pivots grows with the square root
of the number of vectors, which keeps the lists short at any size.

Equal vectors are one class and are compared once. Long lists are compared in blocks, and a
comparison returns a count of links and one link towards its group for each member, never the
pairs themselves; a pair that meets in several lists counts in the first of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.blocks import block_pairs
from vitalspark.llm.vectors import finite, matrix
from vitalspark.operators.graph import pair_components
from vitalspark.sources.tables import stage

#: Nearest pivots that describe a vector, those it is filed under, and how many two must share.
DESCRIBED, FILED, SHARED = 12, 4, 3
#: Pivots for each square root of the number of vectors.
PIVOTS = 4
#: Likenesses of vectors and pivots that a task holds at a time.
COMPARED = 1 << 22


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def apart(vectors: np.ndarray, most: float = 0.7) -> np.ndarray:
    """``vectors`` without those that have a cosine above ``most`` with an earlier one. A dense
    group would otherwise give many pivots, each nearest to a few of its members."""
    unit, kept = _unit(vectors), []
    for i in range(len(unit)):
        if not kept or (unit[kept] @ unit[i]).max() <= most:
            kept.append(i)
    return vectors[kept]


def describe(classes: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    """``classes(class, rows, embedding)`` with ``near``, the nearest pivots in order. ``pivots``
    has a matrix for each length of vectors; they are numbered through."""
    shared = classes.sparkSession.sparkContext.broadcast([_unit(p) for p in pivots])

    def nearest(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        likeness = vectors @ pivots.T
        k = min(DESCRIBED, likeness.shape[1])
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        return np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1)

    def run(batches):
        for batch in batches:
            lengths, first = pc.list_value_length(batch["embedding"]).to_numpy(), 0
            for pivots in shared.value:
                of_length = np.flatnonzero(lengths == pivots.shape[1])
                step = max(1, COMPARED // len(pivots))
                for part in range(0, len(of_length), step):
                    rows = batch.take(pa.array(of_length[part:part + step]))
                    near = nearest(_unit(matrix(rows["embedding"])), pivots) + first
                    lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32),
                                                     near.ravel().astype(np.int32))
                    yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "near"])
                first += len(pivots)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in classes.schema.fields)
    return classes.mapInArrow(run, f"{schema}, near array<int>")


def _links(least: float):
    """Members of one list (or of two blocks of it) to their number of links and a link each."""
    def run(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        low, high, pivot = (table[c][0].as_py() for c in ("low", "high", "pivot"))
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        unit, near = _unit(matrix(table["embedding"])), matrix(table["near"]).astype(np.int64)
        ids, rows = table["class"].to_numpy(), table["rows"].to_numpy()
        seen, place = np.unique(near, return_inverse=True)
        files = np.zeros((len(near), len(seen)), np.float32)
        files[np.arange(len(near))[:, None], place.reshape(near.shape)] = 1
        a, b = np.nonzero((files[left] @ files[right].T >= min(SHARED, near.shape[1]))
                          & (unit[left] @ unit[right].T >= least))
        a, b = left[a], right[b]
        a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
        links = np.zeros(len(ids), np.int64)
        for part in range(0, len(a), 1 << 18):
            x, y = a[part:part + (1 << 18)], b[part:part + (1 << 18)]
            common = np.where((near[x, :FILED, None] == near[y, None, :FILED]).any(axis=2), near[x, :FILED], np.iinfo(np.int64).max)
            first = common.min(axis=1) == pivot
            np.add.at(links, x[first], rows[y[first]])
            if low != high:
                np.add.at(links, y[first], rows[x[first]])
        towards = ids.copy()
        while True:
            before = towards.copy()
            np.minimum.at(towards, a, before[b])
            np.minimum.at(towards, b, before[a])
            if (towards == before).all():
                break
        kept = np.flatnonzero((towards != ids) | (links > 0))
        return pa.table({"class": ids[kept], "links": links[kept], "towards": towards[kept]})

    return run


def near_vectors(vectors: DataFrame, least: float = 0.95, block: int = 1024) -> DataFrame:
    """``vectors(vec_id, embedding)`` to one row per row: ``vec_id``, ``n_links`` (other rows found
    with a cosine of at least ``least``), ``component_id`` (the smallest ``vec_id`` that can be
    reached over links, its own included) and ``kept`` (whether that is its own).

    Cosines are taken in double precision. Vectors that are NULL, empty or zero, or that have a
    NULL or non-finite component, link with nothing; others only with those of their own length.
    Equal vectors are always linked. Other columns are not read.
    """
    sound = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    keyed = vectors.select("vec_id", "embedding", F.when(sound, F.xxhash64("embedding")).alias("class"))
    classes = stage(keyed.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.count("*").alias("rows"), F.min("vec_id").alias("first"), F.first("embedding").alias("embedding")), "vectors")
    pivots = []
    for length, count in classes.groupBy(F.size("embedding")).count().collect():
        drawn = classes.where(F.size("embedding") == length).orderBy("class") \
            .limit(max(DESCRIBED, math.ceil(PIVOTS * math.sqrt(count)))).select("embedding").toArrow()["embedding"]
        pivots.append(apart(matrix(drawn)))

    filed = (describe(classes.select("class", "rows", "embedding"), pivots)
             .withColumn("pivot", F.explode(F.slice("near", 1, FILED))))
    found = stage(block_pairs(stage(filed, "lists"), "pivot", "class", block).groupBy("pivot", "low", "high")
                  .applyInArrow(_links(least), "class long, links long, towards long"), "near")
    groups = pair_components(found.select(F.col("class").alias("a"), F.col("towards").alias("b")))
    linked = (classes.select("class", "rows", "first")
              .join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
              .join(groups.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    linked = stage(linked, "linked")
    first = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = linked.join(first, "component").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("links"), "smallest")
    component = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return keyed.select("vec_id", "class").join(linked, "class", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 and more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
