"""SimHash near-duplicates, found by filtering on a ring of fingerprint segments.

Two 64-bit fingerprints that differ in at most ``d`` bits, cut into ``m`` segments arranged in
a ring, always have a segment from which on every chain of consecutive segments stays within
its share of the budget: the first ``l`` segments differ in at most ``l * d / m`` bits. With four
segments and three bits this means an equal first segment, at most one bit in the first two,
at most two in the first three. A segment of 16 bits with at most one bit in the next 16 means
that one half of the next segment is equal as well, which gives 24-bit keys to meet on; the
rest of the chain is checked before the whole distance is.

Only distinct fingerprints are compared, so exact copies cost nothing. Very frequent keys are
compared in blocks, and each comparison returns the links that join its members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import text as tx
from vitalspark.llm.blocks import block_pairs
from vitalspark.llm.columns import set_aside
from vitalspark.operators.graph import pair_components
from vitalspark.sources.tables import stage

SEGMENTS, SEGMENT_BITS = 4, 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a text's ``shingle``-word sequences, repeats included.

    A-Z count as a-z; a text with fewer words has one sequence, an empty or NULL one gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    begins = (ends - lengths)[:n].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(begins, ends[-n:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 15):
        bits = np.unpackbits(hashes[part:part + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint``, a signed long, of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.slices(batch):
                found = np.array([fingerprint(t, shingle, seed) for t in rows["text"].to_pylist()], np.uint64)
                yield tx.replaced(rows.drop_columns(["text"]), fingerprint=pa.array(found.view(np.int64)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text") \
        .mapInArrow(run, f"doc_id {kind}, text_hash long, fingerprint long")


def _links(prints: np.ndarray, sides: np.ndarray, segment: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join fingerprints which differ in at most ``max_bits`` bits; ``sides`` are the
    blocks, and if there are two, only members of different ones are compared."""
    parts = [(prints >> np.uint64(SEGMENT_BITS * ((segment + i) % SEGMENTS))) & np.uint64(0xFFFF) for i in range(SEGMENTS)]
    left = np.flatnonzero(sides == sides[0])
    right = np.flatnonzero(sides != sides[0]) if len(left) < len(sides) else left
    near = np.ones((len(left), len(right)), bool)
    spent = np.zeros(near.shape, np.uint8)
    for i, part in enumerate(parts):
        spent += np.bitwise_count(part[left][:, None] ^ part[right][None, :]).astype(np.uint8)
        near &= spent <= (i + 1) * max_bits // SEGMENTS
    a, b = np.nonzero(near)
    a, b = left[a], right[b]
    label = np.arange(len(prints))
    while True:  # the smallest member that each one reaches
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def near_fingerprints(prints: DataFrame, max_bits: int = 3, block: int = 512) -> DataFrame:
    """Distinct ``prints(fingerprint)`` to links ``a``, ``b`` that join all fingerprints which
    differ in at most ``max_bits`` bits, directly or through others."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}: then a first segment is equal")
    turned = [F.shiftrightunsigned("fingerprint", SEGMENT_BITS * i).bitwiseAND(0xFFFF) for i in range(SEGMENTS)]
    keys = F.array(*[
        F.lit(2 * i + h).cast("long") * (1 << 24) + turned[i] * 256
        + F.shiftrightunsigned(turned[(i + 1) % SEGMENTS], 8 * h).bitwiseAND(0xFF)
        for i in range(SEGMENTS) for h in range(2)])
    rows = prints.select("fingerprint", F.explode(keys).alias("key"))
    rows = block_pairs(rows, "key", "fingerprint", block).select("key", "low", "high", "block", "fingerprint")
    rows = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 5), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)
            rows = np.concatenate([rest, rows])
            cuts = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            rest = rows[last:]
            yield from found(rows[:last], cuts)
        yield from found(rest, np.zeros(0, np.int64))

    def found(rows: np.ndarray, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        begins = np.concatenate([[0], cuts[cuts < len(rows)]])
        ends = np.concatenate([begins[1:], [len(rows)]])
        links = [(np.zeros(0, np.uint64),) * 2]
        for a, b in zip(begins[ends - begins > 1].tolist(), ends[ends - begins > 1].tolist()):
            if rows[a, 1] == rows[a, 2] or len(np.unique(rows[a:b, 3])) == 2:
                links.append(_links(rows[a:b, 4].astype(np.uint64),
                                    rows[a:b, 3], int(rows[a, 0] >> 25), max_bits))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, max_bits: int, seed: int) -> DataFrame:
    """A row per row of ``docs`` with its id, text hash and fingerprint, its group (a fingerprint)
    and the group's smallest id."""
    prints = stage(fingerprints(docs, shingle, seed), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = pair_components(near_fingerprints(distinct, max_bits)).toDF("fingerprint", "group")
    distinct = stage(distinct.join(groups, "fingerprint", "left")
                     .withColumn("group", F.coalesce("group", "fingerprint")), "groups")
    first = distinct.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(distinct.join(first, "group").select("fingerprint", "group", "component_id"), "fingerprint")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """``docs(doc_id, text)`` to ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``,
    the smallest id among all documents that can be reached over fingerprints which differ in
    at most ``max_bits`` bits.

    One row per row of ``docs``: repeated rows and ids stay, and NULL ids count only in a group
    without others. Texts without words share the fingerprint 0. Other columns are not read;
    no documents give no rows.
    """
    return _grouped(docs, shingle, max_bits, seed).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """``docs``, all columns, with one row of each group of near-duplicates: the one with the
    smallest ``doc_id`` (NULL last), then with the smallest hash of its text."""
    least = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = (_grouped(docs, shingle, max_bits, seed).groupBy("group").agg(F.min(least).alias("_k"))
            .select(F.col("_k.doc_id").alias("_id"), F.col("_k.text_hash").alias("_hash")))
    rows, own = set_aside(docs, "doc_id", "text")
    rows = rows.withColumn("_text_hash", F.xxhash64("text"))
    equal = (rows.groupBy("doc_id", "_text_hash").count().where(F.col("count") > 1)
             .select(F.col("doc_id").alias("_i"), F.col("_text_hash").alias("_h"), F.lit(True).alias("_repeats")))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))) \
        .join(equal, F.col("doc_id").eqNullSafe(F.col("_i")) & (F.col("_text_hash") == F.col("_h")), "left")
    repeats = rows.where("_repeats").dropDuplicates(["doc_id", "_text_hash"])
    return rows.where(F.col("_repeats").isNull()).union(repeats).select(*own)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word sequences, at most 3 differing bits."""
    groups = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
