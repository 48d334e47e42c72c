"""Exact duplicates by Grace hashing: partition until every bucket fits a table in memory.

Each task first joins the copies among its own rows, so a text that makes up a third of the
corpus leaves it as one record for many rows. The records are dealt out by a hash of their
content. A bucket that outgrows its memory is written to spill files by the next bits of the
hash, and each file is handled in the same way, until what is left fits an open-addressing
table. The table compares complete contents, so a shared hash never joins different texts.

Rows find their class through the record that their own task gave them. No record stands for
more than one task's rows, so this join has no hot key, whatever the number of copies.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import text as tx
from vitalspark.sources.tables import stage

#: Characters that do not count when texts are compared.
BLANKS = b" \t\n\v\f\r"
#: Bytes of distinct content that a task keeps in its table before it spills.
MEMORY = 64 << 20
#: Rows that one record stands for at most, and bytes of content in one round of a task's own rows.
ROUND_ROWS, ROUND_BYTES = 100_000, 16 << 20
#: A spill deals a bucket out to 16 files, by four bits of the 64-bit hash each time.
SPILL_BITS, HASH_BITS = 4, 64


@dataclass(slots=True)
class Copies:
    """Rows of one content: their number, the row that stays and the records that stand for them."""

    code: int
    content: bytes
    count: int
    best: tuple  # (fewest first) minus the text's length, whether the id is NULL, id, row
    records: list[int]


class ContentTable:
    """An open-addressing table of distinct contents."""

    def __init__(self) -> None:
        self.slots, self.rows, self.size = [-1] * 1024, [], 0

    def add(self, new: Copies) -> Copies:
        """Join ``new`` to the copies that are there, or take it in; returns the joined ones."""
        slots, rows, last = self.slots, self.rows, len(self.slots) - 1
        at = new.code & last
        while slots[at] >= 0:
            known = rows[slots[at]]
            if known.code == new.code and known.content == new.content:
                known.count += new.count
                known.best = min(known.best, new.best)
                known.records += new.records
                self.size += 8 * len(new.records)
                return known
            at = (at + 1) & last
        slots[at] = len(rows)
        rows.append(new)
        self.size += len(new.content) + 200
        if 2 * len(rows) > len(slots):
            self._grow()
        return new

    def _grow(self) -> None:
        last = 4 * len(self.slots) - 1
        self.slots = [-1] * (last + 1)
        for i, row in enumerate(self.rows):
            at = row.code & last
            while self.slots[at] >= 0:
                at = (at + 1) & last
            self.slots[at] = i


def distinct_contents(rows: Iterator[Copies], memory: int = MEMORY, depth: int = 0) -> Iterator[Copies]:
    """``rows`` with all copies of a content joined, in about ``memory`` bytes.

    What doesn't fit goes to spill files of this task, which end with it. Contents that share
    all 64 bits of the hash can't be dealt out further and are compared in one table.
    """
    table, spills = ContentTable(), []
    shift = HASH_BITS - SPILL_BITS * (depth + 1)

    def spill() -> None:
        for row in table.rows:
            pickle.dump((row.code, row.content, row.count, row.best, row.records),
                        spills[row.code >> shift & (1 << SPILL_BITS) - 1], pickle.HIGHEST_PROTOCOL)

    for row in rows:
        table.add(row)
        if table.size > memory and len(table.rows) > 1 and shift >= 0:
            spills = spills or [TemporaryFile() for _ in range(1 << SPILL_BITS)]
            spill()
            table = ContentTable()
    if not spills:
        yield from table.rows
        return
    spill()
    del table
    for file in spills:
        with file:
            file.seek(0)
            yield from distinct_contents(_read(file), memory, depth + 1)


def _read(file) -> Iterator[Copies]:
    while True:
        try:
            yield Copies(*pickle.load(file))
        except EOFError:
            return


def _own_copies(schema: pa.Schema, round_bytes: int):
    """Arrow batches of ``doc_id``, ``chars``, ``text`` to a row per row with its ``record``; the
    row that opened a record also carries the content and what is known of its copies."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        table, seen = ContentTable(), []
        for batch in batches:
            for part in tx.slices(batch):
                for doc, chars, text in zip(*(part[n].to_pylist() for n in ("doc_id", "chars", "text"))):
                    content = text.translate(None, BLANKS)
                    digest = sha256(content).digest()
                    best = (-chars, doc is None, 0 if doc is None else doc, row)
                    copies = table.add(Copies(int.from_bytes(digest[:8]), content, 1, best, [row]))
                    del copies.records[1:]
                    seen.append((row, copies, doc, digest))
                    row += 1
                if table.size > round_bytes or len(seen) > ROUND_ROWS:
                    yield batch_of(seen)
                    table, seen = ContentTable(), []
        yield batch_of(seen)

    def batch_of(seen: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"row": row, "record": copies.records[0], "doc_id": doc, "digest": digest} | (
                {} if copies.records[0] != row else
                {"code": copies.code - (1 << 63), "content": copies.content, "copies": copies.count,
                 "chars": -copies.best[0], "best_id": None if copies.best[1] else copies.best[2], "best_row": copies.best[3]})
             for row, copies, doc, digest in seen], schema)

    return rows


def _classes(schema: pa.Schema, memory: int):
    """Records to the class of each: the row that stays and the number of rows."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[Copies]:
        for batch in batches:
            for part in tx.slices(batch, "content"):
                for r in part.to_pylist():
                    best = (-r["chars"], r["best_id"] is None, 0 if r["best_id"] is None else r["best_id"], r["best_row"])
                    yield Copies(r["code"] + (1 << 63), r["content"], r["copies"], best, [r["record"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for copies in distinct_contents(records(batches), memory):
            _, missing, doc, row = copies.best
            found += [{"record": r, "keep_id": None if missing else doc, "keep_row": row, "group_size": copies.count}
                      for r in copies.records]
            if len(found) > ROUND_ROWS:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    return run


def exact_groups(docs: DataFrame, memory: int = MEMORY, round_bytes: int = ROUND_BYTES) -> DataFrame:
    """The group of equal texts of every row of ``docs(doc_id, text)``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``digest``, the SHA-256 of the text without blanks.

    Texts are equal if they are identical without blanks, tabs and line ends; NULL is an empty
    text. The row with the most characters stays, then the one with the smallest ``doc_id``
    (NULL last); of rows that agree in both, exactly one. Other columns are not read, and no
    rows give no rows. ``memory`` and ``round_bytes`` bound what a task holds at a time.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = f"row long, record long, doc_id {kind}, digest binary, code long, content binary, " \
           f"copies long, chars long, best_id {kind}, best_row long"
    classes = f"record long, keep_id {kind}, keep_row long, group_size long"
    text = F.coalesce("text", F.lit(""))
    found = stage(docs.select("doc_id", F.length(text).cast("long").alias("chars"), text.cast("binary").alias("text"))
                  .mapInArrow(_own_copies(_arrow(docs, rows), round_bytes), rows), "contents")
    groups = (found.where(F.col("content").isNotNull())
              .select("record", "code", "content", "copies", "chars", "best_id", "best_row")
              .repartition("code").mapInArrow(_classes(_arrow(docs, classes), memory), classes))
    return found.select("row", "record", "doc_id", "digest").join(groups, "record").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")


def _arrow(docs: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for blanks, and which one of each group stays."""
    groups = exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
