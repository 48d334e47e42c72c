"""Pack documents into fixed-length token sequences by concatenating and cutting.

All documents form one long token stream, partition after partition, and the stream is cut
every ``length`` tokens. The first pass tokenizes each partition and writes the ids with
their position inside the partition. The partitions' totals - one row each - give every
partition's offset in the stream, and with it each document's pieces follow from its own row
alone: the second pass needs no shuffle, and no document meets another one in a task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.llm import text as tx
from vitalspark.sources.tables import stage

#: How the byte-level vocabulary cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one string that the vocabulary takes as a token of its own, wherever it stands.
END = "<|endoftext|>"
_encoders: dict[str, object] = {}


def encoder(ranks_file: str):
    """The tokenizer of a ``.tiktoken`` rank file, made once per Python process. The id after the
    last rank is that of ``END``."""
    if ranks_file not in _encoders:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[ranks_file] = tiktoken.Encoding(
            os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END: len(ranks)})
    return _encoders[ranks_file]


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenize(docs: DataFrame, ranks_file: str, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit ids of the text, then ``end_id``), ``n`` (their
    number), and where the document begins in its partition's stream (``part``, ``at``)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, at = encoder(ranks_file), TaskContext.get().partitionId(), 0

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, allowed_special="all") if END in text else tokenizer.encode_ordinary(text)

        for batch in batches:
            for rows in tx.slices(batch):
                ids = [np.array([*encode(text or ""), end_id], "<u4") for text in rows["text"].to_pylist()]
                n = np.fromiter(map(len, ids), np.int64, len(ids))
                begins = at + np.cumsum(n) - n
                at += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.full(len(n), part, np.int32)), pa.array(begins),
                     pa.array(n), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "part", "at", "n", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, part int, at long, n long, ids binary")


def pack(docs: DataFrame, ranks_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``) in a sequence of ``length`` tokens.

    A document's ids are those of its text followed by ``end_id``; an empty or NULL text has
    that one id. A piece holds ids ``start`` to ``start + length`` of its document (``ids``) at
    ``offset`` in ``sequence_id``. Sequences are full except the last one, ``sequence_tokens``
    says how many ids it has and ``padded_length`` its length with padding: ``length``, or no
    padding if the count is a power of two. Equal ids, repeated rows and other columns of
    ``docs`` do no harm; no documents give no rows.
    """
    tokens = stage(tokenize(docs, ranks_file, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"),
                            F.sum("total").over(Window.partitionBy()).alias("stream"))
    counts = ["start", "length", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "padded_length"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                n, first = rows["n"].to_numpy(), rows["first"].to_numpy()
                opened = first // length
                pieces = (first + n - 1) // length - opened + 1
                doc = np.repeat(np.arange(len(n)), pieces)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = opened[doc] + nth
                begin = np.maximum(sequence * length, first[doc])
                end = np.minimum((sequence + 1) * length, first[doc] + n[doc])
                held = np.minimum(length, rows["stream"].to_numpy()[doc] - sequence * length)
                start = begin - first[doc]
                ids = rows["ids"].to_pylist()
                parts = [ids[d][4 * a:4 * b] for d, a, b in
                         zip(doc.tolist(), start.tolist(), (start + end - begin).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pc.take(rows["doc_id"], pa.array(doc)),
                     *map(pa.array, (start, end - begin, n[doc], sequence, begin - sequence * length, held,
                                     np.where(held & (held - 1), length, held))),
                     pa.array(parts, pa.binary())], ["doc_id", *counts, "ids"])

    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", "n", "ids", "stream", (F.col("offset") + F.col("at")).alias("first"))
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, with a CRC-32 of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_ranks_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_tokens", "padded_length")
