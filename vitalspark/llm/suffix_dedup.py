"""Repeated passages, found with a sparse suffix array.

A suffix array of every word would be as large as the corpus several times over. Only the
suffixes at minimisers are kept: in every window of ``words`` words the word gram with the
smallest hash. Two equal windows keep the same suffix, as its place is chosen by the content alone.

The kept suffixes are sorted over the cluster by the words that follow them. Neighbours in that
order share the longest beginnings, so they tell how far any other text can agree with a suffix.
Only the windows around it that lie within this reach can occur twice, and only these are
written out and sorted by their content: all equal windows then stand together, the earliest
document first, whatever other texts have in common with parts of them.

Suffixes and windows are dealt out by ranges of their content and position, so a passage in a
third of all documents is spread over many tasks; where equal windows may go on in the next
task, the documents at the start of each task are compared once more in a small second step.

Words are compared as 16-bit hashes of overlapping pairs, so a changed word has to go unnoticed
twice: once in four thousand million. Only the first or last word of a passage is in a single pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.llm import text as tx
from vitalspark.llm.columns import set_aside
from vitalspark.sources.tables import stage, unstage

#: A passage must have this many words to count as repeated.
WORDS = 50
#: Words of the grams whose hashes pick the suffixes.
GRAM = 10
#: No document has this id: it stands for NULL, which comes last.
_LAST = np.iinfo(np.int64).max

_SUFFIX = "follows binary, before binary, doc_id long, text_hash long, word long, nearest int, farthest int"
_WINDOW = "window long, doc_id long, text_hash long, first_word long"
_SPAN = "doc_id long, text_hash long, first_word long, other_id long, window long"
_BASE = np.uint64(0x100000001B3)


def kept_suffixes(hashes: np.ndarray, firsts: np.ndarray, words: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the minimisers among all words (``firsts`` has the first word of each text),
    and where the first and the last window begin that each of them is the minimiser of."""
    n = len(hashes) - gram + 1
    window = words - gram + 1
    if n < window:
        return (np.zeros(0, np.int64),) * 3
    grams = np.zeros(n, np.uint64)
    for i in range(gram):
        grams = grams * _BASE + hashes[i:i + n]
    grams = tx.mix(grams)
    least = np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1)
    start = np.arange(len(least))
    text = np.searchsorted(firsts, start, "right") - 1
    start = start[start + words <= firsts[text + 1]]
    at, first = np.unique(start + least[start], return_index=True)
    return at, start[first], start[np.append(first[1:], len(start)) - 1] if len(at) else at


def _suffixes(words: int, gram: int):
    """Arrow batches of ``doc_id``, ``text_hash``, ``text`` to rows of kept suffixes: 16-bit hashes of the
    word pairs that follow and of those that begin before, and how far before it its windows begin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.slices(batch):
                data, offsets = tx.buffers(rows["text"])
                begins, ends, firsts = tx.words(data, offsets)
                hashes = tx.word_hashes(data, begins, ends)
                at, first, last = kept_suffixes(hashes, firsts, words, gram)
                text = np.searchsorted(firsts, at, "right") - 1
                none = np.zeros(words, ">u2")
                pairs = tx.mix(hashes * _BASE + np.append(hashes[1:], np.uint64(0))[:len(hashes)])
                short = np.concatenate([none, (pairs >> np.uint64(48)).astype(">u2"), none])
                follows = short[words + at[:, None] + np.arange(words - 1)]
                before = short[words + at[:, None] + np.arange(gram - words, 0)]
                ids = pc.fill_null(rows["doc_id"].cast(pa.int64()), int(_LAST)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [_binary(follows), _binary(before), pa.array(ids[text]), pc.take(rows["text_hash"], pa.array(text)),
                     pa.array(at - firsts[text]), pa.array((at - last).astype(np.int32)),
                     pa.array((at - first).astype(np.int32))], _names(_SUFFIX))

    return run


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * 2))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets.buffers()[1], pa.py_buffer(rows.tobytes())])


def _matrix(column: pa.Array, words: int) -> np.ndarray:
    _, _, data = column.buffers()
    flat = np.frombuffer(data, ">u2") if data is not None else np.zeros(0, ">u2")
    return flat[column.offset * words:(column.offset + len(column)) * words].reshape(-1, words)


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _shared_windows(words: int, gram: int):
    """Sorted suffixes to those of their windows that another text may have as well."""
    def windows(rows: list[np.ndarray], reach: np.ndarray) -> pa.RecordBatch:
        within = rows[-1] >= words - reach
        follows, before, doc, text, word, nearest, farthest = (x[within] for x in rows)
        around = np.concatenate([before, follows], axis=1).T.astype(np.uint64)
        sums = np.zeros((len(around) + 1, len(doc)), np.uint64)
        for i, symbols in enumerate(around):
            sums[i + 1] = sums[i] * _BASE + tx.mix(symbols + np.uint64(1))
        back = np.arange(words - gram, -1, -1)[:, None]
        chosen = (back >= np.maximum(nearest, words - reach[within])) & (back <= farthest)
        begin, row = np.nonzero(chosen)
        content = sums[begin + words - 1, row] - sums[begin, row] * tx.powers(int(_BASE), words)[words - 1]
        return pa.RecordBatch.from_arrays(
            [pa.array(tx.mix(content).view(np.int64)), pa.array(doc[row]), pa.array(text[row]),
             pa.array(word[row] - back[begin, 0])], _names(_WINDOW))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[np.ndarray] | None = None
        reached = words  # at either end of a task the neighbour is unknown and may agree in full
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [_matrix(batch["follows"], words - 1), _matrix(batch["before"], words - gram),
                   *(batch[n].to_numpy() for n in _names(_SUFFIX)[2:])]
            if last is not None:
                now = [np.concatenate(x) for x in zip(last, now)]
            differs = np.concatenate([now[0][1:] != now[0][:-1], np.ones((len(now[0]) - 1, 1), bool)], axis=1)
            agree = np.concatenate([[reached], differs.argmax(axis=1) + 1])  # a pair more is a word more
            yield windows([x[:-1] for x in now], np.maximum(agree[:-1], agree[1:]))
            last, reached = [x[-1:] for x in now], agree[-1]
        if last is not None:
            yield windows(last, np.array([words]))

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted windows to those that an earlier document has as well, with its id. Rows with a
    ``window`` are no repeats but the first of their content in this task, where an earlier task
    may have more of it, or a later one."""
    head: list[np.ndarray] | None = None
    leading = True
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [batch[n].to_numpy() for n in _names(_WINDOW)]
        if head is not None:
            now = [np.concatenate(x) for x in zip(head, now)]
        window, doc, text, word = now
        begins = np.concatenate([[True], window[1:] != window[:-1]])
        first = np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
        repeated = (doc != doc[first]) | (text != text[first])
        yield _spans(doc[repeated], text[repeated], word[repeated], doc[first[repeated]])
        if leading:
            edge = (first == 0) & ~repeated
            yield _spans(doc[edge], text[edge], word[edge], None, window[edge])
            leading = first[-1] == 0
        head = [x[first[-1]:first[-1] + 1] for x in now]
    if head is not None:
        yield _spans(*head[1:], None, head[0])


def _spans(doc: np.ndarray, text: np.ndarray, word: np.ndarray, other: np.ndarray | None,
           window: np.ndarray | None = None) -> pa.RecordBatch:
    none = pa.nulls(len(doc), pa.int64())
    return pa.RecordBatch.from_arrays([*map(pa.array, (doc, text, word)), none if other is None else pa.array(other),
                                       none if window is None else pa.array(window)], _names(_SPAN))


def repeated_passages(docs: DataFrame, words: int = WORDS, gram: int = GRAM) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` with at least ``words`` words that another document,
    earlier by id and then by text, has as well: ``doc_id``, ``text_hash``, ``first_word`` and
    ``end_word`` (words from 0, between blanks, tabs and line ends, A-Z taken as a-z), and
    ``other_ids``, earlier documents that it or parts of it were found in.

    Overlapping passages are one. Of each passage the earliest copy is in no row, so cutting
    all rows out of the texts keeps one copy. ``doc_id`` must be an integer; NULL ids come last.
    Rows with equal id and text are one document; NULL and short texts have no passages; other
    columns are not read.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    order = ["follows", "doc_id", "text_hash", "word"]
    suffixes = keyed.mapInArrow(_suffixes(words, gram), _SUFFIX)
    windows = stage(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_shared_windows(words, gram), _WINDOW), "windows")
    order = _names(_WINDOW)
    content = ["window", "doc_id", "text_hash"]
    found = stage(windows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_repeats, _SPAN), "passages")
    unstage(windows)
    edges = found.where(F.col("window").isNotNull()).drop("other_id")
    first = F.first(F.struct("doc_id", "text_hash")).over(Window.partitionBy("window").orderBy("doc_id", "text_hash"))
    later = (edges.select(*content).distinct().withColumn("earliest", first)
             .where(F.col("earliest") != F.struct("doc_id", "text_hash"))
             .select(*content, F.col("earliest.doc_id").alias("other_id")))
    spans = (found.where(F.col("window").isNull()).unionByName(edges.join(later, content))
             .select("doc_id", "text_hash", "first_word", (F.col("first_word") + words).alias("end_word"), "other_id"))

    along = Window.partitionBy("doc_id", "text_hash").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("_new", F.coalesce(F.col("first_word") > reached, F.lit(False)).cast("int"))
            .withColumn("_nth", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_hash", "_nth")
            .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                 F.array_sort(F.collect_set(F.when(F.col("other_id") < int(_LAST), F.col("other_id")))).alias("other_ids"))
            .select(F.when(F.col("doc_id") < int(_LAST), F.col("doc_id")).alias("doc_id"), "text_hash",
                    "first_word", "end_word", "other_ids"))


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the words in ``passages`` (rows of ``repeated_passages``), all columns and
    rows kept; a document that is one whole repeat is left with an empty text."""
    cuts = passages.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_list(F.array("first_word", "end_word"))).alias("_cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.slices(batch):
                texts = [t if c is None else without(t, c) for t, c in zip(rows["text"].to_pylist(), rows["_cuts"].to_pylist())]
                yield tx.replaced(rows.drop_columns(["_cuts"]), text=pa.array(texts, pa.string()))

    def without(text: str, cuts: list[list[int]]) -> str:
        raw = text.encode()
        begins, ends, _ = tx.words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        kept, at = [], 0
        for first, end in cuts:
            kept.append(raw[at:begins[first]])
            at = ends[end - 1]
        return b"".join([*kept, raw[at:]]).decode().strip()

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    rows, own = set_aside(docs, "doc_id", "text")
    joined = rows.join(cuts, same, "left").select(*rows.columns, "_cuts")
    others = [f for f in rows.schema.fields if f.name != "text"]
    return joined.mapInArrow(cut, StructType([*others, rows.schema["text"]])).select(*own)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that earlier documents have as well."""
    passages = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return passages.select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"),
                           "other_ids")
