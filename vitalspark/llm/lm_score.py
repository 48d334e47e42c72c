"""Score texts with word counts of the corpus and with a self-attention language model.

All counts cover every learning document. The words met most often - a bounded number of them - are
looked up in a broadcast table while the texts are read; all other words are joined to their counts.
The language model's subwords follow the corpus's subword counts within their class; the classes and
the model's first scores come from neighbour and class pair counts over all learning texts. Its
other parameters are fitted to every window of all learning texts: every task goes on from the same
starting point with its own texts, and the parameters met on the way are averaged over all windows.
Only the starting point comes from a fixed number of windows, drawn from anywhere in the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import attention
from vitalspark.llm import text as tx
from vitalspark.llm.packing import default_ranks_file, encoder
from vitalspark.sources.tables import stage

#: So many of the words met most often are broadcast, at most.
FREQUENT = 1 << 20
#: The model's starting point is fitted to about so many windows, before it learns from all.
START_WINDOWS = 1 << 16
#: Subwords scored together; a longer text is read in parts of this length.
TOGETHER = 1 << 20
#: A blank before white space of another kind.
SPACED = re.compile(r" (?! )\s")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        words, n = map(np.concatenate, zip(*held))
        word, which = np.unique(words, return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(np.bincount(which, n).astype(np.int64))], ["word", "n"])

    for batch in batches:
        for rows in tx.slices(batch):
            data, offsets = tx.buffers(rows["text"])
            begins, ends, _ = tx.words(data, offsets)
            held.append(np.unique(tx.word_hashes(data, begins, ends).view(np.int64), return_counts=True))
            size += len(held[-1][0])
            if size >= TOGETHER:
                yield summed()
                held, size = [], 0
    if held:
        yield summed()


@cache
def _sizes(ranks_file: str) -> np.ndarray:
    """How many bytes each subword has."""
    encode = encoder(ranks_file)
    return np.array([len(encode.decode_single_token_bytes(i)) for i in range(encode.n_vocab)])


def _subwords(ranks_file: str, lower: bytes, begins: np.ndarray, ends: np.ndarray, firsts: np.ndarray, which: np.ndarray) -> list[bytes]:
    """Ids of each text's words with one blank before each, and of its end. Words of one number in ``which`` are
    equal and are encoded once.

    Subwords never reach across a blank, unless other white space follows it: such texts are encoded whole."""
    encode = encoder(ranks_file)
    place = np.zeros(which.max(initial=-1) + 1, np.int64)
    place[which] = np.arange(len(which))
    words = [lower[a:b] for a, b in zip(begins[place].tolist(), ends[place].tolist())]
    joined = b" ".join([b"", *words]).decode()
    end = np.array([encode.n_vocab], "<u4")
    if SPACED.search(joined):
        cuts = zip(firsts[:-1].tolist(), firsts[1:].tolist())
        spans = list(zip(begins.tolist(), ends.tolist()))
        return [np.append(np.array(encode.encode_ordinary(" " + b" ".join([lower[a:b] for a, b in spans[i:j]]).decode()), "<u4"), end).tobytes()
                for i, j in cuts]
    ids = encode.encode_to_numpy(joined, disallowed_special=())
    last = np.searchsorted(np.cumsum(_sizes(ranks_file)[ids]), np.cumsum(ends[place] - begins[place] + 1)) + 1
    first = np.concatenate([[0], last[:-1]]).astype(np.int64)
    n = (last - first)[which]
    cuts = np.concatenate([[0], np.cumsum(n)])
    flat = ids[np.repeat(first[which] - cuts[:-1], n) + np.arange(cuts[-1])]
    blank = np.array(encode.encode_ordinary(" "), "<u4")
    cuts = cuts[firsts].tolist()
    return [(flat[i:j] if j > i else blank).tobytes() + end.tobytes() for i, j in zip(cuts, cuts[1:])]


def _read(ranks_file: str, frequent):
    """Texts to their word counts' sum, the words still to be looked up, and their subwords."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        row, logs = TaskContext.get().partitionId() << 40, np.log10(counts + 1.0)
        for batch in batches:
            for rows in tx.slices(batch):
                data, offsets = tx.buffers(rows["text"])
                begins, ends, firsts = tx.words(data, offsets)
                words, which = np.unique(tx.word_hashes(data, begins, ends).view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                met = known[at] == words if len(known) else np.zeros(len(words), bool)
                found = met[which]
                total = np.concatenate([[0], np.cumsum(np.where(met, logs[at] if len(known) else 0, 0)[which])])
                hits = np.concatenate([[0], np.cumsum(found)])
                ids = _subwords(ranks_file, tx.LOWER[data].tobytes(), begins, ends, firsts, which)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(ids))), rows["doc_id"], rows["learns"], pa.array(np.diff(firsts)),
                     pa.array(np.diff(hits[firsts])), pa.array(np.diff(total[firsts])),
                     pa.ListArray.from_arrays((firsts - hits[firsts]).astype(np.int32), words[which[~found]]),
                     pa.array(ids, pa.binary())],
                    ["row", "doc_id", "learns", "n_words", "n_known", "logs", "others", "ids"])
                row += len(ids)

    return run


def _count_ids(vocabulary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts += 0 if ids.as_py() is None else np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    return run


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Ids of the texts, in lists of about ``TOGETHER`` subwords."""
    texts, size = [], 0
    for batch in batches:
        for row in batch["ids"]:
            ids = np.frombuffer(row.as_py() or b"", "<u4")
            for a in range(0, len(ids), TOGETHER):
                texts.append(ids[a:a + TOGETHER])
                size += len(texts[-1])
                if size >= TOGETHER:
                    yield texts
                    texts, size = [], 0
    if texts:
        yield texts


def _count_neighbours(tables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for texts in _together(batches):
            more = attention.count_neighbours(texts, *tables.value)
            counts = more if counts is None else np.add(counts, more, out=counts)
        flat = np.zeros(0, np.int64) if counts is None else counts.ravel()
        for a in range(0, len(flat), TOGETHER):
            cell = np.flatnonzero(flat[a:a + TOGETHER]) + a
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(flat[cell])], ["cell", "n"])

    return run


def _windows(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in _together(batches):
        yield attention.windows([classes[t] for t in texts], classes[-1])[:2]


def _count_pairs(classes, share: float):
    """Texts to counts of class pairs, and to a ``share`` of their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(TaskContext.get().partitionId())
        pairs = np.zeros((attention.CLASSES + 1) * attention.CLASSES, np.int64)
        for seen, following in _windows(batches, classes.value):
            valid = following >= 0
            pair = seen[:, -attention.FRESH:][valid] * attention.CLASSES + following[valid]
            pairs += np.bincount(pair, minlength=len(pairs))
            drawn = draw.random(len(seen)) < share
            rows = np.concatenate([seen[drawn], following[drawn]], axis=1).astype(np.int8)
            none = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array([r.tobytes() for r in rows], pa.binary())], ["cell", "n", "window"])
        cell = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(pairs[cell]), pa.nulls(len(cell), pa.binary())], ["cell", "n", "window"])

    return run


def _go_on(shared):
    """Texts to the sum of the model's parameters while it learns from every one of their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, classes = shared.value
        n, weights = attention.fit_all(model, _windows(batches, classes))
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([weights.astype("<f8").tobytes()], pa.binary())], ["n", "weights"])

    return run


def _least(counts: DataFrame) -> int:
    """The smallest count that at most ``FREQUENT`` words reach, to a sixteenth."""
    size = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(size.alias("size")).agg(F.count("*").alias("kinds"), F.min("n").alias("least")).orderBy(F.desc("size")).collect()
    least, kinds = 1 << 62, 0
    for step in steps:
        kinds += step.kinds
        if kinds > FREQUENT:
            break
        least = step.least
    return least


def learn(texts: DataFrame, counts: np.ndarray) -> tuple[attention.Attention, np.ndarray]:
    """The model and the class of each id, from all ``texts(ids)`` and the ids' ``counts``."""
    context = texts.sparkSession.sparkContext
    tables = attention.neighbour_tables(counts)
    cells = (texts.mapInArrow(_count_neighbours(context.broadcast(tables)), "cell long, n long").groupBy("cell")
             .agg(F.sum("n").cast("float").alias("n")).select(F.col("cell").cast("int"), "n").toArrow())
    near = np.zeros(len(attention.VIEWS) * (tables[0][-1] + 1) * (attention.FEATURES + 2), np.float32)
    near[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    classes = attention.group_by_neighbours(counts, near.reshape(len(attention.VIEWS), -1))

    share = min(1.0, START_WINDOWS * attention.FRESH / max(int(counts.sum()), 1))
    found = (texts.mapInArrow(_count_pairs(context.broadcast(classes), share), "cell long, n long, window binary")
             .toArrow())
    counted = found.filter(pc.is_valid(found["cell"]))
    pairs = np.bincount(counted["cell"].to_numpy(), counted["n"].to_numpy(),
                        (attention.CLASSES + 1) * attention.CLASSES).reshape(-1, attention.CLASSES) + 0.1
    model = attention.Attention.fresh()
    if not len(counted):
        return model, classes
    model.weights["current"] = np.log(pairs / pairs.sum(axis=1, keepdims=True)).astype(np.float32)
    rows = np.frombuffer(b"".join(sorted(found["window"].drop_null().to_pylist())), np.int8).astype(np.int64)
    rows = rows.reshape(-1, attention.WINDOW + attention.FRESH)
    model = attention.fit(model, rows[:, :attention.WINDOW], rows[:, attention.WINDOW:])

    total, summed = 0, 0.0
    for part in texts.mapInArrow(_go_on(context.broadcast((model, classes))), "n long, weights binary").toArrow().to_pylist():
        total += part["n"]
        summed = summed + np.frombuffer(part["weights"], "<f8")
    if total:
        model = model.with_parameters((summed / total).astype(np.float32))
    return model, classes


def log10_chances(texts: list[np.ndarray], model: attention.Attention, classes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """The model's log10 probability of each text (ids, the end last). ``inside`` has the natural
    log probability of each id within its class."""
    parts, text = [], []
    for i, ids in enumerate(texts):
        for a in range(0, len(ids), TOGETHER):
            parts.append(ids[a:a + TOGETHER])
            text.append(i)
    out, text = np.zeros(len(texts)), np.array(text, np.int64)
    together = np.cumsum([len(p) for p in parts]) // TOGETHER
    for group in np.unique(together):
        chosen = np.flatnonzero(together == group)
        seen, following, owner = attention.windows([classes[parts[i]] for i in chosen], classes[-1])
        chances = model.log_chances(seen, following).sum(axis=1, dtype=np.float64)
        np.add.at(out, text[chosen][owner], chances)
        np.add.at(out, text[chosen], [inside[parts[i]].sum() for i in chosen])
    return out / np.log(10)


def score_texts(docs: DataFrame, learns: Column, ranks_file: str) -> DataFrame:
    """``docs(doc_id, text)`` to one row per row: ``doc_id``, ``learns``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``, learned from the rows where ``learns`` holds.

    Tokens are the words between blanks, tabs and line ends with A-Z in lower case, and one end
    for each text, so a NULL or empty text has one token. ``base_score`` is the log10
    probability by add-one word counts, ``score`` that of the language model, which reads the
    same words as subwords of ``ranks_file``. Words are told apart by 64-bit hashes. Without
    learning rows all words are unknown and the model is untrained. Repeated rows and ids each
    get their row; other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(learns, F.lit(False)).alias("learns"), "text")
    learning = rows.where("learns").select("text")
    counts = stage(learning.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).head()
    ended = learning.count()
    train_tokens, kinds = words.n + ended, words.kinds + (ended > 0)
    frequent = counts.where(F.col("n") >= _least(counts)).orderBy("word").toArrow()
    table = spark.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["n"].to_numpy()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    read = stage(rows.mapInArrow(_read(ranks_file, table), f"row long, doc_id {kind}, learns boolean, n_words long, "
                                 "n_known long, logs double, others array<long>, ids binary"), "subwords")
    others = (read.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
              .agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs")))

    vocabulary = encoder(ranks_file).n_vocab + 1
    seen = read.where("learns").select("ids").mapInArrow(_count_ids(vocabulary), "id long, n long") \
        .groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    times = np.zeros(vocabulary, np.int64)
    times[seen["id"].to_numpy()] = seen["n"].to_numpy()
    model, classes = learn(read.where("learns").select("ids"), times)
    inside = np.log((times + 1) / np.bincount(classes, times + 1)[classes])
    shared = spark.sparkContext.broadcast((model, classes, inside))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                ids = [np.frombuffer(x, "<u4") for x in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(log10_chances(ids, *shared.value))],
                                                 [*part.schema.names[:-1], "score"])

    scored = read.drop("others").mapInArrow(
        score, f"row long, doc_id {kind}, learns boolean, n_words long, n_known long, logs double, score double")
    n_tokens, logs = F.col("n_words") + 1, F.col("logs") + F.coalesce("_logs", F.lit(0.0)) + float(np.log10(ended + 1))
    return scored.join(others, "row", "left").select(
        "doc_id", "learns", n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("_known", F.lit(0)) + int(ended > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - n_tokens * float(np.log10(train_tokens + kinds + 1))).alias("base_score"), "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, ~F.coalesce(held_out, F.lit(False)), default_ranks_file())
    return scores.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
