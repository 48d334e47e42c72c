"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built from a bounded sample of labelled texts. A text
is parsed against it into phrases, each the longest piece that also stands somewhere in the
sample; the text is closest to the language that needs the fewest phrases, weighed by the
sample's length. Whole texts are parsed, many at a time: a complete transition table turns
each step into one look-up for thousands of pieces of text together.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from vitalspark.llm import text as tx

#: Bounds of the sample that a language is learned from: texts, and characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 600
#: The most frequent letters have a column of the transition table; rarer ones share one sorted list.
COLUMNS = 250
#: Symbols: blanks and everything else that is no letter; letters that no sample has.
BLANK, UNSEEN = 0, 1
#: Long texts are parsed in pieces of this many symbols side by side; a cut adds at most one
#: phrase, to every language alike.
PIECE = 512
#: Texts parsed together have about this many characters, unless one has more.
TOGETHER = 1 << 20

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has a row for each state and a column for each frequent symbol: four times the next
    state plus the number of phrases that end on the way. ``rare`` has the keys of all other
    transitions (state times the number of symbols, plus the symbol), sorted, and ``rare_to``
    where they lead. ``roots`` and ``weights`` go with ``languages``."""

    languages: list[str]
    alphabet: str
    table: np.ndarray
    rare: np.ndarray
    rare_to: np.ndarray
    roots: np.ndarray
    weights: np.ndarray


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 are the pieces of ``symbols``."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state, at = len(following), last
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            to = following[at][symbol]
            if length[to] == length[at] + 1:
                link[state] = to
            else:  # ``to`` also stands for longer pieces: the short ones get a state of their own
                short = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[state] = short
                while at >= 0 and following[at].get(symbol) == to:
                    following[at][symbol] = short
                    at = link[at]
        last = state
    return following


@functools.lru_cache(maxsize=2)
def _symbols_of(alphabet: str) -> np.ndarray:
    """The symbol of every code point."""
    kind = np.uint8 if len(alphabet) <= COLUMNS else np.int32
    table = np.fromiter((chr(i).isalpha() for i in range(0x110000)), kind, 0x110000) * kind(UNSEEN)
    for i, letter in enumerate(alphabet):
        for form in (letter, letter.upper()):
            if len(form) == 1:
                table[ord(form)] = i + 2
    return table


def _symbols(texts: list[str], alphabet: str) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts together, runs of blanks as one, and where each text begins."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols_of(alphabet)[points]
    ends = np.cumsum([len(t) for t in texts])
    keep = symbols != BLANK
    keep[1:] |= symbols[:-1] != BLANK
    kept = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], kept[np.concatenate([[0], ends])]


def learn(samples: dict[str, list[str]]) -> LanguageModel:
    """A model of the languages in ``samples`` (texts by language)."""
    letters: dict[str, int] = {}
    for texts in samples.values():
        for char in "".join(texts).lower():
            if char.isalpha():
                letters[char] = letters.get(char, 0) + 1
    alphabet = "".join(sorted(letters, key=lambda c: (-letters[c], c)))
    width = min(len(alphabet), COLUMNS) + 2
    tables, roots, weights, size = [], [], [], 0
    rare: dict[int, int] = {}
    for _, texts in sorted(samples.items()):
        symbols, _ = _symbols([" ".join(texts)], alphabet)
        following = suffix_automaton(symbols.tolist())
        # Where no piece goes on, a phrase ends and the next one begins with the symbol; one
        # that the sample lacks is a phrase by itself.
        begin = np.full(width, 4 * size + 2, np.int64)
        for symbol, to in following[0].items():
            if symbol < width:
                begin[symbol] = 4 * (size + to) + 1
        table = np.tile(begin, (len(following), 1))
        table[0] -= 1
        for state, steps in enumerate(following):
            for symbol, to in steps.items():
                if symbol < width:
                    table[state, symbol] = 4 * (size + to)
                else:
                    rare[(size + state) * (len(alphabet) + 2) + symbol] = 4 * (size + to)
        tables.append(table.astype(np.int32))
        roots.append(size)
        weights.append(np.log2(max(2, len(symbols))))
        size += len(following)
    stacked = np.concatenate(tables) if tables else np.zeros((0, 2), np.int32)
    keys = np.array(sorted(rare), np.int64)
    return LanguageModel(sorted(samples), alphabet, stacked, keys, np.array([rare[k] for k in keys.tolist()], np.int64),
                         np.array(roots, np.int32), np.array(weights))


def _rare_steps(model: LanguageModel, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """What the transition table would have for symbols without a column."""
    def follow(state: np.ndarray) -> np.ndarray:
        key = state.astype(np.int64) * (len(model.alphabet) + 2) + symbols
        at = np.minimum(np.searchsorted(model.rare, key), len(model.rare) - 1)
        return np.where(model.rare[at] == key, model.rare_to[at], -1)

    root = np.broadcast_to(model.roots[:, None], state.shape)
    on, again = follow(state), follow(root)
    again = np.where(again >= 0, again + 1, 4 * root.astype(np.int64) + 2) - (state == root)
    return np.where(on >= 0, on, again)


def phrases(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The number of phrases of every text (rows) for every language, and whether it has a letter."""
    symbols, begins = _symbols(texts, model.alphabet)
    sizes = np.diff(begins)
    pieces = -(-sizes // PIECE)
    text = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = begins[:-1][text] + nth * PIECE
    length = np.minimum(PIECE, begins[1:][text] - start)
    order = np.argsort(-length, kind="stable")
    start, length, text = start[order], length[order], text[order]
    running = np.searchsorted(-length, -np.arange(PIECE), "left")
    flat, width = model.table.ravel(), model.table.shape[1]
    state = np.repeat(model.roots[:, None], len(start), axis=1)
    count = np.zeros(state.shape, np.int32)
    for step in range(PIECE):
        n = running[step]
        if not n:
            break
        now = symbols[start[:n] + step]
        if len(model.rare):
            to = flat[state[:, :n] * width + np.minimum(now, width - 1)]
            rare = np.flatnonzero(now >= width)
            to[:, rare] = _rare_steps(model, state[:, rare], now[rare])
        else:
            to = flat[state[:, :n] * width + now]
        count[:, :n] += to & 3
        state[:, :n] = to >> 2
    count += state != model.roots[:, None]  # the phrase that the end of the text cuts off
    total = np.stack([np.bincount(text, c, len(texts)) for c in count], axis=1)
    lettered = np.concatenate([[0], np.cumsum(symbols != BLANK)])
    return total, lettered[begins[1:]] > lettered[begins[:-1]]


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of every text. The score is the share of phrases that the language
    saves against the next best one: 0 for a tie, 1 if there is no other language."""
    texts = [t or "" for t in texts]
    found, scores = [], []
    ends = np.cumsum([len(t) for t in texts])
    cuts = np.flatnonzero(np.diff(ends // TOGETHER)) + 1
    for part in ([texts[a:b] for a, b in zip([0, *cuts], [*cuts, len(texts)])] if texts else []):
        total, lettered = phrases(part, model)
        cost = total * model.weights
        best = cost.argmin(axis=1)
        least = np.sort(cost, axis=1)
        score = 1 - least[:, 0] / np.maximum(least[:, 1], 1) if cost.shape[1] > 1 else np.ones(len(part))
        found += [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
        scores.append(np.where(lettered, score, 0.0))
    return found, np.concatenate(scores) if scores else np.zeros(0)


def fit(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from ``labelled(text, lang)``: for each language ``texts`` different excerpts of at most
    ``chars`` characters, picked by a hash, from any place of their texts. NULL labels and texts
    and excerpts without a letter are left out."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    rows = (labelled.where(F.col("lang").isNotNull()).select("lang", F.substring(F.col("text"), start, F.lit(chars)).alias("part"))
            .where(F.col("part").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("part")))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = rows.select("lang", "hash").distinct().withColumn("nth", nth).where(F.col("nth") <= texts)
    parts = (rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash")
             .agg(F.min("part").alias("part")).orderBy("lang", "hash").collect())
    samples: dict[str, list[str]] = {}
    for row in parts:
        samples.setdefault(row.lang, []).append(row.part)
    return learn(samples)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for its ``text``, in place of columns of these
    names. A text that is NULL or has no letter is ``und`` with score 0, as is every text if
    the model has no language. All rows and other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.slices(batch):
                found, score = [UNDETERMINED] * rows.num_rows, np.zeros(rows.num_rows)
                if shared.value.languages:
                    found, score = predict(rows["text"].to_pylist(), shared.value)
                yield tx.replaced(rows, lang_pred=pa.array(found, pa.string()), score=pa.array(score))

    kept = docs.drop("lang_pred", "score")
    return docs.mapInArrow(run, StructType([*kept.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType()))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), fit(docs.where(~held_out)))
    return found.select("doc_id", "held_out", "lang_pred", "score")
