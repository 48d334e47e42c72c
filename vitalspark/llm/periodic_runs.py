"""Stretches of text that repeat one phrase over and over, found with a difference cover.

A run of period q shows up wherever a word equals the one q further on. For each period only a
grid of positions is looked at, three periods apart: a run of four periods or more always has
one of them in it, so all periods together cost about n log n looks at n words. From such a
position the run reaches as far as the text agrees with itself q words later, and before.

How far two places of a text agree is told by a few word comparisons and one lookup. Only
suffixes at the places of a difference cover are sorted. Any two places are both in the cover
after the same few steps; from there the least common beginning between their ranks, read from a
sparse table, says how far they agree. All texts of a slice are looked at together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm import text as tx

#: Any two places are at places of the cover after the same number of steps, under ``SPAN``:
#: every number below it is the difference of two of these, modulo ``SPAN``.
SPAN = 31
COVER = [1, 5, 11, 24, 25, 27]
#: A run has at least so many periods and so many words.
PERIODS, WORDS = 4, 6
#: Pairs of places that are compared at a time.
PAIRS = 1 << 20

_EXACT = np.arange(256, dtype=np.uint8)
_COVERED = np.isin(np.arange(SPAN), COVER)
#: For each distance a place of the cover from which it leads to another one.
_MEET = np.array([next(c for c in COVER if (c + d) % SPAN in COVER) for d in range(SPAN)])


class Agreement:
    """How far the words from two places on agree. ``words`` are codes; ``text`` has the text of each
    place. A text ends with a code that stands nowhere else, so no two suffixes are equal."""

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        self.words, self.text = np.append(words, np.zeros(2 * SPAN, words.dtype)), text
        self.sorted = np.zeros(text.max(initial=0) + 1, bool)

    def lengths(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of words that agree from each place ``low`` and a later one ``high`` on."""
        steps = (_MEET[(high - low) % SPAN] - low) % SPAN
        length = np.zeros(len(low), np.int64)
        open_ = np.arange(len(low))
        met = []
        for step in range(SPAN):
            there = steps[open_] == step
            met.append(open_[there])
            open_ = open_[~there]
            open_ = open_[self.words[low[open_] + step] == self.words[high[open_] + step]]
            length[open_] = step + 1
            if not len(open_):
                break
        met = np.concatenate(met)
        if len(met):
            new = ~self.sorted[self.text[low[met]]]
            if new.any():
                self.sorted[self.text[low[met][new]]] = True
                self._sort()
            length[met] = steps[met] + self._common(low[met] + steps[met], high[met] + steps[met])
        return length

    def _sort(self) -> None:
        """Rank the covered suffixes of the texts that need it, by doubling the words compared."""
        inside = self.sorted[self.text]
        code = np.zeros(len(self.words), np.uint32)
        code[:len(inside)][inside] = np.unique(self.words[:len(inside)][inside], return_inverse=True)[1] + 1
        at = np.flatnonzero(inside & _COVERED[np.arange(len(inside)) % SPAN])
        index = np.full(len(self.words), len(at), np.int32)
        index[at] = np.arange(len(at))
        first = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(code, SPAN)[at].astype(">u4"))
        names = [np.unique(first.view(f"V{4 * SPAN}").ravel(), return_inverse=True)[1]]
        del first
        while names[-1].max(initial=0) + 1 < len(at):
            later = index[np.minimum(at + (SPAN << len(names) - 1), len(index) - 1)]
            pair = names[-1] * (len(at) + 1) + np.append(names[-1] + 1, 0)[later]
            names.append(np.unique(pair, return_inverse=True)[1])
        self.rank = np.zeros(len(self.words), np.int32)
        self.rank[at] = names[-1]
        order = at[np.argsort(names[-1])]
        a, b = order[:-1].copy(), order[1:].copy()
        for k in reversed(range(len(names))):
            name = np.append(names[k], -1)
            same = (name[index[a]] == name[index[b]]) & (index[a] < len(at))
            a[same] += SPAN << k
            b[same] += SPAN << k
        for _ in range(SPAN):
            same = code[a] == code[b]
            a, b = a + same, b + same
        self.table = [a - order[:-1]]
        while len(self.table[-1]) > 1 << len(self.table) - 1:
            half = 1 << len(self.table) - 1
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _common(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The common beginning of covered suffixes: the least one between their ranks."""
        ranks = np.stack([self.rank[low], self.rank[high]])
        begin, end = ranks.min(axis=0), ranks.max(axis=0)
        level = np.frexp(end - begin)[1] - 1
        common = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            on = level == k
            common[on] = np.minimum(self.table[k][begin[on]], self.table[k][end[on] - (1 << k)])
        return common


def _pairs(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grid of each period that have the same word one period later, and the period."""
    places, periods, held = [], [], 0
    for period in range(1, longest // PERIODS + 1):
        step = (PERIODS - 1) * period
        same = np.flatnonzero(words[:-period:step] == words[period::step]) * step
        if len(same):
            places.append(same)
            periods.append(np.full(len(same), period))
            held += len(same)
        if held > PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts whose words have these ``hashes`` (``firsts``: the first word of each text):
    text, first word (of all words), length and smallest period, by text, start and period."""
    texts = np.arange(len(firsts))
    words = np.insert(hashes | np.uint64(1), firsts, (2 * texts + 2).astype(np.uint64))  # even codes between texts
    text = np.repeat(texts, np.append(np.diff(firsts) + 1, 1))  # with the code before it, as it ends there read backwards
    n = len(words)
    ahead, back = Agreement(words, np.append(texts[-1:], text[:-1])), Agreement(words[::-1], text[::-1])
    found = [np.zeros((3, 0), np.int64)]
    for place, period in _pairs(words, int(np.diff(firsts).max(initial=0))):
        end = place + period + ahead.lengths(place, place + period)
        start = place - back.lengths(n - place - period, n - place)
        long = end - start >= np.maximum(WORDS, PERIODS * period)
        found.append(np.unique(np.stack([start, end, period])[:, long], axis=1))
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)  # sorted; multiples of a period come later
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return text[start], start - text[start] - 1, end - start, period


def _collapsed(text: str | None, runs: list[dict]) -> str:
    """The words of ``text`` without what each run repeats, joined by single blanks."""
    words = (text or "").encode().split()
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for r in runs:
            dropped[r["start"] + r["period"]] += 1
            dropped[r["start"] + r["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every row of ``docs(doc_id, text)``: ``doc_id``, ``runs``, an array of
    ``start``, ``length`` and ``period`` in words, by start and period, and ``collapsed``, the
    text with each repeated phrase only once.

    Words stand between blanks, tabs and line ends and are told apart by 64-bit hashes. A run is a
    stretch in which words one period apart are identical, with at least 6 words and 4 periods,
    that can't be extended; its period is the smallest one. Words that a run holds after its first
    period are left out of ``collapsed``. NULL and empty texts have no runs and collapse to an
    empty text; repeated rows each get their row; other columns are not read.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tx.slices(batch):
                data, offsets = tx.buffers(rows["text"])
                begins, ends, firsts = tx.words(data, offsets)
                text, start, length, period = find_runs(tx.word_hashes(data, begins, ends, _EXACT), firsts)
                runs = [[] for _ in range(rows.num_rows)]
                for t, *run in zip(text.tolist(), (start - firsts[text]).tolist(), length.tolist(), period.tolist()):
                    runs[t].append(dict(zip(("start", "length", "period"), run)))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(runs, pa.list_(run_type)),
                     pa.array(map(_collapsed, rows["text"].to_pylist(), runs), pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest(runs):
    """Of an array column of runs the one with the most periods, then the first, then the one
    with the smallest period; NULL without runs."""
    keyed = F.transform(runs, lambda r: F.struct((r.length / r.period).alias("periods"), (-r.start).alias("first"),
                                                 (-r.period).alias("short"), r.alias("run")))
    return F.array_max(keyed).run
