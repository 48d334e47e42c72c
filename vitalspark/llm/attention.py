"""A small causal self-attention model over classes of subword ids, trained in numpy.

Subwords with like neighbours share a class. The model predicts the next subword's class from
a window of classes; the subword within its class follows the counts of the whole corpus. One
attention head reads the window with a learned bias for each distance, and the current class
adds its own scores, so the model starts from class bigrams and learns what the wider context
- above all language and register - changes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Classes, attention width, window and newly scored positions at its end.
CLASSES, WIDTH, WINDOW, FRESH = 64, 16, 32, 16
#: How far each position of a window lies before each of the newly scored ones.
_BACK = np.arange(WINDOW - FRESH, WINDOW)[:, None] - np.arange(WINDOW)
#: Distances at which the neighbours of an id are counted together, and the ids told apart there.
VIEWS, FEATURES = ((1,), (-1,), (4, 7, 11, -4, -7, -11)), 192


def neighbour_tables(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each id in the table of neighbours, by the ids' ``counts``; the last
    entry is for the gap between texts. Ids met under four times share the last row."""
    known = np.flatnonzero(counts[:-1] >= 4)
    row = np.full(len(counts) + 1, len(known))
    row[known] = np.arange(len(known))
    column = np.full(len(counts) + 1, FEATURES)
    column[np.argsort(-counts[:-1], kind="stable")[:FEATURES]] = np.arange(min(FEATURES, len(counts) - 1))
    column[-1] = FEATURES + 1
    return row, column


def count_neighbours(texts: list[np.ndarray], row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """How often each column's ids stand next to and near each row's ids: a flat table for each view."""
    gap = np.full(max(map(max, VIEWS)), len(row) - 1)
    stream = np.concatenate([gap, *(x for t in texts for x in (t, gap))]).astype(np.int64)
    rows, columns = row[stream] * (FEATURES + 2), column[stream]
    out = np.zeros((len(VIEWS), (row[-1] + 1) * (FEATURES + 2)), np.int64)
    for seen, distances in zip(out, VIEWS):
        for d in distances:
            here, there = (rows[:-d], columns[d:]) if d > 0 else (rows[-d:], columns[:d])
            seen += np.bincount(here + there, minlength=len(seen))
    return out


def group_by_neighbours(counts: np.ndarray, seen: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each id: k-means over its neighbours (``count_neighbours``). The last class is
    kept for the ends of texts, the one before for rare ids."""
    out = np.full(len(counts), classes - 2, np.int64)
    out[-1] = classes - 1
    known = np.flatnonzero(counts[:-1] >= 4)
    if len(known) <= classes - 2:
        out[known] = np.arange(len(known))
        return out
    views = []
    for view in seen:
        view = np.sqrt(view.reshape(len(known) + 1, -1)[:-1, :-1].astype(np.float32))
        views.append(view / np.maximum(np.linalg.norm(view, axis=1, keepdims=True), 1e-9))
    points = np.concatenate(views, axis=1)
    weight = np.sqrt(counts[known]).astype(np.float32)
    centres = points[np.argsort(-counts[known], kind="stable")[:classes - 2]]
    for _ in range(12):
        nearest = (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        member = (nearest[:, None] == np.arange(len(centres))) * weight[:, None]
        total = member.sum(axis=0)
        centres = np.where(total[:, None] > 0, (member.T @ points) / np.maximum(total, 1e-9)[:, None], centres)
    out[known] = nearest
    return out


def assign_classes(texts: list[np.ndarray], vocabulary: int, classes: int = CLASSES) -> np.ndarray:
    """The class of each id below ``vocabulary``, by what stands next to and near it in ``texts``."""
    counts = np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]).astype(np.int64), minlength=vocabulary)
    return group_by_neighbours(counts, count_neighbours(texts, *neighbour_tables(counts)), classes)


def windows(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of the texts' classes: what is read (padded with ``end + 1``), what
    follows each of the last ``FRESH`` positions (-1 beyond the text), and each window's text.

    Every text is read from an ``end`` on, and each of its classes is to be predicted once."""
    if not texts:
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, FRESH), np.int64), np.zeros(0, np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    blocks = -(-sizes // FRESH)
    room = blocks * FRESH + WINDOW
    begins = np.cumsum(room) - room
    read = np.full(int(room.sum()), end + 1)
    following = np.full(len(read), -1)
    inside = np.repeat(begins + WINDOW - FRESH - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    stream = np.concatenate(texts)
    following[inside] = stream
    read[inside + 1] = stream
    read[begins + WINDOW - FRESH] = end
    text = np.repeat(np.arange(len(texts)), blocks)
    start = begins[text] + FRESH * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    return (read[start[:, None] + np.arange(WINDOW)],
            following[start[:, None] + np.arange(WINDOW - FRESH, WINDOW)], text)


class _Room:
    """Working arrays by name that are used again at every step: new memory for them would take longer
    than much of what is done in it. An array holds until its name is asked for again."""

    def __init__(self):
        self.held: dict[str, np.ndarray] = {}

    def __call__(self, name: str, shape: tuple[int, ...], kind: np.dtype | type) -> np.ndarray:
        size = math.prod(shape) * np.dtype(kind).itemsize
        if name not in self.held or self.held[name].size < size:
            self.held[name] = np.empty(size, np.uint8)
        return self.held[name][:size].view(kind).reshape(shape)

    def rows(self, name: str, table: np.ndarray, at: np.ndarray) -> np.ndarray:
        """``table[at]``"""
        return table.take(at, axis=0, out=self(name, (*at.shape, *table.shape[1:]), table.dtype), mode="clip")

    def product(self, name: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``a @ b``"""
        return np.matmul(a, b, out=self(name, (*a.shape[:-1], b.shape[-1]), a.dtype))


@dataclass
class Attention:
    """Parameters by name: ``query``, ``key``, ``value`` (a row per class), ``distance``, ``out``
    and ``current`` (scores of the next class by the current one)."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(classes: int = CLASSES, width: int = WIDTH, seed: int = 3) -> Attention:
        draw = np.random.default_rng(seed)
        shapes = {"query": (classes + 1, width), "key": (classes + 1, width), "value": (classes + 1, width),
                  "distance": (WINDOW,), "out": (width, classes), "current": (classes + 1, classes)}
        return Attention({n: (draw.standard_normal(s) * (0.3 if len(s) > 1 and n != "current" else 0)).astype(np.float32)
                          for n, s in shapes.items()})

    def with_parameters(self, flat: np.ndarray) -> Attention:
        """A model of the same shape whose parameters are those of one row."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        return Attention({n: part.reshape(w.shape) for (n, w), part in zip(self.weights.items(), np.split(flat, ends[:-1]))})

    def _read(self, seen: np.ndarray, room: _Room):
        """Scores of the next class at the last ``FRESH`` positions, a row for each, and what they are made of.

        How well a key fits a query depends on their two classes and the distance alone, so it is looked up."""
        w, n = self.weights, len(self.weights["key"])
        fit = np.exp(np.minimum(w["query"] @ w["key"].T, 40))
        fit[:, -1] = 0
        near = np.where(_BACK >= 0, np.exp(np.minimum(w["distance"][np.maximum(_BACK, 0)], 40)), 0).astype(fit.dtype)
        now = seen[:, -FRESH:]
        pair = np.add((now * n)[:, :, None], seen[:, None, :], out=room("pair", (*now.shape, WINDOW), np.int64))
        weight = room.rows("weight", fit.ravel(), pair)
        weight *= near
        value = room.rows("value", np.concatenate([w["value"], np.ones_like(w["value"][:, :1])], axis=1), seen)
        mixed = room.product("mixed", weight, value).reshape(-1, value.shape[2])
        total = mixed[:, -1:] + np.float32(1e-30)
        mixed = mixed[:, :-1] / total
        scores = room.product("scores", mixed, w["out"])
        scores += room.rows("rows", w["current"], now.ravel())
        return now, pair, value[:, :, :-1], weight, total, mixed, scores

    def log_chances(self, seen: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Natural log probability of each following class; 0 beyond the text."""
        out, room = np.zeros(following.shape, np.float32), _Room()
        for part in range(0, len(seen), 128):
            scores = self._read(seen[part:part + 128], room)[-1]
            wanted = following[part:part + 128].ravel()
            chosen = scores[np.arange(len(wanted)), np.maximum(wanted, 0)]
            np.exp(scores, out=scores)
            total = scores @ np.ones(scores.shape[1], scores.dtype)
            out[part:part + 128] = np.where(wanted >= 0, chosen - np.log(total), 0).reshape(-1, FRESH)
        return out

    def gradients(self, seen: np.ndarray, following: np.ndarray, room: _Room | None = None) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the predicted classes and its gradient by every parameter."""
        room = room or _Room()
        w, n = self.weights, len(self.weights["key"])
        now, pair, value, weight, total, mixed, scores = self._read(seen, room)
        wanted = following.ravel()
        share = ((wanted >= 0) / (wanted >= 0).sum()).astype(scores.dtype)
        at = np.arange(len(wanted)), np.maximum(wanted, 0)
        chosen = scores[at]
        d = np.exp(scores, out=scores)
        chances = d @ np.ones(d.shape[1], d.dtype)
        loss = ((np.log(chances) - chosen) * share).sum()
        d *= (share / chances)[:, None]
        d[at] -= share
        flat = room.product("flat", d, w["out"].T)
        d_mixed = flat.reshape(*now.shape, -1)
        weight /= total.reshape(*now.shape, 1)
        d_weight = room.product("d_weight", d_mixed, value.transpose(0, 2, 1))
        d_weight -= ((flat * mixed) @ np.ones(mixed.shape[1], d.dtype)).reshape(*now.shape, 1)
        d_weight *= weight
        d_fit = np.bincount(pair.ravel(), d_weight.ravel(), n * n).reshape(n, n).astype(d.dtype)

        def by_class(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
            order = np.argsort(classes.ravel().astype(np.int16), kind="stable")
            times = np.bincount(classes.ravel(), minlength=n)
            found = np.flatnonzero(times)
            out = np.zeros((n, values.shape[1]), values.dtype)
            out[found] = np.add.reduceat(room.rows("rows", values, order), (np.cumsum(times) - times)[found], axis=0)
            return out

        return float(loss), {
            "out": mixed.T @ d, "current": by_class(now, d), "query": d_fit @ w["key"], "key": d_fit.T @ w["query"],
            "value": by_class(seen, room.product("d_value", weight.transpose(0, 2, 1), d_mixed).reshape(seen.size, -1)),
            "distance": np.bincount(np.maximum(_BACK, 0).ravel(), (d_weight.sum(axis=0) * (_BACK >= 0)).ravel(), WINDOW)}


class _Adam:
    """Changes a copy of a model step by step against its gradients. ``flat`` holds all its parameters in one row."""

    def __init__(self, model: Attention):
        self.steps, self.flat = 0, np.concatenate([w.ravel() for w in model.weights.values()]).astype(np.float32)
        self.first, self.second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        self.model, self.room = model.with_parameters(self.flat), _Room()

    def step(self, seen: np.ndarray, following: np.ndarray, rate: float) -> None:
        self.steps += 1
        slopes = self.model.gradients(seen, following, self.room)[1]
        slope = np.concatenate([slopes[n].ravel() for n in self.model.weights]).astype(np.float32)
        self.first += np.float32(0.1) * (slope - self.first)
        self.second += np.float32(0.01) * (slope * slope - self.second)
        pace = np.float32(rate / (1 - 0.9 ** self.steps))
        self.flat -= pace * self.first / (np.sqrt(self.second / np.float32(1 - 0.99 ** self.steps)) + np.float32(1e-8))


def train(texts: list[np.ndarray], classes: int = CLASSES) -> Attention:
    """Fit a fresh model to texts of classes. Without texts it stays as it began."""
    return fit(Attention.fresh(classes), *windows(texts, classes - 1)[:2])


def fit(model: Attention, seen: np.ndarray, following: np.ndarray, steps: int = 600, batch: int = 96,
        rate: float = 0.02, seed: int = 5) -> Attention:
    """Go on fitting a model to windows with Adam."""
    if not len(seen):
        return model
    draw, adam = np.random.default_rng(seed), _Adam(model)
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(seen), batch)
        adam.step(seen[rows], following[rows], rate * min(1.0, 2 * (1 - step / (steps + 1))))
    return adam.model


def fit_all(model: Attention, parts: Iterable[tuple[np.ndarray, np.ndarray]], batch: int = 192, rate: float = 0.003,
            seed: int = 5) -> tuple[int, np.ndarray]:
    """Go on fitting a copy of a model to every window of ``parts`` (read and following classes), once each.

    Returns the number of windows and the sum over them of all parameters, in one row, as they were
    after the window's step. Only one part is held at a time."""
    draw, adam = np.random.default_rng(seed), _Adam(model)
    n, total = 0, np.zeros(len(adam.flat))
    for seen, following in parts:
        order = draw.permutation(len(seen))
        for rows in (order[a:a + batch] for a in range(0, len(order), batch)):
            adam.step(seen[rows], following[rows], rate)
            n += len(rows)
            total += len(rows) * adam.flat
    return n, total
