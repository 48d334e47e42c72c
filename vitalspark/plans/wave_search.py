"""Find stretches of a waveform that look like a given strip.

Samples are dealt out by patient and hour, with the seconds on either side of each hour that a
match at its edge needs, so a long record is searched by many tasks. Inside an hour one Fourier
transform gives the likeness of every stretch with the strip; only those near the limit, and
the nearly flat ones that rounding could hide, are then compared value by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND
from vitalspark.operators.definitions import wave_definitions_at_latest_stamp
from vitalspark.operators.waves import unfold_chunks
from vitalspark.sources.warehouse import Warehouse, open_warehouse

#: Stretches that one transform covers, and that are compared value by value at a time.
BLOCK = 4096
#: How far a likeness from a transform may be off; beyond it stretches are left out unseen.
SLACK = 1e-3


def channel_samples(wh: Warehouse, label: str, before: int | None = None) -> DataFrame:
    """All samples of a channel (``patient_id``, ``at`` in microseconds, ``value``), overlapping ones
    included; with ``before`` only those of chunks that begin earlier."""
    chunks = wh.wave_chunks.where(F.octet_length("samples") >= 2)
    if before is not None:
        chunks = chunks.where(F.col("ts") < F.timestamp_micros(F.lit(before)))
    named = wave_definitions_at_latest_stamp(chunks, wh.wave_defs).where(F.col("label") == label)
    return unfold_chunks(named, ["patient_id"]).where(F.col("value").isNotNull()) \
        .select("patient_id", F.unix_micros("ts").alias("at"), F.col("value").cast("double").alias("value"))


def by_hour(samples: DataFrame, before: int, after: int):
    """``samples`` grouped by patient and ``hour``, each hour with ``before`` and ``after`` microseconds more."""
    hours = F.sequence(F.floor((F.col("at") - after) / MICROS_PER_HOUR), F.floor((F.col("at") + before) / MICROS_PER_HOUR))
    return samples.select("patient_id", F.explode(hours).alias("hour"), "at", "value").groupBy("patient_id", "hour")


def unbroken(samples: pa.Table, step: int, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Times and values of every series of at least ``length`` samples that follow each other after
    ``step`` microseconds. Where samples overlap, the largest counts."""
    at, value = samples["at"].to_numpy(), samples["value"].to_numpy()
    order = np.lexsort((value, at, at % step))
    at, value = at[order], value[order]
    last = np.append(at[1:] != at[:-1], True) if len(at) else np.zeros(0, bool)
    at, value = at[last], value[last]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(at) != step) + 1, [len(at)]])
    for a, b in zip(cuts, cuts[1:]):
        if b - a >= length:
            yield at[a:b], value[a:b]


def likeness(values: np.ndarray, strip: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of ``values`` begin whose correlation with ``strip`` is ``least`` or more, and the
    correlations. Stretches of equal values have none."""
    n, count = len(strip), len(values) - len(strip) + 1
    strip = strip - strip.mean()
    strip = strip / np.linalg.norm(strip)
    blocks = -(-count // BLOCK)
    size = BLOCK + n - 1
    padded = np.append(values, np.full(blocks * BLOCK + n - 1 - len(values), values[-1]))
    parts = np.lib.stride_tricks.sliding_window_view(padded, size)[::BLOCK]
    parts = parts - parts.mean(axis=1, keepdims=True)
    product = np.fft.irfft(np.fft.rfft(parts) * np.conj(np.fft.rfft(strip, size)), size)[:, :BLOCK]
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (parts, parts * parts))
    spread = squares[:, n:] - squares[:, :-n] - (sums[:, n:] - sums[:, :-n]) ** 2 / n
    unsure = spread <= 1e-7 * squares[:, -1:]
    near = (product >= (least - SLACK) * np.sqrt(np.maximum(spread, 0))) | unsure
    near = np.flatnonzero(near.ravel()[:count])
    found = np.zeros(len(near))
    windows = np.lib.stride_tricks.sliding_window_view(values, n)
    for part in range(0, len(near), BLOCK):
        rows = windows[near[part:part + BLOCK]]
        rows = rows - rows.mean(axis=1, keepdims=True)
        norm = np.linalg.norm(rows, axis=1)
        flat = np.ptp(rows, axis=1) == 0
        found[part:part + BLOCK] = np.where(flat, -1, rows @ strip / np.where(flat, 1, norm))
    good = found >= least
    return near[good], np.minimum(found[good], 1.0)


def peaks(at: np.ndarray, score: np.ndarray, apart: int) -> np.ndarray:
    """Which of the scores have no higher one, and no equal one earlier, less than ``apart`` away.
    ``at`` is sorted."""
    kept = np.ones(len(at), bool)
    for shift in range(1, len(at)):
        close = at[shift:] - at[:-shift] < apart
        if not close.any():
            break
        kept[shift:] &= ~(close & (score[:-shift] >= score[shift:]))
        kept[:-shift] &= ~(close & (score[shift:] > score[:-shift]))
    return kept


def find_strip(samples: DataFrame, strip: np.ndarray, step: int, least: float = 0.9, apart: int = MICROS_PER_SECOND // 2) -> DataFrame:
    """Stretches of ``samples(patient_id, at, value)``, one value every ``step`` microseconds, that look
    like ``strip``: ``patient_id``, ``ts`` and ``similarity``, their correlation of at least ``least``.
    Of matches less than ``apart`` microseconds from each other only the best is returned."""
    def search(key: tuple, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0))]
        for at, values in unbroken(rows, step, len(strip)):
            start, score = likeness(values, strip, least)
            found.append((at[start], score))
        at, score = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        at, score = at[order], score[order]
        kept = peaks(at, score, apart) & (at // MICROS_PER_HOUR == key[1].as_py())
        return pa.table({"patient_id": pa.array([key[0].as_py()] * int(kept.sum()), pa.string()), "at": at[kept], "similarity": score[kept]})

    matches = by_hour(samples, apart, apart + step * len(strip)).applyInArrow(search, "patient_id string, at long, similarity double")
    return matches.select("patient_id", F.timestamp_micros("at").alias("ts"), "similarity")


def first_strip(wh: Warehouse, label: str, length: int, step: int) -> np.ndarray | None:
    """The earliest stretch of a channel with ``length`` samples that are not all equal (of several, the
    one of the smallest ``patient_id``). Only the beginning of the archive is read, as far as needed."""
    def earliest(key: tuple, rows: pa.Table) -> pa.Table:
        found = []
        for at, values in unbroken(rows, step, length):
            changes = np.append(np.flatnonzero(np.diff(values)), len(values))
            start = max(0, int(changes[0]) - length + 2)  # the first one that reaches past a change
            if start + length <= len(values):
                found.append((int(at[start]), values[start:start + length].tolist()))
        best = [min(found)] if found else []
        return pa.table({"at": pa.array([b[0] for b in best], pa.int64()), "patient_id": pa.array([key[0].as_py()] * len(best), pa.string()),
                         "strip": pa.array([b[1] for b in best], pa.list_(pa.float64()))})

    begin, end = wh.wave_chunks.select(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    reach = MICROS_PER_HOUR
    while begin is not None:
        samples = channel_samples(wh, label, begin + reach)
        found = by_hour(samples, 0, step * length).applyInArrow(earliest, "at long, patient_id string, strip array<double>") \
            .orderBy("at", "patient_id").head()
        # A stretch at the very end of what was read could have an earlier rival in the chunks after it.
        if found and (found.at < begin + reach - step * length or begin + reach > end):
            return np.array(found.strip)
        if begin + reach > end:
            return None
        reach *= 8
    return None


def wave_motif_search(spark: SparkSession, data_dir: str, strip: list[float] | None = None, label: str = "II",
                      step_ms: int = 4, length: int = 250, least: float = 0.9) -> DataFrame:
    """Every stretch of a channel that looks like ``strip``, by default like its first second in the
    archive: the best match within half a second, whatever its offset and gain."""
    wh = open_warehouse(spark, data_dir)
    sought = first_strip(wh, label, length, step_ms * 1000) if strip is None else np.array(strip, float)
    if sought is None:
        return spark.createDataFrame([], "patient_id string, ts timestamp, similarity double")
    return find_strip(channel_samples(wh, label), sought, step_ms * 1000, least)
