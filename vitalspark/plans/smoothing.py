"""Vital signs for every minute, gaps included, each with its uncertainty.

The true level wanders and readings err, both by known amounts; the best estimate weighs all
readings of a series, before and after, by how far away they are. What a day of readings says about
the level at its begin and end fits in five numbers. So a series is worked on day by day in separate
tasks: the days are first condensed, what the earlier and the later days tell is then passed along
from day to day, and at last every day is smoothed on its own between these two messages. Each of
these steps goes through the readings (or days) once in either direction, as a Kalman filter does.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_DAY
from vitalspark.plans.vitals import labelled_numerics
from vitalspark.sources.warehouse import open_warehouse

#: Variance by which a level moves in a second, and variance of a reading's error.
NOISE = {"HR": (0.02, 25.0), "ABPm": (0.02, 25.0), "SpO2": (0.001, 1.0), "RR": (0.005, 4.0)}

_MINUTE = 60_000_000
_SERIES = ["patient_id", "sub_label"]
_CONDENSED = ["keep", "mean", "spread", "weighted", "weight"]


def condense(moved: np.ndarray, value: np.ndarray, error: float) -> tuple[float, ...]:
    """Readings and the steps of the level before, between and after them as five numbers.

    ``moved`` has the variance of each step, one more than there are readings. The level after the last
    step is normal with mean ``keep * level before the first + mean`` and variance ``spread``. What the
    readings tell about the level before the first step is a ``weight`` (one over the variance) and the
    value times it, ``weighted``.
    """
    keep, mean, spread, weighted, weight = 1.0, 0.0, 0.0, 0.0, 0.0
    for step, reading in zip(moved[:-1].tolist(), value.tolist()):
        spread += step
        surprise, certainty = reading - mean, 1 / (spread + error)
        weighted += keep * surprise * certainty
        weight += keep * keep * certainty
        mean += surprise * spread * certainty
        keep *= error * certainty
        spread *= error * certainty
    return keep, mean, spread + float(moved[-1]), weighted, weight


def told_along(told: tuple[float, float], moved: np.ndarray, value: np.ndarray, error: float) -> np.ndarray:
    """What is known of the level at first (``told``, a value times its weight, and the weight) and after
    each step and the reading that follows it."""
    weighted, weight = told
    all_weighted, all_weights = [weighted], [weight]
    added = 1 / error
    for step, reading in zip(moved.tolist(), (value * added).tolist()):
        rest = 1 / (1 + step * weight)
        weighted = weighted * rest + reading
        weight = weight * rest + added
        all_weighted.append(weighted)
        all_weights.append(weight)
    return np.array([all_weighted, all_weights])


def _day(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A day's instants in order, and the greatest value of each."""
    at, value = rows["at"].to_numpy(), rows["value"].to_numpy()
    order = np.lexsort((value, at))
    at, value = at[order], value[order]
    last = np.append(at[1:] != at[:-1], True)[:len(at)]
    return at[last], value[last]


def _condensed_day(noise: Mapping[str, tuple[float, float]]):
    """A day's readings to what they tell about its begin and how its end follows from that."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        patient, label, day = (k.as_py() for k in key)
        moves, error = noise[label]
        at, value = _day(rows)
        moved = np.diff(at, prepend=day * MICROS_PER_DAY, append=(day + 1) * MICROS_PER_DAY) / 1e6 * moves
        numbers = {n: [x] for n, x in zip(_CONDENSED, condense(moved, value, error))}
        return pa.table({"patient_id": pa.array([patient], pa.string()), "sub_label": [label], "day": [day],
                         "first": [at[0]], "last": [at[-1]], **numbers})

    return run


def _messages(noise: Mapping[str, tuple[float, float]]):
    """The condensed days of a series to one row per day from its first to its last, also where a day
    has no reading: what the days before and after tell about the level at its begin and end."""
    def run(key: tuple, days: pa.Table) -> pa.Table:
        patient, label = (k.as_py() for k in key)
        days = days.sort_by("day")
        found = dict(zip(days["day"].to_pylist(), zip(*(days[n].to_pylist() for n in _CONDENSED))))
        every = range(min(found), max(found) + 1)
        unread = condense(np.array([86400.0 * noise[label][0]]), np.empty(0), noise[label][1])
        numbers = [found.get(day, unread) for day in every]
        before, after = [(0.0, 0.0)], [(0.0, 0.0)]
        for keep, mean, spread, weighted, weight in numbers[:-1]:
            weighted, weight = weighted + before[-1][0], weight + before[-1][1]
            rest = 1 / (keep * keep + spread * weight)
            before.append((rest * (keep * weighted + mean * weight), rest * weight))
        for keep, mean, spread, weighted, weight in numbers[:0:-1]:
            later, known = after[-1]
            rest = keep / (1 + spread * known)
            after.append((weighted + rest * (later - known * mean), weight + rest * keep * known))
        n, before, after = len(every), np.array(before).T, np.array(after[::-1]).T
        return pa.table({"patient_id": pa.array([patient] * n, pa.string()), "sub_label": [label] * n, "day": np.array(every),
                         "first": np.full(n, days["first"][0].as_py()), "last": np.full(n, days["last"][-1].as_py()),
                         "before_weighted": before[0], "before_weight": before[1], "after_weighted": after[0], "after_weight": after[1]})

    return run


def _smoothed_day(noise: Mapping[str, tuple[float, float]]):
    """A day's readings and its messages to an estimate for each of its minutes."""
    def run(key: tuple, rows: pa.Table, told: pa.Table) -> pa.Table:
        patient, label, day = (k.as_py() for k in key)
        moves, error = noise[label]
        told = told.to_pylist()[0]
        begin, end = day * MICROS_PER_DAY, (day + 1) * MICROS_PER_DAY
        minutes = np.arange(max(begin, -(-told["first"] // _MINUTE) * _MINUTE), min(end, told["last"] + 1), _MINUTE)
        at, value = _day(rows)
        at = np.concatenate([[begin], at, [end]])
        moved = np.diff(at) / 1e6 * moves
        earlier = told_along((told["before_weighted"], told["before_weight"]), moved[:-1], value, error)
        later = told_along((told["after_weighted"], told["after_weight"]), moved[:0:-1], value[::-1], error)[:, ::-1]
        # Each minute lies between two instants and hears from both, the less the further away they are.
        next_one = np.searchsorted(at[1:-1], minutes, side="right")
        earlier, later = earlier[:, next_one], later[:, next_one]
        weighted, weight = (earlier / (1 + (minutes - at[next_one]) / 1e6 * moves * earlier[1])
                            + later / (1 + (at[next_one + 1] - minutes) / 1e6 * moves * later[1]))
        return pa.table({"patient_id": pa.repeat(pa.scalar(patient, pa.string()), len(minutes)), "sub_label": pa.repeat(label, len(minutes)),
                         "minute": minutes, "estimate": weighted / weight, "sd": 1 / np.sqrt(weight)})

    return run


def smooth(readings: DataFrame, noise: Mapping[str, tuple[float, float]] = NOISE) -> DataFrame:
    """``readings(patient_id, sub_label, ts, value)`` to ``estimate`` and ``sd`` for every whole minute from a series'
    first reading to its last. Of several values at one instant the greatest counts. ``noise`` names the variances
    of each ``sub_label``."""
    at = F.unix_micros("ts")
    rows = readings.select(*_SERIES, F.floor(at / MICROS_PER_DAY).alias("day"), at.alias("at"), F.col("value").cast("double").alias("value"))
    days = rows.groupBy(*_SERIES, "day").applyInArrow(
        _condensed_day(noise), f"patient_id string, sub_label string, day long, first long, last long, {', '.join(f'{n} double' for n in _CONDENSED)}")
    messages = days.groupBy(*_SERIES).applyInArrow(
        _messages(noise), "patient_id string, sub_label string, day long, first long, last long, "
                          "before_weighted double, before_weight double, after_weighted double, after_weight double")
    found = rows.groupBy(*_SERIES, "day").cogroup(messages.groupBy(*_SERIES, "day")).applyInArrow(
        _smoothed_day(noise), "patient_id string, sub_label string, minute long, estimate double, sd double")
    return found.withColumn("minute", F.timestamp_micros("minute"))


def smoothed_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart rate, oxygen saturation, breathing rate and mean pressure of every patient, minute by minute."""
    labelled = labelled_numerics(open_warehouse(spark, data_dir), sub_labels=list(NOISE))
    return smooth(labelled.where((F.col("value") > 0) & (F.col("value") < 300)))
