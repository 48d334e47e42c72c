"""Lasting shifts in a patient's heart rate: the record divided into levels at the least cost.

A level costs the squared distance of its readings from their mean, plus a fixed price, so a new
one begins only where the readings have moved for good. The division is found by dynamic
programming over the readings in order. A place where a level could have begun is given up once
a later beginning is at least as good, whatever follows, so few places are ever compared.

One patient's readings are divided in one task: their number is bounded by the length of a stay,
not by the archive, and three numbers a reading are held.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.plans.vitals import instant_readings, labelled_numerics
from vitalspark.sources.warehouse import open_warehouse


def divide(values: np.ndarray, price: float, shortest: int, prune: bool = True) -> list[int]:
    """Where the levels of ``values`` begin in a division of the least total cost, with levels of at
    least ``shortest`` values (fewer than two such levels: one)."""
    n = len(values)
    if n < 2 * shortest:
        return [0] if n else []
    values = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values * values)])
    cost = np.full(n + 1, np.inf)  # of the best division of the first values
    cost[0] = 0.0
    previous = np.zeros(n + 1, np.int64)
    places = np.zeros(64, np.int64)  # where the last level may begin, and from when on a place is given up
    ends = np.full(64, n + 1)
    held = 1
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            if held == len(places):
                places, ends = np.append(places, places), np.append(ends, ends)
            places[held], ends[held] = end - shortest, n + 1
            held += 1
        begin = places[:held]
        total = sums[end] - sums[begin]
        until = cost[begin] + (squares[end] - squares[begin]) - total * total / (end - begin)
        best = int(until.argmin())
        cost[end], previous[end] = until[best] + price, begin[best]
        if prune:
            worse = until >= cost[end]
            if worse.any():
                # From a level's shortest length on, beginning at ``end`` is no worse than beginning there.
                np.minimum(ends[:held], end + shortest, out=ends[:held], where=worse)
            stays = ends[:held] > end + 1
            if not stays.all():
                left = int(stays.sum())
                places[:left], ends[:left] = begin[stays], ends[:held][stays]
                held = left
    found = [n]
    while found[-1]:
        found.append(int(previous[found[-1]]))
    return found[:0:-1]


def levels(readings: DataFrame, price: float = 1500.0, shortest: int = 10) -> DataFrame:
    """``readings(patient_id, ts, value)``, one per instant, to levels: ``begin``, ``end``, ``readings``
    and ``mean_value``."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        at, value = rows["at"].to_numpy(), rows["value"].to_numpy()
        order = np.argsort(at, kind="stable")
        at, value = at[order], value[order]
        begins = np.array(divide(value, price, shortest), np.int64)
        ends = np.append(begins[1:], len(at))
        return pa.table({"patient_id": pa.array([key[0].as_py()] * len(begins), pa.string()), "begin": at[begins], "end": at[ends - 1],
                         "readings": ends - begins, "mean_value": np.add.reduceat(value, begins) / (ends - begins)})

    found = (readings.select("patient_id", F.unix_micros("ts").alias("at"), F.col("value").cast("double").alias("value"))
             .groupBy("patient_id").applyInArrow(run, "patient_id string, begin long, end long, readings long, mean_value double"))
    return found.withColumns({c: F.timestamp_micros(c) for c in ("begin", "end")})


def vitals_change_points(spark: SparkSession, data_dir: str, price: float = 1500.0, shortest: int = 10) -> DataFrame:
    """The levels of every patient's heart rate."""
    labelled = labelled_numerics(open_warehouse(spark, data_dir), sub_labels=["HR"])
    readings = instant_readings(labelled.where((F.col("value") > 0) & (F.col("value") < 300)), "HR")
    return levels(readings, price, shortest).withColumnRenamed("mean_value", "mean_hr")
