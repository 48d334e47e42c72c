"""For every stay the ones whose heart rate took the most similar course on the first day.

Courses are compared by time warping: the least sum of differences between two courses of 24
hours when either may run up to two hours ahead. Comparing all stays with each other would take
the square of their number. They are dealt out in shards by their level, and each shard has a
hull around its courses. A stay first looks in its own shard, and then only in those whose hull
is no farther away than the last neighbour found; within a shard the same bound, taken for each
course, leaves out most comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_HOUR
from vitalspark.plans.trends import distinct_readings, lower_median
from vitalspark.sources.tables import stage
from vitalspark.sources.warehouse import Warehouse, open_warehouse

#: Hours of a course, and how many of them one course may run ahead of the other.
HOURS, AHEAD = 24, 2
#: Courses of a shard, and stays that look into it together.
SHARD, ASKING = 2048, 1024


def first_day(wh: Warehouse, signal: str = "HR", highest: float = 300.0) -> DataFrame:
    """``patient_id`` and ``course``: the lower median of a signal in each of the first 24 hours from its
    first value on, an empty hour like the one before; stays with under 23 hours are left out."""
    values = distinct_readings(wh, [signal]).where((F.col("value") > 0) & (F.col("value") < highest)) \
        .select("patient_id", "sub_label", F.unix_micros("ts").alias("at"), "value")
    stays = values.groupBy("patient_id").agg(F.min("at").alias("first"), F.max("at").alias("last")) \
        .where(F.col("last") - F.col("first") >= (HOURS - 1) * MICROS_PER_HOUR)
    hour = F.floor((F.col("at") - F.col("first")) / MICROS_PER_HOUR).cast("int")
    hours = (values.join(stays, "patient_id").withColumn("hour", hour).where(F.col("hour") < HOURS)
             .groupBy("patient_id", "hour").agg(lower_median([signal]).alias("level")))
    known = hours.groupBy("patient_id").agg(F.collect_list(F.struct("hour", "level")).alias("known"))
    last = lambda h: F.array_max(F.filter("known", lambda k: k.hour <= h)).level
    return known.select("patient_id", F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), last).alias("course"))


def warped(course: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The warping distance of a course to each of ``others`` (rows)."""
    n = len(course)
    row = np.full((n + 1, len(others)), np.inf)
    row[0] = 0.0
    for i in range(n):
        above, row = row, np.full((n + 1, len(others)), np.inf)
        for j in range(max(0, i - AHEAD), min(n, i + AHEAD + 1)):
            row[j + 1] = np.abs(course[i] - others[:, j]) + np.minimum(np.minimum(above[j + 1], above[j]), row[j])
    return row[n]


def hull(courses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest value that each hour of another course can be compared with."""
    wide = np.pad(courses, ((0, 0), (AHEAD, AHEAD)), mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(wide, 2 * AHEAD + 1, axis=1)
    return near.min(axis=2), near.max(axis=2)


def outside(courses: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far courses lie outside of a hull: no less than this is their distance to a course in it."""
    return (np.maximum(low - courses, 0) + np.maximum(courses - high, 0)).sum(axis=-1)


def nearest_in_shard(k: int):
    """Stays and their questions to the ``k`` nearest of each; none farther than its ``reach``."""
    def run(key: tuple, rows: pa.Table, asking: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(rows) and len(asking):
            ids = np.array(rows["patient_id"].to_pylist(), object)
            order = np.argsort(ids)
            ids, courses = ids[order], np.array(rows["course"].to_pylist())[order]
            low, high = hull(courses)
            asks, own = np.array(asking["wanted"].to_pylist()), asking["asking_id"].to_pylist()
            for i, (course, reach) in enumerate(zip(asks, asking["reach"].to_numpy())):
                bound = outside(course, low, high)
                places = np.argsort(bound, kind="stable")
                places = places[ids[places] != own[i]]
                near, distance = places[:0], bound[:0]
                for part in (places[:4 * k], places[4 * k:]):
                    part = part[bound[part] <= reach * (1 + 1e-12)]
                    near, distance = np.append(near, part), np.append(distance, warped(course, courses[part]))
                    best = np.lexsort((near, distance))[:k]
                    near, distance = near[best], distance[best]
                    if len(best) == k:
                        reach = min(reach, distance[-1])
                found.append((np.full(len(near), i), near, distance))
        who, near, distance = (np.concatenate(x) for x in zip(*found))
        return pa.table({"patient_id": pa.array([own[i] for i in who] if len(who) else [], pa.string()),
                         "neighbour_id": pa.array(ids[near].tolist() if len(who) else [], pa.string()), "distance": distance})

    return run


def nearest_courses(courses: DataFrame, k: int = 5, shard: int = SHARD, asking: int = ASKING) -> DataFrame:
    """The ``k`` nearest others of every row of ``courses(patient_id, course)``: ``patient_id``, ``rank``,
    ``neighbour_id`` and ``distance``, ties by the smaller id."""
    spark = courses.sparkSession
    level = F.aggregate("course", F.lit(0.0), lambda s, x: s + x)
    rows = stage(courses.withColumn("level", level), "courses")
    shards = max(1, -(-rows.count() // shard))
    cuts = rows.approxQuantile("level", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    below = F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c < F.col("level"))
    rows = stage(rows.select("patient_id", "course", F.size(below).cast("long").alias("shard")), "shards")
    hulls = rows.select("shard", F.posexplode("course").alias("hour", "x")).groupBy("shard", "hour") \
        .agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("shard", "hour").toPandas()
    numbers = hulls["shard"].to_numpy()[::HOURS]
    low = hull(hulls["low"].to_numpy().reshape(-1, HOURS))[0] if len(hulls) else np.zeros((0, HOURS))
    high = hull(hulls["high"].to_numpy().reshape(-1, HOURS))[1] if len(hulls) else low
    shared = spark.sparkContext.broadcast((numbers, low, high))
    result = "patient_id string, neighbour_id string, distance double"

    def look(questions: DataFrame) -> DataFrame:
        """Questions (``asking_id``, ``wanted``, ``reach``, ``in_shard``) in groups of bounded size."""
        parts = questions.groupBy("in_shard").agg(F.ceil(F.count("*") / asking).cast("int").alias("parts"))
        questions = questions.join(parts, "in_shard").withColumn("in_part", F.pmod(F.hash("asking_id"), "parts"))
        asked = rows.join(parts, F.col("shard") == F.col("in_shard")) \
            .select("patient_id", "course", "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        return asked.groupBy("shard", "part").cogroup(questions.groupBy("in_shard", "in_part")).applyInArrow(nearest_in_shard(k), result)

    def others(batches):
        numbers, low, high = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                bound = outside(np.array(row["wanted"]), low, high)
                near = numbers[(bound <= row["reach"] * (1 + 1e-12)) & (numbers != row["home"])]
                if len(near):
                    yield pa.RecordBatch.from_pylist([{k: row[k] for k in ("asking_id", "wanted", "reach")} | {"in_shard": int(s)} for s in near])

    asks = rows.select(F.col("patient_id").alias("asking_id"), F.col("course").alias("wanted"), F.col("shard").alias("home"))
    own = stage(look(asks.withColumn("reach", F.lit(float("inf"))).withColumn("in_shard", F.col("home"))), "own-shard")
    reach = own.groupBy(F.col("patient_id").alias("asking_id")).agg(F.when(F.count("*") >= k, F.max("distance")).alias("reach"))
    farther = asks.join(reach, "asking_id", "left").fillna(float("inf"), ["reach"]) \
        .mapInArrow(others, "asking_id string, wanted array<double>, reach double, in_shard long")
    order = Window.partitionBy("patient_id").orderBy("distance", "neighbour_id")
    return own.union(look(stage(farther, "questions"))).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("patient_id", "rank", "neighbour_id", "distance")


def similar_stays(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The stays with the most similar heart rate on the first day."""
    return nearest_courses(first_day(open_warehouse(spark, data_dir)), k)
