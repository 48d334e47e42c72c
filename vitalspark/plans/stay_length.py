"""Stay length predicted from the first day of vital signs.

A ridge regression of log hours on a few clamped medians. Its normal equations are sums over
stays, so the model for one stay is solved from the totals less the sums of the stay's own
person: every prediction comes from all closed stays of all other persons, after one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_DAY, seconds_between
from vitalspark.operators.joins import join_adaptive, join_small
from vitalspark.plans.vitals import labelled_numerics
from vitalspark.sources.warehouse import Warehouse, open_warehouse

#: Usual adult level and spread of each measurement. Medians are taken relative to them and
#: clamped to three spreads, so a device's error code weighs no more than a very ill patient.
USUAL_LEVELS = {"HR": (80.0, 15.0), "SpO2": (96.0, 2.0), "RR": (16.0, 4.0), "ABPm": (85.0, 12.0), "ABPs": (120.0, 18.0)}

SHRINKAGE = 10.0
MIN_HOURS, MAX_HOURS = 24.0, 24.0 * 365 * 100


def first_day_features(wh: Warehouse) -> DataFrame:
    """Stays of over a day with their person, length (NULL while open) and an input vector: a
    constant and one clamped median per measurement, 0 where there is none."""
    begin, end = F.unix_micros("data_begin"), F.unix_micros("data_end")
    stays = wh.stays.where(F.col("data_begin").isNotNull()
                           & (F.col("data_end").isNull() | (end > begin + MICROS_PER_DAY))).select(
        "patient_id", "data_begin",
        F.struct("lifetime_id", F.when(F.col("lifetime_id").isNull(), F.col("patient_id"))).alias("person"),
        (seconds_between(F.col("data_end"), F.col("data_begin")) / 3600).alias("actual_hours"))
    values = join_small(labelled_numerics(wh, sub_labels=list(USUAL_LEVELS)), stays.select("patient_id", "data_begin"), "patient_id")
    age = F.unix_micros("ts") - begin
    medians = values.where((age >= 0) & (age < MICROS_PER_DAY)).groupBy("patient_id").agg(
        *[F.percentile_approx(F.when(F.col("sub_label") == s, F.col("value").cast("double")), 0.5).alias(s)
          for s in USUAL_LEVELS])
    inputs = [F.coalesce(F.greatest(F.lit(-3.0), F.least(F.lit(3.0), (F.col(s) - usual) / spread)), F.lit(0.0))
              for s, (usual, spread) in USUAL_LEVELS.items()]
    return (stays.join(medians, "patient_id", "left")
            .select("patient_id", "person", "actual_hours", F.array(F.lit(1.0), *inputs).alias("x")))


def predict_stay_length(wh: Warehouse) -> DataFrame:
    """The prediction of :func:`stay_length_model` over any warehouse."""
    rows = first_day_features(wh)
    size = len(USUAL_LEVELS) + 1
    log_hours = F.log("actual_hours")
    products = [F.col("x")[i] * F.col("x")[j] for i in range(size) for j in range(size)]
    products += [F.col("x")[i] * log_hours for i in range(size)]
    closed = rows.where(F.col("actual_hours").isNotNull())
    own = closed.groupBy("person").agg(F.array(*[F.sum(p) for p in products]).alias("own"))
    total = np.array(own.agg(*[F.coalesce(F.sum(F.col("own")[k]), F.lit(0.0)) for k in range(len(products))]).first())
    penalty = np.diag([0.0] + [SHRINKAGE] * (size - 1))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others = total - np.array([np.zeros(len(total)) if o is None else o for o in batch["own"]]).reshape(-1, len(total))
            known = others[:, 0] > 0.5  # the first sum counts closed stays
            hours = np.full(len(batch), np.nan)
            if known.any():
                left = others[known, :size * size].reshape(-1, size, size) + penalty
                weights = np.linalg.solve(left, others[known, size * size:, None])[:, :, 0]
                log_length = (weights * np.stack(batch["x"][known].to_list())).sum(axis=1)
                hours[known] = np.exp(np.clip(log_length, np.log(MIN_HOURS), np.log(MAX_HOURS)))
            yield pd.DataFrame({"patient_id": batch["patient_id"], "actual_hours": batch["actual_hours"],
                                "predicted_hours": np.maximum(hours, MIN_HOURS)})

    solved = join_adaptive(rows, own, "person", "left").select("patient_id", "actual_hours", "x", "own").mapInPandas(
        solve, "patient_id string, actual_hours double, predicted_hours double")
    return solved.select("patient_id", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("actual_hours", "predicted_hours")])


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted total hours of every stay of over a day, learned from other persons' stays."""
    return predict_stay_length(open_warehouse(spark, data_dir))
