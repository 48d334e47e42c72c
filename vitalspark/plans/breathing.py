"""Breathing rate from the pulse wave: breathing makes its baseline swing.

Samples are grouped by patient and minute, and each minute is compared with the swing of every
rate that a person can breathe at; the strongest one is the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_SECOND
from vitalspark.plans.wave_search import channel_samples
from vitalspark.sources.warehouse import open_warehouse

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
#: Breaths a minute that are told apart.
RATES = np.arange(6, 43)


def strongest_swing(seconds: np.ndarray, values: np.ndarray) -> int | None:
    """The rate of ``RATES`` whose swing is strongest in one minute; NULL if all values are equal."""
    if np.ptp(values) == 0:
        return None
    turns = np.exp(2j * np.pi / 60 * seconds)
    swing, total = turns ** RATES[0], []
    values = values - values.mean()
    for _ in RATES:
        total.append(abs(values @ swing))
        swing = swing * turns
    return int(RATES[np.argmax(total)])


def breathing_rates(samples: DataFrame, covered: int = 50) -> DataFrame:
    """``samples(patient_id, at, value)`` to a row per patient and minute with samples in at least
    ``covered`` of its seconds: ``patient_id``, ``minute``, ``samples`` and ``breaths``. Where samples
    overlap, the largest counts, once."""
    def rate(key: tuple, rows: pa.Table) -> pa.Table:
        at, value = rows["at"].to_numpy(), rows["value"].to_numpy()
        order = np.lexsort((value, at))
        last = np.append(np.diff(at[order]) > 0, True)
        at, value = at[order][last] - key[1].as_py() * MICROS_PER_MINUTE, value[order][last]
        whole = len(np.unique(at // MICROS_PER_SECOND)) >= covered
        return pa.table({"patient_id": pa.array([key[0].as_py()] * whole, pa.string()), "minute": pa.array([key[1].as_py()] * whole, pa.int64()),
                         "samples": pa.array([len(at)] * whole, pa.int64()),
                         "breaths": pa.array([strongest_swing(at / MICROS_PER_SECOND, value)] if whole else [], pa.int32())})

    minutes = samples.withColumn("minute", F.floor(F.col("at") / MICROS_PER_MINUTE)).groupBy("patient_id", "minute")
    found = minutes.applyInArrow(rate, "patient_id string, minute long, samples long, breaths int")
    return found.withColumn("minute", F.timestamp_micros(F.col("minute") * MICROS_PER_MINUTE))


def breathing_from_pleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaths a minute from the swing of the pulse wave's baseline."""
    return breathing_rates(channel_samples(open_warehouse(spark, data_dir), "Pleth"))
