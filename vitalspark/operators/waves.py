"""Waveform operators: unfold packed chunks into samples, resolve overlaps, align channels.

Chunks stay packed through filtering and the definition join; ``unfold_chunks`` is the
only step that multiplies rows (one per sample), and it runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.waves import (
    calibrate,
    calibration_intercept,
    calibration_slope,
    sample_time,
    sample_words,
    word_to_int16,
)
from vitalspark.operators.reshape import pivot_max
from vitalspark.operators.sequences import BUCKET, GROUP, partition_for_sequences

CALIBRATION = ["abs_upper", "abs_lower", "scaled_upper", "scaled_lower"]


def unfold_chunks(pairs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per sample of every chunk: ``ts``, ``raw`` and calibrated ``value``.

    ``pairs`` holds a chunk with its definition (``samples``, ``period_ms`` and the four
    calibration bounds). The slope and intercept are computed once per chunk, before the
    rows multiply. NULL, empty and one-byte payloads give no rows; an odd last byte is
    ignored. ``keep`` lists chunk columns carried to every sample (default patient and label).
    """
    keep = keep if keep is not None else ["patient_id", "label"]
    bounds = [F.col(c) for c in CALIBRATION]
    per_chunk = pairs.select(
        F.col("ts").alias("_start"), F.col("period_ms").alias("_period"),
        calibration_slope(*bounds).alias("_m"), calibration_intercept(*bounds).alias("_b"),
        *keep,
        F.posexplode(sample_words(F.col("samples"))).alias("_i", "_word"),
    )
    raw = word_to_int16(F.col("_word"))
    return per_chunk.select(
        sample_time(F.col("_start"), F.col("_i"), F.col("_period")).alias("ts"),
        *keep,
        raw.alias("raw"),
        calibrate(raw, F.col("_m"), F.col("_b")).alias("value"),
    )


def count_samples(chunks: DataFrame) -> int:
    """How many samples :func:`unfold_chunks` makes of ``chunks``, from the payloads' lengths alone."""
    return chunks.agg(F.sum(F.floor(F.octet_length("samples") / 2))).first()[0] or 0


def resolve_overlaps(samples: DataFrame, keys: list[str] | None = None,
                     sequence_keys: list[str] | None = None, rows: int = 0, bucket: Column | None = None) -> DataFrame:
    """One value per (patient, channel, instant): the greatest of overlapping samples.

    With ``sequence_keys`` the samples are hash-partitioned by those keys and the hour (or ``bucket``) first
    (the layout of :mod:`vitalspark.operators.sequences`), and resolved within it, so a
    sequence operator that follows needs no second shuffle of the samples; ``rows`` is then
    their number (:func:`count_samples`), by which they are spread over tasks.
    """
    keys = keys or ["patient_id", "label", "ts"]
    if sequence_keys is None:
        return samples.groupBy(*keys).agg(F.max("value").alias("value"))
    parted = partition_for_sequences(samples, sequence_keys, "ts", rows, bucket)
    return parted.groupBy(GROUP, BUCKET, *keys).agg(F.max("value").alias("value"))


def align_channels(samples: DataFrame, channels: list[str]) -> DataFrame:
    """Channels side by side on the union of their instants, one row per (patient, instant).

    Overlap resolution happens in the same aggregation, so the samples shuffle once.
    Gaps stay NULL; nothing is interpolated.
    """
    wide = pivot_max(samples, ["patient_id", "ts"], "label", "value", channels)
    return wide.select("ts", "patient_id", *[F.col(f"`{c}`").cast("float").alias(c) for c in channels])
