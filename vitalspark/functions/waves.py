"""Column expressions that decode packed waveform chunks.

A chunk payload is a run of signed 16-bit little-endian raw samples. Decoding stays in
built-in expressions (whole-stage code generation, no Python worker): the payload is
turned into one hex word per sample, each word is read as an integer, and the sign and
byte order are restored by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_count(samples: Column) -> Column:
    """Number of whole 16-bit samples in a payload; an odd last byte is ignored."""
    return F.floor(F.octet_length(samples) / 2).cast("int")


def sample_words(samples: Column) -> Column:
    """The payload as an array of 4-hex-digit words, one per sample (odd last byte dropped)."""
    return F.regexp_extract_all(F.hex(samples), F.lit("([0-9A-F]{4})"), 1)


def word_to_int16(word: Column) -> Column:
    """A hex word of two little-endian bytes as a signed 16-bit integer."""
    big_endian = F.conv(word, 16, 10).cast("int")
    unsigned = (big_endian % 256) * 256 + F.floor(big_endian / 256).cast("int")
    return F.when(unsigned >= 32768, unsigned - 65536).otherwise(unsigned).cast("int")


def calibration_is_valid(abs_upper: Column, abs_lower: Column,
                         scaled_upper: Column, scaled_lower: Column) -> Column:
    """True when all four bounds are present, not NaN, and the raw range is not empty."""
    return (abs_upper.isNotNull() & abs_lower.isNotNull()
            & scaled_upper.isNotNull() & scaled_lower.isNotNull()
            & ~F.isnan(abs_upper) & ~F.isnan(abs_lower)
            & (scaled_upper != scaled_lower))


def calibration_slope(abs_upper: Column, abs_lower: Column,
                      scaled_upper: Column, scaled_lower: Column) -> Column:
    """``m = (abs_upper - abs_lower) / (scaled_upper - scaled_lower)``, or 1 (identity)."""
    valid = calibration_is_valid(abs_upper, abs_lower, scaled_upper, scaled_lower)
    slope = (abs_upper - abs_lower) / (scaled_upper.cast("double") - scaled_lower.cast("double"))
    return F.when(valid, slope).otherwise(F.lit(1.0))


def calibration_intercept(abs_upper: Column, abs_lower: Column,
                          scaled_upper: Column, scaled_lower: Column) -> Column:
    """``b = abs_upper - m * scaled_upper``, or 0 (identity)."""
    valid = calibration_is_valid(abs_upper, abs_lower, scaled_upper, scaled_lower)
    slope = calibration_slope(abs_upper, abs_lower, scaled_upper, scaled_lower)
    return F.when(valid, abs_upper - slope * scaled_upper.cast("double")).otherwise(F.lit(0.0))


def calibrate(raw: Column, slope: Column, intercept: Column) -> Column:
    """Physical value ``m * raw + b`` in single precision."""
    return (slope * raw.cast("double") + intercept).cast("float")


def sample_time(start: Column, index: Column, period_ms: Column) -> Column:
    """Instant of sample ``index`` (from 0): ``start + index * period_ms`` milliseconds, exact."""
    offset = index.cast("long") * period_ms.cast("long") * 1000
    return F.timestamp_micros(F.unix_micros(start) + offset)
