"""Joins with a checked broadcast side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Session setting that bounds the bytes a job may broadcast.
BROADCAST_BYTES_SETTING = "vitalspark.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def row_bytes(df: DataFrame) -> Column:
    """Approximate size of a row in memory: texts and payloads by length, 16 bytes a column."""
    size = F.lit(16 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        kind, column = field.dataType.typeName(), F.col(f"`{field.name}`")
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(column), F.lit(0))
        elif kind in ("array", "map", "struct"):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return size


def fits_broadcast(small: DataFrame, max_bytes: int | None = None) -> bool:
    """Measure the small side (a cheap job over a small table) and compare with the limit."""
    limit = broadcast_limit(small) if max_bytes is None else max_bytes
    return (small.agg(F.sum(row_bytes(small))).first()[0] or 0) <= limit


def join_small(big: DataFrame, small: DataFrame, on: str | list[str] | Column,
               how: str = "inner", max_bytes: int | None = None) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is broadcast only after its size is checked against the limit, so
    the big side is joined in place without a shuffle. Beyond the limit the join falls back
    to a shuffled join, where adaptive execution splits skewed keys.
    """
    if fits_broadcast(small, max_bytes):
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_adaptive(big: DataFrame, derived: DataFrame, on: str | list[str] | Column,
                  how: str = "inner") -> DataFrame:
    """Join with a side derived from ``big`` itself (one row per key and time bucket).

    Its size is only known once computed, so no count is taken up front: adaptive execution
    measures the materialised side and switches to a broadcast join when it is small,
    otherwise the two sides are joined on their shared hash partitioning.
    """
    return big.join(derived, on, how)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group key is a group too).

    The right side's keys are renamed for the join and dropped after it; the planner still
    sees equi-join keys, so hash partitioning and adaptive broadcast apply as usual.
    """
    renamed = right
    cond = F.lit(True)
    for i, k in enumerate(keys):
        alias = f"_rk{i}_{k}"
        renamed = renamed.withColumnRenamed(k, alias)
        cond = cond & left[k].eqNullSafe(renamed[alias])
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_rk{i}_{k}" for i, k in enumerate(keys)])
