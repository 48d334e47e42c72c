"""Range joins and exact order statistics that stay bounded per task.

``bucketed_range_join`` pairs each left row with right rows of the same key whose instant
falls in a bounded interval around it. The interval is cut into fixed buckets, so the join
is an equi-join on (key, bucket) and every left row meets only the right rows of a couple of
buckets - never all rows of its key.

``exact_median`` finds the middle value of every group without sorting a whole group in one
task: approximate quantiles bound a narrow value range that must hold the middle ranks,
and only the rows inside that range are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.joins import join_adaptive


def bucketed_range_join(left: DataFrame, right: DataFrame, keys: list[str],
                        lo: Column, hi: Column, right_ts: str, bucket_micros: int,
                        how: str = "inner") -> DataFrame:
    """Pairs (left, right) with equal ``keys`` and ``lo <= right_ts <= hi``.

    ``lo`` and ``hi`` are timestamp expressions over ``left``; ``hi - lo`` should be of the
    order of ``bucket_micros``. Right columns other than the keys must not clash with
    left columns. A right row meets each left row at most once (in its own bucket).
    """
    width = F.lit(bucket_micros)
    lo_b = F.floor(F.unix_micros(lo) / width).cast("long")
    hi_b = F.floor(F.unix_micros(hi) / width).cast("long")
    spread = (left.withColumn("_lo", lo).withColumn("_hi", hi)
              .withColumn("_rb", F.explode(F.sequence(lo_b, hi_b))))
    placed = right.withColumn("_rb", F.floor(F.unix_micros(right_ts) / width).cast("long"))
    joined = spread.join(placed, [*keys, "_rb"], how)
    cond = (F.col(right_ts) >= F.col("_lo")) & (F.col(right_ts) <= F.col("_hi"))
    if how == "inner":
        joined = joined.where(cond)
    return joined.drop("_rb", "_lo", "_hi")


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    NULL values are ignored. Groups are summarised with ``percentile_approx`` (rank error at
    most n/accuracy); the rows between two quantiles that bracket the middle ranks, about
    4·n/accuracy per group, are then counted by value and ranked exactly, so a value that
    most rows share is one row of the ranking. Should a bracket miss (it cannot with
    Spark's guarantee, but it is checked), the group falls back to ranking all its rows.
    """
    margin = 3.0 / accuracy
    renamed = {k: f"_k{i}" for i, k in enumerate(keys)}
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"))
    stats = stats.select(*[F.col(k).alias(r) for k, r in renamed.items()], "_n",
                         F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    bounded = join_adaptive(vals, stats, _null_safe(renamed), "inner").drop(*renamed.values())
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    counts = bounded.groupBy(*keys).agg(
        F.sum(F.when(F.col("_v") < F.col("_lo"), 1).otherwise(0)).alias("_below"),
        F.sum(F.when(inside, 1).otherwise(0)).alias("_inside"))
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)
    counts = counts.select(*[F.col(k).alias(r) for k, r in renamed.items()], "_below", "_inside")
    cand = join_adaptive(bounded, counts, _null_safe(renamed), "inner").drop(*renamed.values())
    cand = cand.withColumn("_ok", (F.col("_below") <= k1) & (F.col("_below") + F.col("_inside") > k2))
    cand = cand.where(~F.col("_ok") | inside)
    values = cand.groupBy(*keys, "_v").agg(
        F.count(F.lit(1)).alias("_times"), F.first("_n").alias("_n"),
        F.first(F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))).alias("_base"))
    upto = F.sum("_times").over(Window.partitionBy(*keys).orderBy("_v")) + F.col("_base")
    values = values.withColumn("_upto", upto)

    def holds(rank: Column) -> Column:
        return ((F.col("_upto") > rank) & (F.col("_upto") - F.col("_times") <= rank)).cast("int")

    middle = values.withColumn("_w", holds(k1) + holds(k2)).where(F.col("_w") > 0)
    return middle.groupBy(*keys).agg((F.sum(F.col("_v") * F.col("_w")) / 2).alias(out))


def _null_safe(renamed: dict[str, str]) -> Column:
    cond = F.lit(True)
    for k, r in renamed.items():
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    return cond
