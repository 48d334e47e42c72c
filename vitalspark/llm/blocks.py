"""Compare the members of groups with each other when a group may hold a third of all rows.

A group of up to ``size`` rows is one comparison. A larger one is cut into blocks, and every
pair of blocks is a comparison of its own, so no task ever holds more than two blocks and no
pair of rows is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """``rows`` with ``block``, ``low`` and ``high``: rows of one ``key`` with equal (``low``,
    ``high``) are to be compared, within one block if these two are equal, else between them.
    ``member`` tells the rows of a group apart."""
    hot = (rows.groupBy(key).count().where(F.col("count") > size)
           .select(F.col(key).alias("_key"), F.ceil(F.col("count") / size).alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    return (rows.join(hot, F.col(key) == F.col("_key"), "left")
            .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_key", "_blocks", "_other"))
