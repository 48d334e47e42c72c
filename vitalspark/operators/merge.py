"""Keyed merges into Parquet tables, partition by partition.

Plain Parquet has no MERGE statement, so a merge reads the partitions it touches - named as
literal values, so no others are read - combines their rows with the incoming ones and
replaces them. Every combine rule here (set union, greatest value, earliest/latest instant)
is idempotent and order-free, so replaying a batch - after a failure or on purpose - changes
nothing.

Replacing partitions is not atomic: a crash between deleting an old one and moving in the new
one would lose rows. The merged rows are therefore written to the shared folder first, and the
table's ``_pending`` file names them until the replacement is complete. The next merge into
the table starts by finishing what that file names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.sources.tables import read_file, read_table, stage, table_exists, unstage, write_file, write_table


def replace_partitions(rows: DataFrame, target: str, partition_col: str) -> None:
    """Replace the partitions of ``target`` that ``rows`` fall into, safe against crashes. Rows are
    brought together by partition before they are written, so that small partitions have one
    file; adaptive execution splits those too large for a task."""
    staged = stage(rows, "merge")
    files = staged.inputFiles()
    if files:
        write_file(rows.sparkSession, f"{target}/_pending", f"{partition_col}\n{files[0].rsplit('/', 1)[0]}")
        write_table(staged.hint("rebalance", partition_col), target, partition_by=[partition_col])
        write_file(rows.sparkSession, f"{target}/_pending", "")
        unstage(staged)


def finish_replacement(spark: SparkSession, target: str) -> None:
    """Complete a replacement that was cut off; without one nothing happens."""
    pending = read_file(spark, f"{target}/_pending")
    if pending:
        partition_col, folder = pending.split("\n")
        write_table(spark.read.parquet(folder), target, partition_by=[partition_col])
        write_file(spark, f"{target}/_pending", "")


def partitions_of(rows: DataFrame, partition_col: str) -> list:
    """The partitions that ``rows`` fall into: no more than the table has or gets."""
    return [row[0] for row in rows.select(partition_col).distinct().collect()]


def in_partitions(table: DataFrame, partition_col: str, values: list) -> DataFrame:
    """The rows of some partitions, as a filter that keeps all other files from being read."""
    inside = F.col(partition_col).isin([v for v in values if v is not None])
    return table.where(inside | F.col(partition_col).isNull() if None in values else inside)


def merge_partitions(incoming: DataFrame, target: str, partition_col: str,
                     combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``incoming`` into the table at ``target`` partitioned by ``partition_col``.

    ``combine`` receives the union of the touched partitions' rows and the incoming rows
    and returns the rows those partitions should hold (including ``partition_col``).
    """
    spark = incoming.sparkSession
    finish_replacement(spark, target)
    rows = incoming
    if table_exists(spark, target):
        current = in_partitions(read_table(spark, target, incoming.schema), partition_col,
                                partitions_of(incoming, partition_col))
        rows = current.unionByName(incoming.select(*current.columns))
    replace_partitions(combine(rows), target, partition_col)


def merge_distinct(incoming: DataFrame, target: str, partition_col: str) -> None:
    """Set union: every distinct row once."""
    merge_partitions(incoming, target, partition_col, lambda rows: rows.distinct())


def merge_greatest(incoming: DataFrame, target: str, keys: list[str], value: str,
                   partition_col: str) -> None:
    """Keyed upsert where a key keeps the greatest value seen (new keys are inserted)."""
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, partition_col).agg(F.max(value).alias(value))
    merge_partitions(incoming, target, partition_col, combine)


def merge_rows_by_key(incoming: DataFrame, target: str, key: str, partition_col: str,
                      reduce: Callable[[DataFrame], DataFrame],
                      partition_of: Callable[[DataFrame], DataFrame]) -> None:
    """Upsert of keyed rows whose partition may move (for example an episode whose begin,
    and so its day, moves earlier when an earlier row arrives).

    The partitions that hold incoming keys are looked up by the key column alone; only these
    and the partitions of the merged rows are read and replaced. ``reduce`` folds several rows
    of one key into one; ``partition_of`` adds the partition column to the reduced rows. A
    partition that all rows leave keeps one row with a NULL key, which takes no part in merges
    and which readers leave out (``keyed_rows``).
    """
    spark = incoming.sparkSession
    finish_replacement(spark, target)
    incoming = incoming.where(F.col(key).isNotNull())
    if not table_exists(spark, target):
        replace_partitions(partition_of(reduce(incoming)), target, partition_col)
        return
    table = read_table(spark, target, partition_of(reduce(incoming)).schema)
    keys = incoming.select(key).distinct()
    left = partitions_of(table.select(key, partition_col).join(keys, key, "left_semi"), partition_col)
    hits = in_partitions(table, partition_col, left).join(keys, key, "left_semi")
    merged = stage(partition_of(reduce(hits.drop(partition_col).unionByName(incoming))), "merged")
    touched = sorted({*left, *partitions_of(merged, partition_col)}, key=str)
    others = in_partitions(table, partition_col, touched).where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    emptied = spark.createDataFrame([(v,) for v in left], table.select(partition_col).schema)
    rows = others.unionByName(merged).unionByName(emptied, allowMissingColumns=True)
    replace_partitions(rows.select(*table.columns), target, partition_col)
    unstage(merged)


def keyed_rows(table: DataFrame, key: str) -> DataFrame:
    """The rows of a table kept by ``merge_rows_by_key``."""
    return table.where(F.col(key).isNotNull())
