"""Mix sources to target shares by Pareto order sampling.

A document of average length is to appear ``target / size of its source`` times. The whole part of
that number is certain for all documents of the source; the rest is an inclusion probability,
whose odds grow with a document's length: a long text is worth a repeat more than a stub.
Documents are ranked by random odds ``u / (1 - u)`` divided by inclusion odds, and the first
ones are taken until the words still missing from the source's target are filled. Ranks come
from a hash of the row and a seed, so reruns agree.

No source is sorted as a whole: words are first summed per source and rank interval, with
partial sums on the map side, and only the interval in which a source's target is reached is
ranked row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.llm.columns import set_aside
from vitalspark.sources.tables import stage


def word_count(text: Column) -> Column:
    """Number of words between blanks, tabs and line ends; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``sizes(source, source_size)``, one row per source, with the source's ``target`` size and its other columns.

    Sources take the ``weights`` in turn, in order of their names (NULL last), and share
    ``volume`` times the total size by weight. No target exceeds ``most`` times its source:
    what is over goes to the others by weight until none is above.
    """
    # A source is cut off at its limit before another one if its limit is lower for its weight.
    # In that order, the sources up to the last for which the rest shared out exceeds its limit
    # get their limit, and the others share what then remains.
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                             F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("_w", w).withColumn("_limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    rows = (rows.withColumn("_rest", volume * F.sum("source_size").over(whole)
                            - F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_limit"))
            .withColumn("_share", F.col("_rest") / F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_full", F.col("_share") * F.col("_w") >= F.col("_limit")))
    rows = rows.withColumn("_nth", F.row_number().over(order))
    level = F.min(F.when(~F.col("_full"), F.struct("_nth", "_share"))).over(whole)
    return rows.withColumn("_level", level["_share"]).select(
        *sizes.columns,
        F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_level") * F.col("_w")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5,
        most: float = 2.0, seed: int = 7, intervals: int = 1 << 16, length_power: float = 0.5) -> DataFrame:
    """``docs(doc_id, text, source)`` with ``size`` (words), ``source_size``, ``target``,
    ``copies`` (how often the mix takes the document) and the ``row_hash`` it was ranked by.

    The odds of a further copy grow with the ``length_power`` of a document's size (0: all alike).
    A source's taken words miss its target by at most half the size of the document at which
    the target is reached. NULL and empty texts have size 0 and their copies add no words;
    NULL is a source of its own. Equal rows are taken or left one by one. Columns of ``docs``
    other than the three are not read.
    """
    rows = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             F.xxhash64("doc_id", "source", "text", F.lit(seed)).alias("row_hash")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("_mean"))
    targets = source_targets(sizes, weights, volume, most)
    targets = targets.withColumn("_times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                 .otherwise(0.0)).withColumn("_p", F.col("_times") - F.floor("_times"))
    u = (F.shiftrightunsigned("row_hash", 11) + 0.5) / float(1 << 53)
    inclusion = F.col("_p") / (1 - F.col("_p")) * F.pow(F.greatest("size", F.lit(1)) / F.col("_mean"), F.lit(length_power))
    odds = u / (1 - u) / inclusion
    ranked = (rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source").withColumn("_odds", F.when(F.col("_p") > 0, odds))
              .withColumn("_interval", F.floor(F.col("_odds") / (1 + F.col("_odds")) * intervals)))

    key = ["source", "_interval"]
    filled = Window.partitionBy("source").orderBy("_interval").rowsBetween(Window.unboundedPreceding, -1)
    sums = (ranked.where(F.col("_p") > 0).groupBy(*key)
            .agg(F.sum("size").alias("_words"), F.first("source_size").alias("_all"), F.first("_p").alias("_part"))
            .withColumn("_before", F.coalesce(F.sum("_words").over(filled), F.lit(0)))
            .withColumn("_missing", F.col("_all") * F.col("_part") - F.col("_before")))
    edge = sums.where((F.col("_missing") > 0) & (F.col("_missing") <= F.col("_words"))) \
        .select(F.col("source").alias("_source"), F.col("_interval").alias("_edge"), "_missing")
    ranked = ranked.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    at_edge = F.col("_interval") == F.col("_edge")
    inside = Window.partitionBy("source").orderBy("_odds", "row_hash").rowsBetween(Window.unboundedPreceding, 0)
    exact = (ranked.where(at_edge).withColumn("_upto", F.sum("size").over(inside))
             .withColumn("_more", (F.col("_upto") - F.col("size") / 2 <= F.col("_missing")).cast("int")).drop("_upto"))
    others = ranked.where(~F.coalesce(at_edge, F.lit(False))).withColumn(
        "_more", F.coalesce((F.col("_interval") < F.col("_edge")).cast("int"), F.lit(0)))
    return exact.unionByName(others).select(
        "doc_id", "source", "size", "source_size", "target", "row_hash",
        (F.floor("_times") + F.col("_more")).alias("copies"))


def take(docs: DataFrame, mixed: DataFrame, seed: int = 7) -> DataFrame:
    """``docs``, all columns, each row as often as ``mixed`` (the result of ``mix`` for the same
    rows and seed) takes it. Equal rows share their copies: the total stays the same."""
    copies = mixed.groupBy("row_hash").agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    rows, columns = set_aside(docs, "doc_id", "source", "text")
    own = rows.withColumn("row_hash", F.xxhash64("doc_id", "source", "text", F.lit(seed)))
    nth = F.row_number().over(Window.partitionBy("row_hash").orderBy("doc_id"))
    joined = own.join(copies.where(F.col("_copies") > 0), "row_hash")
    single = joined.where(F.col("_rows") == 1).withColumn("_times", F.col("_copies"))
    equal = joined.where(F.col("_rows") > 1).withColumn("_nth", nth).withColumn(
        "_times", F.floor((F.col("_copies") + F.col("_rows") - F.col("_nth")) / F.col("_rows"))).drop("_nth")
    return (single.unionByName(equal).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times").cast("int"))))
            .select(*columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources, half as large again, takes from each document."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
