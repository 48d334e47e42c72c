"""Stays for publication, described so roughly that nobody can be told apart.

All stays start in one group. Every group is cut in two between two admission days or two
lengths of stay, where the smaller side keeps most persons, as long as enough persons are left on
both sides. Each round cuts all groups at once. Persons are first counted per group, day and
length, so a cut is chosen among days and hours, however many stays there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_HOUR
from vitalspark.sources.tables import stage, unstage
from vitalspark.sources.warehouse import Warehouse, open_warehouse


def best_cuts(rows: DataFrame, columns: list[str], persons: int) -> DataFrame:
    """``rows(group, person, *columns)`` to ``group``, ``axis`` and ``at``: which of the columns to cut a
    group by, and the greatest value on the lower side. Groups that can't be cut have no row.

    A person with rows on both sides counts on both: on the lower one from the least value on, on
    the upper one up to the greatest.
    """
    ends = [F.struct(F.lit(axis).alias("axis"), end(c).alias("at"), F.lit(int(end is F.min)).alias("enter"), F.lit(int(end is F.max)).alias("leave"))
            for axis, c in enumerate(columns) for end in (F.min, F.max)]
    places = (rows.groupBy("group", "person").agg(F.array(*ends).alias("ends")).select("group", F.inline("ends"))
              .groupBy("group", "axis", "at").agg(F.sum("enter").alias("enter"), F.sum("leave").alias("leave")))
    axis = Window.partitionBy("group", "axis").orderBy("at")
    lower = F.sum("enter").over(axis.rowsBetween(Window.unboundedPreceding, 0))
    upper = F.coalesce(F.sum("leave").over(axis.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    return (places.select("group", "axis", "at", F.least(lower, upper).alias("fewer")).where(F.col("fewer") >= persons)
            .groupBy("group").agg(F.max_by(F.struct("axis", "at"), F.struct("fewer", -F.col("axis"), -F.col("at"))).alias("cut"))
            .select("group", "cut.*"))


def indistinct_groups(rows: DataFrame, columns: list[str], persons: int) -> DataFrame:
    """``rows`` (``person``, whole numbers in ``columns``, and others) with the ``group`` of each: boxes that don't
    overlap, hold at least ``persons`` persons each, and can't be cut further. No rows if there are fewer persons."""
    rows = stage(rows.withColumns({"group": F.lit(""), "open": F.lit(True)}), "groups")
    if rows.select("person").distinct().limit(persons).count() < persons:
        return rows.drop("open").limit(0)
    while True:
        cuts = stage(best_cuts(rows.where("open"), columns, persons), "cuts")
        if cuts.isEmpty():
            return rows.drop("open")
        value = F.element_at(F.array(*[F.col(c).cast("long") for c in columns]), F.col("axis") + 1)
        side = F.when(value <= F.col("at"), "l").when(value > F.col("at"), "u").otherwise("")
        cut = stage(rows.join(cuts, "group", "left").withColumns({"group": F.concat("group", side), "open": F.col("at").isNotNull()})
                    .select(*rows.columns), "groups")
        unstage(rows)
        unstage(cuts)
        rows = cut


def cohort_stays(wh: Warehouse) -> DataFrame:
    """``patient_id``, ``person``, ``day`` (days since 1970, UTC) and ``hours`` of every stay with known times. Stays
    with the same lifetime id are one person's."""
    lifetime = F.when(F.trim("lifetime_id") != "", F.trim("lifetime_id"))
    return wh.stays.where(F.col("data_begin").isNotNull() & F.col("data_end").isNotNull()).select(
        "patient_id", F.struct(lifetime.alias("lifetime_id"), F.when(lifetime.isNull(), F.col("patient_id")).alias("stay")).alias("person"),
        F.unix_date(F.to_date("data_begin")).cast("long").alias("day"),
        F.floor((F.unix_micros("data_end") - F.unix_micros("data_begin")) / MICROS_PER_HOUR).alias("hours"))


def anonymous_cohort(spark: SparkSession, data_dir: str, persons: int = 5) -> DataFrame:
    """Every stay as the range of admission days and of lengths that it shares with at least ``persons``
    persons, and its number of alarms. Raises an error rather than release a smaller group."""
    wh = open_warehouse(spark, data_dir)
    rows = indistinct_groups(cohort_stays(wh), ["day", "hours"], persons)
    groups = rows.groupBy("group").agg(F.count_distinct("person").alias("persons"), *[
        f(c).alias(f"{c}_{end}") for c in ("day", "hours") for f, end in ((F.min, "from"), (F.max, "to"))])
    if not groups.where(F.col("persons") < persons).isEmpty():
        raise RuntimeError(f"a group has fewer than {persons} persons; nothing is released")
    alarms = (wh.alert_rows.where(F.col("alert_id").isNotNull()).select("patient_id", "alert_id").distinct()
              .groupBy("patient_id").agg(F.count("*").alias("alarms")))
    return rows.join(groups, "group").join(alarms, "patient_id", "left").select(
        *[F.date_from_unix_date(F.col(c).cast("int")).alias(c) for c in ("day_from", "day_to")],
        "hours_from", "hours_to", F.coalesce("alarms", F.lit(0)).alias("alarms"))
