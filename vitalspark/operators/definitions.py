"""Matching facts with the signal definitions that name them.

Facts refer to a definition table by id alone, and definitions are re-stamped over time.
Two matching rules exist:

* **Window rule** - a fact pairs with every definition of its id stamped inside the query
  window (or slice). A fact whose id has no definition there disappears; one with *k*
  gives *k* rows. This is how the warehouse's own readers behave.
* **As-of rule** - a fact takes the single definition in force at its time: the latest
  stamp at or before it, however old. Ties on a stamp go to the greatest tie columns.

Definition tables are small (one row per signal and stamp), so both rules are planned as
broadcast joins behind a size check; the fact side is never shuffled for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_DAY, Instant, in_window, slice_bounds, slice_index
from vitalspark.operators.joins import broadcast_limit, join_small, row_bytes


def stamped_in(defs: DataFrame, begin: Instant | None, end: Instant | None) -> DataFrame:
    """Definitions whose stamp lies in ``[begin, end)``."""
    return defs.where(in_window("ts", begin, end))


def join_window_definitions(values: DataFrame, defs: DataFrame, id_col: str,
                            begin: Instant | None, end: Instant | None,
                            def_cols: list[str]) -> DataFrame:
    """Window rule: pair each fact with every definition of its id stamped in the window."""
    window_defs = stamped_in(defs, begin, end).select(id_col, *def_cols)
    return join_small(values, window_defs, id_col, "inner")


def join_slice_definitions(values: DataFrame, defs: DataFrame, id_col: str,
                           begin: Instant, end: Instant, interval: dt.timedelta,
                           def_cols: list[str], clip: bool = True) -> DataFrame:
    """Window rule applied per time slice, in one plan.

    Facts and definitions both get the index of the fixed-width slice (anchored at
    ``begin``) that holds them, and the join key is ``(id, slice)``: a fact sees only the
    definitions stamped in its own slice. With ``clip`` the range ends at ``end``;
    otherwise the last slice keeps its full width.
    """
    if interval <= dt.timedelta(0):
        raise ValueError("slice interval must be positive")
    stop = end if clip else slice_bounds(begin, end, interval, clip=False)[-1][1]
    sliced_values = (values.where(in_window("ts", begin, stop))
                     .withColumn("_slice", slice_index("ts", begin, interval)))
    sliced_defs = (stamped_in(defs, begin, stop)
                   .select(id_col, slice_index("ts", begin, interval).alias("_slice"), *def_cols))
    return join_small(sliced_values, sliced_defs, [id_col, "_slice"], "inner").drop("_slice")


def definitions_in_force(defs: DataFrame, id_col: str, tie_cols: list[str],
                         carry_cols: list[str] | None = None) -> DataFrame:
    """Validity ranges of definitions: one row per (id, stamp) with the winning definition.

    At one stamp the row with the greatest ``tie_cols`` (in order, NULL smallest) wins,
    then the greatest ``carry_cols``. ``valid_from`` is the stamp and ``valid_to`` the next
    stamp of the same id (NULL for the latest). Exact repeats collapse.
    """
    cols = list(tie_cols) + [c for c in (carry_cols or []) if c not in tie_cols]
    winners = (defs.where(F.col(id_col).isNotNull() & F.col("ts").isNotNull())
               .groupBy(id_col, "ts")
               .agg(F.max(F.struct(*cols)).alias("_def")))
    by_id = Window.partitionBy(id_col).orderBy("ts")
    return winners.select(
        id_col,
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(by_id).alias("valid_to"),
        *[F.col(f"_def.{c}").alias(c) for c in cols],
    )


def range_bytes_bound(defs: DataFrame, id_col: str) -> int:
    """Upper bound on the size of the day-cut validity ranges of ``defs``, from one aggregate.

    Each id contributes at most (days between the first and last stamp of the table) plus
    (its number of stamps) day rows, so ids x span + rows bounds the rows of the cut table,
    and none is wider than the widest definition.
    """
    row = defs.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(id_col).alias("ids"),
                   F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi"),
                   F.max(row_bytes(defs)).alias("width")).first()
    if not row["n"]:
        return 0
    span_days = (row["hi"] - row["lo"]) // MICROS_PER_DAY + 1
    return int(row["ids"] * span_days + row["n"]) * row["width"]


def attach_definition_asof(values: DataFrame, defs: DataFrame, id_col: str,
                           tie_cols: list[str], carry_cols: list[str] | None = None,
                           keep_unmatched: bool = False) -> DataFrame:
    """As-of rule: give each fact the definition in force at its ``ts``.

    The validity ranges are cut into UTC days, so the fact side joins on ``(id, day)``
    with a range condition and meets at most a couple of candidate ranges; the open range
    after the latest stamp of each id is a second join on id alone (one row per id). Both
    sides are broadcast when a bound on their size (one aggregate over the definition
    table) is within the limit, so the facts stream through without a shuffle and without
    pairing with every definition of their id; otherwise both joins are shuffled on id.

    Facts without a definition at or before them are dropped unless ``keep_unmatched``,
    in which case the definition columns are NULL.
    """
    ranges = definitions_in_force(defs, id_col, tie_cols, carry_cols)
    def_cols = [c for c in ranges.columns if c not in (id_col, "valid_from", "valid_to")]
    payload = F.struct(*def_cols).alias("_d")

    last_micro = F.timestamp_micros(F.unix_micros("valid_to") - 1)
    bounded = ranges.select(
        F.col(id_col).alias("_id"),
        F.explode(F.sequence(F.to_date("valid_from"),
                             F.to_date(F.coalesce(last_micro, F.col("valid_from"))))).alias("_day"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        payload,
    )
    latest = ranges.where(F.col("valid_to").isNull()).select(
        F.col(id_col).alias("_lid"), F.col("valid_from").alias("_lfrom"),
        F.struct(*def_cols).alias("_ld"))

    if range_bytes_bound(defs, id_col) <= broadcast_limit(defs):
        bounded, latest = F.broadcast(bounded), F.broadcast(latest)
    keyed = values.withColumn("_vday", F.to_date("ts"))
    cond: Column = ((keyed[id_col] == bounded["_id"]) & (keyed["_vday"] == bounded["_day"])
                    & (keyed["ts"] >= bounded["_from"])
                    & (bounded["_to"].isNull() | (keyed["ts"] < bounded["_to"])))
    step = keyed.join(bounded, cond, "left").drop("_id", "_day", "_from", "_to")
    cond2 = (step[id_col] == latest["_lid"]) & (step["ts"] >= latest["_lfrom"])
    step = step.join(latest, cond2, "left")
    chosen = F.coalesce(F.col("_d"), F.col("_ld"))
    out = step.withColumn("_chosen", chosen).drop("_d", "_ld", "_lid", "_lfrom", "_vday")
    if not keep_unmatched:
        out = out.where(F.col("_chosen").isNotNull())
    clashing = [c for c in def_cols if c in values.columns]
    out = out.drop(*clashing)
    return out.select(*[c for c in out.columns if c != "_chosen"],
                      *[F.col(f"_chosen.{c}").alias(c) for c in def_cols])


def numeric_definitions_asof(values: DataFrame, defs: DataFrame) -> DataFrame:
    """Numeric facts labelled as of their time (tie on a stamp: greatest sub_label, then label)."""
    return attach_definition_asof(values, defs, "numeric_id", ["sub_label", "label"])


def enum_definitions_asof(values: DataFrame, defs: DataFrame) -> DataFrame:
    """Categorical facts labelled as of their time (tie on a stamp: greatest label)."""
    return attach_definition_asof(values, defs, "enum_id", ["label"])


def wave_definitions_asof(chunks: DataFrame, defs: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Wave chunks with label, period and calibration as of their start (tie: greatest label)."""
    return attach_definition_asof(
        chunks, defs, "wave_id", ["label"],
        ["period_ms", "abs_upper", "abs_lower", "scaled_upper", "scaled_lower"],
        keep_unmatched=keep_unmatched)


def wave_definitions_at_latest_stamp(chunks: DataFrame, defs: DataFrame) -> DataFrame:
    """Wave chunks paired with every distinct definition of their wave at the latest stamp at or
    before their start. A channel calibrated twice at one stamp gives two rows per chunk."""
    columns = ["label", "period_ms", "abs_upper", "abs_lower", "scaled_upper", "scaled_lower"]
    stamped = defs.groupBy("wave_id", "ts").agg(F.collect_set(F.struct(*columns)).alias("_stamped"))
    matched = attach_definition_asof(chunks, stamped, "wave_id", ["_stamped"])
    return matched.select(*chunks.columns, F.inline("_stamped"))


def definition_validity(defs: DataFrame, id_col: str, label_cols: list[str]) -> DataFrame:
    """Validity of every distinct definition row, and whether its labels changed.

    ``valid_to`` is the next greater stamp of the same id. ``changed`` is true when the row's
    labels (NULL-safe, case and blank sensitive) match no row of the id at the previous stamp.
    """
    distinct = defs.select("ts", id_col, *label_cols).distinct()
    stamps = distinct.select(id_col, "ts").distinct()
    by_id = Window.partitionBy(id_col).orderBy("ts")
    stamps = stamps.select(id_col, "ts", F.lag("ts").over(by_id).alias("_prev"),
                           F.lead("ts").over(by_id).alias("valid_to"))
    rows = distinct.join(stamps, [id_col, "ts"], "inner")
    previous = distinct.select(F.col(id_col).alias("_pid"), F.col("ts").alias("_pts"),
                               *[F.col(c).alias(f"_p_{c}") for c in label_cols])
    same = (F.col(id_col) == F.col("_pid")) & (F.col("_prev") == F.col("_pts"))
    for c in label_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    unchanged = rows.join(previous, same, "left_semi").withColumn("changed", F.lit(False))
    other = rows.join(previous, same, "left_anti").withColumn("changed", F.col("_prev").isNotNull())
    return unchanged.unionByName(other).select(
        id_col, F.col("ts").alias("valid_from"), "valid_to", *label_cols, "changed")
