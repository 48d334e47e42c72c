"""Ordered-sequence operators: neighbours, runs, trailing windows and interval unions.

A per-patient (or per-channel) sequence can be as large as a third of a table, so these
operators never put one whole sequence into one window partition. Rows are partitioned by
key *and* a time bucket (an hour by default); sequence facts that cross a bucket edge are
carried by a small table with one row per (key, bucket), joined back after its own
window. Every result is exact: bucketing changes only how the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_HOUR

BUCKET = "_bucket"

#: Rows that a task sorts or aggregates together, about: its memory then stays the same however large the table.
TASK_ROWS = 1_000_000


def hour_bucket(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


GROUP = "_gk"


def _grouped(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the group key as one struct column: struct equality treats NULL fields as equal,
    so a NULL key is a group, and joins on it stay plain equi-joins whose hash
    partitioning is shared with the windows and aggregations on the same column."""
    return df if GROUP in df.columns else df.withColumn(GROUP, F.struct(*keys))


def tasks_for(df: DataFrame, rows: int) -> list[int]:
    """The number of partitions for ``rows`` rows, as first argument of a repartitioning; none where
    every core gets less than ``TASK_ROWS``, since adaptive execution deals small inputs well."""
    tasks = -(-rows // TASK_ROWS)
    return [tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []


def partition_for_sequences(df: DataFrame, keys: list[str], order_col: str, rows: int = 0,
                            bucket: Column | None = None) -> DataFrame:
    """Add the group and bucket columns (hours without ``bucket``) and hash-partition on them, so an
    aggregation grouped by (group, bucket, ...) and the sequence windows that follow share one shuffle.
    With ``rows``, the size of ``df``, large inputs get more partitions."""
    return (_grouped(df, keys).withColumn(BUCKET, hour_bucket(order_col) if bucket is None else bucket)
            .repartition(*tasks_for(df, rows), GROUP, BUCKET))


def with_neighbors(df: DataFrame, keys: list[str], order_col: str, cols: list[str],
                   previous: bool = True, following: bool = False,
                   bucket: Column | None = None, tie_cols: list[str] | None = None) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>`` for ``order_col`` and ``cols``: the values of the
    neighbouring row in ``order_col`` (then ``tie_cols``, then ``cols``) order within each
    key, across bucket edges.

    Rows are shuffled once, on (key, bucket), for the windows. The first and last row of
    every bucket come from a separate aggregation of the input with map-side partial
    aggregation, so only one row per (key, bucket) and map task crosses the network for
    them; they are joined back on the windows' partitioning. ``order_col`` must not be
    NULL; rows equal on all carried fields are interchangeable.
    """
    ties = list(tie_cols or [])
    fields = [order_col] + ties + [c for c in cols if c != order_col and c not in ties]
    b = _grouped(df, keys)
    if bucket is not None or BUCKET not in b.columns:
        b = b.withColumn(BUCKET, bucket if bucket is not None else hour_bucket(order_col))

    if len(fields) == 1:
        first, last = F.min(order_col), F.max(order_col)
    else:
        first, last = F.min(F.struct(*fields)), F.max(F.struct(*fields))
    edges = b.groupBy(GROUP, BUCKET).agg(first.alias("_first"), last.alias("_last"))
    wb = Window.partitionBy(GROUP).orderBy(BUCKET)
    edges = edges.select(GROUP, BUCKET, F.lag("_last").over(wb).alias("_before"),
                         F.lead("_first").over(wb).alias("_after"))

    def edge_field(side: str, f: str) -> Column:
        return F.col(side) if len(fields) == 1 else F.col(f"{side}.{f}")

    w = Window.partitionBy(GROUP, BUCKET).orderBy(*fields)
    inner = []
    if previous:
        inner += [F.lag(f).over(w).alias(f"_p_{f}") for f in fields]
    if following:
        inner += [F.lead(f).over(w).alias(f"_n_{f}") for f in fields]
    b = b.select("*", *inner).join(edges, [GROUP, BUCKET], "left")
    is_first = F.col(f"_p_{order_col}").isNull()
    is_last = F.col(f"_n_{order_col}").isNull()
    outer = []
    for f in fields:
        if previous:
            outer.append(F.when(is_first, edge_field("_before", f)).otherwise(F.col(f"_p_{f}"))
                         .alias(f"prev_{f}"))
        if following:
            outer.append(F.when(is_last, edge_field("_after", f)).otherwise(F.col(f"_n_{f}"))
                         .alias(f"next_{f}"))
    helpers = [f"_p_{f}" for f in fields] + [f"_n_{f}" for f in fields] + ["_before", "_after"]
    kept = [c for c in b.columns if c not in helpers and c not in {f"prev_{f}" for f in fields}
            and c not in {f"next_{f}" for f in fields}]
    return b.select(*kept, *outer)


def number_runs(df: DataFrame, keys: list[str], order_col: str, starts: str,
                run_col: str = "run_id") -> DataFrame:
    """Number runs within each key: a run begins at every row whose ``starts`` flag is true.

    ``df`` must carry the bucket column of :func:`with_neighbors`. Rows tied on
    ``order_col`` share a run id. A run can span any number of buckets; its id is the
    count of run starts up to and including its first row.
    """
    flag = F.col(starts).cast("long")
    df = _grouped(df, keys)
    w = (Window.partitionBy(GROUP, BUCKET).orderBy(order_col)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local", F.sum(flag).over(w))
    counts = local.groupBy(GROUP, BUCKET).agg(F.sum(flag).alias("_n"))
    before = (Window.partitionBy(GROUP).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(GROUP, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = local.join(offsets, [GROUP, BUCKET], "left")
    return out.withColumn(run_col, F.col("_offset") + F.col("_local")).drop("_offset", "_local")


def nearest_event(rows: DataFrame, events: DataFrame, keys: list[str], at: str, event_ts: str,
                  following: bool = False) -> DataFrame:
    """Add to each row, as struct ``event``, the latest event of its key at or before ``at``, or
    with ``following`` the earliest one after it, however far away; NULL if there is none.

    ``events`` holds ``keys``, ``event_ts`` and any carried columns; of events at one instant
    the greatest (earliest search: smallest) by those columns is taken. Rows and events
    meet in their own hour; the nearest event of other hours comes from a table with one row
    per (key, hour), so no key's whole history is in one task.
    """
    carried = [event_ts] + [c for c in events.columns if c not in keys and c != event_ts]
    left = _grouped(rows, keys).select(
        GROUP, F.unix_micros(at).alias("_t"), hour_bucket(at).alias(BUCKET), F.struct(*rows.columns).alias("_row"))
    right = _grouped(events, keys).select(
        GROUP, F.unix_micros(event_ts).alias("_t"), hour_bucket(event_ts).alias(BUCKET),
        F.struct(*carried).alias("_event"))
    both = left.unionByName(right, allowMissingColumns=True)
    pick = F.min if following else F.max

    def towards(column: str) -> Column:
        return F.col(column).desc() if following else F.col(column).asc()

    here = (Window.partitionBy(GROUP, BUCKET).orderBy(towards("_t"))
            .rangeBetween(Window.unboundedPreceding, -1 if following else Window.currentRow))
    beyond = (Window.partitionBy(GROUP).orderBy(towards(BUCKET))
              .rowsBetween(Window.unboundedPreceding, -1))
    hours = both.groupBy(GROUP, BUCKET).agg(pick("_event").alias("_best"))
    hours = hours.select(GROUP, BUCKET, pick("_best").over(beyond).alias("_beyond"))
    found = (both.withColumn("_here", pick("_event").over(here)).where(F.col("_row").isNotNull())
             .join(hours, [GROUP, BUCKET], "left"))
    return found.select("_row.*", F.coalesce("_here", "_beyond").alias("event"))


def trailing_window(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                    span_micros: int, bucket_micros: int = MICROS_PER_HOUR,
                    greatest_per_instant: bool = False) -> DataFrame:
    """For each row, count and mean of ``value_col`` over rows of its key with
    ``order_col`` in ``(t - span, t]``.

    Each row is placed in its own time bucket and, when it lies within ``span`` of the next
    bucket, copied there as context, so every bucket holds all rows its windows look at.
    With ``greatest_per_instant`` rows sharing a key and instant are first reduced to one
    row with their greatest value; that reduction runs on the window's own (key, bucket)
    partitioning, so the rows are shuffled once for both.
    """
    if span_micros > bucket_micros:
        bucket_micros = span_micros
    t = F.unix_micros(order_col)
    own = F.floor(t / F.lit(bucket_micros)).cast("long")
    next_start = (own + 1) * F.lit(bucket_micros)
    placed = df.withColumn("_t", t).withColumn(
        "_placement",
        F.when(next_start - F.col("_t") < F.lit(span_micros),
               F.array(F.struct(own.alias("b"), F.lit(False).alias("ctx")),
                       F.struct((own + 1).alias("b"), F.lit(True).alias("ctx"))))
        .otherwise(F.array(F.struct(own.alias("b"), F.lit(False).alias("ctx")))))
    placed = (placed.withColumn("_p", F.explode("_placement"))
              .withColumn(BUCKET, F.col("_p.b")).withColumn("_ctx", F.col("_p.ctx"))
              .drop("_placement", "_p"))
    if greatest_per_instant:
        placed = (placed.repartition(*keys, BUCKET)
                  .groupBy(*keys, BUCKET, order_col, "_t", "_ctx")
                  .agg(F.max(value_col).alias(value_col)))
    w = (Window.partitionBy(*keys, BUCKET).orderBy("_t")
         .rangeBetween(-(span_micros - 1), Window.currentRow))
    return (placed.withColumn("n_window", F.count(value_col).over(w))
            .withColumn("mean_window", F.avg(value_col).over(w))
            .where(~F.col("_ctx"))
            .drop("_ctx", "_t", BUCKET))


def union_length(intervals: DataFrame, keys: list[str], start: str, end: str,
                 bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Total length in seconds of the union of ``[start, end)`` intervals per key.

    Intervals are cut at bucket edges; the union inside each (key, bucket) is found with a
    running maximum of ends, and the per-bucket lengths add up exactly.
    """
    s, e = F.unix_micros(start), F.unix_micros(end)
    width = F.lit(bucket_micros)
    cut = intervals.where(e > s).select(
        *keys, s.alias("_s"), e.alias("_e"),
        F.explode(F.sequence(F.floor(s / width), F.floor((e - 1) / width))).alias(BUCKET))
    cut = cut.select(*keys, BUCKET,
                     F.greatest(F.col("_s"), F.col(BUCKET) * width).alias("_s"),
                     F.least(F.col("_e"), (F.col(BUCKET) + 1) * width).alias("_e"))
    w = Window.partitionBy(*keys, BUCKET).orderBy("_s", "_e")
    reach = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = cut.withColumn("_new", (reach.isNull() | (F.col("_s") > reach)).cast("long"))
    flagged = flagged.withColumn("_island", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    islands = flagged.groupBy(*keys, BUCKET, "_island").agg(
        (F.max("_e") - F.min("_s")).alias("_len"))
    return islands.groupBy(*keys).agg((F.sum("_len") / F.lit(1e6)).alias("covered_seconds"))


def interval_gaps(intervals: DataFrame, keys: list[str], start: str, end: str,
                  min_gap_micros: int, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Gaps longer than ``min_gap_micros`` in the union of ``[start, end)`` intervals per key.

    Intervals are placed in the bucket of their start. Inside each (key, bucket) a running
    maximum of earlier ends gives the reach before each interval; the reach of all earlier
    buckets comes from a small table of per-bucket maximum ends (partially aggregated, then a
    running maximum over each key's buckets). An interval that starts more than the threshold
    after the reach opens a gap; overlapping and repeated intervals never do, so every gap
    is reported once. Returns ``keys``, ``gap_begin``, ``gap_end`` (timestamps) and
    ``gap_seconds``.
    """
    s, e = F.unix_micros(start), F.unix_micros(end)
    spans = _grouped(intervals.where(e > s), keys).select(
        *keys, GROUP, s.alias("_s"), e.alias("_e"),
        F.floor(s / F.lit(bucket_micros)).cast("long").alias(BUCKET))
    per_bucket = spans.groupBy(GROUP, BUCKET).agg(F.max("_e").alias("_bucket_reach"))
    earlier = (Window.partitionBy(GROUP).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(GROUP, BUCKET, F.max("_bucket_reach").over(earlier).alias("_carry"))
    w = (Window.partitionBy(GROUP, BUCKET).orderBy("_s", "_e")
         .rowsBetween(Window.unboundedPreceding, -1))
    reached = (spans.withColumn("_within", F.max("_e").over(w))
               .join(carry, [GROUP, BUCKET], "left")
               .withColumn("_reach", F.greatest("_within", "_carry")))
    gap = F.col("_s") - F.col("_reach")
    return (reached.where(F.col("_reach").isNotNull() & (gap > F.lit(min_gap_micros)))
            .select(*keys, F.timestamp_micros("_reach").alias("gap_begin"),
                    F.timestamp_micros("_s").alias("gap_end"), (gap / F.lit(1e6)).alias("gap_seconds")))
