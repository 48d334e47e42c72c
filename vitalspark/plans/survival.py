"""How long patients stay free of severe alarms, by ward, as survival curves.

Stays end at different times, so a curve falls at each alarm by the share of the stays that were
still watched then. Stays are first counted by ward and duration; the running counts and products
go over days of duration, and one row a day carries on the totals of the others, so the largest
ward is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.functions.time import MICROS_PER_DAY
from vitalspark.plans.alerts import all_episodes
from vitalspark.sources.warehouse import Warehouse, open_warehouse


def observed_stays(wh: Warehouse, severity: str = "high") -> DataFrame:
    """``clinical_unit``, ``watched`` (microseconds from a stay's begin to its first alarm of a severity,
    or to its end) and ``event`` (whether it had one), one row per stay with known times. Open stays
    are watched up to the last alarm row."""
    latest = F.broadcast(wh.alert_rows.agg(F.max("ts").alias("latest")))
    stays = wh.stays.join(latest).select("patient_id", "clinical_unit", F.col("data_begin").alias("from"),
                                         F.coalesce("data_end", "latest").alias("to")).where(F.col("from") <= F.col("to"))
    severe = all_episodes(wh).where(F.col("severity") == severity).select(F.col("patient_id").alias("alarmed"), F.col("begin").alias("at"))
    inside = (F.col("patient_id") == F.col("alarmed")) & F.col("at").between(F.col("from"), F.col("to"))
    first = stays.join(severe, inside, "left").groupBy("patient_id", "clinical_unit", "from", "to").agg(F.min("at").alias("at"))
    return first.select("clinical_unit", (F.unix_micros(F.coalesce("at", "to")) - F.unix_micros("from")).alias("watched"),
                        F.col("at").isNotNull().alias("event"))


def survival_curves(stays: DataFrame) -> DataFrame:
    """``stays(clinical_unit, watched, event)`` to a row per unit and time with events, and one at 0:
    ``clinical_unit``, ``t_us``, ``at_risk``, ``events`` and ``survival``."""
    start = stays.select("clinical_unit", F.lit(0).cast("long").alias("t_us"), F.lit(0).alias("stays"), F.lit(0).alias("events"))
    times = (stays.select("clinical_unit", F.col("watched").alias("t_us"), F.lit(1).alias("stays"), F.col("event").cast("int").alias("events"))
             .union(start.distinct()).groupBy("clinical_unit", "t_us").agg(F.sum("stays").alias("stays"), F.sum("events").alias("events"))
             .withColumn("day", F.floor(F.col("t_us") / MICROS_PER_DAY)))
    days, day = Window.partitionBy("clinical_unit").orderBy("day"), Window.partitionBy("clinical_unit", "day").orderBy("t_us")
    later = times.groupBy("clinical_unit", "day").agg(F.sum("stays").alias("stays")).select(
        "clinical_unit", "day", F.coalesce(F.sum("stays").over(days.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("later"))
    risk = times.withColumn("rest", F.sum("stays").over(day.rowsBetween(0, Window.unboundedFollowing))) \
        .join(later, ["clinical_unit", "day"]).withColumn("at_risk", F.col("rest") + F.col("later")) \
        .where((F.col("events") > 0) | (F.col("t_us") == 0))
    stays_free = 1 - F.col("events") / F.col("at_risk")
    before = risk.groupBy("clinical_unit", "day").agg(F.product(stays_free).alias("free")).select(
        "clinical_unit", "day", F.coalesce(F.product("free").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("before"))
    return risk.withColumn("free", F.product(stays_free).over(day.rowsBetween(Window.unboundedPreceding, 0))) \
        .join(before, ["clinical_unit", "day"]) \
        .select("clinical_unit", "t_us", "at_risk", "events", (F.col("free") * F.col("before")).alias("survival"))


def time_to_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curves of the wards up to each stay's first severe alarm."""
    return survival_curves(observed_stays(open_warehouse(spark, data_dir)))


TIME_TO_ALARM_SQL = """
WITH e AS (SELECT max(patient_id) AS patient_id, min(ts) AS t, max(source) AS source, max(code) AS code
           FROM alert_rows WHERE alert_id IS NOT NULL GROUP BY alert_id),
h AS (SELECT e.patient_id, t FROM e WHERE (source, code) IN (SELECT (source, code) FROM alert_codes WHERE severity = 'high')),
s AS (SELECT patient_id, clinical_unit, data_begin AS b, coalesce(data_end, (SELECT max(ts) FROM alert_rows)) AS x FROM stays),
f AS (SELECT clinical_unit, b, x, (SELECT min(t) FROM h WHERE h.patient_id = s.patient_id AND t BETWEEN b AND x) AS t FROM s WHERE b <= x),
o AS (SELECT clinical_unit, epoch_us(coalesce(t, x)) - epoch_us(b) AS d, t IS NOT NULL AS event FROM f),
k AS (SELECT DISTINCT clinical_unit, d AS t_us FROM o WHERE event UNION SELECT clinical_unit, 0 FROM o),
r AS (SELECT k.clinical_unit, k.t_us, count(*) AS at_risk, count(*) FILTER (WHERE event AND d = t_us) AS events
      FROM k JOIN o ON o.clinical_unit = k.clinical_unit AND d >= t_us GROUP BY ALL)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY clinical_unit ORDER BY t_us) AS survival FROM r
"""
