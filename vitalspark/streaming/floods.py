"""Alarm floods reported at the bedside while they happen.

Two stateful steps follow each other in one query. The first keeps each alarm's patient and
onset and passes on what a batch of alarm rows changes about them. The second keeps each
patient's onsets, in one state entry per hour, and looks again only at the onsets around a
change: bursts never reach over a pause as long as the span they must fit in. What it finds is
appended to a log of reports at once, with the third onset of a burst, not at the flood's end.

Late rows of any age may create, widen, join, split or end floods, so nothing is ever dropped
from the state, and a report may later be replaced or withdrawn. The log is written exactly
once per batch, also after a restart in the middle of a flood.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from vitalspark.functions.time import MICROS_PER_HOUR
from vitalspark.session import checkpoint_root, job_folder
from vitalspark.streaming.jobs import read_stream

MICROS_PER_MINUTE = 60_000_000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_CHANGE = "patient_id string, onset long, alarms int"
_REPORT = "patient_id string, begin long, detected_at long, end long, alarms long, version long"
_Change, _Report = (Row(*[column.split()[0] for column in schema.split(", ")]) for schema in (_CHANGE, _REPORT))


class AlarmOnsets(StatefulProcessor):
    """Alarm rows by ``alert_id`` to changes of patients' onsets: alarms that come (1) or go (-1)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.alarm = handle.getValueState("alarm", "patient_id string, onset long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = tuple(self.alarm.get()) if self.alarm.exists() else None
        seen = [(r.patient_id, r.onset) for r in rows] + ([known] if known else [])
        now = max(p for p, _ in seen), min(t for _, t in seen)
        if now != known:
            self.alarm.update(now)
            if known:
                yield _Change(*known, -1)
            yield _Change(*now, 1)

    def close(self) -> None:
        pass


def find_floods(onsets: list[int], count: int, span: int) -> list[tuple[int, int, int, int]]:
    """Floods among sorted ``onsets``: first, ``count``-th and last onset and their number."""
    floods: list[list[int]] = []  # index of the first and the last onset
    for last in range(count - 1, len(onsets)):
        first = last - count + 1
        if onsets[last] - onsets[first] < span:
            if floods and floods[-1][1] >= first:
                floods[-1][1] = last
            else:
                floods.append([first, last])
    return [(onsets[a], onsets[a + count - 1], onsets[b], b - a + 1) for a, b in floods]


class PatientFloods(StatefulProcessor):
    """Changes of onsets by ``patient_id`` to reports of floods; a report without alarms withdraws
    the flood that began then."""

    def __init__(self, count: int, span: int) -> None:
        self.count, self.span = count, span

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getMapState("onsets", "hour long", "onsets array<long>")
        self.version = handle.getValueState("version", "version long")

    def _hour(self, hour: int) -> list[int]:
        return list(self.hours.getValue((hour,))[0]) if self.hours.containsKey((hour,)) else []

    def _around(self, at: int) -> tuple[int, list[int]]:
        """The onsets around ``at`` up to a pause of ``span`` on either side."""
        hour = at // MICROS_PER_HOUR
        reach = self.span // MICROS_PER_HOUR + 1
        onsets = sorted(self._hour(hour))
        low = high = hour
        begin = end = at
        while True:
            inside = [t for t in onsets if t <= at]
            for t in reversed(inside):
                if begin - t < self.span:
                    begin = min(begin, t)
            for t in onsets:
                if 0 <= t - end < self.span:
                    end = t
            if (begin - self.span) // MICROS_PER_HOUR < low:
                onsets = [t for h in range(low - reach, low) for t in self._hour(h)] + onsets
                low -= reach
            elif (end + self.span) // MICROS_PER_HOUR > high:
                onsets += [t for h in range(high + 1, high + reach + 1) for t in self._hour(h)]
                high += reach
            else:
                return begin, [t for t in onsets if begin <= t <= end]
            onsets.sort()

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        changes: dict[int, int] = {}
        for r in rows:
            changes[r.onset] = changes.get(r.onset, 0) + r.alarms
        changes = {t: n for t, n in changes.items() if n}
        before = self._floods(changes)
        by_hour: dict[int, list[int]] = {}
        for t in changes:
            by_hour.setdefault(t // MICROS_PER_HOUR, []).append(t)
        for hour, changed in by_hour.items():
            onsets = self._hour(hour)
            for t in changed:
                onsets += [t] * changes[t]
                for _ in range(-changes[t]):
                    onsets.remove(t)
            self.hours.updateValue((hour,), (sorted(onsets),))
        after = self._floods(changes)
        version = (self.version.get()[0] if self.version.exists() else 0) + 1
        self.version.update((version,))
        for begin in sorted(before.keys() - after.keys()):
            yield _Report(key[0], begin, None, None, 0, version)
        for begin, flood in sorted(after.items()):
            if before.get(begin) != flood:
                yield _Report(key[0], begin, *flood, version)

    def _floods(self, changes: dict[int, int]) -> dict[int, tuple[int, int, int]]:
        found, reached = {}, None
        for t in sorted(changes):
            if reached is None or t > reached:
                _, onsets = self._around(t)
                found |= {begin: rest for begin, *rest in find_floods(onsets, self.count, self.span)}
                reached = onsets[-1] if onsets else None
        return found

    def close(self) -> None:
        pass


def alarm_floods_stream(spark: SparkSession, source: str, target: str, count: int = 3, minutes: int = 10,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Floods of alarms from the stream of alarm rows in ``source``: ``count`` onsets of one patient
    in less than ``minutes``, and all that are linked to them by shared onsets.

    Reports are appended to ``target``/reports as soon as a flood is seen; the result has the
    latest report of each flood. A rerun goes on from ``target``/_checkpoint.
    """
    checkpoint_root(spark)
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        rows = (read_stream(spark, source, "alert_rows", files_per_trigger).where(F.col("alert_id").isNotNull())
                .select("alert_id", "patient_id", F.unix_micros("ts").alias("onset")))
        onsets = rows.groupBy("alert_id").transformWithState(AlarmOnsets(), _CHANGE, "Append", "None")
        floods = onsets.groupBy("patient_id").transformWithState(
            PatientFloods(count, minutes * MICROS_PER_MINUTE), _REPORT, "Append", "None")
        (floods.writeStream.format("parquet").option("path", f"{target}/reports").outputMode("append")
         .option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)
    return latest_reports(spark.read.schema(_REPORT).parquet(f"{target}/reports"))


def latest_reports(reports: DataFrame) -> DataFrame:
    """The floods that stand after all ``reports``."""
    last = reports.groupBy("patient_id", "begin").agg(
        F.max(F.struct("version", "detected_at", "end", "alarms")).alias("last"))
    return last.where(F.col("last.alarms") > 0).select(
        "patient_id", F.timestamp_micros("begin").alias("begin"), F.timestamp_micros("last.detected_at").alias("detected_at"),
        F.timestamp_micros("last.end").alias("end"), F.col("last.alarms").alias("alarms"))


def stream_alarm_floods(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Floods of three alarms and more in ten minutes, from the alarm rows read as a stream."""
    return alarm_floods_stream(spark, f"{data_dir.rstrip('/')}/alert_rows.parquet*",
                               target or job_folder(spark, "stream_alarm_floods"))


STREAM_ALARM_FLOODS_SQL = """
WITH a AS (SELECT alert_id, max(patient_id) AS patient_id, min(ts) AS t FROM alert_rows WHERE alert_id IS NOT NULL GROUP BY alert_id),
n AS (SELECT patient_id, t, row_number() OVER (PARTITION BY patient_id ORDER BY t) AS i FROM a),
b AS (SELECT x.patient_id, x.i FROM n x JOIN n y ON x.patient_id = y.patient_id AND y.i = x.i + 2 AND y.t < x.t + INTERVAL 10 MINUTE),
s AS (SELECT *, coalesce(i - lag(i) OVER (PARTITION BY patient_id ORDER BY i) > 2, true)::INT AS new FROM b),
f AS (SELECT *, sum(new) OVER (PARTITION BY patient_id ORDER BY i) AS flood FROM s),
r AS (SELECT patient_id, min(i) AS first, max(i) + 2 AS last FROM f GROUP BY patient_id, flood)
SELECT r.patient_id, x.t AS "begin", y.t AS detected_at, z.t AS "end", last - first + 1 AS alarms
FROM r JOIN n x ON x.patient_id = r.patient_id AND x.i = first
JOIN n y ON y.patient_id = r.patient_id AND y.i = first + 2 JOIN n z ON z.patient_id = r.patient_id AND z.i = last
"""
