"""Alarm episodes: rows of one alarm collapsed into begin, end and greatest attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.joins import join_small

LOOKUP_COLUMNS = ["source_label", "mdc_alert", "alert_kind", "severity"]


def alert_episodes(rows: DataFrame) -> DataFrame:
    """One row per ``alert_id`` (NULL ids form one group).

    Begin and end are the earliest and latest row; patient, label, source and code are the
    greatest non-NULL values, each taken independently. The aggregation is partial on the
    map side, so a hot alarm id does not concentrate its rows in one task.
    """
    return rows.groupBy("alert_id").agg(
        F.max("patient_id").alias("patient_id"),
        F.min("ts").alias("begin"),
        F.max("ts").alias("end"),
        F.max("label").alias("alert_label"),
        F.max("source").alias("source"),
        F.max("code").alias("code"),
    )


def lookup_table(codes: DataFrame) -> DataFrame:
    """The alert-code lookup with one row per (source, code)."""
    return codes.dropDuplicates(["source", "code"])


def enrich_episodes(episodes: DataFrame, codes: DataFrame) -> DataFrame:
    """Add source label, MDC code, kind and severity; unknown codes keep the episode."""
    return join_small(episodes, lookup_table(codes), ["source", "code"], "left")
