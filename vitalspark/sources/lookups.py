"""The alert-code lookup: a small reference table shipped as CSV or exported with the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.schemas import SchemaMismatch

#: Lookup columns read by name, with the type each is given.
ALERT_CODE_COLUMNS = {
    "source": "bigint",
    "code": "bigint",
    "source_label": "string",
    "mdc_alert": "string",
    "alert_kind": "string",
    "severity": "string",
}

#: Names the lookup's key columns carry in the CSV that monitor vendors ship.
CSV_KEY_NAMES = {"physioid": "source", "alert_code": "code"}


def conform_alert_codes(df: DataFrame) -> DataFrame:
    """Select the six lookup columns by name and type them; other columns are ignored.

    Keys become nullable 64-bit integers (text that is not a number raises under ANSI
    mode rather than silently turning into NULL). Rows are neither dropped nor merged.
    """
    renamed = df
    for original, ours in CSV_KEY_NAMES.items():
        if original in renamed.columns and ours not in renamed.columns:
            renamed = renamed.withColumnRenamed(original, ours)
    missing = [c for c in ALERT_CODE_COLUMNS if c not in renamed.columns]
    if missing:
        raise SchemaMismatch(f"alert lookup lacks column(s): {', '.join(missing)}")
    return renamed.select([F.col(c).cast(t).alias(c) for c, t in ALERT_CODE_COLUMNS.items()])


def read_alert_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup CSV by header name (every column as text first, then typed)."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return conform_alert_codes(raw)
