"""Keep a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(table: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``table`` with all columns but those ``used`` under plain numbers for names, so that new columns can
    have any name, and the columns that bring back the old names in the old order."""
    names = {c: c if c in used else f"_{i}" for i, c in enumerate(table.columns)}
    return table.toDF(*names.values()), [F.col(new).alias(old) for old, new in names.items()]
