"""Access to the monitor warehouse tables as DataFrames.

A :class:`Warehouse` maps the eleven table names of :mod:`vitalspark.schemas` to lazy
DataFrames, read from exported files, from catalogue tables or over JDBC. Columns are
renamed and typed once, here, so every operator sees the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.schemas import TABLE_SCHEMAS, check_schema

TABLES = tuple(TABLE_SCHEMAS)


def conform(name: str, df: DataFrame, strict: bool = False) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and project it onto it."""
    check_schema(name, df.schema, strict)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields])


class Warehouse:
    """Named, typed access to the warehouse tables.

    ``loader(name)`` returns the raw DataFrame of one table; results are conformed to the
    declared schema and memoised, so each table is planned once per warehouse object.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._loader = loader
        self._tables: dict[str, DataFrame] = {}

    # -- constructors -------------------------------------------------------------
    @classmethod
    def from_files(cls, spark: SparkSession, path: str, fmt: str = "parquet",
                   layout: str = "{name}.parquet", options: dict[str, str] | None = None) -> Warehouse:
        """Tables stored as files under ``path``; ``layout`` names each table's file or folder.

        A folder partitioned by ``day=...`` works too: filters on ``ts`` then prune files
        through Parquet statistics, and a filter on ``day`` prunes whole partitions.
        """
        base = path.rstrip("/")

        def load(name: str) -> DataFrame:
            reader = spark.read.format(fmt).options(**(options or {}))
            return reader.load(f"{base}/{layout.format(name=name)}")

        return cls(spark, load)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, prefix: str = "") -> Warehouse:
        """Tables registered in the session catalogue, e.g. ``monitor.numeric_values``."""
        return cls(spark, lambda name: spark.table(f"{database}.{prefix}{name}"))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> Warehouse:
        """Tables given as DataFrames (tests, or tables built by another job)."""
        return cls(spark, lambda name: frames[name])

    # -- access -------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLES)}")
        if name not in self._tables:
            self._tables[name] = conform(name, self._loader(name))
        return self._tables[name]

    def tables(self, names: Iterable[str]) -> list[DataFrame]:
        return [self.table(n) for n in names]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse exported as one Parquet file (or folder) per table under ``data_dir``."""
    return Warehouse.from_files(spark, data_dir)
