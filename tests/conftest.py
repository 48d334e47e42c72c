"""Shared fixtures: one local Spark session, DuckDB views over the same tables, comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from vitalspark.schemas import TABLE_SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vitalspark-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo is None else value.tz_convert("UTC").tz_localize(None)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(sorted((_normal(v) for v in value), key=lambda x: (x is None, str(x))))
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, float_cols: tuple[str, ...] = ()) -> None:
    """Multiset equality of rows; float columns compared with a small tolerance."""
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    exact = [c for c in columns if c not in float_cols]
    a = sorted(rows_of(got, columns), key=_key)
    b = sorted(rows_of(duck_df, columns), key=_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    if not float_cols:
        assert a == b
        return
    idx = [columns.index(c) for c in exact]
    a = sorted(a, key=lambda r: _key([r[i] for i in idx]))
    b = sorted(b, key=lambda r: _key([r[i] for i in idx]))
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)
