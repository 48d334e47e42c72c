"""Curated tables written by the jobs: Parquet folders, optionally partitioned by day.

Writes replace only the partitions a run touches (dynamic partition overwrite), so a rerun
over the same input rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalspark.session import job_folder


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hpath = _file_system(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file; empty if there is none."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return ""
    source = fs.open(hpath)
    text = bytes(source.readAllBytes()).decode()
    source.close()
    return text


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; with ``partition_by`` only the touched partitions are replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds committed data: a ``_SUCCESS`` marker, or data files or
    partition folders (dynamic partition overwrite leaves no marker at the root)."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name == "_SUCCESS" or not name.startswith(("_", ".")):
            return True
    return False


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table; with ``schema`` an empty partitioned table reads as no rows."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so losing an executor
    repeats little work. Unlike ``checkpoint()`` the result carries its true size, which
    lets the planner choose its joins, also after many rounds of an iterative job.
    """
    path = job_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unstage(df: DataFrame) -> None:
    """Delete the files of a result that ``stage`` wrote in this run."""
    spark = df.sparkSession
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        fs, hpath = _file_system(spark, folder)
        fs.delete(hpath, True)
