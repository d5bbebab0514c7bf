"""Batch and streaming readers and the table writer.

A source folder holds one Parquet file or folder per table, named
``<table>.parquet``.  Readers declare the schema; streaming readers take the
same files through the file source so that batch and stream see equal rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from changecast.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    A folder-shaped table is streamed file by file as files land in it; a
    single-file table is read as one micro-batch.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``.

    Parquet by default; ``fmt='csv'`` writes a header, UTF-8 and quoted
    fields.  The caller picks ``mode`` (``'overwrite'`` replaces the table).
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)
    else:
        writer.format(fmt).save(path)


def stored_in_full(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path`` in place of a previous one, and return it read back.

    ``df`` must not read the table that it replaces.
    """
    write_table(df, path, mode="overwrite")
    return df.sparkSession.read.parquet(path)


def read_dataset(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a written table back; CSV takes a header and, without a schema, inferred types."""
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"')
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(fmt).load(path)
