"""Text tables whose rows are known only by their position.

A file that Spark reads in parts has no line numbers.  But every part is a known range of the file, and its lines are
numbered in order, so a line's position follows from the counts of the parts before it and its place in its own part.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changecast.session import work_dir
from changecast.sources.tables import stored_in_full


def read_positioned(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the CSV files at ``path`` with their ``position`` from 0, the columns as text.

    Files count in order of their names, and each starts with the same header.  Empty lines are rows of nulls.  A value
    may be quoted but must not hold a line break.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")]
    lines = spark.read.text(path).select("value", *place, F.monotonically_increasing_id().alias("line"))
    lines = stored_in_full(lines, work_dir(spark, "text_lines"))  # other reads may cut the files in other places
    parts = lines.groupBy("file", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    files = F.dense_rank().over(Window.orderBy("file"))  # each file before or at this one has a header
    parts = parts.select("file", "part", "first", (F.coalesce(F.sum("n").over(before), F.lit(0)) - files).alias("before"))
    placed = lines.join(parts, ["file", "part"]).withColumn("header", (F.col("part") == 0) & (F.col("line") == F.col("first")))
    headers = [row.value for row in placed.where("header").select("value").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"{path}: the files need one common header")
    names = next(csv.reader(headers))
    schema = ", ".join(f"`{name}` string" for name in names)
    rows = placed.where("not header").select((F.col("before") + F.col("line") - F.col("first")).alias("position"), F.from_csv("value", schema).alias("row"))
    return rows.select("position", *[F.col(f"row.`{name}`").alias(name) for name in names])
