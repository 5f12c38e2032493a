"""Delivered CSV files as numbered lines.

Files are read as text, one row for each line, and may be split over many tasks. Fields
are read from the lines later, so a broken line costs no other one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """The lines of all files under ``paths``: ``file_name``, ``line_no`` (from 1), ``feed`` and ``line``.

    A line feed ends a line, even inside quotes, and nothing else does. Files whose name
    begins with ``weather_`` are station files, all others hold flights. Spark reads a large
    file in blocks: lines are counted for each block, and a line's number is its place in
    its block after the lines of the blocks before. File names must be unique.
    """
    text = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"),
    )
    blocks = text.groupBy("file_name", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_at") - F.col("_first") + F.col("_before") + 1
    return text.join(blocks, ["file_name", "_block"]).select(
        "file_name", number.cast("int").alias("line_no"),
        F.when(F.col("file_name").startswith("weather_"), "weather").otherwise("flights").alias("feed"), "line",
    )
