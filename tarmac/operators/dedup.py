"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (for example newest load first).

    Written as ``row_number() == 1`` so Catalyst plans a ``WindowGroupLimit``
    on both sides of the shuffle: every map task keeps only its best row per
    key before shuffling, so a key holding a large share of the rows does not
    land whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def count_distinct_rows(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: ``rows`` and ``distinct_rows`` (rows equal in every column count once).

    Exact repeats are collapsed by a pre-aggregation on the whole row. Rows are shuffled
    before it, so no task keeps the different rows of a whole input split in memory.
    """
    per_row = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*group).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
