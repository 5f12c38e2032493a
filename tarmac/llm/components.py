"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) for each node of the links; component is its smallest node.

    Each pass hangs every node's neighbours under the smallest node around, first
    those above it, then those below, until nothing moves. Links with a null end
    and loops carry nothing. Passes are checkpointed, so a lost executor costs one
    pass at most.
    """
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null and u <> v")
    stars = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        roots = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
        above = both.where("v > u").join(roots, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        above = above.where("u <> v").distinct()
        roots = above.groupBy("u").agg(F.min("v").alias("root"))
        below = above.join(roots, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("root").alias("v"))
        stars = below.where("u <> v").distinct().checkpoint()
    return stars.select(F.explode(F.array("u", "v")).alias("node"), F.col("v").alias("component")).distinct()


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
