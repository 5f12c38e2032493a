"""Dimension lookups and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension accepted for a broadcast join, in rows. Beyond it the
# lookup falls back to a shuffled join.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it is cheap even when the
    answer is no.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def current_key_by_code(dim: DataFrame, code: str, key: str) -> DataFrame:
    """One row per non-null code: ``code``, the largest ``key`` (the current one) and ``candidates``."""
    return (
        dim.where(F.col(code).isNotNull())
        .groupBy(F.col(code).alias("code"))
        .agg(F.max(key).alias(key), F.count(F.lit(1)).alias("candidates"))
    )


def lookup_key(df: DataFrame, code_map: DataFrame, code_col: str, out: str, key: str) -> DataFrame:
    """Add ``out``: the key of ``df[code_col]`` in ``code_map`` (from ``current_key_by_code``), null when unknown.

    ``code_map`` has one row per code, so the join never multiplies rows.
    """
    m = code_map.select(F.col("code").alias("_code"), F.col(key).alias(out))
    return df.join(m, df[code_col] == m["_code"], "left").drop("_code")


def new_keys(batch: DataFrame, registry: DataFrame, keys: Sequence[str], registry_keys: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``keys`` of ``batch`` that the registry does not hold (all columns equal).

    When the batch's keys fit a broadcast, the registry is only semi-joined
    against them map-side (it is never shuffled); the anti join then runs on
    the small set of batch keys.
    """
    registry_keys = list(registry_keys or keys)
    reg = registry.select(*[F.col(r).alias(k) for k, r in zip(keys, registry_keys)])
    wanted = batch.select(*keys).distinct()
    shipped = bounded_broadcast(wanted)
    if shipped is not wanted:
        reg = reg.join(shipped, list(keys), "left_semi")
    return wanted.join(reg, list(keys), "left_anti")


def assign_surrogate_keys(
    fresh: DataFrame,
    keys: Sequence[str],
    start_after: int,
    id_col: str = "dwh_id",
    buckets: int = 1024,
) -> DataFrame:
    """Number distinct ``fresh`` keys ``start_after + 1, start_after + 2, ...`` reproducibly.

    A global ``row_number`` would run in one task. Instead keys are hashed into
    ``buckets``, numbered within each bucket in key order, and shifted by the
    row count of all lower buckets (a table of at most ``buckets`` rows). The
    same key set always gets the same ids, whatever the cluster settings.
    """
    bucketed = fresh.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    numbered = bucketed.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    # At most ``buckets`` rows, so the broadcast has a fixed bound.
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + F.col("_n")).cast("long"))
        .drop("_bucket", "_n", "_offset")
    )
