"""Column-level table operations: defaults, conforming to a layout, updates from another table, views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.contracts import Rule


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` omits; columns present keep their values, nulls included."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def conform(df: DataFrame, layout: Sequence[tuple[str, str, int | None]]) -> tuple[DataFrame, list[Rule]]:
    """Cast ``df`` to ``layout`` (name, type, max text length) and return the rules the cast can break.

    Casting uses ``try_cast``: a value that does not fit its type (for example
    a decimal beyond its precision) becomes null, and the ``<name>_type`` rule
    counts it. Text longer than its limit breaks ``<name>_length``; the text
    itself is kept so a report can show it.
    """
    rules: list[Rule] = []
    columns = []
    for name, spark_type, max_len in layout:
        source = F.col(name)
        if spark_type == "string":
            columns.append(source.cast("string").alias(name))
            if max_len is not None:
                rules.append(Rule(f"{name}_length", F.length(source.cast("string")) > max_len, source.cast("string")))
        else:
            columns.append(source.try_cast(spark_type).alias(name))
            rules.append(
                Rule(f"{name}_type", source.isNotNull() & source.try_cast(spark_type).isNull(), source.cast("string"))
            )
    extra = [c for c in df.columns if c not in {n for n, _, _ in layout}]
    return df.select(*columns, *extra), rules


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Counts of rows whose key has a null part and of surplus rows per key (``rows - distinct keys``).

    One pass: rows are grouped by key (combined map-side) and the groups summed.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count_if(any_null).alias("_null"))
    row = per_key.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicates"),
        F.coalesce(F.sum("_null"), F.lit(0)).alias("null_keys"),
    ).first()
    return {"duplicates": int(row["duplicates"]), "null_keys": int(row["null_keys"])}


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Set ``column`` of ``target`` from ``source`` (one row per key) where both are non-null and differ."""
    incoming = source.select(*keys, F.col(column).alias("_incoming"))
    joined = target.join(incoming, list(keys), "left")
    new_value = F.when(
        F.col(column).isNotNull() & F.col("_incoming").isNotNull() & (F.col(column) != F.col("_incoming")),
        F.col("_incoming"),
    ).otherwise(F.col(column))
    return joined.withColumn(column, new_value).drop("_incoming").select(*target.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Any one row per key, when the choice does not matter (use ``latest_per_key`` to choose)."""
    return df.dropDuplicates(list(keys))


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name``; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df
