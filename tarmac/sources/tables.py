"""Reading the warehouse's input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
directory given by the caller. Reads are lazy, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
