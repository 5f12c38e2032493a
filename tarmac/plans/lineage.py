"""Reports on what the landing feeds delivered: corrections, repeats, late loads, registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timeparse import flight_day
from tarmac.operators.dedup import count_distinct_rows
from tarmac.sources.schemas import FLIGHT_KEY, WEATHER_KEY
from tarmac.sources.tables import read_table

# Columns that describe a delivery rather than the flight itself.
DELIVERY_COLUMNS = ("loaded_ts", "source_file", "source_line")


def flight_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights delivered in two or more distinct versions, with version and load counts.

    Versions are collapsed per key by a pre-aggregation first, so a flight
    delivered many times is reduced map-side before the per-key shuffle.
    """
    landing = read_table(spark, base_dir, "flight_landing")
    version_cols = [c for c in landing.columns if c not in DELIVERY_COLUMNS]
    per_version = landing.groupBy(*version_cols).agg(
        F.min("loaded_ts").alias("_first"),
        F.max("loaded_ts").alias("_last"),
        F.collect_set("loaded_ts").alias("_loads"),
    )
    return (
        per_version.groupBy(*FLIGHT_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_loads")))).cast("long").alias("loads"),
            F.min("_first").alias("first_loaded"),
            F.max("_last").alias("last_loaded"),
        )
        .where(F.col("versions") >= 2)
    )


def repeated_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and landing file with repeats: rows, distinct rows and repeated rows."""
    parts = []
    for feed, table in (("flights", "flight_landing"), ("weather", "weather_landing")):
        counts = count_distinct_rows(read_table(spark, base_dir, table), ["source_file"])
        parts.append(
            counts.select(
                F.lit(feed).alias("feed"), "source_file",
                F.col("rows").cast("long").alias("rows"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
                (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
            ).where(F.col("repeated_rows") > 0)
        )
    return parts[0].unionByName(parts[1])


def late_flight_reports(spark: SparkSession, base_dir: str, lag_days: int = 2) -> DataFrame:
    """Per flight load: rows, rows whose flight date is more than ``lag_days`` before the load, oldest date."""
    landing = read_table(spark, base_dir, "flight_landing").withColumn("_day", flight_day(F.col("flight_date")))
    late = F.datediff(F.to_date("loaded_ts"), F.col("_day")) > lag_days
    return landing.groupBy("loaded_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.min("_day").alias("oldest_flight_date"),
    )


def landing_batch_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and load: rows, distinct keys, repeated rows and the event-time span."""
    parts = []
    feeds = (
        ("flights", "flight_landing", FLIGHT_KEY, flight_day(F.col("flight_date")).cast("timestamp_ntz")),
        ("weather", "weather_landing", WEATHER_KEY, F.col("local_datetime")),
    )
    for feed, table, key, event in feeds:
        landing = read_table(spark, base_dir, table)
        per_row = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy("loaded_ts", *key).agg(
            F.sum("_copies").alias("_rows"),
            F.count(F.lit(1)).alias("_distinct_rows"),
            F.min(event).alias("_min_event"),
            F.max(event).alias("_max_event"),
        )
        parts.append(
            per_key.groupBy("loaded_ts").agg(
                F.sum("_rows").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                (F.sum("_rows") - F.sum("_distinct_rows")).cast("long").alias("repeated_rows"),
                F.min("_min_event").alias("min_event"),
                F.max("_max_event").alias("max_event"),
            ).select(F.lit(feed).alias("feed"), "loaded_ts", "rows", "distinct_keys", "repeated_rows", "min_event", "max_event")
        )
    return parts[0].unionByName(parts[1])


def registry_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key registry: rows, duplicate ids, duplicate natural keys, rows with nulls, largest id."""
    registries = (
        ("flights", "flight_key_registry", (*FLIGHT_KEY, "system_n")),
        ("weather", "weather_key_registry", ("icao_code", "local_time", "system_n")),
    )
    parts = []
    for name, table, key in registries:
        reg = read_table(spark, base_dir, table)
        any_null = F.lit(False)
        for c in reg.columns:
            any_null = any_null | F.col(c).isNull()
        totals = reg.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(any_null).alias("null_rows"),
            F.max("dwh_id").alias("max_id"),
        )
        ids = reg.groupBy("dwh_id").count().agg(F.count(F.lit(1)).alias("_distinct_ids"))
        keys = reg.groupBy(*key).count().agg(F.count(F.lit(1)).alias("_distinct_keys"))
        parts.append(
            totals.select(
                F.lit(name).alias("registry"), "rows",
                (F.col("rows") - ids.scalar()).alias("duplicate_ids"),
                (F.col("rows") - keys.scalar()).alias("duplicate_keys"),
                "null_rows", "max_id",
            )
        )
    return parts[0].unionByName(parts[1])
