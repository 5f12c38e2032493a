"""Delivered CSV lines to typed landing rows.

Files arrive as rows of ``feed_lines`` (file name, line number, raw text).
Line 1 of every file is its header. Flight files are comma-separated with
17 fields; weather files carry one station each (named in the file name),
are semicolon-separated with 13 quoted fields. A line that cannot be read is
set aside with a reason instead of failing the load, so every non-header line
is either loaded or listed as a reject, never both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timeparse import ntz_lit
from tarmac.sources.csv_lines import parse_lines
from tarmac.sources.schemas import (
    FLIGHT_CSV_FIELDS,
    FLIGHT_LANDING_COLUMNS,
    FLIGHT_REQUIRED,
    WEATHER_CSV_FIELDS,
    WEATHER_LANDING_COLUMNS,
    WEATHER_REQUIRED,
)
from tarmac.sources.tables import read_table

INGEST_FLIGHT_COLUMNS = (
    "file_name", "line_no", "year", "quarter", "month", "flight_date", "reporting_airline", "tail_number",
    "flight_number", "origin", "dest", "crs_dep_time", "dep_time", "dep_delay_minutes", "cancelled",
    "cancellation_code", "air_time", "distance", "weather_delay", "loaded_ts",
)
REJECT_COLUMNS = ("file_name", "line_no", "feed", "line", "reason")


def load_stamp(run_ts: dt.datetime | None) -> Column:
    """The load time: ``run_ts`` when given, else the current time to the second."""
    if run_ts is not None:
        return ntz_lit(run_ts)
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")


def body_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of ``feed`` without each file's header line."""
    return lines.where((F.col("feed") == feed) & (F.col("line_no") > 1))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Every flight body line with typed fields and ``reason`` (null when good)."""
    return parse_lines(
        body_lines(lines, "flights"), FLIGHT_CSV_FIELDS, FLIGHT_REQUIRED, sep=",", quoted_empty_is_null=False
    )


def station_of(file_name: Column) -> Column:
    """Station code of a weather file: the text between ``weather_`` and the next underscore."""
    after = F.substring_index(file_name, "weather_", -1)
    return F.when(file_name.contains("weather_"), F.substring_index(after, "_", 1))


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Every weather body line with typed fields, station and ``reason`` (null when good)."""
    parsed = parse_lines(
        body_lines(lines, "weather"), WEATHER_CSV_FIELDS, WEATHER_REQUIRED, sep=";", quoted_empty_is_null=True
    )
    return parsed.withColumn("icao_code", station_of(F.col("file_name")))


def flight_rows(parsed: DataFrame, stamp: Column) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[c for c in INGEST_FLIGHT_COLUMNS if c not in ("file_name", "line_no", "loaded_ts")],
        stamp.alias("loaded_ts"),
    )


def weather_rows(parsed: DataFrame, stamp: Column) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *WEATHER_LANDING_COLUMNS, stamp.alias("loaded_ts")
    )


def as_landing(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Ingested rows in landing-table layout, with the file and line as lineage."""
    return rows.select(
        *columns, "loaded_ts", F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line")
    )


def flight_landing_rows(rows: DataFrame) -> DataFrame:
    return as_landing(rows, FLIGHT_LANDING_COLUMNS)


def weather_landing_rows(rows: DataFrame) -> DataFrame:
    return as_landing(rows, WEATHER_LANDING_COLUMNS)


# ---- queries -----------------------------------------------------------------


def ingest_flight_csv(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Typed flight landing rows from delivered flight CSV lines; unreadable lines are left out."""
    return flight_rows(parse_flight_lines(read_table(spark, base_dir, "feed_lines")), load_stamp(run_ts))


def ingest_weather_csv(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Typed weather landing rows from delivered station CSV lines; unreadable lines are left out."""
    return weather_rows(parse_weather_lines(read_table(spark, base_dir, "feed_lines")), load_stamp(run_ts))


def feed_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered body line that the ingest jobs cannot load, with the reason."""
    lines = read_table(spark, base_dir, "feed_lines")
    flights = parse_flight_lines(lines)
    weather = parse_weather_lines(lines)
    return (
        flights.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
        .unionByName(weather.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))
    )


def ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good and bad body lines per delivered file, the load report of both ingest jobs."""
    lines = read_table(spark, base_dir, "feed_lines")
    parsed = parse_flight_lines(lines).select("file_name", "feed", "reason").unionByName(
        parse_weather_lines(lines).select("file_name", "feed", "reason")
    )
    return parsed.groupBy("feed", "file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("good_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
    )
