"""Staging to detail for flights: typed departures with airport keys.

Scheduled time is the date part of the delivered flight date plus the
``HHMM`` clock; actual time adds the departure delay rounded half away from
zero. Both are wall-clock ``timestamp_ntz`` values. Airport codes resolve to
the largest dimension key registered for the code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timeparse import add_minutes, flight_day, hhmm_minutes, round_half_away, scheduled_ts
from tarmac.operators.dedup import latest_per_key
from tarmac.operators.keys import (
    assign_surrogate_keys,
    bounded_broadcast,
    current_key_by_code,
    lookup_key,
    new_keys,
)
from tarmac.plans.common import run_time
from tarmac.plans.staging import DEALT_BY, staged_flight_keys, staged_flights
from tarmac.sources.schemas import FLIGHT_KEY
from tarmac.sources.tables import read_table

# Longest tail number the detail table accepts.
DETAIL_TAIL_MAX = 10
DETAIL_KEY = ("flight_dep_scheduled_ts", "flight_number_reporting_airline", "origin_code", "dest_code")
FLIGHT_COLUMNS = (
    "year", "quarter", "month", "flight_scheduled_date", "flight_actual_date",
    "flight_dep_scheduled_ts", "flight_dep_actual_ts", "report_airline", "tail_number",
    "flight_number_reporting_airline", "airport_origin_dk", "origin_code", "airport_dest_dk",
    "dest_code", "dep_delay_minutes", "cancelled", "cancellation_code", "weather_delay",
    "air_time", "distance", "loaded_ts",
)

# Which delivered row a detail row was built from; the first three tell a newer one from an older.
FLIGHT_SOURCE = ("source_loaded_ts", "flight_date", "crs_dep_time", "source_file", "source_line")


def with_departure_times(staged: DataFrame) -> DataFrame:
    """Add ``readable`` and the scheduled and actual departure dates and times.

    Unreadable dates or clock texts give ``readable`` false and null times.
    Uses ``_day`` and ``flight_dep_scheduled_ts``, or ``_clock``, when the staged rows carry them.
    """
    readable = F.col("flight_dep_scheduled_ts").isNotNull()
    actual = add_minutes(F.col("flight_dep_scheduled_ts"), round_half_away(F.col("dep_delay_minutes")))
    return (
        with_schedule(staged).withColumn("readable", readable)
        .withColumn("flight_scheduled_date", F.when(readable, F.col("_day")))
        .withColumn("flight_dep_actual_ts", actual)
        .withColumn("flight_actual_date", F.to_date(F.col("flight_dep_actual_ts")))
        .drop("_day", "_clock")
    )


def tail_problem() -> Column:
    """Why a flight cannot enter the detail table by its tail number, or null when it can."""
    tail = F.col("tail_number")
    return F.when(tail.isNull(), F.lit("missing")).when(F.length(tail) > DETAIL_TAIL_MAX, F.lit("too_long"))


def with_schedule(staged: DataFrame) -> DataFrame:
    """Add the day and the scheduled departure, unless the staged rows carry them."""
    out = staged
    if "_day" not in staged.columns:
        out = out.withColumn("_day", flight_day(F.col("flight_date")))
    if "flight_dep_scheduled_ts" not in staged.columns:
        clock = F.col("_clock") if "_clock" in staged.columns else hhmm_minutes(F.col("crs_dep_time"))
        out = out.withColumn("flight_dep_scheduled_ts", scheduled_ts(F.col("_day"), clock))
    return out


def detail_candidates(staged: DataFrame) -> DataFrame:
    """Staged flights the detail table accepts: readable times and a usable tail number."""
    return with_schedule(staged).where(F.col("flight_dep_scheduled_ts").isNotNull() & tail_problem().isNull())


def airport_code_map(airports: DataFrame) -> DataFrame:
    """IATA code to current airport key, broadcast when its size allows."""
    return bounded_broadcast(current_key_by_code(airports, "iata_code", "airport_dk"))


def build_flights_frame(
    staged: DataFrame, airports: DataFrame, run_ts: Column | None = None, batch_cols: tuple[str, ...] = (),
    lineage: bool = False,
) -> DataFrame:
    """Detail flights from staged flights; one row per detail key (per batch with ``batch_cols``).

    When several staging keys spell the same departure, the newest staged row
    wins (``source_loaded_ts``), then the greatest date text, then the
    greatest clock text. ``lineage`` keeps the ``FLIGHT_SOURCE`` of each row.
    """
    kept = detail_candidates(staged)
    if not set(DEALT_BY) <= set(staged.columns):
        kept = kept.withColumn("flight_number_reporting_airline", F.col("flight_number").cast("string"))
        # Detail and fact keys both hold these two, so one shuffle serves the choice of a row for either.
        kept = kept.repartition(*DEALT_BY)
    winners = latest_per_key(
        kept.withColumnRenamed("origin", "origin_code").withColumnRenamed("dest", "dest_code"),
        [*batch_cols, *DETAIL_KEY],
        [F.col("source_loaded_ts").desc(), F.col("flight_date").desc(), F.col("crs_dep_time").desc()],
    )
    codes = airport_code_map(airports)
    looked = lookup_key(with_departure_times(winners), codes, "origin_code", "airport_origin_dk", "airport_dk")
    looked = lookup_key(looked, codes, "dest_code", "airport_dest_dk", "airport_dk")
    stamp = run_ts if run_ts is not None else F.col("loaded_ts")
    return looked.select(
        "year", "quarter", "month", "flight_scheduled_date", "flight_actual_date",
        "flight_dep_scheduled_ts", "flight_dep_actual_ts",
        F.col("reporting_airline").alias("report_airline"),
        "tail_number", "flight_number_reporting_airline", "airport_origin_dk", "origin_code",
        "airport_dest_dk", "dest_code",
        F.col("dep_delay_minutes").cast("double").alias("dep_delay_minutes"),
        round_half_away(F.col("cancelled")).alias("cancelled"),
        "cancellation_code",
        F.col("weather_delay").cast("double").alias("weather_delay"),
        F.col("air_time").cast("double").alias("air_time"),
        F.col("distance").cast("double").alias("distance"),
        stamp.alias("loaded_ts"),
        *(FLIGHT_SOURCE if lineage else ()),
    )


def detail_flights(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Detail flights computed from the landing and the airport dimension."""
    return build_flights_frame(
        staged_flights(spark, base_dir, run_ts, carry_times=True), read_table(spark, base_dir, "airports")
    )


def possible_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin keys and scheduled times of all delivered flights, rejected and replaced ones included.

    Weather joins learn from it which hours they are asked for. Reads three columns of the landing.
    """
    landing = read_table(spark, base_dir, "flight_landing").select(
        "origin", scheduled_ts(flight_day("flight_date"), hhmm_minutes("crs_dep_time")).alias("flight_dep_scheduled_ts")
    )
    codes = airport_code_map(read_table(spark, base_dir, "airports"))
    return lookup_key(landing, codes, "origin", "airport_origin_dk", "airport_dk").drop("origin")


# ---- queries -----------------------------------------------------------------


def build_flights(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The typed detail flights table, one row per departure."""
    return detail_flights(spark, base_dir, run_ts)


def derive_departure_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled and actual departure times of every staged flight, flagging unreadable ones."""
    return with_departure_times(staged_flights(spark, base_dir, carry_times=True)).select(
        *FLIGHT_KEY, "readable", "flight_scheduled_date", "flight_dep_scheduled_ts",
        "flight_dep_actual_ts", "flight_actual_date",
    )


def resolve_airport_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every airport code used by staged flights with its current key and usage counts."""
    staged = staged_flight_keys(read_table(spark, base_dir, "flight_landing"))
    uses = staged.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("dest").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("u")
    ).groupBy(F.col("u.code").alias("code")).agg(
        F.sum("u.dep").cast("long").alias("departures"), F.sum("u.arr").cast("long").alias("arrivals")
    )
    codes = current_key_by_code(read_table(spark, base_dir, "airports"), "iata_code", "airport_dk")
    return (
        uses.join(bounded_broadcast(codes), "code", "left")
        .select(
            "code", "airport_dk",
            F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates"),
            "departures", "arrivals",
        )
    )


def flights_without_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged flights left out of the detail table because of a missing or over-long tail."""
    return (
        staged_flights(spark, base_dir)
        .withColumn("reason", tail_problem())
        .where(F.col("reason").isNotNull())
        .select(*FLIGHT_KEY, "tail_number", "reason")
    )


def unknown_airport_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport codes used by staged flights that the dimension does not know."""
    staged = staged_flight_keys(read_table(spark, base_dir, "flight_landing")).withColumn(
        "_day", flight_day(F.col("flight_date"))
    )
    uses = staged.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d"), F.col("_day").alias("day")),
                F.struct(F.col("dest").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d"), F.col("_day").alias("day")),
            )
        ).alias("u")
    ).select("u.*")
    known = bounded_broadcast(read_table(spark, base_dir, "airports").select(F.col("iata_code").alias("code")).distinct())
    return (
        uses.join(known, "code", "left_anti")
        .groupBy("code")
        .agg(
            F.sum("o").cast("long").alias("as_origin"),
            F.sum("d").cast("long").alias("as_dest"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def date_spelling_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail keys fed by several staging keys, with the staging key that wins."""
    kept = detail_candidates(staged_flights(spark, base_dir, carry_times=True))
    group = ["flight_dep_scheduled_ts", "flight_number", "origin", "dest"]
    best = F.max_by(
        F.struct("flight_date", "crs_dep_time"),
        F.struct("source_loaded_ts", "flight_date", "crs_dep_time"),
    )
    return (
        kept.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("spellings"), best.alias("_w"))
        .where(F.col("spellings") >= 2)
        .select(
            *group, "spellings",
            F.col("_w.flight_date").alias("winner_flight_date"),
            F.col("_w.crs_dep_time").alias("winner_crs_dep_time"),
        )
    )


def register_flight_keys(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Surrogate ids for staged flight keys the registry does not hold yet."""
    registry = read_table(spark, base_dir, "flight_key_registry")
    landing = read_table(spark, base_dir, "flight_landing")
    stamp = run_time(run_ts, landing)
    # Ids are unique over all systems that share the registry.
    start_after = registry.agg(F.coalesce(F.max("dwh_id"), F.lit(0))).first()[0]
    fresh = new_keys(staged_flight_keys(landing), registry.where(F.col("system_n") == "flights"), FLIGHT_KEY)
    return assign_surrogate_keys(fresh, FLIGHT_KEY, start_after).select(
        "dwh_id", *FLIGHT_KEY, F.lit("flights").alias("system_n"), stamp.cast("timestamp").alias("loaded_ts")
    )
