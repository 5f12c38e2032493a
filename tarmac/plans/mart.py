"""Detail to mart: each departure with the weather in force at its origin.

A flight matches the interval of its origin airport with
``date_start <= scheduled departure < date_end``. The match is an equi-join on
``(airport, time bucket)`` over bucketed interval copies (see
``tarmac.operators.temporal.interval_join``), so it never compares a flight
with the whole history of its airport.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.dedup import latest_per_key
from tarmac.operators.temporal import bucket_index, interval_join, whole_minutes_between
from tarmac.plans.flights import detail_flights, possible_departures
from tarmac.plans.weather import weather_history

# Attribution written on every fact row.
AUTHOR = "2"
FACT_KEY = ("flight_scheduled_ts", "flight_number", "airport_origin_dk", "airport_destination_dk")
# The fact key as the detail flights name it.
DETAIL_FACT_KEY = ("flight_dep_scheduled_ts", "flight_number_reporting_airline", "airport_origin_dk", "airport_dest_dk")
FACT_COLUMNS = (
    "airport_origin_dk", "airport_destination_dk", "weather_type_dk", "flight_scheduled_ts",
    "flight_actual_time", "flight_number", "distance", "tail_number", "airline", "dep_delay_min",
    "cancelled", "cancellation_code", "t", "max_gws", "w_speed", "air_time", "author", "loaded_ts",
)


def _history_side(history: DataFrame) -> DataFrame:
    return history.select(
        F.col("airport_dk").alias("_w_airport"),
        F.col("date_start").alias("_w_start"),
        F.col("date_end").alias("_w_end"),
        F.col("loaded_ts").alias("_w_loaded"),
        "weather_type_dk", "t", "max_gws", "w_speed",
    )


def match_origin_weather(
    flights: DataFrame,
    history: DataFrame,
    asked: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Flights joined to the origin interval covering the scheduled departure.

    Adds ``_w_start`` and ``_w_end`` (the matched interval) and its weather
    columns. With ``how='left'`` unmatched flights are kept with nulls.
    """
    probe = flights if how == "left" else flights.where(F.col("airport_origin_dk").isNotNull())
    return interval_join(
        probe, _history_side(history), "airport_origin_dk", "flight_dep_scheduled_ts",
        "_w_airport", "_w_start", "_w_end", asked=asked, how=how,
    )


def departure_facts(
    flights: DataFrame,
    history: DataFrame,
    asked: DataFrame | None = None,
    keep_match: bool = False,
    since: Column | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Fact rows: one per fact key; a null destination key is part of the key.

    When two flights share a fact key, the one with the greater destination
    code wins. They have the same origin weather, so it is looked up for the winner only.
    ``keep_match`` keeps the matched interval start as ``_w_start``. ``since`` leaves out
    the facts whose interval, and all flights that share their key, were loaded before it.
    Flights are shuffled once by origin and hour, for the choice of the winner and the weather
    join; ``dealt`` flights come from a shuffle that serves the choice already.
    """
    known = flights.where(F.col("airport_origin_dk").isNotNull())
    asked = known if asked is None else asked
    key = list(DETAIL_FACT_KEY)
    if not dealt:
        known = known.withColumn("_pb", bucket_index(F.col("flight_dep_scheduled_ts"), 1)).repartition("airport_origin_dk", "_pb")
        key.append("_pb")
    if since is not None:
        known = known.withColumn("_newest", F.max("loaded_ts").over(Window.partitionBy(*key)))
    winners = latest_per_key(known, key, [F.col("dest_code").desc()])
    matched = match_origin_weather(winners, history, asked)
    if since is not None:
        matched = matched.where(F.greatest("_newest", "_w_loaded") >= since)
    return matched.select(
        "airport_origin_dk",
        F.col("airport_dest_dk").alias("airport_destination_dk"),
        "weather_type_dk",
        F.col("flight_dep_scheduled_ts").alias("flight_scheduled_ts"),
        F.col("flight_dep_actual_ts").alias("flight_actual_time"),
        F.col("flight_number_reporting_airline").alias("flight_number"),
        "distance", "tail_number",
        F.col("report_airline").alias("airline"),
        F.col("dep_delay_minutes").alias("dep_delay_min"),
        "cancelled", "cancellation_code", "t", "max_gws", "w_speed", "air_time",
        F.lit(AUTHOR).alias("author"),
        "loaded_ts", *(["_w_start"] if keep_match else []),
    )


def sharing_fact_keys(flights: DataFrame, affected: DataFrame) -> DataFrame:
    """The rows of ``flights`` whose fact key a row of ``affected`` has too, itself included.

    Flights to different unknown destinations share a fact key. All of them
    must take part when one is recomputed, or the wrong one may win.
    """
    names = dict(zip(FACT_KEY, DETAIL_FACT_KEY))
    wanted = affected.where(F.col("airport_origin_dk").isNotNull()).select(
        *[F.col(c).alias(f"_{k}") for k, c in names.items()]
    ).distinct()
    same = [flights[c].eqNullSafe(wanted[f"_{k}"]) for k, c in names.items()]
    return flights.join(wanted, same, "left_semi")


def fact_departures(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None, keep_match: bool = False) -> DataFrame:
    """Departure facts computed from the landings and the airport dimension."""
    return departure_facts(
        detail_flights(spark, base_dir, run_ts),
        weather_history(spark, base_dir, run_ts),
        asked=possible_departures(spark, base_dir),
        keep_match=keep_match,
        dealt=True,
    )


# ---- queries -----------------------------------------------------------------


def build_fact_departure(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The departure fact table: each flight with its origin weather at scheduled departure."""
    return fact_departures(spark, base_dir, run_ts)


def departure_weather_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every detail flight with the latest origin report at or before departure, and its age."""
    matched = match_origin_weather(
        detail_flights(spark, base_dir), weather_history(spark, base_dir),
        asked=possible_departures(spark, base_dir), how="left",
    )
    return matched.select(
        "flight_dep_scheduled_ts", "flight_number_reporting_airline", "origin_code", "dest_code",
        "airport_origin_dk",
        F.col("_w_start").alias("matched_start"),
        "weather_type_dk", "max_gws",
        whole_minutes_between(F.col("_w_start"), F.col("flight_dep_scheduled_ts")).alias("age_minutes"),
    )


def unmatched_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail flights without a fact row, and why."""
    flights = detail_flights(spark, base_dir)
    history = weather_history(spark, base_dir)
    matched = match_origin_weather(flights, history, asked=possible_departures(spark, base_dir), how="left")
    firsts = history.groupBy(F.col("airport_dk").alias("_first_airport")).agg(F.min("date_start").alias("_first"))
    missing = matched.where(F.col("_w_start").isNull()).join(
        firsts, F.col("airport_origin_dk") == F.col("_first_airport"), "left"
    )
    reason = (
        F.when(F.col("airport_origin_dk").isNull(), F.lit("unknown_origin"))
        .when(F.col("_first").isNull(), F.lit("no_weather"))
        .otherwise(F.lit("before_first_report"))
    )
    return missing.select(
        "flight_dep_scheduled_ts", "flight_number_reporting_airline", "origin_code", "dest_code",
        reason.alias("reason"),
    )


def fact_key_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact key health: duplicates, null destinations and facts exactly on an interval start."""
    facts = fact_departures(spark, base_dir, keep_match=True)
    per_key = facts.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("flight_scheduled_ts") == F.col("_w_start")).alias("_on_start"),
        F.count_if(F.col("cancelled") == 1).alias("_cancelled"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("facts"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("airport_destination_dk").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("null_destination"),
        F.coalesce(F.sum("_on_start"), F.lit(0)).cast("long").alias("on_interval_start"),
        F.coalesce(F.sum("_cancelled"), F.lit(0)).cast("long").alias("cancelled_facts"),
    )


def stale_weather_matches(spark: SparkSession, base_dir: str, max_age_hours: int = 3) -> DataFrame:
    """Per origin airport and day: facts, facts matched to stale weather, and the largest age."""
    facts = fact_departures(spark, base_dir, keep_match=True).withColumn(
        "_age", whole_minutes_between(F.col("_w_start"), F.col("flight_scheduled_ts"))
    )
    stale = F.col("flight_scheduled_ts") > F.col("_w_start") + F.make_dt_interval(
        F.lit(0), F.lit(max_age_hours), F.lit(0), F.lit(0)
    )
    return facts.groupBy("airport_origin_dk", F.to_date("flight_scheduled_ts").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(stale).alias("stale_facts"),
        F.max("_age").alias("max_age_minutes"),
    )
