"""Where each delivered flight row ended up.

The layers drop rows for good reasons, without a word. Here the same steps mark a row
with its fate instead, so that the counts of all fates add up to the landing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.timeparse import flight_day, hhmm_minutes, scheduled_ts
from tarmac.operators.contracts import passes_all
from tarmac.operators.keys import lookup_key
from tarmac.operators.temporal import interval_join
from tarmac.plans.common import newest_first
from tarmac.plans.flights import airport_code_map, possible_departures, tail_problem, with_departure_times
from tarmac.plans.staging import flight_rules
from tarmac.plans.weather import weather_history
from tarmac.sources.schemas import FLIGHT_KEY, FLIGHT_LANDING_COLUMNS
from tarmac.sources.tables import read_table


def mark(rows: DataFrame, stops: Column, outcome: str) -> DataFrame:
    """Give the rows that go no further than this step their ``outcome``; earlier outcomes stay."""
    return rows.withColumn("outcome", F.when(F.col("outcome").isNull() & F.coalesce(stops, F.lit(False)), outcome).otherwise(F.col("outcome")))


def place_in_key(keys: Sequence[str], order: Sequence[Column]) -> Column:
    """The place of a row in its key under ``order``, among those still on their way."""
    return F.row_number().over(Window.partitionBy(F.col("outcome").isNull(), *keys).orderBy(*order))


def mark_losers(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], outcome: str) -> DataFrame:
    """Mark all rows of a key but the first under ``order``, among those still on their way."""
    return mark(rows.withColumn("_place", place_in_key(keys, order)), F.col("_place") > 1, outcome).drop("_place")


def trace_flights(landing: DataFrame, airports: DataFrame, history: DataFrame, asked: DataFrame) -> DataFrame:
    """Each different landing row with ``copies`` and its ``outcome``: the first step that stopped it, or ``fact``."""
    # Equal rows, versions and spellings of a flight agree on these two: one shuffle serves all steps before the weather.
    dealt_by = ("flight_dep_scheduled_ts", "flight_number")
    timed = landing.withColumn("_day", flight_day("flight_date"))
    timed = timed.withColumn("flight_dep_scheduled_ts", scheduled_ts(F.col("_day"), hhmm_minutes("crs_dep_time"))).repartition(*dealt_by)
    rows = timed.groupBy(*timed.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("outcome", F.lit(None).cast("string"))
    rows = mark(rows, ~passes_all(flight_rules()), "invalid")
    rows = mark_losers(rows, [*FLIGHT_KEY, "flight_dep_scheduled_ts"], newest_first(FLIGHT_LANDING_COLUMNS), "superseded")
    rows = mark(with_departure_times(rows), tail_problem().isNotNull(), "no_tail")
    rows = mark(rows, ~F.col("readable"), "unreadable_time")
    newest = [F.col(c).desc() for c in ("loaded_ts", "flight_date", "crs_dep_time")]
    rows = mark_losers(rows, ["flight_dep_scheduled_ts", "flight_number", "origin", "dest"], newest, "same_departure")
    codes = airport_code_map(airports)
    for end in ("origin", "dest"):
        rows = lookup_key(rows, codes, end, f"{end}_dk", "airport_dk")
    rows = mark(rows, F.col("origin_dk").isNull(), "unknown_origin")
    # Flights that share a fact key have the same weather, so the winner can be told before it is known.
    rows = rows.withColumn("_place", place_in_key([*dealt_by, "origin_dk", "dest_dk"], [F.col("dest").desc()]))
    # Rows that stopped ask for no weather.
    rows = rows.withColumn("_asks", F.when(F.col("outcome").isNull(), F.col("origin_dk")))
    intervals = history.select(F.col("airport_dk").alias("_airport"), F.col("date_start").alias("_start"), F.col("date_end").alias("_end"))
    asked = asked.select(F.col("airport_origin_dk").alias("_asks"), "flight_dep_scheduled_ts")
    rows = interval_join(rows, intervals, "_asks", "flight_dep_scheduled_ts", "_airport", "_start", "_end", asked=asked, how="left")
    rows = mark(rows, F.col("_start").isNull(), "no_weather")
    rows = mark(rows, F.col("_place") > 1, "same_fact")
    return rows.select(*landing.columns, "copies", F.coalesce("outcome", F.lit("fact")).alias("outcome"))


def trace_flight_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and load of the flight landing: how many rows became facts, and where the others stopped.

    Of rows that are equal in every column, all but one count as ``repeat``.
    """
    traced = trace_flights(
        read_table(spark, base_dir, "flight_landing"), read_table(spark, base_dir, "airports"),
        weather_history(spark, base_dir), possible_departures(spark, base_dir),
    )
    fates = F.array(
        F.struct(F.col("outcome"), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("n")),
    )
    counted = traced.select("source_file", "loaded_ts", F.inline(fates)).where("n > 0")
    return counted.groupBy("source_file", "loaded_ts", "outcome").agg(F.sum("n").alias("landing_rows"))
