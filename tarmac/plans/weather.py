"""Staging to detail for weather: the classified interval history per airport.

Every kept report becomes one interval of its station's airport, starting at
the report time and ending where the airport's next report starts (the last
one stays open until 3000-01-01). A late report splits the interval it falls
into, which is why history repair recomputes interval ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timeparse import OPEN_END, ntz_lit, round_half_away
from tarmac.functions.weather import WEATHER_FLAGS, weather_code, weather_flags
from tarmac.operators.keys import assign_surrogate_keys, bounded_broadcast, current_key_by_code, new_keys
from tarmac.operators.temporal import (
    consecutive_gaps,
    next_start,
    validity_intervals,
    whole_minutes_between,
)
from tarmac.plans.common import before, marker_of, run_time
from tarmac.plans.staging import stage_weather_frame, staged_weather, staged_weather_keys
from tarmac.sources.schemas import WEATHER_KEY
from tarmac.sources.tables import read_table

HISTORY_COLUMNS = (
    "airport_dk", "weather_type_dk", *WEATHER_FLAGS, "t", "max_gws", "w_speed",
    "date_start", "date_end", "loaded_ts",
)


def classify(staged: DataFrame) -> DataFrame:
    """Add the six weather flags, ``weather_type_dk`` and the rounded temperature ``t``."""
    flags = weather_flags(F.col("t_air_temperature"), F.col("ww_present"), F.col("ww_recent"))
    return staged.withColumns(
        {**flags, "weather_type_dk": weather_code(flags), "t": round_half_away(F.col("t_air_temperature"))}
    )


def station_code_map(airports: DataFrame) -> DataFrame:
    """ICAO code to current airport key, broadcast when its size allows."""
    return bounded_broadcast(current_key_by_code(airports, "icao_code", "airport_dk"))


def airport_reports(staged: DataFrame, airports: DataFrame) -> DataFrame:
    """Classified reports of known stations as interval starts (``date_end`` not yet set)."""
    codes = station_code_map(airports)
    located = classify(staged).join(codes, F.col("icao_code") == F.col("code"), "inner")
    return located.select(
        "airport_dk", "weather_type_dk", *WEATHER_FLAGS, "t",
        F.col("ff10_max_gust_value").alias("max_gws"),
        F.col("ff_wind_speed").alias("w_speed"),
        F.col("local_datetime").alias("date_start"),
        "loaded_ts",
    )


def build_airport_weather_frame(staged: DataFrame, airports: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """The interval history of all known stations' staged reports."""
    reports = airport_reports(staged, airports)
    if run_ts is not None:
        reports = reports.withColumn("loaded_ts", run_ts)
    return validity_intervals(reports, "airport_dk", "date_start").select(*HISTORY_COLUMNS)


def weather_history(
    spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None, landing: DataFrame | None = None
) -> DataFrame:
    """Interval history computed from the weather landing (or the given landing rows)."""
    landing = landing if landing is not None else read_table(spark, base_dir, "weather_landing")
    stamp = run_time(run_ts, read_table(spark, base_dir, "weather_landing"))
    return build_airport_weather_frame(stage_weather_frame(landing, stamp), read_table(spark, base_dir, "airports"))


# ---- queries -----------------------------------------------------------------


def build_airport_weather(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The airport weather history: one classified interval per report."""
    return weather_history(spark, base_dir, run_ts)


def classify_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather flags and six-digit code of every staged report."""
    return classify(staged_weather(spark, base_dir)).select(
        *WEATHER_KEY, *WEATHER_FLAGS, "weather_type_dk", "t"
    )


def register_weather_keys(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Surrogate ids for staged observations the weather registry does not hold yet."""
    registry = read_table(spark, base_dir, "weather_key_registry")
    landing = read_table(spark, base_dir, "weather_landing")
    stamp = run_time(run_ts, landing)
    # Ids are unique over all systems that share the registry.
    start_after = registry.agg(F.coalesce(F.max("dwh_id"), F.lit(0))).first()[0]
    fresh = new_keys(staged_weather_keys(landing), registry.where(F.col("system_n") == "weather"), WEATHER_KEY, ["icao_code", "local_time"])
    return assign_surrogate_keys(fresh, WEATHER_KEY, start_after).select(
        "dwh_id", "icao_code", F.col("local_datetime").alias("local_time"),
        F.lit("weather").alias("system_n"), stamp.cast("timestamp").alias("loaded_ts"),
    )


def repair_weather_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored intervals whose end moves because of reports loaded since the marker."""
    landing = read_table(spark, base_dir, "weather_landing")
    marker = marker_of(read_table(spark, base_dir, "load_markers"), "build_airport_weather")
    old = weather_history(spark, base_dir, landing=before(landing, marker)).select(
        "airport_dk", "date_start", F.col("date_end").alias("old_date_end")
    )
    new = weather_history(spark, base_dir).select("airport_dk", "date_start", F.col("date_end").alias("new_date_end"))
    return old.join(new, ["airport_dk", "date_start"]).where(F.col("old_date_end") != F.col("new_date_end"))


def weather_interval_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport: interval count, open intervals, overlaps, gaps and empty intervals."""
    history = weather_history(spark, base_dir)
    with_next = history.join(
        consecutive_next(history), ["airport_dk", "date_start"], "left"
    )
    return with_next.groupBy("airport_dk").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(F.col("date_end") == ntz_lit(OPEN_END)).alias("open_intervals"),
        F.count_if(F.col("_next_start").isNotNull() & (F.col("date_end") > F.col("_next_start"))).alias("overlaps"),
        F.count_if(F.col("_next_start").isNotNull() & (F.col("date_end") < F.col("_next_start"))).alias("gaps"),
        F.count_if(F.col("date_end") <= F.col("date_start")).alias("empty"),
        F.min("date_start").alias("first_start"),
        F.max("date_start").alias("last_start"),
    )


def consecutive_next(history: DataFrame) -> DataFrame:
    """``(airport_dk, date_start, _next_start)`` from the stored starts themselves."""
    return next_start(history.select("airport_dk", "date_start"), "airport_dk", "date_start", "_next_start")


def weather_snapshot_at(spark: SparkSession, base_dir: str, at_ts: dt.datetime = dt.datetime(2024, 2, 15, 12)) -> DataFrame:
    """The weather in force at every airport at ``at_ts``."""
    at = ntz_lit(at_ts)
    history = weather_history(spark, base_dir)
    return history.where((F.col("date_start") <= at) & (at < F.col("date_end"))).select(
        "airport_dk", "weather_type_dk", "t", "max_gws", "w_speed", "date_start",
        whole_minutes_between(F.col("date_start"), at).alias("age_minutes"),
    )


def station_report_gaps(spark: SparkSession, base_dir: str, long_hours: int = 6) -> DataFrame:
    """Per station: reports, longest silence between reports and count of long silences."""
    gaps = consecutive_gaps(
        staged_weather_keys(read_table(spark, base_dir, "weather_landing")), "icao_code", "local_datetime"
    )
    return gaps.groupBy("icao_code").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.max("gap_minutes"), F.lit(0)).cast("long").alias("longest_gap_minutes"),
        F.count_if(F.col("gap_minutes") > long_hours * 60).alias("long_gaps"),
        F.min("local_datetime").alias("first_report"),
        F.max("local_datetime").alias("last_report"),
    )


def unknown_weather_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station codes of the weather feed that map to no airport."""
    known = bounded_broadcast(
        read_table(spark, base_dir, "airports").where(F.col("icao_code").isNotNull()).select("icao_code").distinct()
    )
    return (
        staged_weather_keys(read_table(spark, base_dir, "weather_landing"))
        .join(known, "icao_code", "left_anti")
        .groupBy("icao_code")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.min("local_datetime").alias("first_report"),
            F.max("local_datetime").alias("last_report"),
        )
    )


def airport_key_by_icao(spark: SparkSession, base_dir: str, icao: str | None = None) -> DataFrame:
    """The current airport key of one station code, with the number of candidate rows."""
    airports = read_table(spark, base_dir, "airports")
    code = F.lit(icao) if icao is not None else airports.where(F.col("airport_dk") == 1).agg(F.max("icao_code")).scalar()
    matches = airports.where(F.col("icao_code") == code)
    return matches.agg(
        F.max("airport_dk").alias("airport_dk"), F.count(F.lit(1)).alias("candidates")
    ).select(code.alias("icao"), "airport_dk", "candidates")


def daily_station_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day: temperature range, reports, wet and foggy reports, strongest gust."""
    classified = classify(staged_weather(spark, base_dir))
    wet = (F.col("rain") == 1) | (F.col("snow") == 1) | (F.col("thunderstorm") == 1) | (F.col("drizzle") == 1)
    return classified.groupBy("icao_code", F.to_date("local_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("t_air_temperature").alias("min_t"),
        F.max("t_air_temperature").alias("max_t"),
        F.count_if(wet).alias("wet_reports"),
        F.count_if(F.col("fog_mist") == 1).alias("fog_reports"),
        F.max("ff10_max_gust_value").alias("max_gust"),
    )


def airport_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes registered under several airport keys, with the key a lookup returns."""
    airports = read_table(spark, base_dir, "airports")
    per_kind = []
    for kind, column in (("iata", "iata_code"), ("icao", "icao_code")):
        per_kind.append(
            airports.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("code"))
            .agg(F.count_distinct("airport_dk").alias("keys"), F.max("airport_dk").alias("chosen_dk"))
            .where(F.col("keys") >= 2)
            .select(F.lit(kind).alias("code_kind"), "code", "keys", "chosen_dk")
        )
    return per_kind[0].unionByName(per_kind[1])
