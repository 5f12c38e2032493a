"""Landing to staging: the latest valid version of every delivered row.

The staging key of a flight is its delivered text ``(flight_date,
flight_number, origin, dest, crs_dep_time)``; of a weather report
``(icao_code, local_datetime)``. The newest version wins by load time, then
file name, then line number. Rows that break a staging rule never win.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timeparse import flight_day, hhmm_minutes, scheduled_ts
from tarmac.operators.contracts import (
    Rule,
    broken_rules,
    domain_rule,
    max_length_rule,
    not_null_rule,
    passes_all,
    range_rule,
    rule_counts,
)
from tarmac.operators.dedup import latest_per_key
from tarmac.plans.common import before, marker_of, newest_first, run_time, since
from tarmac.sources.schemas import (
    FLIGHT_KEY,
    FLIGHT_LANDING_COLUMNS,
    FLIGHT_REQUIRED,
    WEATHER_KEY,
    WEATHER_LANDING_COLUMNS,
)
from tarmac.sources.tables import read_table

# Cancellation reasons a staged flight may carry (a null code passes).
CANCELLATION_CODES = ("A", "B", "C", "D")

# Columns that the staging, detail and fact keys of a flight all determine; rows shuffled by them serve all three.
DEALT_BY = ("flight_dep_scheduled_ts", "flight_number_reporting_airline")

# Where a delivered row comes from.
LINEAGE = ("source_file", "source_line")


def flight_rules() -> list[Rule]:
    """The eight staging rules of a flight landing row."""
    return [
        domain_rule("quarter_domain", "quarter", [1, 2, 3, 4]),
        range_rule("month_range", "month", 1, 12),
        domain_rule("cancellation_code_domain", "cancellation_code", list(CANCELLATION_CODES)),
        max_length_rule("tail_length", ["tail_number"], 15),
        max_length_rule("origin_length", ["origin"], 3),
        max_length_rule("dest_length", ["dest"], 3),
        max_length_rule("crs_dep_time_length", ["crs_dep_time"], 10),
        not_null_rule("not_null", list(FLIGHT_REQUIRED) + ["loaded_ts"]),
    ]


def weather_staging_rules() -> list[Rule]:
    """Rules whose breakers are left out of weather staging."""
    return [
        not_null_rule("not_null", ["icao_code", "local_datetime", "t_air_temperature", "loaded_ts"]),
        max_length_rule("icao_length", ["icao_code"], 10),
        max_length_rule(
            "text_length",
            ["ww_present", "ww_recent", "c_total_clouds", "dd_wind_direction"],
            [100, 50, 200, 100],
        ),
    ]


def weather_rules_with_stations(landing: DataFrame, airports: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """All five weather rules; adds a station-known flag to ``landing`` for ``unknown_station``."""
    stations = (
        airports.where(F.col("icao_code").isNotNull()).select(F.col("icao_code").alias("_station")).distinct()
    )
    flagged = landing.join(stations, landing["icao_code"] == stations["_station"], "left")
    rules = weather_staging_rules() + [
        Rule("unknown_station", F.col("_station").isNull(), F.col("icao_code")),
        Rule("future_report", F.col("local_datetime") > F.col("loaded_ts"), F.col("local_datetime").cast("string")),
    ]
    return flagged, rules


def stage_flights_frame(
    landing: DataFrame, run_ts: Column, batch_cols: tuple[str, ...] = (), carry_times: bool = False,
    lineage: bool = False,
) -> DataFrame:
    """Latest valid row per flight staging key, with ``source_loaded_ts`` and ``loaded_ts = run_ts``.

    ``batch_cols`` stage each batch (for example each load) on its own.
    ``carry_times`` reads the flight date and clock once per landing row and
    carries the day and ``DEALT_BY`` for the detail build. Parsed
    there, they are plain columns above the deduplication, so filters on
    them are not pushed below it and re-parsed inside the scan. ``lineage``
    keeps the file and line, by which later loads are told from earlier ones.

    Rows are shuffled before they are sorted, so no task sorts a whole input split, whose
    rows may take gigabytes. With ``carry_times``, they are shuffled by ``DEALT_BY``, which
    also serves the detail and the fact key.
    """
    valid = landing.where(passes_all(flight_rules()))
    carried: tuple[str, ...] = ()
    if carry_times:
        valid = valid.withColumn("_day", flight_day(F.col("flight_date"))).withColumns({
            "flight_dep_scheduled_ts": scheduled_ts(F.col("_day"), hhmm_minutes(F.col("crs_dep_time"))),
            "flight_number_reporting_airline": F.col("flight_number").cast("string"),
        })
        carried = ("_day", *DEALT_BY)
    valid = valid.repartition(*(DEALT_BY if carry_times else FLIGHT_KEY))
    # What is carried follows from the key, so it splits no group.
    latest = latest_per_key(valid, [*batch_cols, *FLIGHT_KEY, *carried], newest_first(FLIGHT_LANDING_COLUMNS))
    return latest.select(
        *FLIGHT_LANDING_COLUMNS,
        F.col("loaded_ts").alias("source_loaded_ts"),
        run_ts.alias("loaded_ts"),
        *carried,
        *(LINEAGE if lineage else ()),
    )


def stage_weather_frame(landing: DataFrame, run_ts: Column, lineage: bool = False) -> DataFrame:
    """Latest kept row per weather staging key, with ``source_loaded_ts`` and ``loaded_ts = run_ts``.

    ``lineage`` keeps the file and line.
    """
    kept = landing.where(passes_all(weather_staging_rules()))
    latest = latest_per_key(kept, WEATHER_KEY, newest_first(WEATHER_LANDING_COLUMNS))
    return latest.select(
        *WEATHER_LANDING_COLUMNS,
        F.col("loaded_ts").alias("source_loaded_ts"),
        run_ts.alias("loaded_ts"),
        *(LINEAGE if lineage else ()),
    )


def staged_flight_keys(landing: DataFrame) -> DataFrame:
    """The staging keys a full load holds: keys with at least one valid row.

    Needs only the key and rule columns, so the scan reads a fraction of the
    landing, and the distinct is combined map-side.
    """
    return landing.where(passes_all(flight_rules())).select(*FLIGHT_KEY).distinct()


def staged_weather_keys(landing: DataFrame) -> DataFrame:
    """The weather staging keys a full load holds: keys with at least one kept row."""
    return landing.where(passes_all(weather_staging_rules())).select(*WEATHER_KEY).distinct()


def staged_flights(
    spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None, carry_times: bool = False
) -> DataFrame:
    landing = read_table(spark, base_dir, "flight_landing")
    return stage_flights_frame(landing, run_time(run_ts, landing), carry_times=carry_times)


def staged_weather(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    landing = read_table(spark, base_dir, "weather_landing")
    return stage_weather_frame(landing, run_time(run_ts, landing))


# ---- queries -----------------------------------------------------------------


def stage_flights(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Full load of flight staging: the latest valid version of every delivered flight."""
    return staged_flights(spark, base_dir, run_ts)


def stage_weather(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Full load of weather staging: the latest kept version of every station report."""
    return staged_weather(spark, base_dir, run_ts)


def flight_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the flight landing breaking each staging rule; every rule listed."""
    return rule_counts(read_table(spark, base_dir, "flight_landing"), flight_rules())


def weather_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the weather landing breaking each of the five weather rules."""
    landing = read_table(spark, base_dir, "weather_landing")
    flagged, rules = weather_rules_with_stations(landing, read_table(spark, base_dir, "airports"))
    return rule_counts(flagged, rules)


def flight_landing_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: one row per distinct rule-breaking landing row and rule it breaks."""
    rules = flight_rules()
    breakers = read_table(spark, base_dir, "flight_landing").where(~passes_all(rules)).distinct()
    return broken_rules(breakers, rules).select(
        "source_file", "source_line", "loaded_ts", *FLIGHT_KEY, "rule", "bad_value"
    )


def current_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each job's current high-water mark and how often it advanced."""
    return (
        read_table(spark, base_dir, "load_markers")
        .groupBy("job")
        .agg(F.max("loaded_ts").alias("marker"), F.count(F.lit(1)).alias("advances"))
    )


def increment_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load-time bounds and size of the next increment of each staging job."""
    markers = read_table(spark, base_dir, "load_markers")
    parts = []
    for job, table in (("stage_flights", "flight_landing"), ("stage_weather", "weather_landing")):
        marker = marker_of(markers, job)
        inc = since(read_table(spark, base_dir, table).select("loaded_ts"), marker)
        parts.append(
            inc.agg(
                F.min("loaded_ts").alias("ts1"),
                F.max("loaded_ts").alias("ts2"),
                F.count(F.lit(1)).alias("rows"),
            ).select(F.lit(job).alias("job"), marker.alias("marker"), "ts1", "ts2", "rows")
        )
    return parts[0].unionByName(parts[1])


def stage_flights_increment(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The deduplicated valid flight batch read since the ``stage_flights`` marker."""
    landing = read_table(spark, base_dir, "flight_landing")
    marker = marker_of(read_table(spark, base_dir, "load_markers"), "stage_flights")
    batch = stage_flights_frame(since(landing, marker), run_time(run_ts, landing))
    return batch.select(*INCREMENT_FLIGHT_COLUMNS)


INCREMENT_FLIGHT_COLUMNS = (
    "flight_date", "flight_number", "origin", "dest", "crs_dep_time", "tail_number",
    "dep_delay_minutes", "cancelled", "cancellation_code", "source_loaded_ts", "loaded_ts",
)
INCREMENT_WEATHER_COLUMNS = (
    "icao_code", "local_datetime", "t_air_temperature", "ff_wind_speed", "ff10_max_gust_value",
    "ww_present", "ww_recent", "source_loaded_ts",
)


def stage_weather_increment(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The deduplicated weather batch since the ``stage_weather`` marker, flagging late reports.

    A report is late when an earlier load already held a later report of the same station.
    """
    landing = read_table(spark, base_dir, "weather_landing")
    marker = marker_of(read_table(spark, base_dir, "load_markers"), "stage_weather")
    batch = stage_weather_frame(since(landing, marker), run_time(run_ts, landing))
    seen = before(landing, marker).groupBy("icao_code").agg(F.max("local_datetime").alias("_seen_until"))
    return (
        batch.join(seen, "icao_code", "left")
        .withColumn("late", F.coalesce(F.col("local_datetime") < F.col("_seen_until"), F.lit(False)))
        .select(*INCREMENT_WEATHER_COLUMNS, "late", "loaded_ts")
    )
