"""Reports over the detail flights and the departure facts.

All are grouped aggregates that Spark combines map-side before shuffling, so
a hub airport or a common weather type does not concentrate rows in one task.
Approximate reports use mergeable sketches (quantile summaries, HyperLogLog).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.weather import WEATHER_FLAGS
from tarmac.plans.flights import detail_flights
from tarmac.plans.mart import fact_departures

# Delay in minutes from which a departure counts as late.
LATE_MINUTES = 15


def _rate(part: str, whole: str) -> Column:
    return (F.col(part) / F.col(whole)).cast("double")


def _flag_digit(position: int) -> Column:
    return F.substring(F.col("weather_type_dk"), position, 1).cast("int")


def delays_by_weather_type(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("weather_type_dk")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
            F.avg("dep_delay_min").alias("avg_delay"),
            F.count_if(F.col("dep_delay_min") >= LATE_MINUTES).alias("delayed_15"),
        )
        .withColumn("cancel_rate", _rate("cancelled", "facts"))
    )


def cancellations_by_flag(facts: DataFrame) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(name).alias("flag"), _flag_digit(i + 1).alias("value")) for i, name in enumerate(WEATHER_FLAGS)]
    )
    return (
        facts.select(F.explode(pairs).alias("p"), "cancelled", "dep_delay_min")
        .groupBy(F.col("p.flag").alias("flag"), F.col("p.value").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
            F.avg("dep_delay_min").alias("avg_delay"),
        )
        .withColumn("cancel_rate", _rate("cancelled", "facts"))
        .select("flag", "value", "facts", "cancelled", "cancel_rate", "avg_delay")
    )


# ---- queries over facts -------------------------------------------------------


def delay_by_weather_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delays and cancellations per origin weather type."""
    return delays_by_weather_type(fact_departures(spark, base_dir)).select(
        "weather_type_dk", "facts", "cancelled", "avg_delay", "delayed_15", "cancel_rate"
    )


def cancellation_rate_by_weather_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancellations and delay per weather flag and flag value."""
    return cancellations_by_flag(fact_departures(spark, base_dir))


def approx_delay_quantiles_by_weather_type(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per weather type (rank error about n / accuracy)."""
    q = F.percentile_approx("dep_delay_min", [0.5, 0.9, 0.99], accuracy)
    return (
        fact_departures(spark, base_dir)
        .where(F.col("dep_delay_min").isNotNull())
        .groupBy("weather_type_dk")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "weather_type_dk", "n",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def temperature_band_delays(spark: SparkSession, base_dir: str, width: int = 5) -> DataFrame:
    """Delay and cancellation per band of origin temperature."""
    band = (F.floor(F.col("t") / F.lit(width)) * width).cast("int")
    return (
        fact_departures(spark, base_dir)
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
            F.avg("dep_delay_min").alias("avg_delay"),
        )
        .withColumn("cancel_rate", _rate("cancelled", "facts"))
        .select("band", "facts", "cancelled", "cancel_rate", "avg_delay")
    )


def wet_weather_delay_by_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per origin airport: mean delay in precipitation against dry weather."""
    wet = F.lit(False)
    for position in (2, 3, 4, 5):
        wet = wet | (_flag_digit(position) == 1)
    delay = F.col("dep_delay_min")
    out = (
        fact_departures(spark, base_dir)
        .withColumn("_wet", wet)
        .groupBy("airport_origin_dk")
        .agg(
            F.count_if(F.col("_wet")).alias("wet_facts"),
            F.count_if(~F.col("_wet")).alias("dry_facts"),
            F.avg(F.when(F.col("_wet"), delay)).alias("wet_avg_delay"),
            F.avg(F.when(~F.col("_wet"), delay)).alias("dry_avg_delay"),
        )
    )
    return out.withColumn("difference", F.col("wet_avg_delay") - F.col("dry_avg_delay"))


# ---- queries over detail flights ------------------------------------------------


def airport_daily_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures, cancellations and delays per origin airport and day."""
    delay = F.col("dep_delay_minutes")
    return (
        detail_flights(spark, base_dir)
        .groupBy("origin_code", "flight_scheduled_date")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.count_if(F.col("cancelled") == 1).alias("cancellations"),
            F.avg(delay).alias("avg_delay"),
            F.max(delay).alias("max_delay"),
            F.count_if(delay >= LATE_MINUTES).alias("late_departures"),
        )
    )


def airline_monthly_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time departure rate per airline and month."""
    on_time = (F.col("cancelled") != 1) & F.col("dep_delay_minutes").isNotNull() & (F.col("dep_delay_minutes") < LATE_MINUTES)
    return (
        detail_flights(spark, base_dir)
        .groupBy("report_airline", F.trunc("flight_scheduled_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(on_time).alias("on_time"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        )
        .withColumn("on_time_rate", _rate("on_time", "flights"))
        .select("report_airline", "month", "flights", "on_time", "on_time_rate", "cancelled")
    )


def weather_delay_share_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of delay minutes attributed to weather, per airline."""
    out = (
        detail_flights(spark, base_dir)
        .groupBy("report_airline")
        .agg(
            F.sum("dep_delay_minutes").alias("delay_minutes"),
            F.sum("weather_delay").alias("weather_minutes"),
            F.count_if(F.col("weather_delay") > 0).alias("flights_with_weather_delay"),
        )
    )
    share = F.when(F.col("delay_minutes") != 0, F.col("weather_minutes") / F.col("delay_minutes"))
    return out.withColumn("weather_share", share).select(
        "report_airline", "delay_minutes", "weather_minutes", "weather_share", "flights_with_weather_delay"
    )


def top_delayed_routes(spark: SparkSession, base_dir: str, k: int = 20, min_flights: int = 30) -> DataFrame:
    """The ``k`` routes with the highest mean delay among routes with at least ``min_flights`` delays.

    The ranking is a top-k (each partition keeps its best ``k``), not a global sort.
    """
    order = [F.col("avg_delay").desc(), F.col("origin_code").asc(), F.col("dest_code").asc()]
    routes = (
        detail_flights(spark, base_dir)
        .where(F.col("dep_delay_minutes").isNotNull())
        .groupBy("origin_code", "dest_code")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("dep_delay_minutes").alias("avg_delay"))
        .where(F.col("flights") >= min_flights)
    )
    top = routes.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def approx_distinct_tails_per_airport(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Departures and an HyperLogLog estimate of distinct tail numbers per origin airport."""
    return (
        detail_flights(spark, base_dir)
        .groupBy("origin_code")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.approx_count_distinct("tail_number", rsd).alias("tails"),
        )
    )


def gust_band_cancellations(spark: SparkSession, base_dir: str, width: int = 5) -> DataFrame:
    """Cancellations and delay per band of the origin's wind gust at scheduled departure.

    Bands are ``floor(max_gws / width) * width`` m/s; facts whose report gave
    no gust form their own band (``band`` null), so missing readings are
    neither dropped nor mixed into calm weather.
    """
    band = (F.floor(F.col("max_gws") / F.lit(width)) * width).cast("int")
    return (
        fact_departures(spark, base_dir)
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
            F.avg("dep_delay_min").alias("avg_delay"),
            F.avg("w_speed").alias("avg_wind_speed"),
        )
        .withColumn("cancel_rate", _rate("cancelled", "facts"))
        .select("band", "facts", "cancelled", "cancel_rate", "avg_delay", "avg_wind_speed")
    )


def departure_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scheduled hour of day: departures with weather, share in precipitation or fog, mean delay."""
    wet = F.lit(False)
    for position in (2, 3, 4, 5):
        wet = wet | (_flag_digit(position) == 1)
    return (
        fact_departures(spark, base_dir)
        .groupBy(F.hour("flight_scheduled_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_if(wet).alias("wet_facts"),
            F.count_if(_flag_digit(6) == 1).alias("fog_facts"),
            F.avg("dep_delay_min").alias("avg_delay"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        )
        .withColumn("wet_share", _rate("wet_facts", "facts"))
        .select("hour", "facts", "wet_facts", "wet_share", "fog_facts", "avg_delay", "cancelled")
    )
