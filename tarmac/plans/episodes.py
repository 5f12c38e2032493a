"""Spells of bad weather at each airport, and the departures that fell into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.weather import FLAG_WORDS
from tarmac.plans.mart import fact_departures
from tarmac.plans.weather import weather_history


def unbroken_runs(intervals: DataFrame, key: str, start: str, wanted: str, out: str) -> DataFrame:
    """The intervals for which the boolean column ``wanted`` holds, with ``out``: where their unbroken run of such intervals began.

    Runs are found within each day, then carried over midnight by a summary with one row
    per key and day, so no task holds a key's whole history. ``(key, start)`` must be unique.
    """
    rows = intervals.withColumn("_day", F.to_date(start))
    by_time = Window.partitionBy(key, "_day").orderBy(start)
    by_day = Window.partitionBy(key).orderBy("_day")
    days = rows.groupBy(key, "_day").agg(F.max_by(wanted, start).alias("_last"))
    days = days.select(key, "_day", F.lag("_last").over(by_day).alias("_yesterday"))
    before = F.coalesce(F.lag(wanted).over(by_time), F.col("_yesterday"), F.lit(False))
    rows = rows.join(days, [key, "_day"]).withColumn("_begins", F.when(F.col(wanted) & ~before, F.col(start)))
    begun = rows.groupBy(key, "_day").agg(F.max("_begins").alias("_begun"))
    earlier = F.last("_begun", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begun = begun.select(key, "_day", earlier.alias("_carried"))
    so_far = F.max("_begins").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("_so_far", so_far).join(begun, [key, "_day"]).where(wanted)
    return found.withColumn(out, F.coalesce("_so_far", "_carried")).select(*intervals.columns, out)


def bad_weather_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each airport's unbroken spells of rain, snow, thunderstorm, drizzle, fog or mist, with their departures, cancellations and mean delay."""
    bad = F.greatest(*[F.col(flag) for flag in FLAG_WORDS]) == 1
    history = weather_history(spark, base_dir).select("airport_dk", "date_start", "date_end", bad.alias("bad"))
    spells = unbroken_runs(history, "airport_dk", "date_start", "bad", "episode_start")
    # A fact knows the interval it was matched to, so departures are added up by interval first.
    facts = fact_departures(spark, base_dir, keep_match=True).groupBy(
        F.col("airport_origin_dk").alias("airport_dk"), F.col("_w_start").alias("date_start")
    ).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.sum("dep_delay_min").alias("delay"), F.count("dep_delay_min").alias("delayed"),
    )
    return spells.join(facts, ["airport_dk", "date_start"], "left").groupBy("airport_dk", "episode_start").agg(
        F.max("date_end").alias("episode_end"),
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("departures"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("cancelled"),
        F.try_divide(F.sum("delay"), F.sum("delayed")).alias("avg_delay"),
    )
