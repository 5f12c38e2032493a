"""How much departure delay each kind of weather adds, with airport, airline and hour of day allowed for."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.weather import WEATHER_FLAGS
from tarmac.plans.mart import fact_departures

#: An effect can't be told apart from others if the data fix less than all but this share of it.
TOLERANCE = 1e-7


def within_group_products(rows: DataFrame, group: str, terms: str, value: str) -> DataFrame:
    """Sums of products of all pairs of terms, each less its mean in the row's group.

    ``terms`` lists the names of the terms that are 1 in a row; all others are 0. ``value`` is a term
    of its own, named ``value``. Returns ``a``, ``b`` and ``product`` for each pair that occurs. Least
    squares on these products equal those with one more free value for each group, however many groups there are.
    """
    cells = rows.groupBy(group, terms).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("v"), F.sum(F.col(value) * F.col(value)).alias("vv"))
    ones = F.transform(terms, lambda t: F.struct(t.alias("term"), F.col("n").cast("double").alias("total")))
    listed = cells.withColumn("_totals", F.concat(ones, F.array(F.struct(F.lit("value").alias("term"), F.col("v").alias("total")))))
    # Products within rows: two terms meet n times, a term and the value add up to v.
    met = listed.select("n", "v", "vv", F.explode("_totals.term").alias("a"), F.col("_totals.term").alias("_all"))
    met = met.select("n", "v", "vv", "a", F.explode("_all").alias("b"))
    valued = (F.col("a") == "value").cast("int") + (F.col("b") == "value").cast("int")
    met = met.select("a", "b", F.when(valued == 2, F.col("vv")).when(valued == 1, F.col("v")).otherwise(F.col("n")).alias("product"))
    # Less the products of the groups' totals, over their sizes.
    totals = listed.select(group, F.explode("_totals").alias("t")).groupBy(group, "t.term").agg(F.sum("t.total").alias("total"))
    sizes = cells.groupBy(group).agg(F.sum("n").alias("size"))
    per_group = totals.groupBy(group).agg(F.collect_list(F.struct("term", "total")).alias("_all")).join(sizes, group)
    pairs = per_group.select("size", F.explode("_all").alias("x"), "_all").select("size", "x", F.explode("_all").alias("y"))
    means = pairs.select(F.col("x.term").alias("a"), F.col("y.term").alias("b"), (-F.col("x.total") * F.col("y.total") / F.col("size")).alias("product"))
    return met.groupBy("a", "b").agg(F.sum("product").alias("product")).unionByName(
        means.groupBy("a", "b").agg(F.sum("product").alias("product"))
    ).groupBy("a", "b").agg(F.sum("product").alias("product"))


def least_squares(products: list[tuple[str, str, float]], wanted: list[str], rows: int, groups: int) -> dict[str, tuple[float | None, float | None]]:
    """Effect and standard error of each wanted term; None where the data don't settle them."""
    names = sorted({a for a, _, _ in products if a != "value"})
    at = {name: i for i, name in enumerate([*names, "value"])}
    full = np.zeros((len(at), len(at)))
    for a, b, product in products:
        full[at[a], at[b]] = product
    gram, toward, total = full[:-1, :-1], full[:-1, -1], full[-1, -1]
    scale = np.sqrt(np.maximum(np.diag(gram), 0))
    scale[scale < TOLERANCE * np.sqrt(rows or 1)] = np.inf  # never varies within a group
    values, vectors = np.linalg.eigh(gram / np.outer(scale, scale))
    fixed = values > TOLERANCE
    inverse = (vectors[:, fixed] / values[fixed]) @ vectors[:, fixed].T
    settled = np.square(vectors[:, fixed]).sum(axis=1)
    effects = inverse @ (toward / scale)
    left, free = max(total - effects @ (toward / scale), 0.0), rows - groups - int(fixed.sum())
    found = {}
    for name in wanted:
        i = at.get(name)
        if i is None or settled[i] < 1 - TOLERANCE:
            found[name] = (None, None)
        else:
            found[name] = (float(effects[i] / scale[i]), float(np.sqrt(left / free * inverse[i, i]) / scale[i]) if free > 0 else None)
    return found


def delay_effects(facts: DataFrame) -> DataFrame:
    """The minutes of delay that each weather flag adds, with its standard error and the number of facts that have it.

    Delay is explained by the airport, the airline, the hour of scheduled departure and the flags. Airports
    may be many: each is dealt with in Spark, by differences from its means. What reaches the driver
    has one row for each pair of airlines, hours and flags, however many facts and airports there are.
    """
    flags = [F.when(F.substring("weather_type_dk", i + 1, 1) == "1", F.lit(f"flag {flag}")) for i, flag in enumerate(WEATHER_FLAGS)]
    airline = F.coalesce(F.concat(F.lit("airline "), "airline"), F.lit("no airline"))
    hour = F.concat(F.lit("hour "), F.hour("flight_scheduled_ts").cast("string"))
    rows = facts.where(F.col("dep_delay_min").isNotNull()).select(
        F.col("airport_origin_dk").alias("airport"), F.array_compact(F.array(airline, hour, *flags)).alias("terms"),
        F.col("dep_delay_min").cast("double").alias("delay"),
    ).checkpoint()
    mean = rows.agg(F.avg("delay")).first()[0] or 0.0  # keeps the sums small; the airports' values take it up
    products = within_group_products(rows.withColumn("delay", F.col("delay") - mean), "airport", "terms", "delay").collect()
    n, airports, *having = rows.agg(
        F.count(F.lit(1)), F.count_distinct("airport"), *[F.count_if(F.array_contains("terms", f"flag {flag}")) for flag in WEATHER_FLAGS]
    ).first()
    found = least_squares([tuple(p) for p in products], [f"flag {flag}" for flag in WEATHER_FLAGS], n, airports)
    result = [(flag, count, *found[f"flag {flag}"]) for flag, count in zip(WEATHER_FLAGS, having)]
    return facts.sparkSession.createDataFrame(result, "flag string, facts long, effect double, std_error double")


# ---- queries -----------------------------------------------------------------


def weather_delay_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes of departure delay that each kind of origin weather adds once airport, airline and hour are allowed for."""
    return delay_effects(fact_departures(spark, base_dir))
