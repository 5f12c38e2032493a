"""The layers of a warehouse by name in plain SQL, with the weather at any airport and time.

    SELECT f.flight_number, w.weather_type_dk
    FROM fact_departure f, LATERAL weather_at(f.airport_origin_dk, f.flight_actual_time) w
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.columns import named_view
from tarmac.operators.store import TableStore
from tarmac.plans.jobs import refresh
from tarmac.plans.refresh import context, fresh_store

LAYERS = ("flights", "airport_weather", "fact_departure")

WAITED_OUT_WEATHER = """
SELECT f.weather_type_dk AS scheduled_weather, w.weather_type_dk AS actual_weather,
       count(*) AS departures, avg(f.dep_delay_min) AS avg_delay
FROM fact_departure f, LATERAL weather_at(f.airport_origin_dk, f.flight_actual_time) w
WHERE f.cancelled = 0 AND f.flight_actual_time > f.flight_scheduled_ts
GROUP BY ALL
"""


def publish_layers(store: TableStore) -> None:
    """Name the stored flights, weather history and facts as views, and define the table function ``weather_at(airport, moment)``.

    The function gives the one interval in force, or no row before an airport's first report.
    It looks intervals up by airport and day: each is listed under every day it covers, up to the day of
    the newest report, which also stands for all later days. So a query joins on equal keys and never
    compares a flight with its airport's whole history.
    """
    spark = store.spark
    for name in LAYERS:
        named_view(store.read(name), name)
    history = store.read("airport_weather")
    newest = history.agg(F.to_date(F.max("date_start"))).first()[0]
    last = f"date'{newest or '3000-01-01'}'"
    # An interval ends before its last moment, so one that ends at midnight doesn't reach that day.
    ends = f"least(to_date(date_end - interval 1 microsecond), {last})"
    by_day = history.withColumn("day", F.explode(F.expr(f"sequence(to_date(date_start), {ends})")))
    named_view(by_day, "airport_weather_by_day")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION weather_at(airport INT, moment TIMESTAMP_NTZ)
        RETURNS TABLE (weather_type_dk STRING, t INT, max_gws INT, w_speed INT, date_start TIMESTAMP_NTZ)
        RETURN SELECT weather_type_dk, t, max_gws, w_speed, date_start FROM airport_weather_by_day
        WHERE airport_dk = airport AND day = least(to_date(moment), {last}) AND date_start <= moment AND moment < date_end
    """)


# ---- queries -----------------------------------------------------------------


def waited_out_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delayed departures by the weather they were scheduled in and the weather they left in, asked in SQL over stored layers."""
    store = fresh_store(spark)
    refresh(context(spark, base_dir, store, None))
    publish_layers(store)
    return spark.sql(WAITED_OUT_WEATHER)
