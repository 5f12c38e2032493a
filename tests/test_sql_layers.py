"""The weather at an airport and time, asked in plain SQL over a stored history made up for these tests."""

import datetime as dt

from tarmac.plans.refresh import fresh_store
from tarmac.plans.sql_layers import publish_layers

HISTORY = "airport_dk int, weather_type_dk string, t int, max_gws int, w_speed int, date_start timestamp_ntz, date_end timestamp_ntz"
OPEN = dt.datetime(3000, 1, 1)


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def layers(spark, history):
    store = fresh_store(spark)
    store.write("airport_weather", spark.createDataFrame([(a, code, 1, None, 2, start, end) for a, code, start, end in history], HISTORY))
    store.write("flights", spark.range(1))
    store.write("fact_departure", spark.range(2))
    publish_layers(store)


def test_weather_at_gives_the_interval_in_force(spark):
    layers(spark, [
        (1, "first", at(1, 6), at(2)), (1, "silence", at(2), at(9, 5)), (1, "last", at(9, 5), OPEN),
        (2, "early", at(1), OPEN),
    ])
    asked = {
        (1, at(1, 5)): None, (1, at(1, 6)): "first", (1, at(2)): "silence", (1, at(5, 23)): "silence", (1, at(9, 4)): "silence",
        (1, at(9, 5)): "last", (1, at(30)): "last", (2, at(1)): "early", (2, at(9, 9)): "early", (2, at(20)): "early", (3, at(5)): None,
    }
    spark.createDataFrame([(a, moment) for a, moment in asked], "a int, moment timestamp_ntz").createOrReplaceTempView("asked")
    rows = spark.sql("SELECT a, moment, weather_type_dk FROM asked, LATERAL weather_at(a, moment)").collect()
    assert {(r.a, r.moment): r.weather_type_dk for r in rows} == {k: v for k, v in asked.items() if v}
    assert len(rows) == sum(v is not None for v in asked.values())
    assert spark.sql("SELECT * FROM flights").count() == 1 and spark.sql("SELECT * FROM fact_departure").count() == 2


def test_an_empty_history_gives_no_weather(spark):
    layers(spark, [])
    assert spark.sql("SELECT * FROM weather_at(1, timestamp_ntz'2024-03-01 00:00:00')").isEmpty()
