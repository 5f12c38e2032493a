"""Date, time, rounding and weather-keyword rules on small hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.functions.timeparse import add_minutes, flight_day, hhmm_minutes, round_half_away, scheduled_ts
from tarmac.functions.weather import weather_code, weather_flags


def test_flight_day_reads_month_day_year(spark):
    rows = [("1/5/2024 12:00:00 AM",), ("01/05/2024",), ("1/5/2024",), ("2/30/2024",), ("2024-01-05",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(flight_day(F.col("s"))).collect()]
    assert got == [dt.date(2024, 1, 5)] * 3 + [None, None, None, None]


def test_clock_text(spark):
    rows = [("0930",), ("930",), ("5",), ("2400",), ("2359",), ("2460",), ("12:30",), ("",), ("12345",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(hhmm_minutes(F.col("s"))).collect()]
    assert got == [570, 570, 5, 1440, 1439, None, None, None, None, None]


def test_departure_arithmetic(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 31), 1430, Decimal("14.50")), (dt.date(2021, 1, 31), 1440, None)],
        "d date, clock int, delay decimal(6,2)",
    )
    out = df.select(
        scheduled_ts(F.col("d"), F.col("clock")).alias("s"),
    ).withColumn("a", add_minutes(F.col("s"), round_half_away(F.lit(Decimal("14.50")))))
    rows = out.collect()
    assert rows[0]["s"] == dt.datetime(2021, 1, 31, 23, 50)
    assert rows[0]["a"] == dt.datetime(2021, 2, 1, 0, 5)
    assert rows[1]["s"] == dt.datetime(2021, 2, 1, 0, 0)


def test_round_half_away_from_zero(spark):
    vals = ["-0.4", "-0.5", "0.0", "2.5", "-2.5", "1.4"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "t decimal(3,1)")
    got = [r[0] for r in df.select(round_half_away(F.col("t"))).collect()]
    assert got == [0, -1, 0, 3, -3, 1]


def test_weather_code(spark):
    rows = [
        (Decimal("-3.0"), "SNOW, mist", "Rain"),
        (Decimal("1.0"), "Snow grains", None),
        (Decimal("5.0"), None, None),
        (Decimal("-0.4"), "  Light RAIN shower(s)  ", None),
        (Decimal("0.0"), "Thunderstorm, rain", "Freezing drizzle, fog"),
        (Decimal("2.0"), "Ливень", None),
    ]
    df = spark.createDataFrame(rows, "t decimal(3,1), p string, r string")
    flags = weather_flags(F.col("t"), F.col("p"), F.col("r"))
    got = [r[0] for r in df.select(weather_code(flags)).collect()]
    # "Snow grains" holds "rain" inside "grains": substring matching sets rain too.
    assert got == ["111001", "011000", "000000", "110000", "010111", "000000"]
