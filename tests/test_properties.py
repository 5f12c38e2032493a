"""Property tests: row-level readers and rounding against plain-Python versions."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.timeparse import flight_day, hhmm_minutes, round_half_away
from tarmac.functions.weather import weather_code, weather_flags

clock_texts = st.one_of(
    st.text(alphabet="0123456789", min_size=0, max_size=5),
    st.sampled_from(["2400", "2401", "12:30", " 930", "930 ", "-130"]),
)


def python_clock(text):
    if not (1 <= len(text) <= 4 and text.isdigit()):
        return None
    padded = text.zfill(4)
    hours, minutes = int(padded[:2]), int(padded[2:])
    if padded == "2400":
        return 1440
    return hours * 60 + minutes if hours <= 23 and minutes <= 59 else None


@settings(max_examples=15, deadline=None)
@given(st.lists(clock_texts, min_size=1, max_size=40))
def test_clock_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(hhmm_minutes(F.col("s"))).collect()]
    assert got == [python_clock(t) for t in texts]


dates = st.builds(
    lambda y, m, d, pad, tail: (f"{m:02d}" if pad else str(m)) + "/" + (f"{d:02d}" if pad else str(d)) + f"/{y}" + tail,
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.booleans(),
    st.sampled_from(["", " 12:00:00 AM", " x"]),
)


def python_day(text):
    head = text.split(" ")[0]
    try:
        m, d, y = head.split("/")
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


@settings(max_examples=15, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40))
def test_flight_date_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(flight_day(F.col("s"))).collect()]
    assert got == [python_day(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-999, 999), min_size=1, max_size=40))
def test_rounding_half_away_from_zero(spark, tenths):
    values = [Decimal(v) / 10 for v in tenths]
    df = spark.createDataFrame([(v,) for v in values], "t decimal(4,1)")
    got = [r[0] for r in df.select(round_half_away(F.col("t"))).collect()]
    want = [int(v.quantize(Decimal(1), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


words = st.sampled_from(["rain", "Snow", "THUNDERSTORM", "drizzle", "fog", "Mist", "haze", "grains", " ", ", "])
descriptions = st.one_of(st.none(), st.lists(words, max_size=4).map("".join))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 50), descriptions, descriptions), min_size=1, max_size=30))
def test_weather_code_matches_substring_rules(spark, rows):
    df = spark.createDataFrame([(Decimal(t) / 10, p, r) for t, p, r in rows], "t decimal(3,1), p string, r string")
    got = [x[0] for x in df.select(weather_code(weather_flags(F.col("t"), F.col("p"), F.col("r")))).collect()]

    def code(t, p, r):
        texts = [x.lower() for x in (p, r) if x is not None]

        def has(*ws):
            return "1" if any(w in x for x in texts for w in ws) else "0"

        cold = "1" if t < 0 else "0"
        return cold + has("rain") + has("snow") + has("thunderstorm") + has("drizzle") + has("fog", "mist")

    assert got == [code(t, p, r) for t, p, r in rows]
