"""Flight loads in any order, logged, refused and withdrawn."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.plans import refresh
from tarmac.plans.jobs import OPEN_REBUILD, rebuild, refresh as run_refresh
from tarmac.sources.schemas import FLIGHT_LANDING_COLUMNS


def landed(spark, *rows):
    """Made-up landing rows of one flight: (load day, spelled date, tail number)."""
    full = [
        (2024, 1, 1, date, "QX", tail, 7, "AAA", "BBB", 1.0, 0.0, None, "0931", 50.0, "0930", 300.0, None, dt.datetime(2024, 2, day), "f.csv", 2)
        for day, date, tail in rows
    ]
    kinds = dict.fromkeys(FLIGHT_LANDING_COLUMNS, "string") | dict.fromkeys(("year", "quarter", "month", "flight_number"), "int")
    kinds |= dict.fromkeys(("dep_delay_minutes", "cancelled", "air_time", "distance", "weather_delay"), "double")
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in kinds.items()) + ", loaded_ts timestamp_ntz, source_file string, source_line int")


@pytest.fixture
def airports(spark):
    return spark.createDataFrame([(5, "AAA", "KAAA"), (6, "BBB", None)], "airport_dk int, iata_code string, icao_code string")


def test_a_stopped_rebuild_is_finished_by_the_next_refresh(spark, small_dir):
    ctx = refresh.context(spark, small_dir, refresh.fresh_store(spark), None)
    run_refresh(ctx)
    ctx.airports = ctx.airports.withColumn("airport_dk", F.col("airport_dk") + 1000)
    ctx.stop_before_marker = {"build_flights"}
    with pytest.raises(RuntimeError):
        rebuild(ctx)
    run_refresh(ctx)
    assert ctx.store.read("fact_departure").agg(F.min("airport_origin_dk")).first()[0] > 1000
    assert ctx.store.read(OPEN_REBUILD).isEmpty()
