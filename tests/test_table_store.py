"""The table store and the jobs on it: clean loads, stopped writes, shared fact keys, split loads and late weather.

All flights and reports here are made up for the tests.
"""

import datetime as dt
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from tarmac.operators.store import TableStore, checkpoint_dir
from tarmac.plans.jobs import RunContext, refresh
from tarmac.plans.refresh import fresh_store

T = dt.datetime


def _rows(spark, small_dir, table, *rows):
    schema = spark.read.parquet(f"{small_dir}/{table}.parquet").schema
    values = [tuple(row.get(f.name) for f in schema) for row in rows]
    plain = ", ".join(f"{f.name} {'double' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in schema)
    made = spark.createDataFrame(values, plain)
    return made.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]).coalesce(1)


def _flight(dest, line=2, loaded=T(2024, 1, 3), **more):
    return {
        "year": 2024, "quarter": 1, "month": 1, "flight_date": "1/1/2024 12:00:00 AM", "reporting_airline": "QZ",
        "tail_number": "N1", "flight_number": 7, "origin": "AAA", "dest": dest, "dep_delay_minutes": 0.0,
        "cancelled": 0.0, "dep_time": "1100", "crs_dep_time": "1100", "distance": 100.0, "loaded_ts": loaded,
        "source_file": "a.csv", "source_line": line, **more,
    }


def _report(hour, degrees, loaded=T(2024, 1, 3)):
    return {
        "icao_code": "XAAA", "local_datetime": T(2024, 1, 1, hour), "t_air_temperature": degrees, "ff_wind_speed": 3,
        "loaded_ts": loaded, "source_file": "w.csv", "source_line": hour,
    }


def _context(spark, small_dir, flights, reports):
    airports = _rows(spark, small_dir, "airports", {"airport_dk": 1, "iata_code": "AAA", "icao_code": "XAAA"})
    return RunContext(
        fresh_store(spark), _rows(spark, small_dir, "flight_landing", *flights),
        _rows(spark, small_dir, "weather_landing", *reports), airports, T(2024, 1, 4),
    )


def test_table_without_rows_takes_later_rows(spark):
    store = fresh_store(spark)
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, part string")
    store.upsert("t", rows.limit(0), ["k"], "part")
    assert store.exists("t") and store.read("t").count() == 0
    store.upsert("t", rows, ["k"], "part")
    store.upsert("t", rows.where("k = 1").withColumn("v", F.lit("c")), ["k"], "part")
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "c", "x"), (2, "b", "y")]


def test_stopped_writes_leave_the_table_as_it_was(spark):
    store = fresh_store(spark)
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    broken = rows.withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))
    os.makedirs(f"{store.path('t').removeprefix('file:')}/write=w0/_temporary")
    with pytest.raises(Exception, match="stopped"):
        store.write("t", broken)
    assert not store.exists("t")
    store.write("t", rows)
    with pytest.raises(Exception, match="stopped"):
        store.replace_where("t", F.col("k") == 1, broken)
    assert TableStore(spark, store.root).read("t").collect() == rows.collect()


def test_replacing_rows_keeps_the_others(spark):
    store = fresh_store(spark)
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string"))
    for _ in range(2):
        store.replace_where("t", F.col("k") == 1, spark.createDataFrame([(1, "z")], "k int, v string"))
    assert sorted(map(tuple, store.read("t").collect()), key=str) == [(1, "z"), (2, "b"), (None, "c")]


def test_refreshes_over_clean_data_keep_the_winner_of_a_shared_fact_key(spark, small_dir):
    ctx = _context(spark, small_dir, [_flight("YYY"), _flight("ZZZ", 3, tail_number="N2")], [_report(10, 5.0)])
    refresh(ctx)
    assert [r.tail_number for r in ctx.store.read("fact_departure").collect()] == ["N2"]
    ctx.flight_landing = _rows(spark, small_dir, "flight_landing", _flight("YYY", loaded=T(2024, 1, 5), tail_number="N3"))
    ctx.run_ts = T(2024, 1, 6)
    refresh(ctx)
    assert [r.tail_number for r in ctx.store.read("fact_departure").collect()] == ["N2"]


def test_an_upsert_leaves_no_uncompressed_copy_of_its_batch(spark):
    store = fresh_store(spark)
    rows = spark.range(1000).selectExpr("id", "repeat('same text ', 100) as text", "'p' as part")
    store.write("t", rows, "part")
    folder = pathlib.Path(checkpoint_dir(spark).removeprefix("file:"))
    before = sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    store.upsert("t", rows, ["id"], "part")
    assert sum(f.stat().st_size for f in folder.rglob("*") if f.is_file()) - before < 200_000
    assert store.read("t").count() == 1000
