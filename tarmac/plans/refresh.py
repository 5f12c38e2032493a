"""Queries that run the warehouse jobs against a working warehouse and read back what they wrote.

Each run takes a fresh warehouse folder (under ``warehouse_root`` when
given, else under the session's shared checkpoint folder), so runs never see
each other's tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timeparse import flight_day, ntz_lit
from tarmac.operators.store import TableStore, checkpoint_dir
from tarmac.plans.flights import DETAIL_KEY, build_flights_frame
from tarmac.plans.jobs import (
    JOB_ORDER,
    PARTITION,
    RunContext,
    StoppedBeforeMarker,
    fact_table,
    month_partition,
    rebuild,
    refresh,
    run_build_fact_departure,
    run_stage_flights,
)
from tarmac.plans.mart import FACT_COLUMNS, FACT_KEY, departure_facts
from tarmac.plans.staging import INCREMENT_FLIGHT_COLUMNS, stage_flights_frame, stage_weather_frame
from tarmac.plans.weather import build_airport_weather_frame
from tarmac.operators.dedup import latest_per_key
from tarmac.sources.tables import read_table

REFRESH_COLUMNS = (
    "airport_origin_dk", "airport_destination_dk", "flight_scheduled_ts", "flight_number", "weather_type_dk",
    "t", "max_gws", "w_speed", "dep_delay_min", "cancelled", "author", "loaded_ts",
)
RESTART_FACT_COLUMNS = (
    "airport_origin_dk", "airport_destination_dk", "flight_scheduled_ts", "flight_number", "weather_type_dk",
    "t", "author", "loaded_ts",
)

CHANGED_FACT_COLUMNS = (
    "airport_origin_dk", "airport_destination_dk", "flight_scheduled_ts", "flight_number", "weather_type_dk",
    "t", "max_gws", "w_speed", "tail_number", "airline", "dep_delay_min", "cancelled",
)


def fresh_store(spark: SparkSession, warehouse_root: str | None = None) -> TableStore:
    """A new, empty warehouse folder."""
    root = warehouse_root or f"{checkpoint_dir(spark).rstrip('/')}/warehouse"
    return TableStore(spark, f"{root.rstrip('/')}/run-{uuid.uuid4().hex}")


def newest_load(spark: SparkSession, base_dir: str) -> dt.datetime:
    """The newest landing load time of both feeds: the default stamp of a reproducible run."""
    a = read_table(spark, base_dir, "flight_landing").agg(F.max("loaded_ts")).first()[0]
    b = read_table(spark, base_dir, "weather_landing").agg(F.max("loaded_ts")).first()[0]
    return max(x for x in (a, b) if x is not None)


def context(spark: SparkSession, base_dir: str, store: TableStore, run_ts: dt.datetime | None) -> RunContext:
    store.append("flight_key_registry", read_table(spark, base_dir, "flight_key_registry"))
    store.append("weather_key_registry", read_table(spark, base_dir, "weather_key_registry"))
    return RunContext(
        store=store,
        flight_landing=read_table(spark, base_dir, "flight_landing"),
        weather_landing=read_table(spark, base_dir, "weather_landing"),
        airports=read_table(spark, base_dir, "airports"),
        run_ts=run_ts or newest_load(spark, base_dir),
    )


def seed_state_at(ctx: RunContext, marker: dt.datetime) -> None:
    """Write the warehouse as it stood when every job had loaded everything before ``marker``.

    Earlier loads are stamped one second before the marker, and each job's
    marker is set to ``marker``, so the next refresh reads exactly the loads
    from ``marker`` on.
    """
    store = ctx.store
    stamp = ntz_lit(marker - dt.timedelta(seconds=1))
    old_f = ctx.flight_landing.where(F.col("loaded_ts") < ntz_lit(marker))
    old_w = ctx.weather_landing.where(F.col("loaded_ts") < ntz_lit(marker))
    staged_f = stage_flights_frame(old_f, stamp, lineage=True).withColumn(PARTITION, month_partition(flight_day(F.col("flight_date"))))
    staged_w = stage_weather_frame(old_w, stamp, lineage=True).withColumn(PARTITION, month_partition(F.col("local_datetime")))
    # Each layer is computed from the stored one below it, not from the landing again.
    store.write("staging_flights", staged_f, PARTITION)
    store.write("staging_weather", staged_w, PARTITION)
    flights = build_flights_frame(store.read("staging_flights").drop(PARTITION), ctx.airports, stamp, lineage=True)
    history = build_airport_weather_frame(store.read("staging_weather").drop(PARTITION), ctx.airports, stamp)
    store.write("flights", flights.withColumn(PARTITION, month_partition(F.col("flight_dep_scheduled_ts"))), PARTITION)
    store.write("airport_weather", history.withColumn(PARTITION, month_partition(F.col("date_start"))), PARTITION)
    facts = departure_facts(store.read("flights").drop(PARTITION), store.read("airport_weather").drop(PARTITION))
    store.write("fact_departure", facts.withColumn(PARTITION, month_partition(F.col("flight_scheduled_ts"))), PARTITION)
    for job in JOB_ORDER:
        store.advance_marker(job, marker)


def marker_in(spark: SparkSession, base_dir: str, job: str) -> dt.datetime | None:
    markers = read_table(spark, base_dir, "load_markers")
    return markers.where(F.col("job") == job).agg(F.max("loaded_ts")).first()[0]


# ---- queries -----------------------------------------------------------------


def refresh_all_layers(
    spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """One full refresh from empty staging, detail and mart tables; returns the final facts."""
    ctx = context(spark, base_dir, fresh_store(spark, warehouse_root), run_ts)
    refresh(ctx)
    return fact_table(ctx.store).select(*REFRESH_COLUMNS)


def change_airports(
    spark: SparkSession, base_dir: str, before: DataFrame, after: DataFrame, warehouse_root: str | None = None
) -> DataFrame:
    """Facts that change when a warehouse loaded with the airports ``before`` is rebuilt with those ``after``."""
    ctx = context(spark, base_dir, fresh_store(spark, warehouse_root), None)
    ctx.airports = before
    refresh(ctx)
    return rebuild_with(ctx, after)


def rebuild_with(ctx: RunContext, airports: DataFrame) -> DataFrame:
    """Rebuild the warehouse with a changed airport dimension; returns the changed facts.

    Each has an ``action``: ``added``, ``removed`` (with its last values) or ``updated``.
    """
    old = fact_table(ctx.store)
    ctx.airports, ctx.run_ts = airports, ctx.run_ts + dt.timedelta(seconds=1)
    rebuild(ctx)
    return changed_facts(old, fact_table(ctx.store))


def changed_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fact keys that ``old`` and ``new`` don't hold alike, load times aside."""
    old = old.select(*[F.col(c).alias(f"_o_{c}") for c in FACT_COLUMNS])
    keys = [new[k].eqNullSafe(old[f"_o_{k}"]) for k in FACT_KEY]
    gone, fresh = F.col("flight_scheduled_ts").isNull(), F.col("_o_flight_scheduled_ts").isNull()
    values = [c for c in FACT_COLUMNS if c not in (*FACT_KEY, "loaded_ts")]
    differs = ~F.struct(*values).eqNullSafe(F.struct(*[F.col(f"_o_{c}").alias(c) for c in values]))
    action = F.when(gone, "removed").when(fresh, "added").when(differs, "updated")
    return new.join(old, keys, "full").withColumn("action", action).where(F.col("action").isNotNull()).select(
        "action", *[F.when(gone, F.col(f"_o_{c}")).otherwise(F.col(c)).alias(c) for c in CHANGED_FACT_COLUMNS]
    )


def restart_stage_flights(
    spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Flight staging stopped between its table write and marker write, then run again.

    Returns the staging rows the increment wrote; they equal one uninterrupted run.
    The run is stamped with the newest flight load unless ``run_ts`` is given.
    """
    stamp = run_ts or read_table(spark, base_dir, "flight_landing").agg(F.max("loaded_ts")).first()[0]
    ctx = context(spark, base_dir, fresh_store(spark, warehouse_root), stamp)
    marker = marker_in(spark, base_dir, "stage_flights")
    ctx.store.seed_markers(read_table(spark, base_dir, "load_markers"))
    if marker is not None:
        old = ctx.flight_landing.where(F.col("loaded_ts") < ntz_lit(marker))
        seeded = stage_flights_frame(old, ntz_lit(marker - dt.timedelta(seconds=1)), lineage=True)
        ctx.store.write("staging_flights", seeded.withColumn(PARTITION, month_partition(flight_day(F.col("flight_date")))), PARTITION)
    ctx.stop_before_marker = {"stage_flights"}
    try:
        run_stage_flights(ctx)
    except StoppedBeforeMarker:
        pass
    run_stage_flights(ctx)
    written = ctx.store.read("staging_flights").where(F.col("loaded_ts") == ctx.stamp)
    return written.select(*INCREMENT_FLIGHT_COLUMNS)


def restart_fact_departure(
    spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """The mart job stopped between its fact write and marker write, then run again.

    The warehouse starts as it stood at the mart's marker; the refresh loads
    everything since, stops the mart before its marker, and reruns it. Returns
    the fact rows written by the final run.
    """
    ctx = context(spark, base_dir, fresh_store(spark, warehouse_root), run_ts)
    marker = marker_in(spark, base_dir, "build_fact_departure")
    if marker is not None:
        seed_state_at(ctx, marker)
    ctx.stop_before_marker = {"build_fact_departure"}
    try:
        refresh(ctx)
    except StoppedBeforeMarker:
        pass
    run_build_fact_departure(ctx)
    written = fact_table(ctx.store).where(F.col("loaded_ts") == ctx.stamp)
    return written.select(*RESTART_FACT_COLUMNS)


def replay_build_airport_weather(
    spark: SparkSession,
    base_dir: str,
    groups: int = 4,
    run_ts: dt.datetime | None = None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """The weather history loaded batch by batch in load order, repairing intervals as late reports arrive.

    The loads are cut into ``groups`` consecutive batches (every load its own
    batch when ``groups`` is at least the number of loads); the result does
    not depend on the grouping.
    """
    ctx = context(spark, base_dir, fresh_store(spark, warehouse_root), run_ts)
    loads = [r[0] for r in ctx.weather_landing.select("loaded_ts").distinct().orderBy("loaded_ts").collect()]
    n = max(1, min(groups, len(loads)))
    cut_points = [loads[(i * len(loads)) // n] for i in range(1, n)] + [None]
    landing = ctx.weather_landing
    for step, upper in enumerate(cut_points):
        ctx.weather_landing = landing if upper is None else landing.where(F.col("loaded_ts") < ntz_lit(upper))
        ctx.run_ts = ctx.run_ts + dt.timedelta(seconds=1) if step else ctx.run_ts
        refresh(ctx, ("stage_weather", "build_airport_weather"))
    return ctx.store.read("airport_weather").select(
        "airport_dk", "weather_type_dk", "t", "max_gws", "w_speed", "date_start", "date_end", "loaded_ts"
    )


def replay_build_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detail flights as loading every landing load in turn would leave them.

    Each load is staged and built on its own; a later load replaces the rows
    it produces and never deletes others, so a flight whose newest version is
    tail-less keeps its older row. Computed in one pass: stage and build per
    ``(load, key)``, then keep the newest load's row per detail key.
    """
    landing = read_table(spark, base_dir, "flight_landing")
    airports = read_table(spark, base_dir, "airports")
    per_load = ("loaded_ts",)
    staged = stage_flights_frame(landing, F.col("loaded_ts"), batch_cols=per_load, carry_times=True)
    built = build_flights_frame(staged, airports, F.col("loaded_ts"), batch_cols=per_load)
    return latest_per_key(built, list(DETAIL_KEY), [F.col("loaded_ts").desc()]).select(
        "flight_dep_scheduled_ts", "flight_number_reporting_airline", "origin_code", "dest_code", "tail_number",
        "airport_origin_dk", "airport_dest_dk", "dep_delay_minutes", "cancelled", "flight_dep_actual_ts", "loaded_ts",
    )
