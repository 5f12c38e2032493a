"""The write path: refreshes, restarts, replays, repairs and reruns."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tarmac.functions.timeparse import OPEN_END
from tarmac.operators.store import TableStore
from tarmac.plans import analytics, flights, mart, refresh, staging, weather
from tarmac.plans.jobs import StoppedBeforeMarker, refresh as run_refresh, repair_history, run_stage_flights


def _same(a, b, drop=("loaded_ts",)):
    cols = [c for c in a.columns if c not in drop]
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_full_refresh_equals_fact_build(spark, small_dir):
    facts = refresh.refresh_all_layers(spark, small_dir)
    _same(facts, mart.build_fact_departure(spark, small_dir).select(*facts.columns))


def test_rerun_changes_nothing_and_empty_increment_keeps_markers(spark, small_dir):
    store = refresh.fresh_store(spark)
    ctx = refresh.context(spark, small_dir, store, None)
    run_refresh(ctx)
    before = store.read("fact_departure")
    before_rows = before.collect()
    markers = store.read("load_markers").count()
    registered = store.read("flight_key_registry").count(), store.read("weather_key_registry").count()
    results = run_refresh(ctx)
    assert (store.read("flight_key_registry").count(), store.read("weather_key_registry").count()) == registered
    assert store.read("fact_departure").count() == len(before_rows)
    _same(store.read("fact_departure"), spark.createDataFrame(before_rows, before.schema))
    assert sum(r.marker_advanced for r in results) == store.read("load_markers").count() - markers
    ctx.flight_landing = ctx.flight_landing.limit(0)
    ctx.weather_landing = ctx.weather_landing.limit(0)
    empty = TableStore(spark, store.root + "-empty")
    ctx.store = empty
    assert run_stage_flights(ctx).marker_advanced is False
    assert not empty.exists("load_markers")


def test_rebuild_moves_facts_to_registered_airports(spark, small_dir):
    ctx = refresh.context(spark, small_dir, refresh.fresh_store(spark), None)
    airports = ctx.airports
    first = airports.groupBy("iata_code").agg(F.min("airport_dk").alias("airport_dk")).select("airport_dk")
    ctx.airports = airports.join(first, "airport_dk", "left_semi")
    run_refresh(ctx)
    changed = refresh.rebuild_with(ctx, airports).collect()
    assert {"added", "removed"} <= {r.action for r in changed}
    facts = ctx.store.read("fact_departure")
    full = mart.build_fact_departure(spark, small_dir)
    _same(facts.select(*full.columns), full)
    assert refresh.rebuild_with(ctx, airports).count() == 0


def test_restart_stage_flights_is_one_clean_run(spark, small_dir):
    _same(refresh.restart_stage_flights(spark, small_dir), staging.stage_flights_increment(spark, small_dir))


def test_stop_before_marker_leaves_marker(spark, small_dir):
    store = refresh.fresh_store(spark)
    ctx = refresh.context(spark, small_dir, store, None)
    ctx.stop_before_marker = {"stage_flights"}
    try:
        run_stage_flights(ctx)
        raise AssertionError("expected a stop")
    except StoppedBeforeMarker:
        pass
    assert store.marker("stage_flights") is None
    assert run_stage_flights(ctx).marker_advanced


def test_weather_replay_equals_full_build(spark, small_dir):
    replayed = refresh.replay_build_airport_weather(spark, small_dir, groups=3)
    _same(replayed, weather.build_airport_weather(spark, small_dir).select(*replayed.columns))


def test_flight_replay_keeps_every_built_row(spark, small_dir):
    replayed = refresh.replay_build_flights(spark, small_dir)
    built = flights.build_flights(spark, small_dir).select(*replayed.columns).drop("loaded_ts")
    assert built.exceptAll(replayed.drop("loaded_ts")).count() == 0
    assert replayed.count() >= built.count()


def test_late_report_splits_interval(spark):
    t = dt.datetime
    stored = spark.createDataFrame(
        [
            (1, "000000", 0, 0, 0, 0, 0, 0, 5, None, 3, t(2024, 1, 1, 10), t(2024, 1, 1, 12), t(2024, 1, 2)),
            (1, "000000", 0, 0, 0, 0, 0, 0, 6, 20, 3, t(2024, 1, 1, 12), OPEN_END, t(2024, 1, 2)),
        ],
        "airport_dk int, weather_type_dk string, cold smallint, rain smallint, snow smallint, thunderstorm smallint,"
        " drizzle smallint, fog_mist smallint, t int, max_gws int, w_speed int, date_start timestamp_ntz,"
        " date_end timestamp_ntz, loaded_ts timestamp_ntz",
    )
    late = stored.limit(1).withColumn("date_start", F.lit(t(2024, 1, 1, 11))).drop("date_end")
    got = sorted((r.date_start, r.date_end) for r in repair_history(stored, late).collect())
    assert got == [
        (t(2024, 1, 1, 10), t(2024, 1, 1, 11)),
        (t(2024, 1, 1, 11), t(2024, 1, 1, 12)),
        (t(2024, 1, 1, 12), OPEN_END),
    ]


def test_approximate_quantiles_within_one_percent(spark, small_dir):
    approx = {r.weather_type_dk: r for r in analytics.approx_delay_quantiles_by_weather_type(spark, small_dir).collect()}
    facts = mart.build_fact_departure(spark, small_dir).where(F.col("dep_delay_min").isNotNull())
    groups = {}
    for r in facts.select("weather_type_dk", "dep_delay_min").collect():
        groups.setdefault(r.weather_type_dk, []).append(r.dep_delay_min)
    assert set(groups) == set(approx)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert approx[code].n == n
        for q, got in ((0.5, approx[code].p50), (0.9, approx[code].p90), (0.99, approx[code].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_tails(spark, small_dir):
    approx = {r.origin_code: r.tails for r in analytics.approx_distinct_tails_per_airport(spark, small_dir).collect()}
    exact = {
        r.origin_code: r.n
        for r in flights.build_flights(spark, small_dir).groupBy("origin_code").agg(F.count_distinct("tail_number").alias("n")).collect()
    }
    for code, n in exact.items():
        assert abs(approx[code] - n) <= (2 if n < 40 else 0.05 * n)


def test_fact_plan_has_no_python_udf_or_pair_explosion(spark, small_dir):
    plan = mart.build_fact_departure(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_ingest_job_appends_once_and_quarantines(spark, small_dir):
    from tarmac.plans import ingest
    from tarmac.plans.jobs import run_ingest

    store = refresh.fresh_store(spark)
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    stamp = dt.datetime(2024, 6, 1)
    counts = run_ingest(store, lines, stamp)
    expected = ingest.ingest_counts(spark, small_dir)
    assert counts.drop("loaded_ts").exceptAll(expected).count() == 0
    good = ingest.ingest_flight_csv(spark, small_dir, stamp).count()
    assert store.read("flight_landing").count() == good
    assert store.read("feed_line_rejects").count() == ingest.feed_line_rejects(spark, small_dir).count()
    assert run_ingest(store, lines, stamp + dt.timedelta(days=1)).count() == 0
    assert store.read("flight_landing").count() == good


def test_repair_finds_predecessor_after_long_silence(spark):
    t = dt.datetime
    schema = (
        "airport_dk int, weather_type_dk string, cold smallint, rain smallint, snow smallint, thunderstorm smallint,"
        " drizzle smallint, fog_mist smallint, t int, max_gws int, w_speed int, date_start timestamp_ntz,"
        " date_end timestamp_ntz, loaded_ts timestamp_ntz, event_month string"
    )
    stored = spark.createDataFrame(
        [
            (1, "000000", 0, 0, 0, 0, 0, 0, 5, None, 3, t(2024, 1, 5), t(2024, 1, 9), t(2024, 1, 10), "2024-01"),
            (1, "000000", 0, 0, 0, 0, 0, 0, 6, None, 3, t(2024, 1, 9), OPEN_END, t(2024, 1, 10), "2024-01"),
            (2, "000000", 0, 0, 0, 0, 0, 0, 7, None, 3, t(2024, 3, 1), OPEN_END, t(2024, 3, 2), "2024-03"),
        ],
        schema,
    )
    late = stored.limit(1).drop("date_end", "event_month").withColumn("date_start", F.lit(t(2024, 3, 20)))
    got = sorted((r.airport_dk, r.date_start, r.date_end) for r in repair_history(stored, late).collect())
    assert got == [(1, t(2024, 1, 9), t(2024, 3, 20)), (1, t(2024, 3, 20), OPEN_END)]


def test_staging_in_batches_equals_one_load(spark, small_dir):
    store = refresh.fresh_store(spark)
    ctx = refresh.context(spark, small_dir, store, None)
    landing = ctx.flight_landing
    loads = [r[0] for r in landing.select("loaded_ts").distinct().orderBy("loaded_ts").collect()]
    cuts = [loads[len(loads) // 3], loads[2 * len(loads) // 3], None]
    for step, upper in enumerate(cuts):
        ctx.flight_landing = landing if upper is None else landing.where(F.col("loaded_ts") < upper)
        ctx.run_ts = ctx.run_ts + dt.timedelta(seconds=step)
        run_stage_flights(ctx)
    staged = store.read("staging_flights")
    once = staging.stage_flights(spark, small_dir)
    cols = [c for c in once.columns if c != "loaded_ts"]
    assert staged.select(*cols).exceptAll(once.select(*cols)).count() == 0
    assert once.select(*cols).exceptAll(staged.select(*cols)).count() == 0


def test_new_warehouse_starts_its_registries(spark, small_dir):
    from tarmac.operators.store import TableStore
    from tarmac.plans.jobs import RunContext

    store = TableStore(spark, refresh.fresh_store(spark).root + "-new")
    def read(name):
        return spark.read.parquet(f"{small_dir}/{name}.parquet")

    ctx = RunContext(store, read("flight_landing"), read("weather_landing"), read("airports"), dt.datetime(2024, 6, 1))
    run_refresh(ctx)
    ids = store.read("flight_key_registry")
    assert ids.count() == ids.select("dwh_id").distinct().count() == staging.stage_flights(spark, small_dir).count()
    assert store.read("fact_departure").count() == mart.build_fact_departure(spark, small_dir).count()


def test_an_earlier_state_is_computed_from_one_read_of_the_landing(spark, medium_dir, tmp_path):
    ctx = refresh.context(spark, medium_dir, TableStore(spark, f"{tmp_path}/wh"), None)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    ctx.flight_landing = ctx.flight_landing.mapInArrow(count, ctx.flight_landing.schema)
    refresh.seed_state_at(ctx, refresh.newest_load(spark, medium_dir))
    assert seen.value == refresh.read_table(spark, medium_dir, "flight_landing").count()
