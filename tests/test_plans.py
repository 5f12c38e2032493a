"""Physical plan properties: filters reach the scan, rows are shuffled before they are sorted, no pair explosion."""

from pyspark.sql import functions as F

from tarmac.operators.dedup import latest_per_key
from tarmac.plans import flights, lineage, mart, staging, tracing, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marker_filter_reaches_the_parquet_scan(spark, small_dir):
    plan = _plan(staging.stage_flights_increment(spark, small_dir))
    assert "PushedFilters: [IsNotNull(loaded_ts), GreaterThanOrEqual(loaded_ts" in plan or "GreaterThanOrEqual(loaded_ts" in plan


def test_latest_row_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(staging.stage_flights(spark, small_dir))
    # A whole input split may take gigabytes to sort, so rows are shuffled first, once, and then chosen.
    chosen, _, below = plan.partition("Exchange hashpartitioning(flight_date")
    assert "row_number()" in chosen and "Sort" in chosen
    assert "Sort" not in below and "Exchange hashpartitioning" not in below


def test_repeats_are_counted_after_the_shuffle(spark, small_dir):
    plan = _plan(lineage.repeated_deliveries(spark, small_dir))
    for feed in ("Exchange hashpartitioning(year", "Exchange hashpartitioning(icao_code"):
        below = plan[plan.index(feed):].split("FileScan")[0]
        assert "Aggregate" not in below


def test_one_shuffle_serves_all_steps_of_a_trace_before_the_weather(spark, small_dir):
    plan = _plan(tracing.trace_flight_rows(spark, small_dir))
    dealt = [line for line in plan.split("\n") if "Exchange hashpartitioning(" in line and "flight_number" in line]
    assert dealt and all("REPARTITION_BY_COL" in line for line in dealt)


def test_stored_flights_are_shuffled_once_for_their_facts(spark, small_dir, tmp_path):
    for name, rows in (("flights", flights.build_flights(spark, small_dir)), ("weather", weather.build_airport_weather(spark, small_dir))):
        rows.write.parquet(f"{tmp_path}/{name}")
    stored, history = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("flights", "weather"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(mart.departure_facts(stored, history))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(airport_origin_dk") == 1
    assert "Exchange hashpartitioning(flight_dep_scheduled_ts" not in plan


def test_projection_is_pruned_at_the_scan(spark, small_dir):
    plan = _plan(weather.station_report_gaps(spark, small_dir))
    scan = [line for line in plan.split("\n") if "weather_landing" in line and "ReadSchema" in line][0]
    assert "p0_sea_lvl" not in scan.split("ReadSchema")[1]


def test_no_pair_explosion_anywhere_in_the_mart(spark, small_dir):
    for df in (mart.build_fact_departure(spark, small_dir), mart.departure_weather_asof(spark, small_dir)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_one_shuffle_serves_the_detail_and_the_fact_key(spark, small_dir):
    facts = latest_per_key(flights.detail_flights(spark, small_dir), mart.DETAIL_FACT_KEY, [F.col("dest_code").desc()])
    assert _plan(facts).count("Exchange hashpartitioning(flight_dep_scheduled_ts") == 1


def test_one_shuffle_serves_the_staging_and_the_detail_key(spark, small_dir):
    plan = _plan(flights.detail_flights(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(flight_d") == 1
    below = plan[plan.index("Exchange hashpartitioning(flight_d"):].split("BroadcastExchange")[0]
    assert "Sort" not in below
