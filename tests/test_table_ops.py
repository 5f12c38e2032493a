"""Column operations, the as-of join and reading delivered CSV files."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.operators.columns import apply_defaults, check_primary_key, conform, one_per_key, update_from
from tarmac.operators.contracts import rule_counts
from tarmac.operators.temporal import asof_join
from tarmac.plans import ingest
from tarmac.plans.delivery import load_csv_files
from tarmac.plans.refresh import fresh_store
from tarmac.sources.csv_files import read_delivered_lines


def test_apply_defaults_fills_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "a int, cold smallint")
    out = apply_defaults(df, {"cold": F.lit(0).cast("smallint"), "icao_code": F.lit("LNK")}).first()
    assert out["cold"] is None and out["icao_code"] == "LNK"


def test_conform_casts_and_reports(spark):
    df = spark.createDataFrame([("12.345", "ABCD"), ("1234567", "ABC"), (None, None)], "delay string, origin string")
    layout = (("delay", "decimal(6,2)", None), ("origin", "string", 3))
    out, rules = conform(df, layout)
    assert [r.delay for r in out.collect()] == [Decimal("12.35"), None, None]
    counts = {r.rule: r.violations for r in rule_counts(df, rules).collect()}
    assert counts == {"delay_type": 1, "origin_length": 1}


def test_primary_key_check(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, j string")
    assert check_primary_key(df, ["k", "j"]) == {"duplicates": 1, "null_keys": 1}


def test_update_from_only_where_both_known_and_different(spark):
    t = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, 40)], "k int, v int")
    s = spark.createDataFrame([(1, 11), (2, 22), (3, None)], "k int, v int")
    assert sorted(tuple(r) for r in update_from(t, s, ["k"], "v").collect()) == [(1, 11), (2, None), (3, 30), (4, 40)]
    assert one_per_key(t.unionByName(t), ["k"]).count() == 4


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    obs = []
    for station in ("A", "B"):
        times = sorted({base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 40)) for _ in range(50)})
        obs += [(station, t, rng.choice([None, rng.randint(0, 30)])) for t in times]
    probes = [(i, rng.choice("ABC"), base + dt.timedelta(minutes=rng.randint(-300, 60 * 24 * 45))) for i in range(400)]
    o = spark.createDataFrame(obs, "station string, seen timestamp_ntz, gust int")
    p = spark.createDataFrame(probes, "id int, st string, ts timestamp_ntz")
    got = {(r.id, r.seen, r.gust) for r in asof_join(p, o, "st", "ts", "station", "seen").select("id", "seen", "gust").collect()}
    want = set()
    for i, st, ts in probes:
        before = [(t, g) for s, t, g in obs if s == st and t <= ts]
        want.add((i, *max(before)) if before else (i, None, None))
    assert got == want


def test_lines_of_files_are_numbered_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up files: quotes that never close, carriage returns, empty and very long lines.
    files = {
        "flights_00.csv": ["header", 'a,"open', "b\r", "", "x" * 50_000, *[f"line {i}" for i in range(3000)]],
        "weather_KXYZ_00.csv": ["header", "é;1"],
    }
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.writelines(line + "\n" for line in lines)
    split = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "0"}
    old = {k: spark.conf.get(k) for k in split}
    for k, v in split.items():
        spark.conf.set(k, v)
    try:
        read = read_delivered_lines(spark, folder)
        assert read.select(F.spark_partition_id()).distinct().count() >= 1
        got = sorted(tuple(r) for r in read.collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    feed = {"flights_00.csv": "flights", "weather_KXYZ_00.csv": "weather"}
    assert got == sorted((name, i, feed[name], line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_files_are_loaded_once_and_bad_lines_set_aside(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up delivered lines: a flight, a correction of it in the same file, a broken line and two reports.
    good = '2024,1,1,"1/5/2024","QX","N1",7,"AAA","BBB","0930","0931",1.00,0.00,,50.00,300.00,'
    report = '"05.01.2024 0%d:30";"-1.5";"750.1";"745.0";"80";"Calm";"3";"";"Light snow";"";"";"9.0";"-3.0"'
    files = {"flights_00.csv": ["header", good, '2024,1,"', good.replace("N1", "N2")], "weather_KAAA_00.csv": ["header", report % 8, report % 9]}
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.writelines(line + "\n" for line in lines)
    airports = spark.createDataFrame([(5, "AAA", "KAAA"), (6, "BBB", None)], "airport_dk int, iata_code string, icao_code string")
    store = fresh_store(spark)
    for day in (1, 2):
        rows = load_csv_files(store, [folder], airports, dt.datetime(2024, 6, day)).collect()
        assert [(r.source_file, r.source_line, r.tail_number, r.weather_type_dk, r.t) for r in rows] == [("flights_00.csv", 4, "N2", "101000", -2)]
        assert store.read("flight_landing").count() == 2 and store.read("feed_line_rejects").count() == 1


def test_line_parser_rejects_short_and_broken_lines(spark):
    # Made-up delivered lines: a good one, one field short, an unclosed quote, a doubled quote.
    good = '2024,1,1,"1/5/2024","QX","N1",7,"AAA","BBB","0930","0931",1.00,0.00,,50.00,300.00,'
    rows = [
        ("f.csv", 2, "flights", good),
        ("f.csv", 3, "flights", good.rsplit(",", 1)[0]),
        ("f.csv", 4, "flights", '2024,1,1,"1/5/2024,"QX"'),
        ("f.csv", 5, "flights", good.replace('"N1"', '"N""1"')),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, feed string, line string")
    got = {r.line_no: (r.reason, r.tail_number) for r in ingest.parse_flight_lines(lines).collect()}
    assert got[2] == (None, "N1")
    assert got[3][0] == "wrong_field_count"
    assert got[4][0] == "malformed_quotes"
    assert got[5] == (None, 'N"1')


def test_command_line_writes_partitioned_facts(spark, small_dir):
    from tarmac.__main__ import main
    from tarmac.plans import mart

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["facts", "--input", small_dir, "--output", f"{folder}/facts"])
    written = spark.read.parquet(f"{folder}/facts")
    assert "scheduled_month" in written.columns
    assert written.count() == mart.build_fact_departure(spark, small_dir).count()
