"""Generic operators against brute-force versions on small rows, odd ones included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tarmac.operators.contracts import domain_rule, not_null_rule, range_rule, rule_counts
from tarmac.operators.dedup import latest_per_key
from tarmac.operators.keys import assign_surrogate_keys, current_key_by_code, lookup_key
from tarmac.operators.temporal import interval_join, next_start, validity_intervals
from tarmac.functions.timeparse import OPEN_END


def test_latest_per_key_keeps_newest_row(spark):
    rows = [("a", 1, "x"), ("a", 3, None), ("a", 2, "y"), ("b", 1, "z"), ("b", 1, "z")]
    df = spark.createDataFrame(rows, "k string, ts int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("ts").desc()]).collect())
    assert got == [("a", 3, None), ("b", 1, "z")]


def test_next_start_crosses_month_boundaries(spark):
    rng = random.Random(7)
    rows = []
    for key in ("A", "B", "C"):
        starts = sorted({dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 90)) for _ in range(40)})
        rows += [(key, s) for s in starts]
    rows.append(("D", dt.datetime(2024, 1, 31, 23, 0)))
    rows.append(("D", dt.datetime(2024, 4, 1, 0, 0)))
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz")
    got = {(r.k, r.s): r.n for r in next_start(df, "k", "s", "n").collect()}
    for key in {k for k, _ in rows}:
        starts = sorted(s for k, s in rows if k == key)
        for a, b in zip(starts, starts[1:] + [None]):
            assert got[(key, a)] == b


def test_validity_intervals_open_end(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 10)), (1, dt.datetime(2024, 1, 1, 12))], "a int, s timestamp_ntz")
    got = sorted((r.s, r.e) for r in validity_intervals(df, "a", "s", "e").collect())
    assert got == [(dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 12)), (dt.datetime(2024, 1, 1, 12), OPEN_END)]


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    history = []
    for airport in (1, 2):
        starts = sorted({base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5)) for _ in range(30)})
        ends = starts[1:] + [OPEN_END]
        history += [(airport, s, e, f"w{airport}-{i}") for i, (s, e) in enumerate(zip(starts, ends))]
    probes = [(i, rng.choice([1, 2, 3]), base + dt.timedelta(minutes=rng.randint(-600, 60 * 24 * 7))) for i in range(300)]
    probes.append((999, 1, history[0][1]))
    h = spark.createDataFrame(history, "h_airport int, h_start timestamp_ntz, h_end timestamp_ntz, w string")
    p = spark.createDataFrame(probes, "id int, airport int, ts timestamp_ntz")
    got = {
        (r.id, r.w)
        for r in interval_join(p, h, "airport", "ts", "h_airport", "h_start", "h_end").select("id", "w").collect()
    }
    want = {(i, w) for i, a, ts in probes for ha, s, e, w in history if ha == a and s <= ts < e}
    assert got == want
    left = interval_join(p, h, "airport", "ts", "h_airport", "h_start", "h_end", how="left")
    assert left.count() == len(probes)


def test_interval_join_copies_do_not_grow_with_time(spark):
    day = dt.datetime
    h = spark.createDataFrame(
        [(k, day(2024, 1, 1), OPEN_END, k) for k in range(1000)], "k int, s timestamp_ntz, e timestamp_ntz, w int"
    )
    p = spark.createDataFrame([(5, day(2024, 1, 2)), (5, day(2924, 1, 1)), (None, day(2024, 1, 2)), (5, None)], "a int, ts timestamp_ntz")
    got = interval_join(p, h, "a", "ts", "k", "s", "e", how="left")
    assert sorted((str(r.a), str(r.ts), r.w) for r in got.collect() if r.w is not None) == [
        ("5", "2024-01-02 00:00:00", 5), ("5", "2924-01-01 00:00:00", 5)
    ]
    assert got.count() == 4
    assert "Generate" not in got._jdf.queryExecution().toString()


def test_surrogate_keys_unique_dense_and_repeatable(spark):
    keys = spark.createDataFrame([(f"k{i}", i % 7) for i in range(500)], "a string, b int")
    one = {(r.a, r.b): r.dwh_id for r in assign_surrogate_keys(keys, ["a", "b"], 1000, buckets=16).collect()}
    two = {(r.a, r.b): r.dwh_id for r in assign_surrogate_keys(keys.repartition(5), ["a", "b"], 1000, buckets=16).collect()}
    assert one == two
    assert sorted(one.values()) == list(range(1001, 1501))


def test_lookup_uses_largest_key_and_never_multiplies(spark):
    dim = spark.createDataFrame([(1, "AAA"), (101, "AAA"), (2, "BBB"), (3, None)], "dk int, code string")
    facts = spark.createDataFrame([("AAA",), ("BBB",), ("ZZZ",), (None,)], "c string")
    out = lookup_key(facts, current_key_by_code(dim, "code", "dk"), "c", "k", "dk")
    assert sorted((r.c or "", r.k or 0) for r in out.collect()) == [("", 0), ("AAA", 101), ("BBB", 2), ("ZZZ", 0)]


def test_rule_counts_lists_every_rule_and_lets_nulls_pass(spark):
    df = spark.createDataFrame([(0, 13, "E"), (2, 5, None), (None, None, "b")], "q int, m int, c string")
    rules = [
        domain_rule("quarter_domain", "q", [1, 2, 3, 4]),
        range_rule("month_range", "m", 1, 12),
        domain_rule("code_domain", "c", ["A", "B", "C", "D"]),
        not_null_rule("not_null", ["q", "m"]),
    ]
    got = {r.rule: (r.violations, r.passed) for r in rule_counts(df, rules).collect()}
    assert got == {"quarter_domain": (1, False), "month_range": (1, False), "code_domain": (2, False), "not_null": (1, False)}
