"""Compare a Spark result with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``base_dir`` as view ``name``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _sort_key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got: list, want: list) -> bool:
    """Multiset equality of rows, with floats compared to a relative tolerance."""
    if len(got) != len(want):
        return False
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    return all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(got, want))


def compare(df, sql: str, base_dir: str, ignore: tuple[str, ...] = ()) -> None:
    """Assert the Spark DataFrame ``df`` and ``sql`` return the same columns and rows (as multisets)."""
    con = duckdb_over(base_dir)
    rel = con.execute(sql)
    sql_cols = [d[0] for d in rel.description]
    expected_rows = rel.fetchall()
    assert list(df.columns) == sql_cols, f"columns differ: {df.columns} vs {sql_cols}"
    keep = [i for i, c in enumerate(sql_cols) if c not in ignore]
    got_rows = [tuple(r[i] for i in keep) for r in df.collect()]
    want_rows = [tuple(r[i] for i in keep) for r in expected_rows]
    if not same_rows(got_rows, want_rows):
        got, want = normalise(got_rows), normalise(want_rows)
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
