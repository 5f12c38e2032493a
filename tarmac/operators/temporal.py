"""Validity intervals and point-in-time joins on wall-clock time.

Both operators avoid putting a whole key's history into one task:

* ``next_start`` computes ``lead(start)`` per key and calendar day, then
  patches the last row of each day from a small per-day summary, so a
  station that reports far more often than the others is still split by day.
* ``interval_join`` puts each interval into the fixed-width time bucket in which
  it starts, and the one in force at the start of a bucket also into that bucket,
  if probe rows ask for it. It then equi-joins on ``(key, bucket)``. However long
  intervals last, there are no more copies than buckets asked for, and AQE can
  split a hot ``(key, bucket)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timeparse import OPEN_END, ntz_lit


def next_start(df: DataFrame, key: str, start: str, out: str) -> DataFrame:
    """Add ``out``: the next greater ``start`` of the same ``key``, null for the key's last row.

    ``(key, start)`` must be unique. The ordered window runs per key and day;
    the first start of each following day comes from a per-day summary
    (partially aggregated, one row per key and day).
    """
    w_day = Window.partitionBy(key, "_day").orderBy(start)
    with_day = df.withColumn("_day", F.to_date(F.col(start)))
    within = with_day.withColumn("_next", F.lead(start).over(w_day))
    firsts = with_day.groupBy(key, "_day").agg(F.min(start).alias("_first"))
    following = firsts.withColumn(
        "_next_day_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_day"))
    ).select(key, "_day", "_next_day_first")
    return (
        within.join(following, [key, "_day"], "left")
        .withColumn(out, F.coalesce(F.col("_next"), F.col("_next_day_first")))
        .drop("_day", "_next", "_next_day_first")
    )


def validity_intervals(
    df: DataFrame, key: str, start: str, end: str = "date_end", open_end: dt.datetime = OPEN_END
) -> DataFrame:
    """Add ``end``: the next ``start`` of the same key, or ``open_end`` for the last one.

    Every row gets an interval; equal neighbours are not merged.
    """
    return next_start(df, key, start, "_following").withColumn(
        end, F.coalesce(F.col("_following"), ntz_lit(open_end))
    ).drop("_following")


def bucket_index(ts: Column, bucket_hours: int) -> Column:
    """Index of the ``bucket_hours``-wide wall-clock bucket holding ``ts``."""
    hours = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)
    return F.floor(hours / F.lit(bucket_hours)).cast("long")


def interval_join(
    probe: DataFrame,
    history: DataFrame,
    probe_key: str,
    probe_ts: str,
    key: str,
    start: str,
    end: str,
    asked: DataFrame | None = None,
    how: str = "inner",
    bucket_hours: int = 1,
) -> DataFrame:
    """Join each probe row to the interval of the same key with ``start <= ts < end``.

    ``history`` columns must not clash with ``probe`` columns, and intervals
    of a key must not overlap. ``asked`` has the probe's key and time columns
    and covers at least its rows; give it where that is cheaper to compute
    than ``probe``, which is read twice otherwise. ``how`` is ``inner`` or ``left``.
    Probe rows that were shuffled by their key and a column ``_pb``, the ``bucket_index``
    of their time, are not shuffled again.
    """
    wanted = (probe if asked is None else asked).select(
        F.col(probe_key).alias("_key"), bucket_index(F.col(probe_ts), bucket_hours).alias("_hb")
    ).distinct()
    started = history.where(F.col(start) < F.col(end)).withColumn("_hb", bucket_index(F.col(start), bucket_hours))
    lasts = started.groupBy(F.col(key).alias("_key"), "_hb").agg(
        F.max_by(F.struct(*history.columns), start).alias("_last")
    )
    earlier = Window.partitionBy("_key").orderBy("_hb").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        lasts.unionByName(wanted.withColumn("_wanted", F.lit(True)), allowMissingColumns=True)
        .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier))
        .where(F.col("_wanted") & F.col("_before").isNotNull())
        .select("_before.*", "_hb")
        .where(bucket_index(F.col(end), bucket_hours) >= F.col("_hb"))
    )
    copies = started.unionByName(carried)
    probe_b = probe if "_pb" in probe.columns else probe.withColumn("_pb", bucket_index(F.col(probe_ts), bucket_hours))
    if how == "left":
        # Probe rows without a key or time cannot match; they skip the join
        # instead of hashing together into one partition.
        keyless = F.col(probe_key).isNull() | F.col("_pb").isNull()
        joined = _bucket_join(probe_b.where(~keyless), copies, probe_key, probe_ts, key, start, end, "left")
        unmatched = probe_b.where(keyless)
        for field in copies.schema.fields:
            if field.name not in unmatched.columns:
                unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
        return joined.unionByName(unmatched.select(*joined.columns)).drop("_pb", "_hb")
    return _bucket_join(probe_b, copies, probe_key, probe_ts, key, start, end, how).drop("_pb", "_hb")


def _bucket_join(probe_b: DataFrame, copies: DataFrame, probe_key, probe_ts, key, start, end, how) -> DataFrame:
    cond = (
        (probe_b[probe_key] == copies[key])
        & (probe_b["_pb"] == copies["_hb"])
        & (probe_b[probe_ts] >= copies[start])
        & (probe_b[probe_ts] < copies[end])
    )
    return probe_b.join(copies, cond, how)


def consecutive_gaps(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Distinct ``(key, ts)`` rows with ``gap_minutes`` to the next ``ts`` of the key (null for the last)."""
    distinct = df.select(key, ts).distinct()
    following = next_start(distinct, key, ts, "_following_ts")
    return following.withColumn(
        "gap_minutes", whole_minutes_between(F.col(ts), F.col("_following_ts"))
    ).drop("_following_ts")


def whole_minutes_between(earlier: Column, later: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later`` (rounded down), on wall-clock values."""
    return F.timestamp_diff("MINUTE", earlier, later).cast("long")


def asof_join(
    probe: DataFrame,
    observations: DataFrame,
    probe_key: str,
    probe_ts: str,
    key: str,
    ts: str,
    asked: DataFrame | None = None,
    how: str = "left",
    bucket_hours: int = 1,
) -> DataFrame:
    """Join each probe row to the latest observation of its key at or before ``probe_ts``, however old.

    Observations become validity intervals (each lasts until the key's next
    observation), then the bucketed interval join matches them. ``(key, ts)``
    must be unique in ``observations`` and its columns must not clash with
    ``probe``. The whole observation row is carried, so a null field of the
    latest observation stays null instead of inheriting an older value.
    """
    intervals = validity_intervals(observations, key, ts, "_asof_end")
    return interval_join(
        probe, intervals, probe_key, probe_ts, key, ts, "_asof_end", asked=asked, how=how,
        bucket_hours=bucket_hours,
    ).drop("_asof_end")
