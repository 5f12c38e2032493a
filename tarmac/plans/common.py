"""Helpers shared by the plans: load order, run time and markers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.timeparse import ntz_lit
from tarmac.sources.schemas import LOAD_ORDER


def newest_first(tie_break: tuple[str, ...] = ()) -> list[Column]:
    """Order that puts the latest delivered version of a row first.

    Load time, file and line decide. Rows that agree on all three yet differ
    are ordered by ``tie_break`` (greatest first, nulls last) so the choice
    never depends on task scheduling.
    """
    return [F.col(c).desc() for c in LOAD_ORDER] + [F.col(c).desc_nulls_last() for c in tie_break]


def run_time(run_ts: dt.datetime | str | None, *landings: DataFrame) -> Column:
    """The load stamp of a run as a ``timestamp_ntz`` column.

    An explicit ``run_ts`` wins. Otherwise the newest ``loaded_ts`` of the
    given landing tables is used, so a rerun over the same input stamps the
    same value.
    """
    if run_ts is not None:
        return ntz_lit(run_ts)
    stamps = [d.agg(F.max("loaded_ts")).scalar() for d in landings]
    return stamps[0] if len(stamps) == 1 else F.greatest(*stamps)


def marker_of(markers: DataFrame, job: str) -> Column:
    """Current high-water mark of ``job`` (its largest ``loaded_ts``) as a literal; null if none.

    A literal (rather than a subquery) lets ``loaded_ts >= marker`` reach the
    Parquet scan as a pushed filter and prune load partitions.
    """
    value = markers.where(F.col("job") == job).agg(F.max("loaded_ts")).first()[0]
    return ntz_lit(value) if value is not None else F.lit(None).cast("timestamp_ntz")


def since(df: DataFrame, marker: Column) -> DataFrame:
    """Rows with ``loaded_ts >= marker``; every row when the marker is null (first load)."""
    return df.where(marker.isNull() | (F.col("loaded_ts") >= marker))


def before(df: DataFrame, marker: Column) -> DataFrame:
    """Rows loaded strictly before ``marker``; none when the marker is null."""
    return df.where(F.col("loaded_ts") < marker)
