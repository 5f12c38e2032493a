"""The five incremental warehouse jobs, run in order by a refresh.

Each job reads its input since its own high-water mark (rows with
``loaded_ts`` at or after the marker; everything on a first load), fixes the
increment's load-time bounds once, writes its target with an idempotent
upsert, and only then appends the new marker. The detail jobs drop rows that did
not change in any business column before their upsert, so rereading the last
load (the marker bound is inclusive) does not cascade into the mart.

Jobs: ``stage_flights``, ``stage_weather``, ``build_flights``,
``build_airport_weather`` and ``build_fact_departure``; ``run_ingest`` loads
delivered CSV lines into the landing tables before them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.timeparse import flight_day, ntz_lit
from tarmac.functions.weather import WEATHER_FLAGS
from tarmac.operators.contracts import broken_rules, passes_all
from tarmac.operators.keys import assign_surrogate_keys, bounded_broadcast, new_keys
from tarmac.operators.store import TableStore, changed_rows, written
from tarmac.operators.temporal import validity_intervals
from tarmac.plans.ingest import (
    REJECT_COLUMNS,
    flight_landing_rows,
    flight_rows,
    parse_flight_lines,
    parse_weather_lines,
    weather_landing_rows,
    weather_rows,
)
from tarmac.plans.flights import DETAIL_KEY, FLIGHT_COLUMNS, FLIGHT_SOURCE, build_flights_frame, tail_problem, with_departure_times
from tarmac.plans.mart import FACT_COLUMNS, FACT_KEY, departure_facts
from tarmac.plans.staging import flight_rules, stage_flights_frame, stage_weather_frame
from tarmac.plans.weather import airport_reports, station_code_map
from tarmac.sources.schemas import FLIGHT_KEY, WEATHER_KEY

JOB_ORDER = ("stage_flights", "stage_weather", "build_flights", "build_airport_weather", "build_fact_departure")
PARTITION = "event_month"
# Flight loads that were taken back.
WITHDRAWN = "withdrawn_flight_loads"
# Holds a row while a rebuild is under way.
OPEN_REBUILD = "open_rebuild"


class StoppedBeforeMarker(RuntimeError):
    """A deliberate stop after a job's table write and before its marker write."""


@dataclass
class RunContext:
    """One refresh: the warehouse, its inputs, the run's load stamp and optional deliberate stops.

    With ``rebuild``, the detail and mart jobs read all of their input and replace their tables.
    """

    store: TableStore
    flight_landing: DataFrame
    weather_landing: DataFrame
    airports: DataFrame
    run_ts: dt.datetime
    stop_before_marker: set[str] = field(default_factory=set)
    rebuild: bool = False

    @property
    def stamp(self) -> Column:
        return ntz_lit(self.run_ts)

    def save(self, name: str, batch: DataFrame, keys: Sequence[str], null_safe: bool = False) -> None:
        """Upsert ``batch`` by event month, or make it the whole table in a rebuild."""
        if self.rebuild:
            self.store.replace(name, batch, PARTITION)
        else:
            self.store.upsert(name, batch, keys, PARTITION, null_safe=null_safe)


@dataclass
class JobResult:
    job: str
    ts1: dt.datetime | None
    ts2: dt.datetime | None
    marker_advanced: bool


def month_partition(ts: Column) -> Column:
    """Event-month partition value (``yyyy-MM``) of a timestamp or date; ``none`` when it is null."""
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("none"))


def increment(
    store: TableStore, job: str, source: DataFrame, everything: bool = False
) -> tuple[DataFrame, dt.datetime | None, dt.datetime | None]:
    """Rows of ``source`` since the job's marker (or all), bounded by literal load times, and those bounds."""
    marker = None if everything else store.marker(job)
    rows = source if marker is None else source.where(F.col("loaded_ts") >= ntz_lit(marker))
    ts1, ts2 = rows.agg(F.min("loaded_ts"), F.max("loaded_ts")).first()
    if ts2 is None:
        return rows.limit(0), None, None
    return rows.where(F.col("loaded_ts").between(ntz_lit(ts1), ntz_lit(ts2))), ts1, ts2


def finish(ctx: RunContext, job: str, ts1, ts2) -> JobResult:
    if job in ctx.stop_before_marker:
        ctx.stop_before_marker.discard(job)
        raise StoppedBeforeMarker(job)
    return JobResult(job, ts1, ts2, ctx.store.advance_marker(job, ts2))


def _touched(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """Stored rows of ``name`` in the event months ``batch`` touches (the partitions an upsert rewrites)."""
    months = [r[0] for r in batch.select(PARTITION).distinct().collect()]
    return store.read(name).where(F.col(PARTITION).isin(months))


def _flight_news(store: TableStore, batch: DataFrame) -> DataFrame:
    """Batch rows that the detail table lacks or holds from an older delivery; reads only touched months.

    Loads may come in any order: a flight that was delivered under two spellings keeps its newest
    row, whichever load is read last. A stored row whose values did not change keeps its
    ``loaded_ts``, so that a repeated delivery is not passed on to the mart.
    """
    old = _touched(store, "flights", batch).select(F.struct("*").alias("_old"))
    rows = batch.join(old, [F.col(k) == F.col(f"_old.{k}") for k in DETAIL_KEY], "left")

    def both(columns) -> tuple[Column, Column]:
        return F.struct(*columns), F.struct(*[F.col(f"_old.{c}").alias(c) for c in columns])

    (version, stored), (source, old_source) = both(FLIGHT_SOURCE[:3]), both(FLIGHT_SOURCE)
    values, old_values = both([c for c in FLIGHT_COLUMNS if c != "loaded_ts"])
    fresh, same = F.col("_old").isNull(), values.eqNullSafe(old_values)
    kept = rows.where(fresh | ((version >= stored) & ~(same & source.eqNullSafe(old_source))))
    return kept.withColumn("loaded_ts", F.when(~fresh & same, F.col("_old.loaded_ts")).otherwise(F.col("loaded_ts"))).drop("_old")


# ---- ingest ---------------------------------------------------------------------


def run_ingest(store: TableStore, lines: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Load delivered CSV lines into the landing tables; returns good and bad lines per new file.

    Files already ingested are skipped, so a rerun adds nothing twice. Good
    lines are appended to ``flight_landing`` / ``weather_landing`` with their
    file and line as lineage, bad lines go to the ``feed_line_rejects``
    quarantine with a reason, and the per-file counts are recorded last.
    """
    stamp = ntz_lit(run_ts)
    if store.exists("ingested_files"):
        lines = lines.join(store.read("ingested_files").select("file_name"), "file_name", "left_anti")
    flights = written(parse_flight_lines(lines), "flight_lines")
    weather = written(parse_weather_lines(lines), "weather_lines")
    _append_new_files(store, "flight_landing", flight_landing_rows(flight_rows(flights, stamp)))
    _append_new_files(store, "weather_landing", weather_landing_rows(weather_rows(weather, stamp)))
    rejects = flights.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).unionByName(
        weather.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    )
    store.upsert("feed_line_rejects", rejects, ["file_name", "line_no"])
    counts = (
        flights.select("feed", "file_name", "reason")
        .unionByName(weather.select("feed", "file_name", "reason"))
        .groupBy("feed", "file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("good_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        )
        .withColumn("loaded_ts", stamp)
    )
    store.append("ingested_files", counts)
    return store.read("ingested_files").where(F.col("loaded_ts") == stamp)


def _append_new_files(store: TableStore, name: str, rows: DataFrame) -> None:
    """Append the rows of files that the landing table lacks: a run that stopped before its counts may have added some."""
    if store.exists(name):
        rows = rows.join(store.read(name).select("source_file").distinct(), "source_file", "left_anti")
    store.append(name, rows)


# ---- staging --------------------------------------------------------------------


def standing_loads(store: TableStore, landing: DataFrame) -> DataFrame:
    """The landing rows of all loads that have not been withdrawn."""
    if not store.exists(WITHDRAWN):
        return landing
    loads = [r[0] for r in store.read(WITHDRAWN).select("load_ts").distinct().collect()]
    return landing.where(~F.col("loaded_ts").isin([ntz_lit(load) for load in loads]))


def run_stage_flights(ctx: RunContext) -> JobResult:
    store = ctx.store
    inc, ts1, ts2 = increment(store, "stage_flights", standing_loads(store, ctx.flight_landing))
    if ts2 is None:
        return JobResult("stage_flights", None, None, False)
    breakers = inc.where(~passes_all(flight_rules())).distinct()
    rejects = broken_rules(breakers, flight_rules()).select(
        "source_file", "source_line", "loaded_ts", *FLIGHT_KEY, "rule", "bad_value",
        month_partition(F.col("loaded_ts")).alias(PARTITION),
    )
    store.upsert("flight_landing_rejects", rejects, ["source_file", "source_line", "loaded_ts", "rule"], PARTITION)
    batch = stage_flights_frame(inc, ctx.stamp, lineage=True).withColumn(PARTITION, month_partition(flight_day(F.col("flight_date"))))
    store.upsert("staging_flights", batch, FLIGHT_KEY, PARTITION)
    return finish(ctx, "stage_flights", ts1, ts2)


def run_stage_weather(ctx: RunContext) -> JobResult:
    store = ctx.store
    inc, ts1, ts2 = increment(store, "stage_weather", ctx.weather_landing)
    if ts2 is None:
        return JobResult("stage_weather", None, None, False)
    batch = stage_weather_frame(inc, ctx.stamp, lineage=True).withColumn(PARTITION, month_partition(F.col("local_datetime")))
    store.upsert("staging_weather", batch, WEATHER_KEY, PARTITION)
    return finish(ctx, "stage_weather", ts1, ts2)


# ---- detail ---------------------------------------------------------------------


def _register(store: TableStore, name: str, batch: DataFrame, keys, registry_keys, system: str, stamp: Column) -> None:
    """Append ids for the batch's keys that the registry ``name`` lacks (a new warehouse starts it empty)."""
    if store.exists(name):
        registry = store.read(name)
        start_after = registry.agg(F.coalesce(F.max("dwh_id"), F.lit(0))).first()[0]
        fresh = new_keys(batch, registry.where(F.col("system_n") == system), keys, registry_keys)
    else:
        start_after = 0
        fresh = batch.select(*keys).distinct()
    ids = assign_surrogate_keys(fresh, keys, start_after)
    renamed = ids.select(
        "dwh_id", *[F.col(k).alias(r) for k, r in zip(keys, registry_keys)],
        F.lit(system).alias("system_n"), stamp.cast("timestamp").alias("loaded_ts"),
    )
    store.append(name, renamed)


def run_build_flights(ctx: RunContext) -> JobResult:
    store = ctx.store
    inc, ts1, ts2 = increment(store, "build_flights", store.read("staging_flights"), ctx.rebuild)
    if ts2 is None:
        return JobResult("build_flights", None, None, False)
    _register(store, "flight_key_registry", inc, FLIGHT_KEY, FLIGHT_KEY, "flights", ctx.stamp)
    timed = with_departure_times(inc)
    quarantine = timed.where(~F.col("readable") | tail_problem().isNotNull()).select(
        *FLIGHT_KEY, "tail_number",
        F.when(~F.col("readable"), F.lit("unreadable_time")).otherwise(tail_problem()).alias("reason"),
        ctx.stamp.alias("loaded_ts"),
        month_partition(flight_day(F.col("flight_date"))).alias(PARTITION),
    )
    ctx.save("flight_detail_rejects", quarantine, FLIGHT_KEY)
    detail = build_flights_frame(inc, ctx.airports, ctx.stamp, lineage=True).withColumn(
        PARTITION, month_partition(F.col("flight_dep_scheduled_ts"))
    )
    if store.exists("flights") and not ctx.rebuild:
        detail = _flight_news(store, written(detail, "detail"))
    ctx.save("flights", detail, DETAIL_KEY)
    return finish(ctx, "build_flights", ts1, ts2)


HISTORY_VALUES = ["weather_type_dk", *WEATHER_FLAGS, "t", "max_gws", "w_speed"]


def repair_history(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Recomputed intervals of the affected airports from the first one a new report can change.

    For each airport in ``reports``, the stored interval just before its
    earliest new report is the first one whose end can move; intervals from
    there on are recomputed together with the new reports (which replace
    stored reports of the same start). When ``stored`` is partitioned by
    event month, the predecessor is looked up in the months from the one
    before the earliest new report, and in older months only for airports
    silent since then; the recomputed tail is read from the earliest month
    it needs, so a repair does not read whole station histories.
    """
    lows = reports.groupBy("airport_dk").agg(F.min("date_start").alias("_low"))
    partitioned = PARTITION in stored.columns
    if partitioned:
        earliest = lows.agg(F.min("_low")).first()[0]
        if earliest is None:
            return reports.limit(0).withColumn("date_end", F.col("date_start"))
        recent_from = (earliest.replace(day=1) - dt.timedelta(days=1)).strftime("%Y-%m")
        recent = stored.where(F.col(PARTITION) >= F.lit(recent_from))
    else:
        recent = stored
    before_low = _latest_before(recent, lows)
    if partitioned:
        silent = lows.join(before_low, "airport_dk", "left_anti")
        if silent.limit(1).count():
            older = stored.where(F.col(PARTITION) < F.lit(recent_from))
            before_low = before_low.unionByName(_latest_before(older, silent))
    starts = lows.join(before_low, "airport_dk", "left").select(
        "airport_dk", F.coalesce("_prev", "_low").alias("_from")
    )
    source = stored
    if partitioned:
        first_needed = starts.agg(F.min("_from")).first()[0]
        source = stored.where(F.col(PARTITION) >= F.lit(first_needed.strftime("%Y-%m")))
    tail = source.join(bounded_broadcast(starts), "airport_dk").where(F.col("date_start") >= F.col("_from")).drop("_from")
    tail = tail.drop("date_end", PARTITION)
    fresh = reports.select(*tail.columns)
    combined = tail.join(fresh.select("airport_dk", "date_start"), ["airport_dk", "date_start"], "left_anti").unionByName(fresh)
    return validity_intervals(combined, "airport_dk", "date_start")


def _latest_before(stored: DataFrame, lows: DataFrame) -> DataFrame:
    """Per airport of ``lows``: the latest stored start before its ``_low`` (as ``_prev``)."""
    return (
        stored.join(bounded_broadcast(lows), "airport_dk")
        .where(F.col("date_start") < F.col("_low"))
        .groupBy("airport_dk")
        .agg(F.max("date_start").alias("_prev"))
    )


def run_build_airport_weather(ctx: RunContext) -> JobResult:
    store = ctx.store
    inc, ts1, ts2 = increment(store, "build_airport_weather", store.read("staging_weather"), ctx.rebuild)
    if ts2 is None:
        return JobResult("build_airport_weather", None, None, False)
    _register(store, "weather_key_registry", inc, WEATHER_KEY, ["icao_code", "local_time"], "weather", ctx.stamp)
    codes = station_code_map(ctx.airports)
    unknown = inc.join(codes, F.col("icao_code") == F.col("code"), "left_anti").select(
        *WEATHER_KEY, F.lit("unknown_station").alias("reason"), ctx.stamp.alias("loaded_ts"),
        month_partition(F.col("local_datetime")).alias(PARTITION),
    )
    ctx.save("weather_detail_rejects", unknown, WEATHER_KEY)
    reports = written(airport_reports(inc, ctx.airports).withColumn("loaded_ts", ctx.stamp), "reports")
    if store.exists("airport_weather") and not ctx.rebuild:
        stored = store.read("airport_weather")
        interval_key = ["airport_dk", "date_start"]
        reports = written(changed_rows(reports, stored, [*interval_key, *HISTORY_VALUES], interval_key), "reports")
        history = repair_history(stored, reports)
        history = changed_rows(history, stored, [*interval_key, "date_end", *HISTORY_VALUES], interval_key)
        # Repaired intervals are restamped so the mart sees that their end moved.
        history = history.withColumn("loaded_ts", ctx.stamp)
    else:
        history = validity_intervals(reports, "airport_dk", "date_start")
    history = history.withColumn(PARTITION, month_partition(F.col("date_start")))
    ctx.save("airport_weather", history, ["airport_dk", "date_start"])
    return finish(ctx, "build_airport_weather", ts1, ts2)


# ---- mart -----------------------------------------------------------------------


def run_build_fact_departure(ctx: RunContext) -> JobResult:
    """Recompute the facts of flights that changed, or whose origin interval changed, since the marker."""
    store = ctx.store
    marker = None if ctx.rebuild else store.marker("build_fact_departure")
    flights = store.read("flights")
    history = store.read("airport_weather")
    changed_flights, changed_intervals = flights, history
    if marker is not None:
        changed_flights, changed_intervals = (df.where(F.col("loaded_ts") >= ntz_lit(marker)) for df in (flights, history))
    bounds = changed_flights.select("loaded_ts").unionByName(changed_intervals.select("loaded_ts"))
    ts1, ts2 = bounds.agg(F.min("loaded_ts"), F.max("loaded_ts")).first()
    if ts2 is None:
        return JobResult("build_fact_departure", None, None, False)
    if marker is not None:
        flights = _months_to_check(flights, changed_flights, changed_intervals)
    facts = departure_facts(flights.drop(PARTITION), history.drop(PARTITION), since=None if marker is None else ntz_lit(marker))
    facts = facts.withColumn("loaded_ts", ctx.stamp).withColumn(PARTITION, month_partition(F.col("flight_scheduled_ts")))
    ctx.save("fact_departure", facts, FACT_KEY, null_safe=True)
    return finish(ctx, "build_fact_departure", ts1, ts2)


def _months_to_check(flights: DataFrame, changed_flights: DataFrame, changed_intervals: DataFrame) -> DataFrame:
    """The flights of all event months that hold a changed flight or may hold one under a changed interval."""
    months = [r[0] for r in changed_flights.select(PARTITION).distinct().collect()]
    # Flights under a changed interval depart at or after its start.
    earliest = changed_intervals.agg(F.min("date_start")).first()[0]
    reached = F.lit(False) if earliest is None else F.col(PARTITION) >= F.lit(earliest.strftime("%Y-%m"))
    return flights.where(F.col(PARTITION).isin(months) | reached)


JOBS: dict[str, Callable[[RunContext], JobResult]] = {
    "stage_flights": run_stage_flights,
    "stage_weather": run_stage_weather,
    "build_flights": run_build_flights,
    "build_airport_weather": run_build_airport_weather,
    "build_fact_departure": run_build_fact_departure,
}


def refresh(ctx: RunContext, jobs: tuple[str, ...] = JOB_ORDER) -> list[JobResult]:
    """Run ``jobs`` in order; the first failure stops the refresh and later jobs do not run.

    A rebuild that was stopped is finished first, or facts that it should remove would stay.
    """
    if not ctx.rebuild and ctx.store.exists(OPEN_REBUILD) and not ctx.store.read(OPEN_REBUILD).isEmpty():
        rebuild(ctx)
    return [JOBS[job](ctx) for job in jobs]


def rebuild(ctx: RunContext) -> list[JobResult]:
    """Compute flights, weather history and facts anew from all staged rows, as a changed airport dimension needs.

    Rows that no longer arise, such as facts under a replaced airport key, go.
    After a stop, the next refresh runs it again.
    """
    begun = ctx.store.spark.range(1).select(ctx.stamp.alias("begun_ts"))
    ctx.store.replace(OPEN_REBUILD, begun)
    results = refresh(replace(ctx, rebuild=True), JOB_ORDER[2:])
    ctx.store.replace(OPEN_REBUILD, begun.limit(0))
    return results


def fact_table(store: TableStore) -> DataFrame:
    return store.read("fact_departure").select(*FACT_COLUMNS)
