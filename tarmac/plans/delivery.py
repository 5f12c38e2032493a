"""From delivered CSV files to detail flights with the weather at their origin."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarmac.functions.timeparse import ntz_lit
from tarmac.operators.store import TableStore
from tarmac.plans.flights import DETAIL_KEY, build_flights_frame
from tarmac.plans.jobs import run_ingest
from tarmac.plans.mart import match_origin_weather
from tarmac.plans.staging import stage_flights_frame, stage_weather_frame
from tarmac.plans.weather import build_airport_weather_frame
from tarmac.sources.csv_files import read_delivered_lines

DELIVERED_COLUMNS = (
    *DETAIL_KEY, "source_file", "source_line", "tail_number", "dep_delay_minutes", "cancelled",
    "airport_origin_dk", "weather_type_dk", "t", "max_gws",
)


def load_csv_files(store: TableStore, paths: Sequence[str], airports: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Load CSV files of both feeds into the landing tables; returns all delivered flights with their origin weather.

    Files loaded before are skipped, and a run that was stopped can be repeated. Lines that can't
    be read go to the quarantine table. Each flight names the file and line that supplied it;
    weather is null where no report covers the scheduled time.
    """
    run_ingest(store, read_delivered_lines(store.spark, *paths), run_ts)
    stamp = ntz_lit(run_ts)
    flights = build_flights_frame(stage_flights_frame(store.read("flight_landing"), stamp, lineage=True), airports, lineage=True)
    history = build_airport_weather_frame(stage_weather_frame(store.read("weather_landing"), stamp), airports)
    return match_origin_weather(flights, history, how="left").select(*DELIVERED_COLUMNS)
