"""Equivalent SQL (DuckDB dialect) for the incremental mart and the write-path queries.

The old state is the same SQL as the new one, read over the landing rows
loaded before a job's marker: the landing table names are swapped for
filtered views of themselves.
"""

from __future__ import annotations

import re

from tarmac.plans.flights_sql import BUILD_FLIGHTS_SQL, build_flights_sql
from tarmac.plans.mart_sql import BUILD_FACT_DEPARTURE_SQL
from tarmac.plans.staging_sql import FLIGHT_TIE_BREAK, STAGE_FLIGHTS_INCREMENT_SQL, VALID_FLIGHT_LANDING_SQL
from tarmac.plans.weather_sql import BUILD_AIRPORT_WEATHER_SQL


def _over_old(sql: str) -> str:
    """``sql`` reading ``old_flight_landing`` and ``old_weather_landing`` instead of the full landings."""
    return re.sub(r"\b(flight_landing|weather_landing)\b", r"old_\1", sql)


def _old_landings(job: str) -> str:
    return f"""
marker AS (SELECT max(loaded_ts) AS m FROM load_markers WHERE job = '{job}'),
old_flight_landing AS (SELECT * FROM flight_landing WHERE loaded_ts < (SELECT m FROM marker)),
old_weather_landing AS (SELECT * FROM weather_landing WHERE loaded_ts < (SELECT m FROM marker))"""


RUN_STAMP_SQL = "greatest((SELECT max(loaded_ts) FROM flight_landing), (SELECT max(loaded_ts) FROM weather_landing))"

REPAIR_WEATHER_INTERVALS_SQL = f"""
WITH {_old_landings('build_airport_weather')},
o AS ({_over_old(BUILD_AIRPORT_WEATHER_SQL)}),
n AS ({BUILD_AIRPORT_WEATHER_SQL})
SELECT o.airport_dk, o.date_start, o.date_end AS old_date_end, n.date_end AS new_date_end
FROM o JOIN n ON o.airport_dk = n.airport_dk AND o.date_start = n.date_start
WHERE o.date_end <> n.date_end
"""

_FLIGHT_BUSINESS = (
    "year", "quarter", "month", "flight_scheduled_date", "flight_actual_date", "flight_dep_scheduled_ts",
    "flight_dep_actual_ts", "report_airline", "tail_number", "flight_number_reporting_airline",
    "airport_origin_dk", "origin_code", "airport_dest_dk", "dest_code", "dep_delay_minutes", "cancelled",
    "cancellation_code", "weather_delay", "air_time", "distance",
)
_WEATHER_COMPARED = ("weather_type_dk", "t", "max_gws", "w_speed", "date_start", "date_end")

_AFFECTED_CTES = f"""
WITH {_old_landings('build_fact_departure')},
nf AS ({BUILD_FLIGHTS_SQL}),
ofl AS ({_over_old(BUILD_FLIGHTS_SQL)}),
nh AS ({BUILD_AIRPORT_WEATHER_SQL}),
oh AS ({_over_old(BUILD_AIRPORT_WEATHER_SQL)}),
c AS (SELECT * FROM nf WHERE airport_origin_dk IS NOT NULL),
marked AS (
  SELECT c.flight_dep_scheduled_ts, c.flight_number_reporting_airline, c.origin_code, c.dest_code,
    (ofl.flight_dep_scheduled_ts IS NULL OR {" OR ".join(f"c.{x} IS DISTINCT FROM ofl.{x}" for x in _FLIGHT_BUSINESS)}) AS fl,
    ({" OR ".join(f"n.{x} IS DISTINCT FROM o.{x}" for x in _WEATHER_COMPARED)}) AS we
  FROM c
  LEFT JOIN ofl ON ofl.flight_dep_scheduled_ts = c.flight_dep_scheduled_ts
    AND ofl.flight_number_reporting_airline = c.flight_number_reporting_airline
    AND ofl.origin_code = c.origin_code AND ofl.dest_code = c.dest_code
  LEFT JOIN nh n ON n.airport_dk = c.airport_origin_dk
    AND c.flight_dep_scheduled_ts >= n.date_start AND c.flight_dep_scheduled_ts < n.date_end
  LEFT JOIN oh o ON o.airport_dk = c.airport_origin_dk
    AND c.flight_dep_scheduled_ts >= o.date_start AND c.flight_dep_scheduled_ts < o.date_end),
affected AS (
  SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code,
         CASE WHEN fl AND we THEN 'both' WHEN fl THEN 'flight' WHEN we THEN 'weather' END AS cause
  FROM marked WHERE fl OR we)"""

AFFECTED_DEPARTURES_SQL = f"""
{_AFFECTED_CTES}
SELECT * FROM affected
"""

_REFRESH_FACTS = f"""
{_AFFECTED_CTES},
hit AS (
  SELECT nf.* FROM nf JOIN affected a ON a.flight_dep_scheduled_ts = nf.flight_dep_scheduled_ts
    AND a.flight_number_reporting_airline = nf.flight_number_reporting_airline
    AND a.origin_code = nf.origin_code AND a.dest_code = nf.dest_code),
fact_keys AS (
  SELECT DISTINCT flight_dep_scheduled_ts, flight_number_reporting_airline, airport_origin_dk, airport_dest_dk FROM hit),
sharing AS (
  SELECT nf.* FROM nf WHERE EXISTS (
    SELECT 1 FROM fact_keys k WHERE k.flight_dep_scheduled_ts = nf.flight_dep_scheduled_ts
      AND k.flight_number_reporting_airline = nf.flight_number_reporting_airline
      AND k.airport_origin_dk IS NOT DISTINCT FROM nf.airport_origin_dk
      AND k.airport_dest_dk IS NOT DISTINCT FROM nf.airport_dest_dk)),
facts AS (
  SELECT f.airport_origin_dk, f.airport_dest_dk AS airport_destination_dk,
         f.flight_dep_scheduled_ts AS flight_scheduled_ts, f.flight_number_reporting_airline AS flight_number,
         h.weather_type_dk, h.t, h.max_gws, h.w_speed, f.dep_delay_minutes AS dep_delay_min, f.cancelled,
         '2' AS author, {RUN_STAMP_SQL} AS loaded_ts
  FROM sharing f JOIN nh h ON f.airport_origin_dk = h.airport_dk
    AND f.flight_dep_scheduled_ts >= h.date_start AND f.flight_dep_scheduled_ts < h.date_end
  QUALIFY row_number() OVER (
    PARTITION BY f.flight_dep_scheduled_ts, f.flight_number_reporting_airline, f.airport_origin_dk, f.airport_dest_dk
    ORDER BY f.dest_code DESC) = 1)"""

REFRESH_FACT_DEPARTURE_SQL = f"""
{_REFRESH_FACTS}
SELECT * FROM facts
"""

RESTART_FACT_DEPARTURE_SQL = f"""
{_REFRESH_FACTS}
SELECT airport_origin_dk, airport_destination_dk, flight_scheduled_ts, flight_number, weather_type_dk, t, author,
       loaded_ts
FROM facts
"""

RESTART_STAGE_FLIGHTS_SQL = STAGE_FLIGHTS_INCREMENT_SQL

REFRESH_ALL_LAYERS_SQL = f"""
SELECT airport_origin_dk, airport_destination_dk, flight_scheduled_ts, flight_number, weather_type_dk, t,
       max_gws, w_speed, dep_delay_min, cancelled, author, {RUN_STAMP_SQL} AS loaded_ts
FROM ({BUILD_FACT_DEPARTURE_SQL}) f
"""

# Each load staged on its own: latest valid row per load and staging key.
_STAGED_PER_LOAD_SQL = f"""
SELECT year, quarter, month, flight_date, reporting_airline, tail_number, flight_number, origin, dest,
       dep_delay_minutes, cancelled, cancellation_code, dep_time, air_time, crs_dep_time, distance,
       weather_delay, loaded_ts AS source_loaded_ts, loaded_ts
FROM ({VALID_FLIGHT_LANDING_SQL}) v
QUALIFY row_number() OVER (
  PARTITION BY loaded_ts, flight_date, flight_number, origin, dest, crs_dep_time
  ORDER BY loaded_ts DESC, source_file DESC, source_line DESC, {FLIGHT_TIE_BREAK}) = 1
"""

REPLAY_BUILD_FLIGHTS_SQL = f"""
SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code, tail_number,
       airport_origin_dk, airport_dest_dk, dep_delay_minutes, cancelled, flight_dep_actual_ts, loaded_ts
FROM ({build_flights_sql(_STAGED_PER_LOAD_SQL, batch="loaded_ts,")}) b
QUALIFY row_number() OVER (
  PARTITION BY flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code
  ORDER BY loaded_ts DESC) = 1
"""
