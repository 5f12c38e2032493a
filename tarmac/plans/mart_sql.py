"""Equivalent SQL (DuckDB dialect) for the mart queries."""

from tarmac.plans.flights_sql import BUILD_FLIGHTS_SQL
from tarmac.plans.weather_sql import BUILD_AIRPORT_WEATHER_SQL

# Facts with the start of the matched interval kept as w_start.
MATCHED_FACTS_SQL = f"""
WITH f AS ({BUILD_FLIGHTS_SQL}), h AS ({BUILD_AIRPORT_WEATHER_SQL})
SELECT f.airport_origin_dk, f.airport_dest_dk AS airport_destination_dk, h.weather_type_dk,
       f.flight_dep_scheduled_ts AS flight_scheduled_ts, f.flight_dep_actual_ts AS flight_actual_time,
       f.flight_number_reporting_airline AS flight_number, f.distance, f.tail_number,
       f.report_airline AS airline, f.dep_delay_minutes AS dep_delay_min, f.cancelled,
       f.cancellation_code, h.t, h.max_gws, h.w_speed, f.air_time, '2' AS author, f.loaded_ts,
       h.date_start AS w_start
FROM f JOIN h ON f.airport_origin_dk = h.airport_dk
  AND f.flight_dep_scheduled_ts >= h.date_start AND f.flight_dep_scheduled_ts < h.date_end
QUALIFY row_number() OVER (
  PARTITION BY f.flight_dep_scheduled_ts, f.flight_number_reporting_airline, f.airport_origin_dk, f.airport_dest_dk
  ORDER BY f.dest_code DESC) = 1
"""

BUILD_FACT_DEPARTURE_SQL = f"""
SELECT airport_origin_dk, airport_destination_dk, weather_type_dk, flight_scheduled_ts, flight_actual_time,
       flight_number, distance, tail_number, airline, dep_delay_min, cancelled, cancellation_code,
       t, max_gws, w_speed, air_time, author, loaded_ts
FROM ({MATCHED_FACTS_SQL}) m
"""

DEPARTURE_WEATHER_ASOF_SQL = f"""
WITH f AS ({BUILD_FLIGHTS_SQL}), h AS ({BUILD_AIRPORT_WEATHER_SQL})
SELECT f.flight_dep_scheduled_ts, f.flight_number_reporting_airline, f.origin_code, f.dest_code,
       f.airport_origin_dk, h.date_start AS matched_start, h.weather_type_dk, h.max_gws,
       CAST(floor(epoch(f.flight_dep_scheduled_ts - h.date_start) / 60) AS BIGINT) AS age_minutes
FROM f ASOF LEFT JOIN h ON f.airport_origin_dk = h.airport_dk AND f.flight_dep_scheduled_ts >= h.date_start
"""

UNMATCHED_DEPARTURES_SQL = f"""
WITH f AS ({BUILD_FLIGHTS_SQL}), h AS ({BUILD_AIRPORT_WEATHER_SQL}),
firsts AS (SELECT airport_dk, min(date_start) AS first_start FROM h GROUP BY airport_dk)
SELECT f.flight_dep_scheduled_ts, f.flight_number_reporting_airline, f.origin_code, f.dest_code,
       CASE WHEN f.airport_origin_dk IS NULL THEN 'unknown_origin'
            WHEN fi.first_start IS NULL THEN 'no_weather'
            ELSE 'before_first_report' END AS reason
FROM f LEFT JOIN firsts fi ON fi.airport_dk = f.airport_origin_dk
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.airport_dk = f.airport_origin_dk
                  AND f.flight_dep_scheduled_ts >= h.date_start AND f.flight_dep_scheduled_ts < h.date_end)
"""

FACT_KEY_CHECKS_SQL = f"""
WITH m AS ({MATCHED_FACTS_SQL})
SELECT count(*) AS facts,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT flight_scheduled_ts, flight_number,
                   airport_origin_dk, airport_destination_dk FROM m) d) AS duplicate_keys,
       count(*) FILTER (WHERE airport_destination_dk IS NULL) AS null_destination,
       count(*) FILTER (WHERE flight_scheduled_ts = w_start) AS on_interval_start,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_facts
FROM m
"""

STALE_WEATHER_MATCHES_SQL = f"""
WITH m AS ({MATCHED_FACTS_SQL})
SELECT airport_origin_dk, CAST(flight_scheduled_ts AS DATE) AS flight_date, count(*) AS facts,
       count(*) FILTER (WHERE flight_scheduled_ts > w_start + INTERVAL 3 HOUR) AS stale_facts,
       max(CAST(floor(epoch(flight_scheduled_ts - w_start) / 60) AS BIGINT)) AS max_age_minutes
FROM m GROUP BY airport_origin_dk, CAST(flight_scheduled_ts AS DATE)
"""
