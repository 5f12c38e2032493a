"""Equivalent SQL (DuckDB dialect) for tracing delivered flight rows and for bad-weather episodes."""

from tarmac.plans.flights_sql import flight_times_sql
from tarmac.plans.mart_sql import BUILD_FACT_DEPARTURE_SQL
from tarmac.plans.staging_sql import FLIGHT_TIE_BREAK, VALID_FLIGHT_LANDING_SQL
from tarmac.plans.weather_sql import BUILD_AIRPORT_WEATHER_SQL

TRACE_FLIGHT_ROWS_SQL = f"""
WITH every AS (SELECT DISTINCT * FROM flight_landing),
valid AS (SELECT DISTINCT * FROM ({VALID_FLIGHT_LANDING_SQL}) v),
staged AS (
  SELECT *, loaded_ts AS source_loaded_ts FROM valid
  QUALIFY row_number() OVER (PARTITION BY flight_date, flight_number, origin, dest, crs_dep_time
    ORDER BY loaded_ts DESC, source_file DESC, source_line DESC, {FLIGHT_TIE_BREAK}) = 1),
tailed AS (SELECT * FROM staged WHERE tail_number IS NOT NULL AND length(tail_number) <= 10),
timed AS (SELECT * FROM ({flight_times_sql("SELECT * FROM tailed")}) t WHERE readable),
single AS (
  SELECT * FROM timed
  QUALIFY row_number() OVER (PARTITION BY flight_dep_scheduled_ts, flight_number, origin, dest
    ORDER BY loaded_ts DESC, flight_date DESC, crs_dep_time DESC) = 1),
codes AS (SELECT iata_code, max(airport_dk) AS dk FROM airports GROUP BY iata_code),
located AS (SELECT s.*, o.dk AS origin_dk, d.dk AS dest_dk FROM single s JOIN codes o ON o.iata_code = s.origin LEFT JOIN codes d ON d.iata_code = s.dest),
history AS ({BUILD_AIRPORT_WEATHER_SQL}),
weathered AS (
  SELECT l.* FROM located l JOIN history h
  ON h.airport_dk = l.origin_dk AND l.flight_dep_scheduled_ts >= h.date_start AND l.flight_dep_scheduled_ts < h.date_end),
steps AS (
  SELECT 'repeat' AS outcome, source_file, loaded_ts, count(*) AS n FROM flight_landing GROUP BY ALL
  UNION ALL SELECT 'invalid', source_file, loaded_ts, count(*) FROM every GROUP BY ALL
  UNION ALL SELECT 'superseded', source_file, loaded_ts, count(*) FROM valid GROUP BY ALL
  UNION ALL SELECT 'no_tail', source_file, loaded_ts, count(*) FROM staged GROUP BY ALL
  UNION ALL SELECT 'unreadable_time', source_file, loaded_ts, count(*) FROM tailed GROUP BY ALL
  UNION ALL SELECT 'same_departure', source_file, loaded_ts, count(*) FROM timed GROUP BY ALL
  UNION ALL SELECT 'unknown_origin', source_file, loaded_ts, count(*) FROM single GROUP BY ALL
  UNION ALL SELECT 'no_weather', source_file, loaded_ts, count(*) FROM located GROUP BY ALL
  UNION ALL SELECT 'same_fact', source_file, loaded_ts, count(*) FROM weathered GROUP BY ALL
  UNION ALL SELECT 'fact', source_file, loaded_ts, count(DISTINCT (flight_dep_scheduled_ts, flight_number, origin_dk, dest_dk))
    FROM (SELECT * FROM weathered QUALIFY row_number() OVER (
      PARTITION BY flight_dep_scheduled_ts, flight_number, origin_dk, dest_dk ORDER BY dest DESC) = 1) w GROUP BY ALL),
names AS (SELECT unnest(['repeat', 'invalid', 'superseded', 'no_tail', 'unreadable_time', 'same_departure',
  'unknown_origin', 'no_weather', 'same_fact', 'fact', 'end']) AS outcome, unnest(range(11)) AS step),
left_over AS (
  SELECT s.source_file, s.loaded_ts, s.outcome,
    s.n - coalesce((SELECT t.n FROM steps t JOIN names m ON m.outcome = t.outcome
      WHERE m.step = k.step + 1 AND t.source_file = s.source_file AND t.loaded_ts = s.loaded_ts), 0) AS landing_rows
  FROM steps s JOIN names k ON k.outcome = s.outcome)
SELECT source_file, loaded_ts, outcome, landing_rows FROM left_over WHERE landing_rows > 0
"""

BAD_WEATHER_EPISODES_SQL = f"""
WITH history AS ({BUILD_AIRPORT_WEATHER_SQL}), facts AS ({BUILD_FACT_DEPARTURE_SQL}),
marked AS (SELECT *, substr(weather_type_dk, 2) LIKE '%1%' AS bad FROM history),
counted AS (
  SELECT *, sum(CASE WHEN bad THEN 0 ELSE 1 END) OVER (PARTITION BY airport_dk ORDER BY date_start) AS run FROM marked),
episodes AS (
  SELECT airport_dk, min(date_start) AS episode_start, max(date_end) AS episode_end, count(*) AS reports
  FROM counted WHERE bad GROUP BY airport_dk, run)
SELECT e.*, count(f.flight_number) AS departures, count(*) FILTER (WHERE f.cancelled = 1) AS cancelled, avg(f.dep_delay_min) AS avg_delay
FROM episodes e LEFT JOIN facts f ON f.airport_origin_dk = e.airport_dk
  AND f.flight_scheduled_ts >= e.episode_start AND f.flight_scheduled_ts < e.episode_end
GROUP BY ALL
"""
