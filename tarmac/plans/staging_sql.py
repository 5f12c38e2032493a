"""Equivalent SQL (DuckDB dialect) for the staging queries.

Each constant states independently what its query returns; the tests run it
over the same tables with DuckDB and compare. Table names are the input
tables' names.
"""

# Tie-break among versions with equal load time, file and line: the
# remaining columns, greatest first, nulls last.
FLIGHT_TIE_BREAK = "year DESC NULLS LAST, quarter DESC NULLS LAST, month DESC NULLS LAST, flight_date DESC NULLS LAST, reporting_airline DESC NULLS LAST, tail_number DESC NULLS LAST, flight_number DESC NULLS LAST, origin DESC NULLS LAST, dest DESC NULLS LAST, dep_delay_minutes DESC NULLS LAST, cancelled DESC NULLS LAST, cancellation_code DESC NULLS LAST, dep_time DESC NULLS LAST, air_time DESC NULLS LAST, crs_dep_time DESC NULLS LAST, distance DESC NULLS LAST, weather_delay DESC NULLS LAST"
WEATHER_TIE_BREAK = "icao_code DESC NULLS LAST, local_datetime DESC NULLS LAST, t_air_temperature DESC NULLS LAST, p0_sea_lvl DESC NULLS LAST, p_station_lvl DESC NULLS LAST, u_humidity DESC NULLS LAST, dd_wind_direction DESC NULLS LAST, ff_wind_speed DESC NULLS LAST, ff10_max_gust_value DESC NULLS LAST, ww_present DESC NULLS LAST, ww_recent DESC NULLS LAST, c_total_clouds DESC NULLS LAST, vv_horizontal_visibility DESC NULLS LAST, td_temperature_dewpoint DESC NULLS LAST"

# Landing rows that break no flight staging rule.
VALID_FLIGHT_LANDING_SQL = """
SELECT * FROM flight_landing
WHERE year IS NOT NULL AND quarter IS NOT NULL AND month IS NOT NULL AND flight_date IS NOT NULL
  AND reporting_airline IS NOT NULL AND flight_number IS NOT NULL AND origin IS NOT NULL
  AND dest IS NOT NULL AND cancelled IS NOT NULL AND crs_dep_time IS NOT NULL
  AND distance IS NOT NULL AND loaded_ts IS NOT NULL
  AND quarter IN (1, 2, 3, 4) AND month BETWEEN 1 AND 12
  AND (cancellation_code IS NULL OR cancellation_code IN ('A', 'B', 'C', 'D'))
  AND (tail_number IS NULL OR length(tail_number) <= 15)
  AND length(origin) <= 3 AND length(dest) <= 3 AND length(crs_dep_time) <= 10
"""

STAGE_FLIGHTS_SQL = f"""
SELECT year, quarter, month, flight_date, reporting_airline, tail_number, flight_number, origin, dest,
       dep_delay_minutes, cancelled, cancellation_code, dep_time, air_time, crs_dep_time, distance,
       weather_delay, loaded_ts AS source_loaded_ts,
       (SELECT max(loaded_ts) FROM flight_landing) AS loaded_ts
FROM ({VALID_FLIGHT_LANDING_SQL}) v
QUALIFY row_number() OVER (
  PARTITION BY flight_date, flight_number, origin, dest, crs_dep_time
  ORDER BY loaded_ts DESC, source_file DESC, source_line DESC, {FLIGHT_TIE_BREAK}) = 1
"""

STAGE_WEATHER_SQL = f"""
SELECT icao_code, local_datetime, t_air_temperature, p0_sea_lvl, p_station_lvl, u_humidity,
       dd_wind_direction, ff_wind_speed, ff10_max_gust_value, ww_present, ww_recent, c_total_clouds,
       vv_horizontal_visibility, td_temperature_dewpoint, loaded_ts AS source_loaded_ts,
       (SELECT max(loaded_ts) FROM weather_landing) AS loaded_ts
FROM weather_landing
WHERE icao_code IS NOT NULL AND local_datetime IS NOT NULL AND t_air_temperature IS NOT NULL
  AND loaded_ts IS NOT NULL AND length(icao_code) <= 10
  AND coalesce(length(ww_present), 0) <= 100 AND coalesce(length(ww_recent), 0) <= 50
  AND coalesce(length(c_total_clouds), 0) <= 200 AND coalesce(length(dd_wind_direction), 0) <= 100
QUALIFY row_number() OVER (
  PARTITION BY icao_code, local_datetime
  ORDER BY loaded_ts DESC, source_file DESC, source_line DESC, {WEATHER_TIE_BREAK}) = 1
"""

FLIGHT_RULE_VIOLATIONS_SQL = """
WITH c AS (
  SELECT
    count(*) FILTER (WHERE quarter NOT IN (1, 2, 3, 4)) AS quarter_domain,
    count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) AS month_range,
    count(*) FILTER (WHERE cancellation_code NOT IN ('A', 'B', 'C', 'D')) AS cancellation_code_domain,
    count(*) FILTER (WHERE length(tail_number) > 15) AS tail_length,
    count(*) FILTER (WHERE length(origin) > 3) AS origin_length,
    count(*) FILTER (WHERE length(dest) > 3) AS dest_length,
    count(*) FILTER (WHERE length(crs_dep_time) > 10) AS crs_dep_time_length,
    count(*) FILTER (WHERE year IS NULL OR quarter IS NULL OR month IS NULL OR flight_date IS NULL
      OR reporting_airline IS NULL OR flight_number IS NULL OR origin IS NULL OR dest IS NULL
      OR cancelled IS NULL OR crs_dep_time IS NULL OR distance IS NULL OR loaded_ts IS NULL) AS not_null
  FROM flight_landing)
SELECT rule, violations, violations = 0 AS passed
FROM c UNPIVOT (violations FOR rule IN (quarter_domain, month_range, cancellation_code_domain,
  tail_length, origin_length, dest_length, crs_dep_time_length, not_null))
"""

WEATHER_RULE_VIOLATIONS_SQL = """
WITH stations AS (SELECT DISTINCT icao_code FROM airports WHERE icao_code IS NOT NULL),
c AS (
  SELECT
    count(*) FILTER (WHERE w.icao_code IS NULL OR local_datetime IS NULL OR t_air_temperature IS NULL
      OR loaded_ts IS NULL) AS not_null,
    count(*) FILTER (WHERE length(w.icao_code) > 10) AS icao_length,
    count(*) FILTER (WHERE length(ww_present) > 100 OR length(ww_recent) > 50
      OR length(c_total_clouds) > 200 OR length(dd_wind_direction) > 100) AS text_length,
    count(*) FILTER (WHERE w.icao_code NOT IN (SELECT icao_code FROM stations)) AS unknown_station,
    count(*) FILTER (WHERE local_datetime > loaded_ts) AS future_report
  FROM weather_landing w)
SELECT rule, violations, violations = 0 AS passed
FROM c UNPIVOT (violations FOR rule IN (not_null, icao_length, text_length, unknown_station, future_report))
"""

CURRENT_MARKERS_SQL = """
SELECT job, max(loaded_ts) AS marker, count(*) AS advances FROM load_markers GROUP BY job
"""

INCREMENT_BOUNDS_SQL = """
WITH m AS (SELECT job, max(loaded_ts) AS marker FROM load_markers GROUP BY job),
f AS (SELECT 'stage_flights' AS job, (SELECT marker FROM m WHERE job = 'stage_flights') AS marker),
w AS (SELECT 'stage_weather' AS job, (SELECT marker FROM m WHERE job = 'stage_weather') AS marker)
SELECT f.job, f.marker, min(l.loaded_ts) AS ts1, max(l.loaded_ts) AS ts2, count(l.loaded_ts) AS rows
FROM f LEFT JOIN flight_landing l ON f.marker IS NULL OR l.loaded_ts >= f.marker
GROUP BY f.job, f.marker
UNION ALL
SELECT w.job, w.marker, min(l.loaded_ts), max(l.loaded_ts), count(l.loaded_ts)
FROM w LEFT JOIN weather_landing l ON w.marker IS NULL OR l.loaded_ts >= w.marker
GROUP BY w.job, w.marker
"""

STAGE_FLIGHTS_INCREMENT_SQL = f"""
WITH marker AS (SELECT max(loaded_ts) AS m FROM load_markers WHERE job = 'stage_flights')
SELECT flight_date, flight_number, origin, dest, crs_dep_time, tail_number, dep_delay_minutes,
       cancelled, cancellation_code, loaded_ts AS source_loaded_ts,
       (SELECT max(loaded_ts) FROM flight_landing) AS loaded_ts
FROM ({VALID_FLIGHT_LANDING_SQL}) v
WHERE (SELECT m FROM marker) IS NULL OR loaded_ts >= (SELECT m FROM marker)
QUALIFY row_number() OVER (
  PARTITION BY flight_date, flight_number, origin, dest, crs_dep_time
  ORDER BY loaded_ts DESC, source_file DESC, source_line DESC, {FLIGHT_TIE_BREAK}) = 1
"""

FLIGHT_LANDING_REJECTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_landing),
r AS (
  SELECT *, 'quarter_domain' AS rule, CAST(quarter AS VARCHAR) AS bad_value FROM d WHERE quarter NOT IN (1, 2, 3, 4)
  UNION ALL SELECT *, 'month_range', CAST(month AS VARCHAR) FROM d WHERE month NOT BETWEEN 1 AND 12
  UNION ALL SELECT *, 'cancellation_code_domain', cancellation_code FROM d
    WHERE cancellation_code NOT IN ('A', 'B', 'C', 'D')
  UNION ALL SELECT *, 'tail_length', tail_number FROM d WHERE length(tail_number) > 15
  UNION ALL SELECT *, 'origin_length', origin FROM d WHERE length(origin) > 3
  UNION ALL SELECT *, 'dest_length', dest FROM d WHERE length(dest) > 3
  UNION ALL SELECT *, 'crs_dep_time_length', crs_dep_time FROM d WHERE length(crs_dep_time) > 10
  UNION ALL SELECT *, 'not_null', NULL FROM d
    WHERE year IS NULL OR quarter IS NULL OR month IS NULL OR flight_date IS NULL OR reporting_airline IS NULL
       OR flight_number IS NULL OR origin IS NULL OR dest IS NULL OR cancelled IS NULL OR crs_dep_time IS NULL
       OR distance IS NULL OR loaded_ts IS NULL)
SELECT source_file, source_line, loaded_ts, flight_date, flight_number, origin, dest, crs_dep_time, rule, bad_value
FROM r
"""

STAGE_WEATHER_INCREMENT_SQL = f"""
WITH marker AS (SELECT max(loaded_ts) AS m FROM load_markers WHERE job = 'stage_weather'),
seen AS (
  SELECT icao_code, max(local_datetime) AS seen_until FROM weather_landing
  WHERE loaded_ts < (SELECT m FROM marker) GROUP BY icao_code),
inc AS (
  SELECT * FROM weather_landing
  WHERE icao_code IS NOT NULL AND local_datetime IS NOT NULL AND t_air_temperature IS NOT NULL
    AND loaded_ts IS NOT NULL AND length(icao_code) <= 10
    AND coalesce(length(ww_present), 0) <= 100 AND coalesce(length(ww_recent), 0) <= 50
    AND coalesce(length(c_total_clouds), 0) <= 200 AND coalesce(length(dd_wind_direction), 0) <= 100
    AND ((SELECT m FROM marker) IS NULL OR loaded_ts >= (SELECT m FROM marker))
  QUALIFY row_number() OVER (
    PARTITION BY icao_code, local_datetime
    ORDER BY loaded_ts DESC, source_file DESC, source_line DESC, {WEATHER_TIE_BREAK}) = 1)
SELECT inc.icao_code, local_datetime, t_air_temperature, ff_wind_speed, ff10_max_gust_value, ww_present, ww_recent,
       loaded_ts AS source_loaded_ts, coalesce(local_datetime < seen.seen_until, false) AS late,
       (SELECT max(loaded_ts) FROM weather_landing) AS loaded_ts
FROM inc LEFT JOIN seen ON seen.icao_code = inc.icao_code
"""
