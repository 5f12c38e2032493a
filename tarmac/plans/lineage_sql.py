"""Equivalent SQL (DuckDB dialect) for the delivery reports."""

FLIGHT_CORRECTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT year, quarter, month, flight_date, reporting_airline, tail_number, flight_number, origin,
         dest, dep_delay_minutes, cancelled, cancellation_code, dep_time, air_time, crs_dep_time, distance,
         weather_delay
  FROM flight_landing),
vc AS (SELECT flight_date, flight_number, origin, dest, crs_dep_time, count(*) AS versions
       FROM v GROUP BY ALL),
l AS (SELECT flight_date, flight_number, origin, dest, crs_dep_time, count(DISTINCT loaded_ts) AS loads,
             min(loaded_ts) AS first_loaded, max(loaded_ts) AS last_loaded
      FROM flight_landing GROUP BY ALL)
SELECT l.flight_date, l.flight_number, l.origin, l.dest, l.crs_dep_time, vc.versions, l.loads,
       l.first_loaded, l.last_loaded
FROM l JOIN vc ON l.flight_date IS NOT DISTINCT FROM vc.flight_date
  AND l.flight_number IS NOT DISTINCT FROM vc.flight_number AND l.origin IS NOT DISTINCT FROM vc.origin
  AND l.dest IS NOT DISTINCT FROM vc.dest AND l.crs_dep_time IS NOT DISTINCT FROM vc.crs_dep_time
WHERE vc.versions >= 2
"""

REPEATED_DELIVERIES_SQL = """
WITH f AS (SELECT 'flights' AS feed, source_file, count(*) AS rows,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_landing d WHERE d.source_file = o.source_file)) AS distinct_rows
           FROM flight_landing o GROUP BY source_file),
w AS (SELECT 'weather' AS feed, source_file, count(*) AS rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_landing d WHERE d.source_file = o.source_file)) AS distinct_rows
      FROM weather_landing o GROUP BY source_file)
SELECT feed, source_file, rows, distinct_rows, rows - distinct_rows AS repeated_rows
FROM (SELECT * FROM f UNION ALL SELECT * FROM w) x WHERE rows > distinct_rows
"""

LATE_FLIGHT_REPORTS_SQL = """
WITH d AS (
  SELECT loaded_ts,
    CASE WHEN regexp_matches(split_part(flight_date, ' ', 1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN CAST(try_strptime(split_part(flight_date, ' ', 1), '%m/%d/%Y') AS DATE) END AS day
  FROM flight_landing)
SELECT loaded_ts, count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_ts AS DATE) - day > 2) AS late_rows,
       min(day) AS oldest_flight_date
FROM d GROUP BY loaded_ts
"""

REGISTRY_INTEGRITY_SQL = """
SELECT 'flights' AS registry, count(*) AS rows, count(*) - count(DISTINCT dwh_id) AS duplicate_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT flight_date, flight_number, origin, dest, crs_dep_time, system_n
                                        FROM flight_key_registry)) AS duplicate_keys,
       count(*) FILTER (WHERE dwh_id IS NULL OR flight_date IS NULL OR flight_number IS NULL OR origin IS NULL
                        OR dest IS NULL OR crs_dep_time IS NULL OR system_n IS NULL OR loaded_ts IS NULL) AS null_rows,
       max(dwh_id) AS max_id
FROM flight_key_registry
UNION ALL
SELECT 'weather', count(*), count(*) - count(DISTINCT dwh_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT icao_code, local_time, system_n FROM weather_key_registry)),
       count(*) FILTER (WHERE dwh_id IS NULL OR icao_code IS NULL OR local_time IS NULL OR system_n IS NULL
                        OR loaded_ts IS NULL),
       max(dwh_id)
FROM weather_key_registry
"""

LANDING_BATCH_PROFILE_SQL = """
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(split_part(flight_date, ' ', 1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                 THEN CAST(CAST(try_strptime(split_part(flight_date, ' ', 1), '%m/%d/%Y') AS DATE) AS TIMESTAMP) END AS ev
  FROM flight_landing)
SELECT 'flights' AS feed, loaded_ts, count(*) AS rows,
       count(DISTINCT (flight_date, flight_number, origin, dest, crs_dep_time)) AS distinct_keys,
       count(*) - count(DISTINCT (year, quarter, month, flight_date, reporting_airline, tail_number, flight_number,
         origin, dest, dep_delay_minutes, cancelled, cancellation_code, dep_time, air_time, crs_dep_time, distance,
         weather_delay, loaded_ts, source_file, source_line)) AS repeated_rows,
       min(ev) AS min_event, max(ev) AS max_event
FROM f GROUP BY loaded_ts
UNION ALL
SELECT 'weather', loaded_ts, count(*), count(DISTINCT (icao_code, local_datetime)),
       count(*) - count(DISTINCT (icao_code, local_datetime, t_air_temperature, p0_sea_lvl, p_station_lvl, u_humidity,
         dd_wind_direction, ff_wind_speed, ff10_max_gust_value, ww_present, ww_recent, c_total_clouds,
         vv_horizontal_visibility, td_temperature_dewpoint, loaded_ts, source_file, source_line)),
       min(local_datetime), max(local_datetime)
FROM weather_landing GROUP BY loaded_ts
"""
