"""Equivalent SQL (DuckDB dialect) for the weather history queries."""

from tarmac.plans.staging_sql import STAGE_WEATHER_SQL

CLASSIFIED_WEATHER_SQL = f"""
WITH s AS ({STAGE_WEATHER_SQL}),
f AS (
  SELECT s.*,
    CAST(CASE WHEN t_air_temperature < 0 THEN 1 ELSE 0 END AS SMALLINT) AS cold,
    CAST(CASE WHEN coalesce(contains(lower(ww_present), 'rain'), false)
           OR coalesce(contains(lower(ww_recent), 'rain'), false) THEN 1 ELSE 0 END AS SMALLINT) AS rain,
    CAST(CASE WHEN coalesce(contains(lower(ww_present), 'snow'), false)
           OR coalesce(contains(lower(ww_recent), 'snow'), false) THEN 1 ELSE 0 END AS SMALLINT) AS snow,
    CAST(CASE WHEN coalesce(contains(lower(ww_present), 'thunderstorm'), false)
           OR coalesce(contains(lower(ww_recent), 'thunderstorm'), false) THEN 1 ELSE 0 END AS SMALLINT) AS thunderstorm,
    CAST(CASE WHEN coalesce(contains(lower(ww_present), 'drizzle'), false)
           OR coalesce(contains(lower(ww_recent), 'drizzle'), false) THEN 1 ELSE 0 END AS SMALLINT) AS drizzle,
    CAST(CASE WHEN coalesce(contains(lower(ww_present), 'fog'), false)
           OR coalesce(contains(lower(ww_recent), 'fog'), false)
           OR coalesce(contains(lower(ww_present), 'mist'), false)
           OR coalesce(contains(lower(ww_recent), 'mist'), false) THEN 1 ELSE 0 END AS SMALLINT) AS fog_mist,
    CAST(round(t_air_temperature) AS INT) AS t
  FROM s)
SELECT f.*, CAST(cold AS VARCHAR) || CAST(rain AS VARCHAR) || CAST(snow AS VARCHAR)
       || CAST(thunderstorm AS VARCHAR) || CAST(drizzle AS VARCHAR) || CAST(fog_mist AS VARCHAR) AS weather_type_dk
FROM f
"""

CLASSIFY_WEATHER_SQL = f"""
SELECT icao_code, local_datetime, cold, rain, snow, thunderstorm, drizzle, fog_mist, weather_type_dk, t
FROM ({CLASSIFIED_WEATHER_SQL}) c
"""

BUILD_AIRPORT_WEATHER_SQL = f"""
WITH c AS ({CLASSIFIED_WEATHER_SQL}),
codes AS (SELECT icao_code, max(airport_dk) AS airport_dk FROM airports WHERE icao_code IS NOT NULL GROUP BY icao_code)
SELECT k.airport_dk, weather_type_dk, cold, rain, snow, thunderstorm, drizzle, fog_mist, t,
       ff10_max_gust_value AS max_gws, ff_wind_speed AS w_speed, local_datetime AS date_start,
       coalesce(lead(local_datetime) OVER (PARTITION BY k.airport_dk ORDER BY local_datetime),
                TIMESTAMP '3000-01-01 00:00:00') AS date_end,
       c.loaded_ts
FROM c JOIN codes k ON k.icao_code = c.icao_code
"""

WEATHER_SNAPSHOT_AT_SQL = f"""
SELECT airport_dk, weather_type_dk, t, max_gws, w_speed, date_start,
       CAST(floor(epoch(TIMESTAMP '2024-02-15 12:00:00' - date_start) / 60) AS BIGINT) AS age_minutes
FROM ({BUILD_AIRPORT_WEATHER_SQL}) h
WHERE date_start <= TIMESTAMP '2024-02-15 12:00:00' AND TIMESTAMP '2024-02-15 12:00:00' < date_end
"""

STATION_REPORT_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT icao_code, local_datetime FROM ({STAGE_WEATHER_SQL}) s),
g AS (SELECT icao_code, local_datetime,
        CAST(floor(epoch(lead(local_datetime) OVER (PARTITION BY icao_code ORDER BY local_datetime)
                         - local_datetime) / 60) AS BIGINT) AS gap
      FROM d)
SELECT icao_code, count(*) AS reports, coalesce(max(gap), 0) AS longest_gap_minutes,
       count(*) FILTER (WHERE gap > 360) AS long_gaps,
       min(local_datetime) AS first_report, max(local_datetime) AS last_report
FROM g GROUP BY icao_code
"""

UNKNOWN_WEATHER_STATIONS_SQL = f"""
SELECT icao_code, count(*) AS reports, min(local_datetime) AS first_report, max(local_datetime) AS last_report
FROM ({STAGE_WEATHER_SQL}) s
WHERE icao_code NOT IN (SELECT icao_code FROM airports WHERE icao_code IS NOT NULL)
GROUP BY icao_code
"""

AIRPORT_KEY_BY_ICAO_SQL = """
WITH c AS (SELECT max(icao_code) AS icao FROM airports WHERE airport_dk = 1)
SELECT c.icao, max(a.airport_dk) AS airport_dk, count(a.airport_dk) AS candidates
FROM c LEFT JOIN airports a ON a.icao_code = c.icao GROUP BY c.icao
"""

DAILY_STATION_WEATHER_SQL = f"""
SELECT icao_code, CAST(local_datetime AS DATE) AS day, count(*) AS reports,
       min(t_air_temperature) AS min_t, max(t_air_temperature) AS max_t,
       count(*) FILTER (WHERE rain = 1 OR snow = 1 OR thunderstorm = 1 OR drizzle = 1) AS wet_reports,
       count(*) FILTER (WHERE fog_mist = 1) AS fog_reports,
       max(ff10_max_gust_value) AS max_gust
FROM ({CLASSIFIED_WEATHER_SQL}) c
GROUP BY icao_code, CAST(local_datetime AS DATE)
"""

AIRPORT_CODE_CONFLICTS_SQL = """
SELECT 'iata' AS code_kind, iata_code AS code, count(DISTINCT airport_dk) AS keys, max(airport_dk) AS chosen_dk
FROM airports WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(DISTINCT airport_dk) >= 2
UNION ALL
SELECT 'icao', icao_code, count(DISTINCT airport_dk), max(airport_dk)
FROM airports WHERE icao_code IS NOT NULL GROUP BY icao_code HAVING count(DISTINCT airport_dk) >= 2
"""

WEATHER_INTERVAL_CHECKS_SQL = f"""
WITH h AS ({BUILD_AIRPORT_WEATHER_SQL}),
n AS (SELECT h.*, lead(date_start) OVER (PARTITION BY airport_dk ORDER BY date_start) AS nxt FROM h)
SELECT airport_dk, count(*) AS intervals,
       count(*) FILTER (WHERE date_end = TIMESTAMP '3000-01-01') AS open_intervals,
       count(*) FILTER (WHERE nxt IS NOT NULL AND date_end > nxt) AS overlaps,
       count(*) FILTER (WHERE nxt IS NOT NULL AND date_end < nxt) AS gaps,
       count(*) FILTER (WHERE date_end <= date_start) AS empty,
       min(date_start) AS first_start, max(date_start) AS last_start
FROM n GROUP BY airport_dk
"""
