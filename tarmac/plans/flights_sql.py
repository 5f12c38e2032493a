"""Equivalent SQL (DuckDB dialect) for the flight detail queries."""

from tarmac.plans.staging_sql import STAGE_FLIGHTS_SQL


def flight_times_sql(staged_sql: str) -> str:
    """Staged flights (the rows of ``staged_sql``) with their departure times read from the delivered text."""
    return f"""
WITH s AS ({staged_sql}),
p AS (
  SELECT s.*,
    CASE WHEN regexp_matches(split_part(flight_date, ' ', 1), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
         THEN CAST(try_strptime(split_part(flight_date, ' ', 1), '%m/%d/%Y') AS DATE) END AS d,
    CASE WHEN regexp_matches(crs_dep_time, '^[0-9]{{1,4}}$') AND (
           (CAST(substr(lpad(crs_dep_time, 4, '0'), 1, 2) AS INT) <= 23
            AND CAST(substr(lpad(crs_dep_time, 4, '0'), 3, 2) AS INT) <= 59)
           OR lpad(crs_dep_time, 4, '0') = '2400')
         THEN CAST(substr(lpad(crs_dep_time, 4, '0'), 1, 2) AS INT) * 60
              + CAST(substr(lpad(crs_dep_time, 4, '0'), 3, 2) AS INT) END AS clock
  FROM s),
q AS (
  SELECT p.*, d IS NOT NULL AND clock IS NOT NULL AS readable,
    CASE WHEN d IS NOT NULL AND clock IS NOT NULL THEN CAST(d AS TIMESTAMP) + clock * INTERVAL 1 MINUTE END AS sched
  FROM p)
SELECT q.*,
  CASE WHEN readable THEN d END AS flight_scheduled_date,
  sched AS flight_dep_scheduled_ts,
  sched + CAST(round(dep_delay_minutes) AS INT) * INTERVAL 1 MINUTE AS flight_dep_actual_ts,
  CAST(sched + CAST(round(dep_delay_minutes) AS INT) * INTERVAL 1 MINUTE AS DATE) AS flight_actual_date
FROM q
"""


FLIGHT_TIMES_SQL = flight_times_sql(STAGE_FLIGHTS_SQL)

DERIVE_DEPARTURE_TIMES_SQL = f"""
SELECT flight_date, flight_number, origin, dest, crs_dep_time, readable, flight_scheduled_date,
       flight_dep_scheduled_ts, flight_dep_actual_ts, flight_actual_date
FROM ({FLIGHT_TIMES_SQL}) t
"""


def build_flights_sql(staged_sql: str, batch: str = "") -> str:
    """Detail flights built from the rows of ``staged_sql``; ``batch`` (for example ``loaded_ts,``) builds per batch."""
    return f"""
WITH t AS ({flight_times_sql(staged_sql)}),
codes AS (SELECT iata_code, max(airport_dk) AS airport_dk FROM airports GROUP BY iata_code),
w AS (
  SELECT * FROM t
  WHERE readable AND tail_number IS NOT NULL AND length(tail_number) <= 10
  QUALIFY row_number() OVER (
    PARTITION BY {batch} flight_dep_scheduled_ts, CAST(flight_number AS VARCHAR), origin, dest
    ORDER BY source_loaded_ts DESC, flight_date DESC, crs_dep_time DESC) = 1)
SELECT year, quarter, month, flight_scheduled_date, flight_actual_date, flight_dep_scheduled_ts,
       flight_dep_actual_ts, reporting_airline AS report_airline, tail_number,
       CAST(flight_number AS VARCHAR) AS flight_number_reporting_airline,
       o.airport_dk AS airport_origin_dk, origin AS origin_code,
       de.airport_dk AS airport_dest_dk, dest AS dest_code,
       CAST(dep_delay_minutes AS DOUBLE) AS dep_delay_minutes,
       CAST(round(cancelled) AS INT) AS cancelled, cancellation_code,
       CAST(weather_delay AS DOUBLE) AS weather_delay, CAST(air_time AS DOUBLE) AS air_time,
       CAST(distance AS DOUBLE) AS distance, w.loaded_ts
FROM w LEFT JOIN codes o ON o.iata_code = w.origin LEFT JOIN codes de ON de.iata_code = w.dest
"""


BUILD_FLIGHTS_SQL = build_flights_sql(STAGE_FLIGHTS_SQL)

RESOLVE_AIRPORT_KEYS_SQL = f"""
WITH s AS ({STAGE_FLIGHTS_SQL}),
uses AS (SELECT origin AS code, 1 AS dep, 0 AS arr FROM s UNION ALL SELECT dest, 0, 1 FROM s),
codes AS (SELECT iata_code, max(airport_dk) AS airport_dk, count(*) AS candidates FROM airports GROUP BY iata_code)
SELECT code, c.airport_dk, coalesce(c.candidates, 0) AS candidates,
       sum(dep) AS departures, sum(arr) AS arrivals
FROM uses LEFT JOIN codes c ON c.iata_code = uses.code
GROUP BY code, c.airport_dk, c.candidates
"""

FLIGHTS_WITHOUT_TAIL_SQL = f"""
SELECT flight_date, flight_number, origin, dest, crs_dep_time, tail_number,
       CASE WHEN tail_number IS NULL THEN 'missing' ELSE 'too_long' END AS reason
FROM ({STAGE_FLIGHTS_SQL}) s
WHERE tail_number IS NULL OR length(tail_number) > 10
"""

UNKNOWN_AIRPORT_CODES_SQL = f"""
WITH t AS ({FLIGHT_TIMES_SQL}),
uses AS (SELECT origin AS code, 1 AS o, 0 AS de, d FROM t UNION ALL SELECT dest, 0, 1, d FROM t)
SELECT code, sum(o) AS as_origin, sum(de) AS as_dest, min(d) AS first_date, max(d) AS last_date
FROM uses WHERE code NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)
GROUP BY code
"""

DATE_SPELLING_COLLISIONS_SQL = f"""
WITH t AS ({FLIGHT_TIMES_SQL}),
k AS (SELECT * FROM t WHERE readable AND tail_number IS NOT NULL AND length(tail_number) <= 10)
SELECT flight_dep_scheduled_ts, flight_number, origin, dest, count(*) AS spellings,
       arg_max(flight_date, (source_loaded_ts, flight_date, crs_dep_time)) AS winner_flight_date,
       arg_max(crs_dep_time, (source_loaded_ts, flight_date, crs_dep_time)) AS winner_crs_dep_time
FROM k GROUP BY flight_dep_scheduled_ts, flight_number, origin, dest
HAVING count(*) >= 2
"""
