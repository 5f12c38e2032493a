"""Equivalent SQL (DuckDB dialect) for the exact reports over flights and facts."""

from tarmac.plans.flights_sql import BUILD_FLIGHTS_SQL
from tarmac.plans.mart_sql import BUILD_FACT_DEPARTURE_SQL
from tarmac.plans.weather_sql import BUILD_AIRPORT_WEATHER_SQL

DELAY_BY_WEATHER_TYPE_SQL = f"""
SELECT weather_type_dk, count(*) AS facts, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       avg(dep_delay_min) AS avg_delay, count(*) FILTER (WHERE dep_delay_min >= 15) AS delayed_15,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate
FROM ({BUILD_FACT_DEPARTURE_SQL}) f GROUP BY weather_type_dk
"""

CANCELLATION_RATE_BY_WEATHER_FLAG_SQL = f"""
WITH f AS ({BUILD_FACT_DEPARTURE_SQL}),
p AS (
  SELECT 'cold' AS flag, CAST(substr(weather_type_dk, 1, 1) AS INT) AS value, cancelled, dep_delay_min FROM f
  UNION ALL SELECT 'rain', CAST(substr(weather_type_dk, 2, 1) AS INT), cancelled, dep_delay_min FROM f
  UNION ALL SELECT 'snow', CAST(substr(weather_type_dk, 3, 1) AS INT), cancelled, dep_delay_min FROM f
  UNION ALL SELECT 'thunderstorm', CAST(substr(weather_type_dk, 4, 1) AS INT), cancelled, dep_delay_min FROM f
  UNION ALL SELECT 'drizzle', CAST(substr(weather_type_dk, 5, 1) AS INT), cancelled, dep_delay_min FROM f
  UNION ALL SELECT 'fog_mist', CAST(substr(weather_type_dk, 6, 1) AS INT), cancelled, dep_delay_min FROM f)
SELECT flag, value, count(*) AS facts, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate,
       avg(dep_delay_min) AS avg_delay
FROM p GROUP BY flag, value
"""

TEMPERATURE_BAND_DELAYS_SQL = f"""
SELECT CAST(floor(t / 5) * 5 AS INT) AS band, count(*) AS facts,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate,
       avg(dep_delay_min) AS avg_delay
FROM ({BUILD_FACT_DEPARTURE_SQL}) f GROUP BY CAST(floor(t / 5) * 5 AS INT)
"""

WET_WEATHER_DELAY_BY_AIRPORT_SQL = f"""
WITH f AS (
  SELECT *, substr(weather_type_dk, 2, 1) = '1' OR substr(weather_type_dk, 3, 1) = '1'
            OR substr(weather_type_dk, 4, 1) = '1' OR substr(weather_type_dk, 5, 1) = '1' AS wet
  FROM ({BUILD_FACT_DEPARTURE_SQL}) x)
SELECT airport_origin_dk, count(*) FILTER (WHERE wet) AS wet_facts, count(*) FILTER (WHERE NOT wet) AS dry_facts,
       avg(dep_delay_min) FILTER (WHERE wet) AS wet_avg_delay,
       avg(dep_delay_min) FILTER (WHERE NOT wet) AS dry_avg_delay,
       avg(dep_delay_min) FILTER (WHERE wet) - avg(dep_delay_min) FILTER (WHERE NOT wet) AS difference
FROM f GROUP BY airport_origin_dk
"""

AIRPORT_DAILY_DEPARTURES_SQL = f"""
SELECT origin_code, flight_scheduled_date, count(*) AS departures,
       count(*) FILTER (WHERE cancelled = 1) AS cancellations, avg(dep_delay_minutes) AS avg_delay,
       max(dep_delay_minutes) AS max_delay, count(*) FILTER (WHERE dep_delay_minutes >= 15) AS late_departures
FROM ({BUILD_FLIGHTS_SQL}) f GROUP BY origin_code, flight_scheduled_date
"""

AIRLINE_MONTHLY_ON_TIME_SQL = f"""
SELECT report_airline, CAST(date_trunc('month', flight_scheduled_date) AS DATE) AS month, count(*) AS flights,
       count(*) FILTER (WHERE cancelled <> 1 AND dep_delay_minutes IS NOT NULL AND dep_delay_minutes < 15) AS on_time,
       CAST(count(*) FILTER (WHERE cancelled <> 1 AND dep_delay_minutes IS NOT NULL AND dep_delay_minutes < 15) AS DOUBLE)
         / count(*) AS on_time_rate,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled
FROM ({BUILD_FLIGHTS_SQL}) f GROUP BY report_airline, CAST(date_trunc('month', flight_scheduled_date) AS DATE)
"""

WEATHER_DELAY_SHARE_BY_AIRLINE_SQL = f"""
SELECT report_airline, sum(dep_delay_minutes) AS delay_minutes, sum(weather_delay) AS weather_minutes,
       CASE WHEN sum(dep_delay_minutes) <> 0 THEN sum(weather_delay) / sum(dep_delay_minutes) END AS weather_share,
       count(*) FILTER (WHERE weather_delay > 0) AS flights_with_weather_delay
FROM ({BUILD_FLIGHTS_SQL}) f GROUP BY report_airline
"""

TOP_DELAYED_ROUTES_SQL = f"""
WITH r AS (
  SELECT origin_code, dest_code, count(*) AS flights, avg(dep_delay_minutes) AS avg_delay
  FROM ({BUILD_FLIGHTS_SQL}) f WHERE dep_delay_minutes IS NOT NULL
  GROUP BY origin_code, dest_code HAVING count(*) >= 30)
SELECT origin_code, dest_code, flights, avg_delay,
       CAST(row_number() OVER (ORDER BY avg_delay DESC, origin_code, dest_code) AS INT) AS rank
FROM r QUALIFY rank <= 20
"""

GUST_BAND_CANCELLATIONS_SQL = f"""
SELECT CAST(floor(max_gws / 5) * 5 AS INT) AS band, count(*) AS facts,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS cancel_rate,
       avg(dep_delay_min) AS avg_delay, avg(w_speed) AS avg_wind_speed
FROM ({BUILD_FACT_DEPARTURE_SQL}) f GROUP BY CAST(floor(max_gws / 5) * 5 AS INT)
"""

DEPARTURE_HOUR_PROFILE_SQL = f"""
WITH f AS (
  SELECT *, substr(weather_type_dk, 2, 1) = '1' OR substr(weather_type_dk, 3, 1) = '1'
            OR substr(weather_type_dk, 4, 1) = '1' OR substr(weather_type_dk, 5, 1) = '1' AS wet
  FROM ({BUILD_FACT_DEPARTURE_SQL}) x)
SELECT CAST(hour(flight_scheduled_ts) AS INT) AS hour, count(*) AS facts, count(*) FILTER (WHERE wet) AS wet_facts,
       CAST(count(*) FILTER (WHERE wet) AS DOUBLE) / count(*) AS wet_share,
       count(*) FILTER (WHERE substr(weather_type_dk, 6, 1) = '1') AS fog_facts,
       avg(dep_delay_min) AS avg_delay, count(*) FILTER (WHERE cancelled = 1) AS cancelled
FROM f GROUP BY CAST(hour(flight_scheduled_ts) AS INT)
"""

WAITED_OUT_WEATHER_SQL = f"""
WITH f AS ({BUILD_FACT_DEPARTURE_SQL}), h AS ({BUILD_AIRPORT_WEATHER_SQL})
SELECT f.weather_type_dk AS scheduled_weather, h.weather_type_dk AS actual_weather, count(*) AS departures,
       avg(f.dep_delay_min) AS avg_delay
FROM f JOIN h ON h.airport_dk = f.airport_origin_dk AND h.date_start <= f.flight_actual_time AND f.flight_actual_time < h.date_end
WHERE f.cancelled = 0 AND f.flight_actual_time > f.flight_scheduled_ts
GROUP BY f.weather_type_dk, h.weather_type_dk
"""
