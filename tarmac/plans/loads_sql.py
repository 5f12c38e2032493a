"""Equivalent SQL (DuckDB dialect) for the guarded loads and the withdrawal of a load."""

from tarmac.plans.mart_sql import BUILD_FACT_DEPARTURE_SQL
from tarmac.plans.staging_sql import FLIGHT_TIE_BREAK

STRICT_FLIGHT_LOADS_SQL = f"""
WITH batch AS (
  SELECT *, list_filter([
    CASE WHEN cancellation_code NOT IN ('A', 'B', 'C', 'D') THEN 'cancellation_code_domain' END,
    CASE WHEN length(crs_dep_time) > 10 THEN 'crs_dep_time_length' END,
    CASE WHEN length(dest) > 3 THEN 'dest_length' END,
    CASE WHEN month NOT BETWEEN 1 AND 12 THEN 'month_range' END,
    CASE WHEN year IS NULL OR quarter IS NULL OR month IS NULL OR flight_date IS NULL OR reporting_airline IS NULL
      OR flight_number IS NULL OR origin IS NULL OR dest IS NULL OR cancelled IS NULL OR crs_dep_time IS NULL
      OR distance IS NULL THEN 'not_null' END,
    CASE WHEN length(origin) > 3 THEN 'origin_length' END,
    CASE WHEN quarter NOT IN (1, 2, 3, 4) THEN 'quarter_domain' END,
    CASE WHEN length(tail_number) > 15 THEN 'tail_length' END], lambda x: x IS NOT NULL) AS broken
  FROM flight_landing
  QUALIFY row_number() OVER (
    PARTITION BY loaded_ts, flight_date, flight_number, origin, dest, crs_dep_time
    ORDER BY source_file DESC, source_line DESC, {FLIGHT_TIE_BREAK}) = 1),
loads AS (
  SELECT loaded_ts, count(*) AS batch_rows, count(*) FILTER (WHERE len(broken) > 0) AS bad_rows,
         array_to_string(list_sort(list_distinct(flatten(list(broken)))), ', ') AS broken_rules
  FROM batch GROUP BY loaded_ts),
final AS (
  SELECT max(loaded_ts) AS loaded_ts
  FROM batch JOIN loads USING (loaded_ts) WHERE bad_rows = 0
  GROUP BY flight_date, flight_number, origin, dest, crs_dep_time)
SELECT loaded_ts, batch_rows, bad_rows, broken_rules, bad_rows > 0 AS refused,
       (SELECT count(*) FROM final f WHERE f.loaded_ts = l.loaded_ts) AS current_rows
FROM loads l
"""

# The facts are built twice, from all flight rows and from those of the other loads.
_REST_SQL = BUILD_FACT_DEPARTURE_SQL.replace(
    "FROM flight_landing\nWHERE", "FROM flight_landing\nWHERE loaded_ts <> (SELECT max(loaded_ts) FROM load_markers WHERE job = 'stage_flights') AND"
)
WITHDRAW_FLIGHT_LOAD_SQL = f"""
WITH o AS ({BUILD_FACT_DEPARTURE_SQL}), n AS ({_REST_SQL})
SELECT CASE WHEN n.author IS NULL THEN 'removed' WHEN o.author IS NULL THEN 'added' ELSE 'updated' END AS action,
       {", ".join(f"CASE WHEN n.author IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in (
           "airport_origin_dk", "airport_destination_dk", "flight_scheduled_ts", "flight_number", "weather_type_dk", "t",
           "max_gws", "w_speed", "tail_number", "airline", "dep_delay_min", "cancelled"))}
FROM o FULL JOIN n ON o.flight_scheduled_ts = n.flight_scheduled_ts AND o.flight_number = n.flight_number
  AND o.airport_origin_dk = n.airport_origin_dk
  AND coalesce(o.airport_destination_dk, -1) = coalesce(n.airport_destination_dk, -1)
WHERE n.author IS NULL OR o.author IS NULL OR
  {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in (
      "weather_type_dk", "flight_actual_time", "distance", "tail_number", "airline", "dep_delay_min", "cancelled",
      "cancellation_code", "t", "max_gws", "w_speed", "air_time"))}
"""
