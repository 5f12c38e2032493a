"""Column layouts of the landing feeds.

Each CSV field is ``(name, spark type, max text length or None)``, in the
order the delivered files carry them. The landing tables hold the same
business columns plus ``loaded_ts`` and the lineage columns
``source_file`` and ``source_line``.
"""

from __future__ import annotations

# Flight report files: 17 comma-separated fields, in file order.
FLIGHT_CSV_FIELDS: tuple[tuple[str, str, int | None], ...] = (
    ("year", "int", None),
    ("quarter", "int", None),
    ("month", "int", None),
    ("flight_date", "string", 50),
    ("reporting_airline", "string", 10),
    ("tail_number", "string", 15),
    ("flight_number", "int", None),
    ("origin", "string", 3),
    ("dest", "string", 3),
    ("crs_dep_time", "string", 10),
    ("dep_time", "string", 10),
    ("dep_delay_minutes", "decimal(6,2)", None),
    ("cancelled", "decimal(3,2)", None),
    ("cancellation_code", "string", 1),
    ("air_time", "decimal(5,2)", None),
    ("distance", "decimal(6,2)", None),
    ("weather_delay", "decimal(6,2)", None),
)
FLIGHT_REQUIRED = (
    "year", "quarter", "month", "flight_date", "reporting_airline", "flight_number",
    "origin", "dest", "cancelled", "crs_dep_time", "distance",
)

# Flight landing and staging business columns, in table order.
FLIGHT_LANDING_COLUMNS = (
    "year", "quarter", "month", "flight_date", "reporting_airline", "tail_number",
    "flight_number", "origin", "dest", "dep_delay_minutes", "cancelled",
    "cancellation_code", "dep_time", "air_time", "crs_dep_time", "distance", "weather_delay",
)
# Staging key of a flight, compared exactly as delivered text.
FLIGHT_KEY = ("flight_date", "flight_number", "origin", "dest", "crs_dep_time")

# Weather report files: 13 semicolon-separated fields, in file order; the
# station comes from the file name.
WEATHER_CSV_FIELDS: tuple[tuple[str, str, int | None], ...] = (
    ("local_datetime", "timestamp_ntz", None),
    ("t_air_temperature", "decimal(3,1)", None),
    ("p0_sea_lvl", "decimal(4,1)", None),
    ("p_station_lvl", "decimal(4,1)", None),
    ("u_humidity", "int", None),
    ("dd_wind_direction", "string", 100),
    ("ff_wind_speed", "int", None),
    ("ff10_max_gust_value", "int", None),
    ("ww_present", "string", 100),
    ("ww_recent", "string", 50),
    ("c_total_clouds", "string", 200),
    ("vv_horizontal_visibility", "decimal(3,1)", None),
    ("td_temperature_dewpoint", "decimal(3,1)", None),
)
WEATHER_REQUIRED = ("local_datetime", "t_air_temperature")

WEATHER_LANDING_COLUMNS = ("icao_code",) + tuple(name for name, _, _ in WEATHER_CSV_FIELDS)
WEATHER_KEY = ("icao_code", "local_datetime")

# Order that picks the latest delivered version of a landing row.
LOAD_ORDER = ("loaded_ts", "source_file", "source_line")
