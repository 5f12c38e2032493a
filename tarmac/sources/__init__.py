"""Where rows come from: landing tables and delivered CSV lines."""

from tarmac.sources.tables import read_table
from tarmac.sources.schemas import (
    FLIGHT_CSV_FIELDS,
    FLIGHT_KEY,
    FLIGHT_LANDING_COLUMNS,
    WEATHER_CSV_FIELDS,
    WEATHER_KEY,
    WEATHER_LANDING_COLUMNS,
)

__all__ = [
    "FLIGHT_CSV_FIELDS",
    "FLIGHT_KEY",
    "FLIGHT_LANDING_COLUMNS",
    "WEATHER_CSV_FIELDS",
    "WEATHER_KEY",
    "WEATHER_LANDING_COLUMNS",
    "read_table",
]
