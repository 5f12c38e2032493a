"""Column expressions shared by the warehouse jobs. All are JVM-side Spark expressions."""

from tarmac.functions.timeparse import (
    OPEN_END,
    add_minutes,
    flight_day,
    hhmm_minutes,
    ntz_lit,
    round_half_away,
    scheduled_ts,
)
from tarmac.functions.weather import WEATHER_FLAGS, weather_flags, weather_code

__all__ = [
    "OPEN_END",
    "WEATHER_FLAGS",
    "add_minutes",
    "flight_day",
    "hhmm_minutes",
    "ntz_lit",
    "round_half_away",
    "scheduled_ts",
    "weather_code",
    "weather_flags",
]
