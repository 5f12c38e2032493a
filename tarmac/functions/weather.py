"""Keyword classification of present and recent weather descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather flags in the order of the digits of the six-digit weather code, and
# the lower-case words whose presence (as a substring) sets each keyword flag.
# ``cold`` is set from temperature, not from words.
WEATHER_FLAGS = ("cold", "rain", "snow", "thunderstorm", "drizzle", "fog_mist")
FLAG_WORDS = {
    "rain": ("rain",),
    "snow": ("snow",),
    "thunderstorm": ("thunderstorm",),
    "drizzle": ("drizzle",),
    "fog_mist": ("fog", "mist"),
}


def keyword_flag(texts: list[Column], words: tuple[str, ...]) -> Column:
    """1 when any text, lower-cased, contains any word; 0 otherwise (null text matches nothing)."""
    hit = F.lit(False)
    for text in texts:
        lowered = F.lower(text)
        for word in words:
            hit = hit | F.coalesce(lowered.contains(word), F.lit(False))
    return F.when(hit, 1).otherwise(0).cast("smallint")


def weather_flags(temperature: Column, present: Column, recent: Column) -> dict[str, Column]:
    """The six weather flags as ``smallint`` columns, keyed by flag name.

    ``cold`` is 1 when the unrounded temperature is below zero.
    """
    flags = {"cold": F.when(temperature < 0, 1).otherwise(0).cast("smallint")}
    for name, words in FLAG_WORDS.items():
        flags[name] = keyword_flag([present, recent], words)
    return flags


def weather_code(flags: dict[str, Column]) -> Column:
    """Six-digit weather code: one digit per flag in ``WEATHER_FLAGS`` order."""
    return F.concat(*[flags[name].cast("string") for name in WEATHER_FLAGS])
