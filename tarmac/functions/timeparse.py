"""Reading delivered date and time text, and wall-clock arithmetic.

Event times are local wall-clock values without a zone, so everything here
works on ``timestamp_ntz`` and day-time intervals: no session time zone or
daylight-saving rule can shift a departure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an interval that is still open.
OPEN_END = dt.datetime(3000, 1, 1)

# Month/day/year with one- or two-digit month and day, e.g. 1/5/2024 or 01/05/2024.
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Scheduled departure clock text: one to four digits, read as left-padded HHMM.
_HHMM = r"^[0-9]{1,4}$"


def ntz_lit(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal that no session time zone can shift."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def flight_day(flight_date: Column | str) -> Column:
    """Date part of a delivered flight date, or null when it cannot be read.

    Only the text before the first space counts, so ``1/5/2024 12:00:00 AM``
    and ``1/5/2024`` are the same day. Impossible dates such as 2/30/2024 give null.
    """
    head = F.substring_index(F.col(flight_date) if isinstance(flight_date, str) else flight_date, " ", 1)
    return F.when(head.rlike(_MDY), F.try_to_date(head, "M/d/yyyy"))


def hhmm_minutes(hhmm: Column | str) -> Column:
    """Minutes after midnight of an ``HHMM`` clock text, or null when unreadable.

    One to four digits are left-padded (``930`` is 09:30); hours 00-23 and
    minutes 00-59 are valid, and ``2400`` is the next midnight (1440).
    """
    text = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    padded = F.lpad(text, 4, "0")
    hours = F.substring(padded, 1, 2).try_cast("int")
    minutes = F.substring(padded, 3, 2).try_cast("int")
    valid = text.rlike(_HHMM) & (((hours <= 23) & (minutes <= 59)) | (padded == F.lit("2400")))
    return F.when(valid, hours * 60 + minutes)


def add_minutes(ts: Column, minutes: Column) -> Column:
    """Wall-clock ``ts + minutes``; null when either side is null."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"), F.lit(0))


def scheduled_ts(day: Column, clock_minutes: Column) -> Column:
    """Scheduled departure: local midnight of ``day`` plus ``clock_minutes``."""
    return add_minutes(day.cast("timestamp_ntz"), clock_minutes)


def round_half_away(value: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero, as an int.

    A bare cast would truncate; decimal ``round`` rounds half up in magnitude.
    """
    return F.round(value, 0).cast("int")
