"""Calendar keys computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(whole_periods(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def whole_periods(micros: Column, length: int) -> Column:
    """How many whole periods of ``length`` microseconds have passed; exact for any timestamp.

    The remainder is taken off first, since large counts lose their last digits as doubles.
    """
    return ((micros - F.pmod(micros, F.lit(length))) / length).cast("bigint")


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def month_start(day: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")
