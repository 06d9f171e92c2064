"""Calendar arithmetic on zone-less timestamps.

Spark's interval functions convert ``timestamp_ntz`` through the session time
zone, which moves times that fall in a skipped daylight-saving hour. These
expressions work on the calendar fields instead, so results never depend on the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names in the order of dayofweek(): 1 = Sunday ... 7 = Saturday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_index(ts: Column | str) -> Column:
    """Minutes since 1970-01-01 00:00 of the minute holding ``ts`` (seconds dropped)."""
    t = _col(ts)
    return (F.unix_date(t.cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)).cast("long")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, fractions dropped."""
    t = _col(ts)
    return (F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600
            + F.minute(t) * 60 + F.floor(F.second(t))).cast("long")


def lead_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:00 is 1); may be negative."""
    return minute_index(end) - minute_index(start)


def minute_field(start: Column | str, end: Column | str) -> Column:
    """Minute field of the elapsed time: floor(seconds / 60) modulo 60, never negative."""
    elapsed = epoch_seconds(end) - epoch_seconds(start)
    return F.pmod(F.floor(elapsed / 60), F.lit(60)).cast("long")


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name of a date."""
    d = _col(day)
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(d)))


def sunday_week_of_year(day: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday and 1 January always in week 1."""
    d = _col(day)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def weeks_from(day: Column | str, anchor: str) -> Column:
    """One-week periods counted from ``anchor`` (week 1 is the anchor and the six days after)."""
    return (F.floor(F.datediff(_col(day), F.lit(anchor).cast("date")) / 7) + 1).cast("int")


def monday_on_or_before(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
