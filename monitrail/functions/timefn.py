"""Time column expressions.

All expressions work on instants (``TIMESTAMP``) and do not depend on the session time zone:
wall-clock views are taken explicitly with ``convert_timezone`` from the session zone, so a job
renders the same text whether the session runs in UTC or not.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Text form of an instant in exports, pointers and page names: milliseconds and a UTC offset.
TS_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
TS_PARSE_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS xxx"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_lit(value: datetime) -> Column:
    """A timestamp literal; naive datetimes are read as UTC."""
    if value.tzinfo is None:
        return F.lit(value.isoformat() + "Z").cast("timestamp")
    return F.lit(value.isoformat()).cast("timestamp")


def wall_clock(col: Column | str, tz: str | Column = "UTC") -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of an instant in ``tz``."""
    micros = F.unix_micros(_c(col))
    days = F.floor(micros / MICROS_PER_DAY).cast("int")
    seconds = (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)
    return utc if isinstance(tz, str) and tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz) if isinstance(tz, str) else tz, utc)


def from_wall_clock(col: Column | str, tz: str | Column = "UTC") -> Column:
    """Instant whose wall-clock time in ``tz`` is ``col``.

    A wall-clock time that occurs twice takes the earlier instant; one inside a spring gap moves
    forward by the length of the gap.
    """
    tz_col = F.lit(tz) if isinstance(tz, str) else tz
    utc = F.convert_timezone(tz_col, F.lit("UTC"), _c(col))
    parts = [F.extract(F.lit(p), utc) for p in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")]
    return F.make_timestamp(*parts, F.lit("UTC"))


def format_ts(col: Column | str) -> Column:
    """Instant as ``yyyy-MM-dd HH:mm:ss.SSS +00:00`` in UTC."""
    return F.concat(F.date_format(wall_clock(col), TS_TEXT_PATTERN), F.lit(" +00:00"))


def parse_ts(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS +hh:mm`` text to an instant; unparsable text gives NULL."""
    return F.try_to_timestamp(F.trim(_c(col)), F.lit(TS_PARSE_PATTERN))


def add_hours(col: Column | str, hours: int) -> Column:
    """Instant plus an exact number of hours."""
    return F.timestamp_micros(F.unix_micros(_c(col)) + F.lit(hours * MICROS_PER_HOUR))


def shift_days(col: Column | str, days: Column | str) -> Column:
    """Instant plus a whole number of 24-hour days (no calendar or daylight rules)."""
    return F.timestamp_micros(F.unix_micros(_c(col)) + _c(days).cast("long") * F.lit(MICROS_PER_DAY))


def months_before(value: datetime, months: int) -> Column:
    """Calendar months before an instant; month ends clamp (31 March - 1 month = 28 February)."""
    year, month = divmod(value.year * 12 + value.month - 1 - months, 12)
    return ts_lit(value.replace(year=year, month=month + 1, day=min(value.day, monthrange(year, month + 1)[1])))


def grid_start(col: Column | str, hours: int) -> Column:
    """Start of the fixed ``hours``-long window containing the instant, aligned to the epoch."""
    width = hours * MICROS_PER_HOUR
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(F.floor(micros / F.lit(width)).cast("long") * F.lit(width))


def grid_index(col: Column | str, hours: int) -> Column:
    """Number of the fixed ``hours``-long window containing the instant, counted from the epoch."""
    return F.floor(F.unix_micros(_c(col)) / F.lit(hours * MICROS_PER_HOUR)).cast("long")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed hours between two instants, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed minutes between two instants, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(60_000_000.0)


def local_window_end(col: Column | str, hours: int, tz: str) -> Column:
    """End of a query window that adds ``hours`` of wall-clock time in ``tz``.

    Across a daylight-saving change the window lasts one hour less or more in real time.
    """
    local_end = wall_clock(col, tz) + F.make_dt_interval(F.lit(0), F.lit(hours))
    return from_wall_clock(local_end, tz)


def utc_day(col: Column | str) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(wall_clock(col))
