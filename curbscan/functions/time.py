"""Time-zone conversions that do not depend on the session time zone.

Instants are ``timestamp`` columns; wall times are ``timestamp_ntz`` columns.
Every conversion goes through epoch microseconds or ``convert_timezone`` so
that the result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbscan.settings import LOCAL_TZ


def epoch_ntz() -> Column:
    """The Unix epoch as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text."""
    return F.to_timestamp_ntz(F.lit(text))


def utc_wall_to_instant(wall: Column) -> Column:
    """Read a UTC wall time as the instant it names.

    Built from the date and the clock's parts: a difference of two wall times
    would be taken in the session's zone and jump with its daylight saving.
    """
    minutes = F.unix_date(F.to_date(wall)).cast("long") * 1440 + F.hour(wall) * 60 + F.minute(wall)
    seconds = F.date_part(F.lit("SECOND"), wall)
    return F.timestamp_micros(minutes * 60_000_000 + (seconds * 1_000_000).cast("long"))


def instant_to_utc_wall(instant: Column) -> Column:
    """The UTC wall time of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz())


def instant_to_local_wall(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """The wall time of an instant in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), instant_to_utc_wall(instant))


def local_wall_to_utc_wall(wall: Column, tz: str = LOCAL_TZ) -> Column:
    """UTC wall time of a ``tz`` wall time.

    In the repeated autumn hour the earlier instant is taken; a wall time in
    the spring gap is moved forward by the gap.
    """
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)


def local_wall_to_instant(wall: Column, tz: str = LOCAL_TZ) -> Column:
    """Read a ``tz`` wall time as an instant (earlier instant when ambiguous)."""
    return utc_wall_to_instant(local_wall_to_utc_wall(wall, tz))


def wall_date(wall: Column) -> Column:
    """Calendar date of a wall time."""
    return F.to_date(wall)


def wall_hour(wall: Column) -> Column:
    """Hour 0-23 of a wall time."""
    return F.hour(wall).cast("int")


def micros(instant: Column) -> Column:
    """Epoch microseconds of an instant."""
    return F.unix_micros(instant)
