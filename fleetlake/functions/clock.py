"""Clock helpers that do not depend on the session time zone.

Poll times (``requested_at``) are instants; landing slots and folder names use
their UTC wall clock. Feed times are a zone-less local clock. Everything here
works from epoch seconds or on TIMESTAMP_NTZ values, so the result is the same
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def utc_wall_clock(instant: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ, whole seconds)."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _epoch_ntz())


def utc_hour_start(instant: Column) -> Column:
    """The start of the UTC hour containing an instant, as an instant (TIMESTAMP)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def local_wall_clock_minutes(instant: Column, zone: str) -> Column:
    """Minutes since 1970-01-01 00:00 on the wall clock of ``zone`` at that instant.

    ``from_utc_timestamp`` shifts the epoch value by the zone's offset in force
    at the instant (daylight saving included), independent of the session zone.
    """
    shifted = F.from_utc_timestamp(instant, zone)
    return F.floor(F.unix_seconds(shifted) / 60)


def feed_clock(instant: Column, zone: str = "America/Chicago") -> Column:
    """An instant (TIMESTAMP) as the wall-clock time of the feed (TIMESTAMP_NTZ, whole seconds)."""
    return utc_wall_clock(F.from_utc_timestamp(instant, zone))


def ntz_minutes(clock: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a zone-less clock time."""
    return F.timestamp_diff("MINUTE", _epoch_ntz(), clock)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (BIGINT), NULL if either is NULL."""
    return F.timestamp_diff("SECOND", earlier, later)


def ntz_text(clock: Column, with_time: bool = True) -> Column:
    """'yyyy-MM-ddTHH:mm' (or 'yyyy-MM-dd') of a zone-less time or a date.

    Built from the date parts, which Spark reads without any zone; formatting
    functions would first cast the value through the session time zone and
    move times that fall in a skipped daylight-saving hour.
    """
    if not with_time:
        return F.format_string("%04d-%02d-%02d", F.year(clock), F.month(clock), F.dayofmonth(clock))
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d", F.year(clock), F.month(clock), F.dayofmonth(clock), F.hour(clock), F.minute(clock)
    )
