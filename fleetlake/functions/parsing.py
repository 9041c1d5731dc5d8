"""Strict text-to-value parsing that yields NULL instead of failing under ANSI mode.

The feed delivers every number and time as text. Spark's own casts are more
lenient than the feed formats allow (they accept exponents, ``Infinity`` or a
fractional part on integers), so each parser first checks the exact shape
with a regular expression and only then casts with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed time: 'yyyyMMdd HH:mm', nothing before or after.
FEED_TIME_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"
# Base-10 integer: optional blanks, optional sign, digits (leading zeros allowed).
INTEGER_TEXT_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
# Plain decimal number: optional blanks and sign, digits with an optional
# fraction, no exponent.
DECIMAL_TEXT_PATTERN = r"^[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \t]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_time(text: Column | str) -> Column:
    """Parse 'yyyyMMdd HH:mm' as a zone-less clock time (TIMESTAMP_NTZ).

    Impossible dates, hour 24 and minute 60 give NULL. The value is rewritten
    to ISO text and cast to TIMESTAMP_NTZ, so a time inside a skipped
    daylight-saving hour stays exactly as written.
    """
    t = _col(text)
    iso = F.regexp_replace(t, FEED_TIME_PATTERN, "$1-$2-$3T$4:$5:00")
    return F.when(t.rlike(FEED_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def integer_text(text: Column | str) -> Column:
    """Base-10 integer text to INT; NULL when not an integer or outside INT."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), F.trim(t).try_cast("int"))


def decimal_text(text: Column | str) -> Column:
    """Plain decimal text to DOUBLE; NULL for NULL, empty or any other text."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), F.trim(t).try_cast("double"))
