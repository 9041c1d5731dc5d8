"""Column builders used across the jobs."""

from fleetlake.functions.clock import (
    local_wall_clock_minutes,
    ntz_minutes,
    seconds_between,
    utc_hour_start,
    utc_wall_clock,
)
from fleetlake.functions.parsing import decimal_text, feed_time, integer_text

__all__ = [
    "decimal_text", "feed_time", "integer_text", "local_wall_clock_minutes",
    "ntz_minutes", "seconds_between",
    "utc_hour_start", "utc_wall_clock",
]
