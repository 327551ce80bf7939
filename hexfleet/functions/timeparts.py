"""Wall-clock time helpers.

Device timestamps are zone-free local wall-clock values (TIMESTAMP_NTZ), while the
server's ``received_at`` is an instant.  Keeping the device clock zone-free means
the session time zone can never move a ping across an hour or a day boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local wall-clock time of the fleet is one hour ahead of UTC.
LOCAL_UTC_OFFSET_SECONDS = 3600


def wall_clock_seconds(ts_ntz: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock timestamp, ignoring zones."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)


def local_instant_seconds(ts_ntz: Column, utc_offset_seconds: int = LOCAL_UTC_OFFSET_SECONDS) -> Column:
    """Epoch seconds of a local wall-clock timestamp read at a fixed UTC offset."""
    return wall_clock_seconds(ts_ntz) - F.lit(utc_offset_seconds)


def arrival_delay_seconds(received_at: Column, ts_ntz: Column) -> Column:
    """Seconds between the fix (local time) and the server storing it."""
    return F.unix_micros(received_at) / F.lit(1e6) - local_instant_seconds(ts_ntz)


def seconds_of_day(ts_ntz: Column) -> Column:
    """Seconds since local midnight."""
    return F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60 + F.floor(F.second(ts_ntz))


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes as a double, with sub-second precision."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return micros.cast("double") / F.lit(60e6)
