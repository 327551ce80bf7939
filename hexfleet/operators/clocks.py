"""Repair of device clocks that fell back.

The week number of satellite time has ten bits, so a receiver can take a date for the
same day 1024 weeks earlier.  The server's own time tells how often that happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLBACK_DAYS = 7168
#: Device clocks show local time, this far ahead of UTC all year.
LOCAL_HOURS = 1


def repair_rolled_back_clocks(stored: DataFrame) -> DataFrame:
    """Every stored ping on its true date.

    A timestamp is moved ahead by the multiple of 1024 weeks that brings it nearest to
    the time of arrival, never back.  ``device_timestamp`` keeps what the device said,
    and ``repaired`` tells whether that changed.
    """
    period = ROLLBACK_DAYS * 86_400_000_000
    device = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("timestamp"))
    lag = F.unix_micros("received_at") + F.lit(LOCAL_HOURS * 3_600_000_000) - device
    times = F.greatest(F.lit(0), F.call_function("div", lag + F.lit(period // 2), F.lit(period)))
    moved = stored.withColumn("__days", (F.coalesce(times, F.lit(0)) * F.lit(ROLLBACK_DAYS)).cast("int"))
    return moved.select(
        "truck_id",
        (F.col("timestamp") + F.make_dt_interval(F.col("__days"))).alias("timestamp"),
        "latitude",
        "longitude",
        "speed_kmh",
        "received_at",
        F.col("timestamp").alias("device_timestamp"),
        (F.col("__days") > 0).alias("repaired"),
    )


def days_to_score_again(repaired: DataFrame) -> DataFrame:
    """The (truck_id, date) pairs that lose or gain a ping by the repair."""
    both = F.explode(F.array(F.to_date("device_timestamp"), F.to_date("timestamp"))).alias("date")
    return repaired.where("repaired").select("truck_id", both).distinct()
