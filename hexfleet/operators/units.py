"""Who sent a report: physical tracker units, and uploads beside stored pings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.functions.numeric import nan_to_null

REPORT = ["truck_id", "timestamp", "received_at"]
PING = ["truck_id", "timestamp", "latitude", "longitude", "speed_kmh"]


def add_unit(pings: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the ``unit_id`` that sent each ping: the least if several are named, null if none is."""
    return pings.join(messages.groupBy(*REPORT).agg(F.min("unit_id").alias("unit_id")), REPORT, "left")


def merge_reports(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Distinct pings of both sources; ``uploaded`` tells whether an upload holds the ping.

    A speed that is NaN counts as unknown, so it equals a missing one.
    """
    both = stored.select(*PING, F.lit(False).alias("uploaded")).unionByName(
        uploaded.select(*PING, F.lit(True).alias("uploaded"))
    )
    known = both.withColumn("speed_kmh", nan_to_null(F.col("speed_kmh")))
    return known.groupBy(*PING).agg(F.max("uploaded").alias("uploaded"))
