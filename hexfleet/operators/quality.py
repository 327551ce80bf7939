"""Data quality of the ping store: repeats, bad positions and speeds, late arrivals.

Trackers re-send reports, lose fixes, swap coordinates and roll their clocks
back; these reports size each problem per day, and :func:`dedup_pings` publishes
a clean store with one row per distinct report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.functions.grid import valid_position
from hexfleet.functions.timeparts import arrival_delay_seconds

REPORT_COLUMNS = ["truck_id", "timestamp", "latitude", "longitude", "speed_kmh"]
LATE_SECONDS = 86400

# Arrival-delay bands: (label, upper bound in seconds, exclusive).
DELAY_BANDS = [
    ("under_1m", 60),
    ("1m_to_1h", 3600),
    ("1h_to_24h", 86400),
    ("1d_to_7d", 604800),
]
LAST_BAND = "over_7d"


def dedup_pings(stored_pings: DataFrame) -> DataFrame:
    """One row per distinct report, with the earliest ``received_at`` and the number
    of ``copies``; invalid positions and NaN speeds become NULL.

    Grouping treats NaN as equal to NaN and NULL as equal to NULL, so re-sent rows
    collapse however their missing values are encoded.  Partial aggregation
    removes most repeats before the shuffle.
    """
    reports = stored_pings.groupBy(*REPORT_COLUMNS).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies")
    )
    ok = valid_position(F.col("latitude"), F.col("longitude"))
    return reports.select(
        "truck_id",
        "timestamp",
        F.when(ok, F.col("latitude")).alias("latitude"),
        F.when(ok, F.col("longitude")).alias("longitude"),
        F.when(~F.isnan("speed_kmh"), F.col("speed_kmh")).alias("speed_kmh"),
        "received_at",
        "copies",
    )


def ping_quality_report(stored_pings: DataFrame) -> DataFrame:
    """Per date of the device clock: pings, repeated rows, missing, out-of-range and
    (0, 0) positions, bad speeds and rows stored over a day late."""
    lat, lon, speed = F.col("latitude"), F.col("longitude"), F.col("speed_kmh")
    flagged = stored_pings.select(
        F.to_date("timestamp").alias("date"),
        *REPORT_COLUMNS,
        "received_at",
        (lat.isNull() | lon.isNull()).alias("null_position"),
        (~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)).alias("out_of_range"),
        ((lat == 0.0) & (lon == 0.0)).alias("zero_position"),
        (speed.isNull() | F.isnan(speed) | (speed < 0)).alias("bad_speed"),
        (arrival_delay_seconds(F.col("received_at"), F.col("timestamp")) > F.lit(LATE_SECONDS)).alias("late"),
    )
    # Identical rows share every flag, so counting per distinct row first keeps
    # one aggregate for both the flag counts and the repeat count.
    distinct_rows = flagged.groupBy(
        "date", *REPORT_COLUMNS, "received_at", "null_position", "out_of_range", "zero_position", "bad_speed", "late"
    ).agg(F.count(F.lit(1)).alias("n"))

    def weighted(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).cast("bigint")

    return distinct_rows.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("pings"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        weighted("null_position").alias("null_position"),
        weighted("out_of_range").alias("out_of_range"),
        weighted("zero_position").alias("zero_position"),
        weighted("bad_speed").alias("bad_speed"),
        weighted("late").alias("late_rows"),
    )


def delay_band(delay):
    expr = F.when(delay < F.lit(DELAY_BANDS[0][1]), F.lit(DELAY_BANDS[0][0]))
    for label, upper in DELAY_BANDS[1:]:
        expr = expr.when(delay < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(LAST_BAND))


def late_ping_report(stored_pings: DataFrame) -> DataFrame:
    """Per date and arrival-delay band: pings and the largest delay in seconds."""
    delayed = stored_pings.select(
        F.to_date("timestamp").alias("date"),
        arrival_delay_seconds(F.col("received_at"), F.col("timestamp")).alias("delay"),
    )
    return delayed.groupBy("date", delay_band(F.col("delay")).alias("band")).agg(
        F.count(F.lit(1)).alias("pings"), F.max("delay").cast("double").alias("max_delay_s")
    )
