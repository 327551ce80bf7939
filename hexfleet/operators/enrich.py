"""Ping enrichment: grid cell, zone lookups, wall-clock parts and per-ping flags.

Enrichment is a narrow, map-only stage: the two covers are joined by cell id
and, while their size stays under a bound computed from the catalog, they are
broadcast so the ping scan is never shuffled.  Row count is preserved because
each cover is unique on ``cell``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import (
    DEFAULT_DETECTION,
    DEFAULT_GRID,
    DetectionConfig,
    ExecutionConfig,
    GridSpec,
    execution_config,
)
from hexfleet.functions.grid import add_cell
from hexfleet.functions.numeric import nan_to_null
from hexfleet.operators.zones import authorized_cells, cover_row_bound, restricted_cells

UNKNOWN_ZONE = "unknown"
NO_VIOLATION = ""


def assign_cells(points: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Add the grid ``cell`` of (latitude, longitude); NULL for a missing or invalid fix."""
    return add_cell(points, "latitude", "longitude", out="cell", grid=grid)


def classify_zones(pings: DataFrame, cover: DataFrame, broadcast: bool = True) -> DataFrame:
    """Look up the authorized zone of each ping's cell; ``zone_type`` is the label's prefix."""
    lookup = cover.select("cell", F.col("zone").alias("__auth_zone"))
    if broadcast:
        lookup = F.broadcast(lookup)
    joined = pings.join(lookup, "cell", "left")
    zone = F.coalesce(F.col("__auth_zone"), F.lit(UNKNOWN_ZONE))
    return (
        joined.withColumn("zone", zone)
        .withColumn("zone_type", F.substring_index(F.col("zone"), ":", 1))
        .drop("__auth_zone")
    )


def mark_restricted(pings: DataFrame, cover: DataFrame, broadcast: bool = True) -> DataFrame:
    """Look up the restricted zone of each ping's cell; '' when there is none."""
    lookup = cover.select("cell", F.col("zone").alias("__restricted_zone"))
    if broadcast:
        lookup = F.broadcast(lookup)
    joined = pings.join(lookup, "cell", "left")
    return joined.withColumn(
        "restricted_violation", F.coalesce(F.col("__restricted_zone"), F.lit(NO_VIOLATION))
    ).drop("__restricted_zone")


def add_time_parts(pings: DataFrame) -> DataFrame:
    """Add wall-clock ``hour`` and ``date`` of the device timestamp."""
    return pings.withColumn("hour", F.hour("timestamp")).withColumn("date", F.to_date("timestamp"))


ENRICHED_COLUMNS = [
    "truck_id",
    "timestamp",
    "latitude",
    "longitude",
    "speed_kmh",
    "cell",
    "zone",
    "zone_type",
    "restricted_violation",
    "hour",
    "date",
]


def enrich_pings(
    pings: DataFrame,
    catalog: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    config: DetectionConfig = DEFAULT_DETECTION,
    execution: ExecutionConfig | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cell, authorized zone, restricted zone, hour and date for every ping.

    One output row per input row, repeats included.  NaN speeds become NULL.
    ``keep`` names extra input columns (such as ``received_at``) to carry along.
    """
    execution = execution or execution_config(pings.sparkSession)
    use_broadcast = cover_row_bound(catalog, config) <= execution.broadcast_max_rows
    auth = authorized_cells(catalog, grid, config)
    restr = restricted_cells(catalog, grid, config)
    base = pings.withColumn("speed_kmh", nan_to_null(F.col("speed_kmh")))
    enriched = (
        assign_cells(base, grid)
        .transform(lambda df: classify_zones(df, auth, use_broadcast))
        .transform(lambda df: mark_restricted(df, restr, use_broadcast))
        .transform(add_time_parts)
    )
    return enriched.select(*ENRICHED_COLUMNS, *keep)


def off_hours(hour_col, config: DetectionConfig = DEFAULT_DETECTION):
    """Hours strictly before the shift start or strictly after the shift end."""
    return (hour_col < F.lit(config.work_start_hour)) | (hour_col > F.lit(config.work_end_hour))


def dwell(zone_col, speed_col, config: DetectionConfig = DEFAULT_DETECTION):
    """Slow ping outside authorized zones; false for a NULL or NaN speed."""
    return F.coalesce(
        (zone_col == F.lit(UNKNOWN_ZONE)) & ~F.isnan(speed_col) & (speed_col < F.lit(config.dwell_speed_kmh)),
        F.lit(False),
    )


def flag_pings(enriched: DataFrame, config: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """The three per-ping predicates behind the truck-day counts; never NULL."""
    return enriched.select(
        "truck_id",
        "timestamp",
        "zone",
        "restricted_violation",
        (F.col("restricted_violation") != F.lit(NO_VIOLATION)).alias("is_restricted"),
        F.coalesce(off_hours(F.col("hour"), config), F.lit(False)).alias("is_off_hours"),
        dwell(F.col("zone"), F.col("speed_kmh"), config).alias("is_dwell"),
    )
