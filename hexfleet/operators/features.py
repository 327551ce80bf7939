"""Truck-day features: the eight measures the scoring reads.

One hash aggregation keyed by (truck_id, date).  All measures are algebraic or
small sets, so Spark combines partial aggregates on the map side and a busy
tracker id is reduced before the shuffle instead of after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig
from hexfleet.functions.numeric import exact_mean_1dp
from hexfleet.operators.enrich import NO_VIOLATION, dwell, off_hours

KEY = ["truck_id", "date"]

FEATURE_COLUMNS = [
    "n_pings",
    "restricted_zone_hit",
    "restricted_ping_count",
    "off_hours_pings",
    "dwell_unknown_pings",
    "unique_cells_visited",
    "unique_zones_visited",
    "avg_speed",
]


def truck_day_features(
    enriched: DataFrame,
    config: DetectionConfig = DEFAULT_DETECTION,
    split_by: tuple[str, ...] = (),
    also: tuple[Column, ...] = (),
) -> DataFrame:
    """Per (truck_id, date): ping count, restricted, off-hours and dwell counts,
    distinct cells and zones, and the mean speed to one decimal.

    ``split_by`` names columns that divide a truck-day further, and ``also``
    gives aggregates to add to the eight measures.
    """
    restricted = F.col("restricted_violation") != F.lit(NO_VIOLATION)
    return enriched.groupBy(*KEY, *split_by).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.max(F.when(restricted, F.col("restricted_violation"))).alias("restricted_zone_hit"),
        F.count_if(restricted).alias("restricted_ping_count"),
        F.count_if(F.coalesce(off_hours(F.col("hour"), config), F.lit(False))).alias("off_hours_pings"),
        F.count_if(dwell(F.col("zone"), F.col("speed_kmh"), config)).alias("dwell_unknown_pings"),
        F.size(F.collect_set("cell")).cast("bigint").alias("unique_cells_visited"),
        F.size(F.collect_set("zone")).cast("bigint").alias("unique_zones_visited"),
        exact_mean_1dp(F.col("speed_kmh")).alias("avg_speed"),
        *also,
    )
