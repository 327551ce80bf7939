"""Where and when the fleet is active: per zone, per hour and per grid cell.

All reports are grouped aggregates of enriched pings.  Exact distinct counts use
``count(DISTINCT ...)``; the approximate heatmap uses HyperLogLog++ sketches,
which merge across partitions in constant memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig
from hexfleet.operators.enrich import UNKNOWN_ZONE

KEY = ["truck_id", "date"]


def _slow(config: DetectionConfig):
    speed = F.col("speed_kmh")
    return speed.isNotNull() & ~F.isnan(speed) & (speed < F.lit(config.dwell_speed_kmh))


def _moving(config: DetectionConfig):
    speed = F.col("speed_kmh")
    return speed.isNotNull() & ~F.isnan(speed) & (speed >= F.lit(config.dwell_speed_kmh))


def site_visit_counts(enriched: DataFrame, config: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Per authorized zone and date: pings, trucks, first and last presence, stopped pings."""
    return (
        enriched.where(F.col("zone") != F.lit(UNKNOWN_ZONE))
        .groupBy("zone", "date")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_distinct("truck_id").alias("trucks"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count_if(_slow(config)).alias("stopped_pings"),
        )
    )


def hourly_activity_profile(enriched: DataFrame, config: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Per zone type and hour of day: pings, moving pings, trucks and truck-days."""
    return enriched.groupBy("zone_type", "hour").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(_moving(config)).alias("moving_pings"),
        F.count_distinct("truck_id").alias("trucks"),
        F.count_distinct("truck_id", "date").alias("truck_days"),
    )


def cell_heatmap(enriched: DataFrame, config: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Per grid cell: pings, distinct trucks, slow pings and the cell's zone labels."""
    # A cell's labels are functions of the cell, so they are grouping keys rather
    # than aggregates; that keeps the aggregation on the hash path.
    return (
        enriched.where(F.col("cell").isNotNull())
        .groupBy("cell", "zone", "restricted_violation")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_distinct("truck_id").alias("trucks"),
            F.count_if(_slow(config)).alias("slow_pings"),
        )
        .select("cell", "pings", "trucks", "slow_pings", "zone", "restricted_violation")
    )


def approx_cell_truck_counts(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per grid cell: exact pings and a HyperLogLog++ estimate of distinct trucks,
    clamped to [1, pings]."""
    agg = (
        enriched.where(F.col("cell").isNotNull())
        .groupBy("cell")
        .agg(F.count(F.lit(1)).alias("pings"), F.approx_count_distinct("truck_id", rsd).alias("__est"))
    )
    return agg.select(
        "cell", "pings", F.greatest(F.lit(1), F.least(F.col("__est"), F.col("pings"))).cast("bigint").alias("trucks_est")
    )


def approx_speed_quantiles(pings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per truck-day: the count of known speeds and p50 / p90 estimates from a
    mergeable quantile summary (rank error at most 1/accuracy of n)."""
    speed = F.col("speed_kmh")
    known = F.when(speed.isNotNull() & ~F.isnan(speed), speed)
    dated = pings if "date" in pings.columns else pings.withColumn("date", F.to_date("timestamp"))
    agg = dated.groupBy(*KEY).agg(
        F.count(known).alias("n_speeds"), F.percentile_approx(known, [0.5, 0.9], accuracy).alias("__q")
    )
    return agg.select(
        *KEY,
        "n_speeds",
        F.when(F.col("n_speeds") > 0, F.col("__q")[0]).alias("speed_p50"),
        F.when(F.col("n_speeds") > 0, F.col("__q")[1]).alias("speed_p90"),
    )
