"""Movement per truck-day: distance, impossible jumps, shift bounds, centres, tracks.

Distances and jumps need consecutive fixes, which come from the block-stitched
pairs of :mod:`hexfleet.operators.sequence`; everything else is a plain grouped
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig, ExecutionConfig
from hexfleet.functions.geo import haversine_km
from hexfleet.functions.grid import valid_position
from hexfleet.functions.timeparts import minutes_between
from hexfleet.operators.sequence import block_width, consecutive_pairs

KEY = ["truck_id", "date"]
TRACK_ORDER = ["timestamp", "latitude", "longitude"]


def with_date(pings: DataFrame) -> DataFrame:
    """Add the wall-clock ``date`` of the device timestamp when it is missing."""
    return pings if "date" in pings.columns else pings.withColumn("date", F.to_date("timestamp"))


def fix_pairs(pings: DataFrame, execution: ExecutionConfig | None = None) -> DataFrame:
    """Consecutive valid fixes per truck-day with their great-circle distance ``km``
    and time gap ``gap_s`` in seconds."""
    fixes = with_date(pings).where(valid_position(F.col("latitude"), F.col("longitude")))
    pairs = consecutive_pairs(fixes, KEY, TRACK_ORDER, block_seconds=block_width(execution))
    return pairs.select(
        *KEY,
        haversine_km(F.col("prev.latitude"), F.col("prev.longitude"), F.col("cur.latitude"), F.col("cur.longitude"))
        .alias("km"),
        (F.timestamp_diff("MICROSECOND", F.col("prev.timestamp"), F.col("cur.timestamp")) / F.lit(1e6)).alias("gap_s"),
    )


def truck_day_distance(
    pings: DataFrame,
    config: DetectionConfig = DEFAULT_DETECTION,
    execution: ExecutionConfig | None = None,
) -> DataFrame:
    """Distance between consecutive valid fixes, and moving and stopped ping counts."""
    dated = with_date(pings)
    speed = F.col("speed_kmh")
    known = speed.isNotNull() & ~F.isnan(speed)
    counts = dated.groupBy(*KEY).agg(
        F.count_if(known & (speed >= F.lit(config.dwell_speed_kmh))).alias("moving_pings"),
        F.count_if(known & (speed < F.lit(config.dwell_speed_kmh))).alias("stopped_pings"),
    )
    dist = fix_pairs(dated, execution).groupBy(*KEY).agg(F.sum("km").alias("distance_km"))
    return counts.join(dist, KEY, "left").select(
        *KEY, F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"), "moving_pings", "stopped_pings"
    )


def implied_speed_violations(
    pings: DataFrame, max_kmh: float = 200.0, execution: ExecutionConfig | None = None
) -> DataFrame:
    """Per truck-day: consecutive fix pairs, physically impossible jumps and the largest jump."""
    pairs = fix_pairs(pings, execution)
    gap_h = F.col("gap_s") / F.lit(3600.0)
    jump = (F.col("km") > 0) & ((F.col("gap_s") == 0) | (F.col("km") / gap_h > F.lit(max_kmh)))
    return pairs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(jump).alias("jumps"),
        F.max(F.when(jump, F.col("km"))).alias("max_jump_km"),
    )


def shift_bounds(pings: DataFrame, config: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """First and last ping, span in minutes, and pings inside and outside work hours."""
    hour = F.hour("timestamp")
    work = (hour >= F.lit(config.work_start_hour)) & (hour <= F.lit(config.work_end_hour))
    agg = with_date(pings).groupBy(*KEY).agg(
        F.min("timestamp").alias("first_ping"),
        F.max("timestamp").alias("last_ping"),
        F.count_if(work).alias("work_pings"),
        F.count_if(~work).alias("off_hours_pings"),
    )
    return agg.select(
        *KEY,
        "first_ping",
        "last_ping",
        minutes_between(F.col("first_ping"), F.col("last_ping")).alias("span_minutes"),
        "work_pings",
        "off_hours_pings",
    )


def day_summary(
    pings: DataFrame,
    config: DetectionConfig = DEFAULT_DETECTION,
    execution: ExecutionConfig | None = None,
) -> DataFrame:
    """Shift bounds, centre and distance of every truck-day from two passes over pings.

    One grouped aggregate yields the shift bounds and the centre; the distance
    comes from consecutive fix pairs.  Dashboards joining all three read pings
    twice instead of once per measure.
    """
    dated = with_date(pings)
    has_pos = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    agg = dated.groupBy(*KEY).agg(
        F.min("timestamp").alias("first_ping"),
        F.max("timestamp").alias("last_ping"),
        F.avg(F.when(has_pos, F.col("latitude"))).alias("center_lat"),
        F.avg(F.when(has_pos, F.col("longitude"))).alias("center_lon"),
    )
    dist = fix_pairs(dated, execution).groupBy(*KEY).agg(F.sum("km").alias("distance_km"))
    return agg.join(dist, KEY, "left").select(
        *KEY,
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
        "first_ping",
        "last_ping",
        minutes_between(F.col("first_ping"), F.col("last_ping")).alias("span_minutes"),
        "center_lat",
        "center_lon",
    )


def trajectory_centers(pings: DataFrame) -> DataFrame:
    """Mean position over the pings with a position; NULL centre for a day without one."""
    has_pos = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return with_date(pings).groupBy(*KEY).agg(
        F.avg(F.when(has_pos, F.col("latitude"))).alias("center_lat"),
        F.avg(F.when(has_pos, F.col("longitude"))).alias("center_lon"),
        F.count_if(has_pos).alias("n_positions"),
    )


def trajectories(pings: DataFrame, min_points: int = 2) -> DataFrame:
    """Time-ordered track of each truck-day with at least ``min_points`` positioned pings.

    The points are collected with map-side partial lists and sorted once per day;
    ties in time are broken by latitude, then longitude.
    """
    has_pos = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    tracks = (
        with_date(pings)
        .where(has_pos)
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*TRACK_ORDER))).alias("points"))
        .withColumn("n_points", F.size("points"))
        .where(F.col("n_points") >= F.lit(min_points))
    )
    return tracks.select(*KEY, "n_points", "points")


def lat_lon_points(points_col: str = "points"):
    """The (latitude, longitude) part of a track's points."""
    return F.transform(
        F.col(points_col), lambda p: F.struct(p["latitude"].alias("latitude"), p["longitude"].alias("longitude"))
    )
