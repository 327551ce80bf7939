"""Map-layer tables: flagged trajectories, a repeatable normal sample, drilldown.

These are the data behind fleet maps, kept as tables so any renderer can draw
them.  Trajectories are built once with a grouped collect and joined to the
chosen days; no ping table is filtered per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.operators.movement import lat_lon_points, trajectories, trajectory_centers

KEY = ["truck_id", "date"]


def normal_days(enriched: DataFrame, decisions: DataFrame) -> DataFrame:
    """Distinct truck-days of the pings with no flagged decision (anti-join)."""
    flagged = decisions.where(F.col("is_anomaly")).select(*KEY)
    return enriched.select(*KEY).distinct().join(flagged, KEY, "left_anti")


def pings_for_days(pings: DataFrame, days: DataFrame) -> DataFrame:
    """The pings of the chosen truck-days (semi-join; pings are not widened)."""
    dated = pings if "date" in pings.columns else pings.withColumn("date", F.to_date("timestamp"))
    return dated.join(days.select(*KEY), KEY, "left_semi")


def drilldown_center(pings: DataFrame, decisions: DataFrame, default: tuple[float, float]) -> DataFrame:
    """One row: mean position of the first high-severity day in key order, else
    ``default`` (latitude, longitude), such as the fleet's depot."""
    first = decisions.where(F.col("severity") == "high").select(*KEY).orderBy(*KEY).limit(1)
    centre = trajectory_centers(pings_for_days(pings, first))
    anchor = pings.sparkSession.range(1).select(F.lit(1).alias("__one"))
    return anchor.join(F.broadcast(centre.withColumn("__one", F.lit(1))), "__one", "left").select(
        F.coalesce(F.col("center_lat"), F.lit(default[0])).alias("center_lat"),
        F.coalesce(F.col("center_lon"), F.lit(default[1])).alias("center_lon"),
    )


def sample_days(days: DataFrame, size: int = 8, seed: int = 1) -> DataFrame:
    """Exactly ``min(size, rows)`` distinct days, chosen by a seeded hash of the key.

    The choice depends only on the seed and the keys, so it repeats across runs
    and cluster layouts; the top-k is taken per partition and merged, never by
    sorting the whole table.
    """
    distinct_days = days.select(*KEY).distinct()
    rank = F.xxhash64(F.lit(seed), F.col("truck_id"), F.col("date"))
    return distinct_days.orderBy(rank, *KEY).limit(size)


def overview_layer(pings: DataFrame, decisions: DataFrame, size: int = 8, seed: int = 1) -> DataFrame:
    """Every flagged trajectory with its verdict, plus a sample of normal days.

    High-severity rows also carry their first point as ``start_lat``/``start_lon``.
    """
    flagged = decisions.where(F.col("is_anomaly")).select(
        *KEY, F.lit("flagged").alias("layer"), "severity", "final_score", "primary_reason"
    )
    normal = sample_days(decisions.where(~F.col("is_anomaly")), size, seed).select(
        *KEY,
        F.lit("normal").alias("layer"),
        F.lit(None).cast("string").alias("severity"),
        F.lit(None).cast("double").alias("final_score"),
        F.lit(None).cast("string").alias("primary_reason"),
    )
    chosen = flagged.unionByName(normal)
    tracks = trajectories(pings_for_days(pings, chosen))
    joined = chosen.join(tracks, KEY, "inner")
    high = F.col("severity") == "high"
    first = F.get(F.col("points"), 0)
    return joined.select(
        *KEY,
        "layer",
        "severity",
        "final_score",
        "primary_reason",
        lat_lon_points().alias("points"),
        F.when(high, first["latitude"]).alias("start_lat"),
        F.when(high, first["longitude"]).alias("start_lon"),
    )


def drilldown_layer(pings: DataFrame, decisions: DataFrame) -> DataFrame:
    """Trajectories of high-severity days with score and reason; empty without any."""
    high = decisions.where(F.col("severity") == "high").select(*KEY, "final_score", "primary_reason")
    tracks = trajectories(pings_for_days(pings, high))
    return high.join(tracks, KEY, "inner").select(*KEY, "final_score", "primary_reason", lat_lon_points().alias("points"))
