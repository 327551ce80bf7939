"""Run reports over decisions, enriched pings and raw telemetry.

Each report is one grouped aggregate (map-side combined) with, at most, a join
of two already aggregated tables keyed by truck-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexfleet.functions.numeric import round_half_up
from hexfleet.functions.timeparts import arrival_delay_seconds

KEY = ["truck_id", "date"]


def high_severity(decisions: DataFrame, n: int | None = None) -> DataFrame:
    """High-severity decisions in (truck_id, date) order; the run report shows the first 3."""
    rows = decisions.where(F.col("severity") == "high").select(*KEY, "final_score", "primary_reason")
    ordered = rows.orderBy(*KEY)
    return ordered.limit(n) if n is not None else ordered


def severity_summary(decisions: DataFrame) -> DataFrame:
    """Truck-days scored, flagged and at each severity level."""
    sev = F.col("severity")
    return decisions.agg(
        F.count(F.lit(1)).alias("total_truck_days"),
        F.count_if(F.col("is_anomaly")).alias("flagged"),
        F.count_if(sev == "high").alias("high"),
        F.count_if(sev == "medium").alias("medium"),
        F.count_if(sev == "low").alias("low"),
        F.count_if(sev == "none").alias("none"),
    )


def daily_severity_counts(decisions: DataFrame) -> DataFrame:
    """Per calendar date: truck-days, flagged, severity counts and flagged share."""
    sev = F.col("severity")
    counts = decisions.groupBy("date").agg(
        F.count(F.lit(1)).alias("truck_days"),
        F.count_if(F.col("is_anomaly")).alias("flagged"),
        F.count_if(sev == "high").alias("high"),
        F.count_if(sev == "medium").alias("medium"),
        F.count_if(sev == "low").alias("low"),
    )
    return counts.withColumn(
        "flagged_pct", round_half_up(F.lit(100.0) * F.col("flagged") / F.col("truck_days"), 1)
    )


def truck_risk_ranking(decisions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` trucks by flagged days, then high days, then id.

    Per-truck totals are aggregated first; only that small table is ranked.
    """
    per_truck = decisions.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("is_anomaly")).alias("flagged_days"),
        F.count_if(F.col("severity") == "high").alias("high_days"),
        F.max("final_score").alias("max_final_score"),
    )
    order = [F.col("flagged_days").desc(), F.col("high_days").desc(), F.col("truck_id").asc()]
    top_rows = per_truck.orderBy(*order).limit(top)
    # The numbering window sees only the ``top`` rows left after the limit.
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "truck_id",
        "days",
        "flagged_days",
        "high_days",
        "max_final_score",
    )


def reason_code_counts(decisions: DataFrame) -> DataFrame:
    """Truck-days and trucks per (reason code, severity)."""
    coded = decisions.withColumn("reason_code", F.substring_index(F.col("primary_reason"), ":", 1))
    return coded.groupBy("reason_code", "severity").agg(
        F.count(F.lit(1)).alias("truck_days"), F.count_distinct("truck_id").alias("trucks")
    )


def zone_coverage(enriched: DataFrame) -> DataFrame:
    """Pings in authorized zones (count and percent) and restricted-zone hits."""
    counts = enriched.agg(
        F.count(F.lit(1)).alias("total_pings"),
        F.count_if(F.col("zone") != "unknown").alias("authorized_pings"),
        F.count_if(F.col("restricted_violation") != "").alias("restricted_hits"),
    )
    pct = F.when(
        F.col("total_pings") > 0,
        round_half_up(F.lit(100.0) * F.col("authorized_pings") / F.col("total_pings"), 1),
    )
    return counts.select("total_pings", "authorized_pings", pct.alias("authorized_pct"), "restricted_hits")


def telemetry_profile(stored_pings: DataFrame) -> DataFrame:
    """Ping count, distinct trucks and days, time range, and rows stored over a day late."""
    return stored_pings.agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("truck_id").alias("trucks"),
        F.count_distinct(F.to_date("timestamp")).alias("days"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(arrival_delay_seconds(F.col("received_at"), F.col("timestamp")) > F.lit(86400)).alias(
            "late_rows"
        ),
    )


def restricted_zone_incidents(enriched: DataFrame, decisions: DataFrame, min_pings: int = 3) -> DataFrame:
    """Per restricted zone: pings, trucks and truck-days inside it, and the days the
    restricted rule flagged with this zone as the reported one."""
    inside = enriched.where(F.col("restricted_violation") != "").select(
        *KEY, F.col("restricted_violation").alias("zone")
    )
    per_day = inside.groupBy("zone", *KEY).agg(F.count(F.lit(1)).alias("pings"))
    ruled = decisions.where(F.col("restricted_ping_count") >= F.lit(min_pings)).select(
        *KEY, F.col("restricted_zone_hit").alias("zone"), F.lit(True).alias("__ruled")
    )
    marked = per_day.join(ruled, ["zone", *KEY], "left")
    return marked.groupBy("zone").agg(
        F.sum("pings").cast("bigint").alias("pings"),
        F.count_distinct("truck_id").alias("trucks"),
        F.count(F.lit(1)).alias("truck_days"),
        F.count_if(F.col("__ruled")).alias("rule_days"),
    )


def truck_day_report(decisions: DataFrame, summary: DataFrame) -> DataFrame:
    """One dashboard row per decision with distance, shift bounds and centre.

    ``summary`` is a truck-day table (see ``movement.day_summary``), so the join
    is between two aggregates.
    """
    return decisions.select(*KEY, "severity", "final_score", "primary_reason").join(
        summary.select(
            *KEY, "distance_km", "first_ping", "last_ping", "span_minutes", "center_lat", "center_lon"
        ),
        KEY,
        "left",
    )


def weekly_truck_summary(decisions: DataFrame, distance: DataFrame) -> DataFrame:
    """Per truck and Monday-starting week: days, pings, distance, flagged and high days."""
    joined = decisions.select(*KEY, "n_pings", "is_anomaly", "severity").join(
        distance.select(*KEY, "distance_km"), KEY, "left"
    )
    weekly = joined.withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
    return weekly.groupBy("truck_id", "week_start").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n_pings").cast("bigint").alias("pings"),
        F.sum("distance_km").alias("distance_km"),
        F.count_if(F.col("is_anomaly")).alias("flagged_days"),
        F.count_if(F.col("severity") == "high").alias("high_days"),
    )
