"""Reporting jobs over decisions, labels, enriched pings and raw telemetry.

Every job takes a session and the folder holding the fleet tables, computes
what it needs from the raw tables in one lazy plan and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexfleet.operators import activity, circles, episodes, evaluation, maplayers, movement, quality, reports, simplify, twins
from hexfleet.plans.detection import decisions_for, decisions_of, enriched_pings
from hexfleet.sources import tables
from hexfleet.sources.uploads import upload_quality_report as _upload_quality

KEY = ["truck_id", "date"]


# ---------------------------------------------------------------------------
# Evaluation against labels
# ---------------------------------------------------------------------------


def evaluate_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the decisions against labels."""
    return evaluation.evaluate(decisions_for(spark, data_dir), tables.read_labels(spark, data_dir))


def recall_by_anomaly_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per labelled anomaly type."""
    return evaluation.recall_by_anomaly_type(decisions_for(spark, data_dir), tables.read_labels(spark, data_dir))


def precision_recall_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall for final-score cut-offs 0.30 to 1.00 in steps of 0.05."""
    decisions = decisions_for(spark, data_dir, keep_unrounded=True)
    return evaluation.precision_recall_by_cutoff(decisions, tables.read_labels(spark, data_dir))


def detection_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positives and false negatives with label type and verdict."""
    return evaluation.detection_errors(decisions_for(spark, data_dir), tables.read_labels(spark, data_dir))


def confusion_by_type_and_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled type against assigned severity."""
    return evaluation.confusion_by_type_and_severity(
        decisions_for(spark, data_dir), tables.read_labels(spark, data_dir)
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels without decisions, decisions without labels and matched pairs."""
    return evaluation.label_coverage(decisions_for(spark, data_dir), tables.read_labels(spark, data_dir))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck-days per label class and their share."""
    return evaluation.label_profile(tables.read_labels(spark, data_dir))


# ---------------------------------------------------------------------------
# Decision summaries
# ---------------------------------------------------------------------------


def high_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-severity truck-days in key order."""
    return reports.high_severity(decisions_for(spark, data_dir))


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck-days scored, flagged and per severity."""
    return reports.severity_summary(decisions_for(spark, data_dir))


def daily_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity counts per calendar date."""
    return reports.daily_severity_counts(decisions_for(spark, data_dir))


def truck_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 trucks with the most flagged days."""
    return reports.truck_risk_ranking(decisions_for(spark, data_dir))


def reason_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck-days and trucks per primary reason code and severity."""
    return reports.reason_code_counts(decisions_for(spark, data_dir))


def normal_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck-days present in the telemetry that were not flagged.

    Decisions exist for exactly the truck-days of the pings, so the unflagged
    decisions are those days.
    """
    return decisions_for(spark, data_dir).where(~F.col("is_anomaly")).select(*KEY)


def sample_normal_days(spark: SparkSession, data_dir: str, size: int = 8, seed: int = 1) -> DataFrame:
    """A repeatable sample of normal truck-days, chosen by a seeded hash of the key."""
    return maplayers.sample_days(normal_days(spark, data_dir), size, seed)


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pings in authorized zones and restricted hits."""
    return reports.zone_coverage(enriched_pings(spark, data_dir))


def restricted_zone_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restricted zone: pings, trucks, truck-days and rule-flagged days."""
    enriched = enriched_pings(spark, data_dir)
    decisions, _ = decisions_of(enriched)
    return reports.restricted_zone_incidents(enriched, decisions)


def telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ping count, trucks, days, time range and late rows of the ping store."""
    return reports.telemetry_profile(tables.read_stored_pings(spark, data_dir))


def truck_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision with distance, shift bounds and centre per truck-day."""
    pings = tables.read_pings(spark, data_dir)
    return reports.truck_day_report(decisions_for(spark, data_dir), movement.day_summary(pings))


def weekly_truck_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck and week: days, pings, distance, flagged and high days."""
    pings = tables.read_pings(spark, data_dir)
    return reports.weekly_truck_summary(decisions_for(spark, data_dir), movement.truck_day_distance(pings))


# ---------------------------------------------------------------------------
# Movement and episodes
# ---------------------------------------------------------------------------


def trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered track of each truck-day."""
    return movement.trajectories(tables.read_pings(spark, data_dir))


def trajectory_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position of each truck-day."""
    return movement.trajectory_centers(tables.read_pings(spark, data_dir))


def truck_day_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance driven and moving / stopped pings per truck-day."""
    return movement.truck_day_distance(tables.read_pings(spark, data_dir))


def shift_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last ping and shift length per truck-day."""
    return movement.shift_bounds(tables.read_pings(spark, data_dir))


def implied_speed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible jumps between consecutive fixes per truck-day."""
    return movement.implied_speed_violations(tables.read_pings(spark, data_dir))


def restricted_zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restricted-zone visits with entry, exit and duration."""
    return episodes.restricted_zone_visits(enriched_pings(spark, data_dir))


def unknown_dwell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops outside authorized zones as time-bounded episodes."""
    return episodes.unknown_dwell_episodes(enriched_pings(spark, data_dir))


def zone_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts between authorized zones."""
    return episodes.zone_transition_matrix(enriched_pings(spark, data_dir))


# ---------------------------------------------------------------------------
# Activity
# ---------------------------------------------------------------------------


def site_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity per authorized zone."""
    return activity.site_visit_counts(enriched_pings(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity by zone type and hour of day."""
    return activity.hourly_activity_profile(enriched_pings(spark, data_dir))


def cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings, trucks and slow pings per grid cell."""
    return activity.cell_heatmap(enriched_pings(spark, data_dir))


def approx_cell_truck_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pings and approximate distinct trucks per grid cell."""
    return activity.approx_cell_truck_counts(enriched_pings(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate speed median and p90 per truck-day."""
    return activity.approx_speed_quantiles(tables.read_pings(spark, data_dir))


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def ping_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts of the ping store."""
    return quality.ping_quality_report(tables.read_stored_pings(spark, data_dir))


def late_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay distribution by day and band."""
    return quality.late_ping_report(tables.read_stored_pings(spark, data_dir))


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line classes, header check and CRLF use per uploaded file."""
    return _upload_quality(tables.read_upload_lines(spark, data_dir))


def restricted_circle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings in the true circle of each restricted zone beside those its cells catch."""
    return circles.restricted_circle_days(tables.read_pings(spark, data_dir), tables.read_zone_catalog(spark, data_dir))


def simplify_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks thinned to the points their shape needs, for drawing long days."""
    return simplify.simplify_trajectories(tables.read_pings(spark, data_dir))


def same_route_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each truck-day, another truck's day with the same route, so that lone routes stand out."""
    return twins.same_route_days(tables.read_pings(spark, data_dir))


def zone_dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops and stopped minutes per authorized zone and day."""
    return episodes.zone_dwell_summary(enriched_pings(spark, data_dir))


def explain_flagged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each flagged truck-day was flagged: what happened where, when and for how long."""
    enriched = enriched_pings(spark, data_dir)
    return episodes.explain_flagged_days(enriched, decisions_of(enriched)[0])


def tune_rule_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy against labels under other limits of the two counting rules."""
    scored = decisions_for(spark, data_dir, keep_unrounded=True)
    return evaluation.tune_rule_limits(scored, tables.read_labels(spark, data_dir))
