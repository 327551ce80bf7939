"""Hybrid truck-day scoring as column expressions.

Rules give explainable hard scores (restricted zone 1.0, off hours 0.85); the
dwell score compares a day's unknown-zone dwell with the fleet p90.  The final
score is ``max(rule, 0.7 * dwell)``; severity, the anomaly flag, the primary
reason and the evidence all derive from the unrounded scores, which are rounded
only for publication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig
from hexfleet.functions.numeric import round_half_up
from hexfleet.operators.baseline import fleet_baseline
from hexfleet.operators.features import FEATURE_COLUMNS, KEY, truck_day_features

DECISION_COLUMNS = [
    "truck_id",
    "date",
    "is_anomaly",
    "severity",
    "primary_reason",
    "rule_score",
    "statistical_score",
    "final_score",
    "evidence",
]

AUDIT_COLUMNS = DECISION_COLUMNS + FEATURE_COLUMNS


def _restricted_fired(config: DetectionConfig) -> Column:
    return F.col("restricted_ping_count") >= F.lit(config.restricted_min_pings)


def _off_hours_fired(config: DetectionConfig) -> Column:
    return F.col("off_hours_pings") > F.lit(config.off_hours_max_pings)


def rule_score(config: DetectionConfig = DEFAULT_DETECTION) -> Column:
    """Score of the hard rules: the highest that fires, else 0."""
    return (
        F.when(_restricted_fired(config), F.lit(config.restricted_score))
        .when(_off_hours_fired(config), F.lit(config.off_hours_score))
        .otherwise(F.lit(0.0))
    )


def dwell_score(p90: Column, count: str = "dwell_unknown_pings") -> Column:
    """0 up to the fleet p90, then 0.5 + 0.25 * (d / max(p90, 1) - 1), capped at 1."""
    d = F.col(count).cast("double")
    ratio = d / F.greatest(p90, F.lit(1.0))
    return F.when(d > p90, F.least(F.lit(1.0), F.lit(0.5) + F.lit(0.25) * (ratio - F.lit(1.0)))).otherwise(
        F.lit(0.0)
    )


def severity(final: Column, config: DetectionConfig = DEFAULT_DETECTION) -> Column:
    return (
        F.when(final >= F.lit(config.high_cutoff), F.lit("high"))
        .when(final >= F.lit(config.medium_cutoff), F.lit("medium"))
        .when(final >= F.lit(config.low_cutoff), F.lit("low"))
        .otherwise(F.lit("none"))
    )


def primary_reason(stat: Column, config: DetectionConfig = DEFAULT_DETECTION) -> Column:
    """The first reason that applies, with counts printed as integers."""
    return (
        F.when(_restricted_fired(config), F.concat(F.lit("restricted_zone:"), F.col("restricted_zone_hit")))
        .when(
            _off_hours_fired(config),
            F.concat(F.lit("off_hours_activity:"), F.col("off_hours_pings").cast("string"), F.lit("_pings")),
        )
        .when(
            stat > F.lit(config.dwell_reason_min_score),
            F.concat(
                F.lit("excessive_dwell_unknown:"), F.col("dwell_unknown_pings").cast("string"), F.lit("_pings")
            ),
        )
        .otherwise(F.lit("none"))
    )


def evidence(stat: Column, p90: Column, config: DetectionConfig = DEFAULT_DETECTION) -> Column:
    """One entry per reason that fired, NULL for the others."""
    return F.struct(
        F.when(
            _restricted_fired(config),
            F.struct(
                F.col("restricted_zone_hit").alias("zone"),
                F.col("restricted_ping_count").cast("bigint").alias("ping_count"),
            ),
        ).alias("restricted_violation"),
        F.when(
            _off_hours_fired(config), F.struct(F.col("off_hours_pings").cast("bigint").alias("pings"))
        ).alias("off_hours"),
        F.when(
            stat > F.lit(config.dwell_reason_min_score),
            F.struct(
                F.col("dwell_unknown_pings").cast("bigint").alias("pings"),
                p90.cast("double").alias("fleet_p90"),
            ),
        ).alias("dwell_outlier"),
    )


def _attach_p90(features: DataFrame, baseline: DataFrame | float | None, config: DetectionConfig) -> DataFrame:
    if baseline is None or isinstance(baseline, (int, float)):
        value = config.dwell_default_p90 if baseline is None else float(baseline)
        return features.withColumn("__p90", F.lit(value))
    # The baseline is a single row, so the cross join is a broadcast of one row.
    one_row = baseline.select(F.col("dwell_unknown_p90").alias("__p90")).limit(1)
    return features.crossJoin(F.broadcast(one_row)).withColumn(
        "__p90", F.coalesce(F.col("__p90"), F.lit(config.dwell_default_p90))
    )


def score_truck_days(
    features: DataFrame,
    baseline: DataFrame | float | None = None,
    config: DetectionConfig = DEFAULT_DETECTION,
    keep_features: bool = False,
    keep_unrounded: bool = False,
    passthrough: tuple[str, ...] = (),
) -> DataFrame:
    """Decisions per truck-day from features and a fleet baseline.

    ``baseline`` is a one-row table with ``dwell_unknown_p90`` (as produced by
    :func:`fleet_baseline`), a stored p90 value, or ``None`` for the default.
    With ``keep_features`` the eight measures follow the decision columns, which
    is the audit layout of the decision table; ``passthrough`` names other input
    columns to carry along.
    """
    staged = (
        _attach_p90(features, baseline, config)
        .withColumn("__rule", rule_score(config))
        .withColumn("__stat", dwell_score(F.col("__p90")))
        .withColumn("__final", F.greatest(F.col("__rule"), F.lit(config.dwell_weight) * F.col("__stat")))
    )
    digits = config.score_digits
    cols = [
        *KEY,
        (F.col("__final") >= F.lit(config.medium_cutoff)).alias("is_anomaly"),
        severity(F.col("__final"), config).alias("severity"),
        primary_reason(F.col("__stat"), config).alias("primary_reason"),
        round_half_up(F.col("__rule"), digits).alias("rule_score"),
        round_half_up(F.col("__stat"), digits).alias("statistical_score"),
        round_half_up(F.col("__final"), digits).alias("final_score"),
        evidence(F.col("__stat"), F.col("__p90"), config).alias("evidence"),
    ]
    if keep_features:
        cols += FEATURE_COLUMNS
    if keep_unrounded:
        cols += [F.col("__final").alias("final_score_raw"), F.col("__stat").alias("dwell_score")]
    return staged.select(*cols, *passthrough)


def detect_anomalies(enriched: DataFrame, config: DetectionConfig = DEFAULT_DETECTION, keep_unrounded: bool = False):
    """Features, fleet baseline and decisions from enriched pings, as one lazy plan.

    Returns (decisions, baseline).  Features feed both the baseline and the
    scoring, and column pruning makes the two feature aggregations differ, so
    this plan aggregates pings twice; jobs use ``plans.detection.decisions_of``,
    which materialises the features once in the checkpoint directory.
    """
    features = truck_day_features(enriched, config)
    baseline = fleet_baseline(features)
    decisions = score_truck_days(
        features, baseline, config, keep_features=True, keep_unrounded=keep_unrounded
    )
    return decisions, baseline
