"""Evaluation of decisions against ground-truth day labels.

Decisions and labels pair on the exact (truck_id, date) key with an inner join;
unmatched rows on either side are left out.  All metrics are single global
aggregates of boolean counts, so they combine partially on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig
from hexfleet.functions.numeric import round_half_up, safe_ratio

KEY = ["truck_id", "date"]


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Labels with one row per key; copies of a row carry the same verdict."""
    return labels.dropDuplicates(KEY)


def match_labels(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Decisions paired with their label: ``label_anomaly`` and ``anomaly_type`` added."""
    lab = distinct_labels(labels).select(
        *KEY, F.col("is_anomaly").alias("label_anomaly"), "anomaly_type"
    )
    return decisions.join(lab, KEY, "inner")


def _metrics(tp, fp, fn):
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = F.lit(2.0) * precision * recall / F.greatest(precision + recall, F.lit(0.001))
    return precision, recall, f1


def evaluate(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion counts and precision, recall and F1 rounded to 3 places."""
    pairs = match_labels(decisions, labels)
    pred, truth = F.col("is_anomaly"), F.col("label_anomaly")
    counts = pairs.agg(
        F.count(F.lit(1)).alias("total_truck_days"),
        F.count_if(pred & truth).alias("true_positives"),
        F.count_if(pred & ~truth).alias("false_positives"),
        F.count_if(~pred & truth).alias("false_negatives"),
        F.count_if(~pred & ~truth).alias("true_negatives"),
    )
    precision, recall, f1 = _metrics(
        F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    )
    return counts.select(
        "*",
        round_half_up(precision, 3).alias("precision"),
        round_half_up(recall, 3).alias("recall"),
        round_half_up(f1, 3).alias("f1"),
    )


def recall_by_anomaly_type(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Recall per labelled anomaly type, over pairs whose label is anomalous."""
    pairs = match_labels(decisions, labels).where(F.col("label_anomaly"))
    return (
        pairs.groupBy("anomaly_type")
        .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("is_anomaly")).alias("detected"))
        .withColumn("recall", round_half_up(safe_ratio(F.col("detected"), F.col("labelled")), 3))
    )


def precision_recall_by_cutoff(
    decisions: DataFrame,
    labels: DataFrame,
    score_col: str = "final_score_raw",
    steps=range(6, 21),
    divisor: int = 20,
) -> DataFrame:
    """Precision and recall when flagging at ``score >= c`` for c = k / divisor.

    The cut-offs are a short fixed list, so all of them are counted in a single
    aggregate (three conditional counts per cut-off) and unpivoted afterwards.
    """
    pairs = match_labels(decisions, labels).select(F.col(score_col).alias("score"), "label_anomaly")
    cuts = [k / divisor for k in steps]
    truth = F.col("label_anomaly")
    counts = []
    for i, c in enumerate(cuts):
        pred = F.col("score") >= F.lit(c)
        counts += [
            F.count_if(pred & truth).alias(f"tp{i}"),
            F.count_if(pred & ~truth).alias(f"fp{i}"),
            F.count_if(~pred & truth).alias(f"fn{i}"),
        ]
    wide = pairs.agg(*counts)
    stack = ", ".join(f"CAST({c!r} AS DOUBLE), tp{i}, fp{i}, fn{i}" for i, c in enumerate(cuts))
    long = wide.selectExpr(f"stack({len(cuts)}, {stack}) AS (cutoff, tp, fp, fn)")
    return long.select(
        "cutoff",
        "tp",
        "fp",
        "fn",
        round_half_up(safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")), 3).alias("precision"),
        round_half_up(safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")), 3).alias("recall"),
    )


def detection_errors(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Every paired truck-day whose verdict disagrees with its label."""
    pairs = match_labels(decisions, labels).where(F.col("is_anomaly") != F.col("label_anomaly"))
    return pairs.select(
        *KEY,
        F.when(F.col("is_anomaly"), F.lit("false_positive")).otherwise(F.lit("false_negative")).alias("outcome"),
        "anomaly_type",
        "severity",
        "final_score",
        "primary_reason",
    )


def confusion_by_type_and_severity(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled type ('normal' for normal labels) against assigned severity."""
    pairs = match_labels(decisions, labels).withColumn(
        "label_type", F.when(~F.col("label_anomaly"), F.lit("normal")).otherwise(F.col("anomaly_type"))
    )
    return pairs.groupBy("label_type", "severity").agg(F.count(F.lit(1)).alias("truck_days"))


def label_coverage(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """How labels and decisions line up, from one full outer join on the key."""
    lab = labels.groupBy(*KEY).agg(F.count(F.lit(1)).alias("__label_rows"))
    dec = decisions.select(*KEY, F.lit(1).alias("__decision"))
    both = lab.join(dec, KEY, "full_outer")
    has_label = F.col("__label_rows").isNotNull()
    has_decision = F.col("__decision").isNotNull()
    return both.agg(
        F.coalesce(F.sum("__label_rows"), F.lit(0)).cast("bigint").alias("labels"),
        F.count_if(has_decision).alias("decisions"),
        F.coalesce(F.sum(F.when(has_label & has_decision, F.col("__label_rows"))), F.lit(0))
        .cast("bigint")
        .alias("paired"),
        F.coalesce(F.sum(F.when(~has_decision, F.col("__label_rows"))), F.lit(0))
        .cast("bigint")
        .alias("labels_without_decision"),
        F.count_if(has_decision & ~has_label).alias("decisions_without_label"),
    )


def label_profile(labels: DataFrame) -> DataFrame:
    """Truck-days per (is_anomaly, anomaly_type) and their share of all labels."""
    counts = labels.groupBy("is_anomaly", "anomaly_type").agg(F.count(F.lit(1)).alias("truck_days"))
    total = labels.agg(F.count(F.lit(1)).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "is_anomaly",
        "anomaly_type",
        "truck_days",
        round_half_up(F.col("truck_days") / F.col("__total"), 4).alias("share"),
    )


def tune_rule_limits(
    scored: DataFrame,
    labels: DataFrame,
    restricted_mins=range(1, 11),
    off_hours_maxs=range(11),
    config: DetectionConfig = DEFAULT_DETECTION,
) -> DataFrame:
    """Accuracy under every pair of limits for the restricted-zone and off-hours rules.

    ``scored`` holds the two counts of each truck-day and ``dwell_score``, its unrounded
    dwell score.  Counts beyond the largest limit act alike, so the truck-days shrink to
    a few hundred groups before the limits are tried on them.
    """
    cutoff = F.lit(config.medium_cutoff)
    groups = (
        match_labels(scored, labels)
        .groupBy(
            F.least("restricted_ping_count", F.lit(max(restricted_mins))).alias("restricted"),
            F.least("off_hours_pings", F.lit(max(off_hours_maxs) + 1)).alias("off_hours"),
            (F.lit(config.dwell_weight) * F.col("dwell_score") >= cutoff).alias("dwell_flag"),
            F.col("label_anomaly").alias("truth"),
            F.coalesce(F.col("anomaly_type") == "restricted_zone", F.lit(False)).alias("restricted_label"),
        )
        .agg(F.count(F.lit(1)).alias("days"))
    )
    limits = scored.sparkSession.createDataFrame(
        [(r, o) for r in restricted_mins for o in off_hours_maxs], "restricted_min INT, off_hours_max INT"
    )
    rule = (
        F.when(F.col("restricted") >= F.col("restricted_min"), F.lit(config.restricted_score))
        .when(F.col("off_hours") > F.col("off_hours_max"), F.lit(config.off_hours_score))
        .otherwise(F.lit(0.0))
    )
    pred, truth = (rule >= cutoff) | F.col("dwell_flag"), F.col("truth")

    def days(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("days"))), F.lit(0))

    # Both sides have a few hundred rows at any size of the fleet.
    counts = (
        F.broadcast(limits)
        .join(groups, F.lit(True), "left")
        .groupBy("restricted_min", "off_hours_max")
        .agg(
            days(pred & truth).alias("tp"),
            days(pred & ~truth).alias("fp"),
            days(~pred & truth).alias("fn"),
            days(~pred & ~truth).alias("tn"),
            days(~pred & truth & F.col("restricted_label")).alias("missed_restricted"),
        )
    )
    precision, recall, f1 = _metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.select(
        "restricted_min", "off_hours_max", "tp", "fp", "fn", "tn",
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), "missed_restricted",
    )
