"""Operators' reviews of flagged truck-days.

A review says at some time that a flagged day was a true or a false positive, or is
still unclear.  Reviews are only ever added, never changed, so a day that is scored
again keeps them, and the latest one decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.operators.features import KEY

REVIEW_SCHEMA = "truck_id STRING, date DATE, status STRING, reviewed_at TIMESTAMP_NTZ"
OPEN = "open"
#: What a closing status says about the day.
VERDICTS = {"true_positive": True, "false_positive": False}


def unseen_reviews(arriving: DataFrame, known: DataFrame) -> DataFrame:
    """Each arriving review once, without those that are known already."""
    columns = ["truck_id", "date", "status", "reviewed_at"]
    return arriving.select(*columns).distinct().exceptAll(known.select(*columns).distinct())


def reviewed_days(decisions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every flagged decision with the status of its latest review, or ``open`` without one.

    Repeated reviews count once, and their order doesn't matter; of two at the same
    time, the status that sorts last counts.
    """
    latest = (
        reviews.distinct()
        .groupBy(*KEY)
        .agg(F.max(F.struct("reviewed_at", "status")).alias("latest"), F.count(F.lit(1)).alias("reviews"))
    )
    flagged = decisions.where(F.col("is_anomaly")).select(*KEY, "severity", "primary_reason")
    return flagged.join(latest, KEY, "left").select(
        *KEY,
        "severity",
        "primary_reason",
        F.coalesce("latest.status", F.lit(OPEN)).alias("review_status"),
        F.col("latest.reviewed_at").alias("reviewed_at"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
    )


def training_labels(days: DataFrame) -> DataFrame:
    """(truck_id, date, is_anomaly) of the days whose latest review closed them."""
    verdict = F.create_map(*(F.lit(x) for pair in VERDICTS.items() for x in pair))
    return days.where(F.col("review_status").isin(*VERDICTS)).select(*KEY, verdict[F.col("review_status")].alias("is_anomaly"))
