"""Fleet dwell baselines: exact and approximate percentiles of unknown-zone dwell.

The exact percentile keeps one counter per distinct value.  Dwell is a ping
count, so the number of distinct values stays small however many truck-days
there are, and the aggregate combines partially on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASELINE_LEVELS = (0.5, 0.9, 0.95)


def fleet_baseline(features: DataFrame) -> DataFrame:
    """One row: exact p50, p90 and p95 of ``dwell_unknown_pings`` over all truck-days,
    linearly interpolated between order statistics."""
    pct = F.percentile(F.col("dwell_unknown_pings").cast("double"), list(BASELINE_LEVELS))
    return features.agg(pct.alias("p")).select(
        F.col("p")[0].alias("dwell_unknown_p50"),
        F.col("p")[1].alias("dwell_unknown_p90"),
        F.col("p")[2].alias("dwell_unknown_p95"),
    )


def approx_fleet_baseline(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: p50, p90 and p95 estimates that are input values within a rank
    error of 1/accuracy of n, from a mergeable quantile summary."""
    pct = F.percentile_approx(F.col("dwell_unknown_pings").cast("double"), list(BASELINE_LEVELS), accuracy)
    return features.agg(pct.alias("p")).select(
        F.col("p")[0].alias("dwell_unknown_p50"),
        F.col("p")[1].alias("dwell_unknown_p90"),
        F.col("p")[2].alias("dwell_unknown_p95"),
    )


def baseline_history(features: DataFrame) -> DataFrame:
    """Per date: truck-days and exact dwell p50, p90 and p95 over that date's days."""
    pct = F.percentile(F.col("dwell_unknown_pings").cast("double"), list(BASELINE_LEVELS))
    return features.groupBy("date").agg(F.count(F.lit(1)).alias("truck_days"), pct.alias("p")).select(
        "date",
        "truck_days",
        F.col("p")[0].alias("dwell_p50"),
        F.col("p")[1].alias("dwell_p90"),
        F.col("p")[2].alias("dwell_p95"),
    )


def daily_dwell_counts(features: DataFrame) -> DataFrame:
    """Summary of every date: how many truck-days had which dwell.

    It holds one row for each distinct count of pings, so it stays small however
    large the fleet is, and any set of dates can be added up exactly.
    """
    return features.groupBy("date", F.col("dwell_unknown_pings").alias("dwell")).agg(
        F.count(F.lit(1)).alias("truck_days")
    )


def baseline_for_ranges(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Exact dwell p50, p90 and p95 of each (first_date, last_date), both inclusive.

    ``daily`` is a table of :func:`daily_dwell_counts`.  A range without truck-days
    has a count of 0 and null percentiles; repeated ranges count once.
    """
    dates = daily.agg(F.min("date").alias("__first"), F.max("date").alias("__last"))
    # Only dates that the summaries reach are listed, so an open-ended range costs no more.
    start = F.greatest("first_date", "__first")
    end = F.least("last_date", "__last")
    wanted = (
        ranges.select("first_date", "last_date")
        .distinct()
        .crossJoin(F.broadcast(dates))
        .select("first_date", "last_date", F.explode_outer(F.when(start <= end, F.sequence(start, end))).alias("date"))
    )
    pct = F.percentile(F.col("dwell").cast("double"), list(BASELINE_LEVELS), F.coalesce("truck_days", F.lit(0)))
    return (
        wanted.join(daily, "date", "left")
        .groupBy("first_date", "last_date")
        .agg(F.coalesce(F.sum("truck_days"), F.lit(0)).alias("truck_days"), pct.alias("p"))
        .select(
            "first_date",
            "last_date",
            "truck_days",
            F.col("p")[0].alias("dwell_p50"),
            F.col("p")[1].alias("dwell_p90"),
            F.col("p")[2].alias("dwell_p95"),
        )
    )
