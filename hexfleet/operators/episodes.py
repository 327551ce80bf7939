"""Time-bounded episodes from enriched pings: restricted-zone visits, unknown-zone
dwell stops and transitions between authorized zones.

Runs are found with :func:`hexfleet.operators.sequence.label_runs`, so a day is
never processed as a single ordered partition; each run is then one group of a
map-side combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig, ExecutionConfig
from hexfleet.functions.timeparts import minutes_between
from hexfleet.operators.enrich import NO_VIOLATION, UNKNOWN_ZONE, dwell, off_hours
from hexfleet.operators.sequence import block_width, consecutive_pairs, label_runs

KEY = ["truck_id", "date"]
ORDER = ["timestamp", "latitude", "longitude"]


def restricted_zone_visits(enriched: DataFrame, execution: ExecutionConfig | None = None) -> DataFrame:
    """Visits: maximal runs of consecutive pings with the same restricted zone."""
    runs = label_runs(
        enriched,
        KEY,
        ORDER,
        F.col("restricted_violation"),
        payload=["speed_kmh"],
        block_seconds=block_width(execution),
    )
    visits = (
        runs.where(F.col("run_state") != F.lit(NO_VIOLATION))
        .groupBy(*KEY, "run_start", F.col("run_state").alias("zone"))
        .agg(
            F.min("timestamp").alias("entry_ts"),
            F.max("timestamp").alias("exit_ts"),
            F.count(F.lit(1)).alias("pings"),
        )
    )
    return visits.select(
        *KEY,
        "zone",
        "entry_ts",
        "exit_ts",
        "pings",
        minutes_between(F.col("entry_ts"), F.col("exit_ts")).alias("duration_min"),
    )


def unknown_dwell_episodes(
    enriched: DataFrame,
    config: DetectionConfig = DEFAULT_DETECTION,
    execution: ExecutionConfig | None = None,
) -> DataFrame:
    """Stops outside authorized zones: maximal runs of consecutive dwell pings."""
    state = dwell(F.col("zone"), F.col("speed_kmh"), config)
    runs = label_runs(
        enriched, KEY, ORDER, state, payload=["speed_kmh", "zone"], block_seconds=block_width(execution)
    )
    episodes = (
        runs.where(F.col("run_state"))
        .groupBy(*KEY, "run_start")
        .agg(
            F.min("timestamp").alias("start_ts"),
            F.max("timestamp").alias("end_ts"),
            F.count(F.lit(1)).alias("pings"),
            F.avg(F.when(F.col("longitude").isNotNull(), F.col("latitude"))).alias("center_lat"),
            F.avg(F.when(F.col("latitude").isNotNull(), F.col("longitude"))).alias("center_lon"),
        )
    )
    return episodes.select(
        *KEY,
        "start_ts",
        "end_ts",
        "pings",
        minutes_between(F.col("start_ts"), F.col("end_ts")).alias("duration_min"),
        "center_lat",
        "center_lon",
    )


def zone_transition_matrix(enriched: DataFrame, execution: ExecutionConfig | None = None) -> DataFrame:
    """Origin-destination counts between consecutive authorized-zone visits.

    Unknown-zone pings are dropped first; a transition is a consecutive pair of
    the remaining pings whose zones differ, which is the same as a pair of
    consecutive collapsed visits.
    """
    known = enriched.where(F.col("zone") != F.lit(UNKNOWN_ZONE))
    pairs = consecutive_pairs(known, KEY, ORDER, payload=["zone"], block_seconds=block_width(execution))
    moves = pairs.where(F.col("prev.zone") != F.col("cur.zone")).select(
        *KEY, F.col("prev.zone").alias("from_zone"), F.col("cur.zone").alias("to_zone")
    )
    return moves.groupBy("from_zone", "to_zone").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("truck_id", "date").alias("truck_days")
    )


def zone_dwell_summary(
    enriched: DataFrame,
    config: DetectionConfig = DEFAULT_DETECTION,
    execution: ExecutionConfig | None = None,
) -> DataFrame:
    """Per authorized zone and date: stops, trucks, and total and longest stopped minutes.

    A stop is a maximal run of consecutive slow pings in one zone.  Pings without a
    cell or a known speed neither make nor end one.
    """
    speed = F.col("speed_kmh")
    known = enriched.where(F.col("cell").isNotNull() & ~F.isnan(speed) & (speed >= 0))
    state = F.when((speed < F.lit(config.dwell_speed_kmh)) & (F.col("zone") != UNKNOWN_ZONE), F.col("zone"))
    runs = label_runs(known, KEY, [*ORDER, "speed_kmh"], state, block_seconds=block_width(execution))
    stops = (
        runs.where(F.col("run_state").isNotNull())
        .groupBy(*KEY, "run_start", F.col("run_state").alias("zone"))
        .agg(minutes_between(F.min("timestamp"), F.max("timestamp")).alias("minutes"))
    )
    return stops.groupBy("zone", "date").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("truck_id").alias("trucks"),
        F.sum("minutes").alias("stopped_min"),
        F.max("minutes").alias("longest_min"),
    )


def explain_flagged_days(
    enriched: DataFrame,
    decisions: DataFrame,
    config: DetectionConfig = DEFAULT_DETECTION,
    execution: ExecutionConfig | None = None,
) -> DataFrame:
    """What happened where, from when and for how long, for each reason of a flagged day.

    An incident is a maximal run of consecutive pings to which the reason applies; for
    restricted zones all lie in one zone.  The longest one is described, the first if
    several are equally long.  Pings of other days and reasons are left out before
    any ordering.
    """
    fired = ["restricted_violation", "off_hours", "dwell_outlier"]
    reasons = F.array_compact(F.array(*[F.when(F.col(f"evidence.{name}").isNotNull(), F.lit(name)) for name in fired]))
    flagged = decisions.where("is_anomaly").select(*KEY, F.explode(reasons).alias("reason"))
    applies = (
        F.when(F.col("reason") == fired[0], F.nullif("restricted_violation", F.lit(NO_VIOLATION)))
        .when((F.col("reason") == fired[1]) & off_hours(F.col("hour"), config), F.lit(""))
        .when((F.col("reason") == fired[2]) & dwell(F.col("zone"), F.col("speed_kmh"), config), F.lit(""))
    )
    by_reason = [*KEY, "reason"]
    runs = label_runs(
        enriched.join(flagged, KEY), by_reason, [*ORDER, "speed_kmh"], applies,
        block_seconds=block_width(execution), nulls_first=True,
    )
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    incidents = (
        runs.where(F.col("run_state").isNotNull())
        .groupBy(*by_reason, "run_start", F.nullif("run_state", F.lit("")).alias("place"))
        .agg(
            F.min("timestamp").alias("start_ts"),
            minutes_between(F.min("timestamp"), F.max("timestamp")).alias("minutes"),
            F.avg(F.when(placed, F.col("latitude"))).alias("center_lat"),
            F.avg(F.when(placed, F.col("longitude"))).alias("center_lon"),
        )
    )
    told = ["place", "start_ts", "minutes", "center_lat", "center_lon"]
    longest = incidents.groupBy(*by_reason).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("minutes").alias("total_min"),
        F.min_by(F.struct(*told), F.struct(-F.col("minutes"), "run_start")).alias("longest"),
    )
    what = (
        F.when(F.col("reason") == fired[0], F.concat(F.lit("entered restricted zone "), F.col("place")))
        .when(F.col("reason") == fired[1], F.lit("was active outside working hours"))
        .otherwise(F.lit("stood outside all authorized zones"))
    )
    explanation = F.concat(
        what, F.lit(" at "), F.date_format("start_ts", "HH:mm"),
        F.lit(" for "), F.floor("minutes").cast("string"), F.lit(" minutes"),
    )
    return longest.select(*by_reason, "incidents", "total_min", "longest.*").withColumn("explanation", explanation)
