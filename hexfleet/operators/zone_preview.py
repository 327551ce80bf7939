"""What a changed zone catalog would do to the verdicts, before it is published.

Pings are reduced once to what each truck did per day, hour and cell.  That table
doesn't depend on zones, so it can be judged under any catalog.  Under the changed one
only those truck-days are counted anew that touched a cell whose label changes; the
others keep their measures.  Every day is then scored against its own catalog's
baseline, because that moves with any change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DEFAULT_GRID, DetectionConfig, GridSpec, execution_config
from hexfleet.operators.baseline import fleet_baseline
from hexfleet.operators.enrich import (
    NO_VIOLATION,
    UNKNOWN_ZONE,
    add_time_parts,
    assign_cells,
    classify_zones,
    mark_restricted,
    off_hours,
)
from hexfleet.operators.features import KEY
from hexfleet.operators.scoring import score_truck_days
from hexfleet.operators.zones import authorized_cells, cover_row_bound, restricted_cells
from hexfleet.sources.store import checkpointed

VERDICT = ["severity", "final_score", "primary_reason"]


def cell_activity(pings: DataFrame, grid: GridSpec = DEFAULT_GRID, config: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Pings and slow pings per truck, date, hour and cell; a missing fix has a null cell."""
    slow = ~F.isnan("speed_kmh") & (F.col("speed_kmh") < F.lit(config.dwell_speed_kmh))
    placed = add_time_parts(assign_cells(pings, grid))
    return placed.groupBy(*KEY, "hour", "cell").agg(F.count(F.lit(1)).alias("pings"), F.count_if(slow).alias("slow_pings"))


def scored_measures(
    activity: DataFrame, catalog: DataFrame, grid: GridSpec = DEFAULT_GRID, config: DetectionConfig = DEFAULT_DETECTION
) -> DataFrame:
    """The measures per truck-day that its score depends on, under one catalog."""
    small = cover_row_bound(catalog, config) <= execution_config(activity.sparkSession).broadcast_max_rows
    zoned = mark_restricted(
        classify_zones(activity, authorized_cells(catalog, grid, config), small), restricted_cells(catalog, grid, config), small
    )
    restricted = F.col("restricted_violation") != F.lit(NO_VIOLATION)

    def total(column: str, condition) -> F.Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(F.lit(0)))

    return zoned.groupBy(*KEY).agg(
        F.max(F.when(restricted, F.col("restricted_violation"))).alias("restricted_zone_hit"),
        total("pings", restricted).alias("restricted_ping_count"),
        total("pings", off_hours(F.col("hour"), config)).alias("off_hours_pings"),
        total("slow_pings", F.col("zone") == F.lit(UNKNOWN_ZONE)).alias("dwell_unknown_pings"),
    )


def relabelled_cells(
    catalog: DataFrame, changed: DataFrame, grid: GridSpec = DEFAULT_GRID, config: DetectionConfig = DEFAULT_DETECTION
) -> DataFrame:
    """Cells whose authorized or restricted zone differs between two catalogs."""
    found = []
    for cover in (authorized_cells, restricted_cells):
        old = cover(catalog, grid, config).select("cell", F.col("zone").alias("old"))
        new = cover(changed, grid, config).select("cell", F.col("zone").alias("new"))
        found.append(old.join(new, "cell", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("cell"))
    return found[0].union(found[1]).distinct()


def preview_zone_change(
    pings: DataFrame,
    catalog: DataFrame,
    changed: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    config: DetectionConfig = DEFAULT_DETECTION,
) -> DataFrame:
    """Truck-days whose severity or primary reason would change with the catalog.

    Returns the key and, with prefixes ``old_`` and ``new_``, severity, final_score and
    primary_reason under both catalogs.  Nothing is published.
    """
    activity = checkpointed(cell_activity(pings, grid, config))
    old = checkpointed(scored_measures(activity, catalog, grid, config))
    touched = activity.join(relabelled_cells(catalog, changed, grid, config), "cell", "left_semi").select(*KEY).distinct()
    touched = checkpointed(touched)
    recounted = scored_measures(activity.join(touched, KEY, "left_semi"), changed, grid, config)
    new = checkpointed(old.join(touched, KEY, "left_anti").unionByName(recounted))

    def verdicts(measures: DataFrame, prefix: str) -> DataFrame:
        scored = score_truck_days(measures, fleet_baseline(measures), config)
        return scored.select(*KEY, *(F.col(c).alias(f"{prefix}_{c}") for c in VERDICT))

    both = verdicts(old, "old").join(verdicts(new, "new"), KEY)
    differs = (F.col("old_severity") != F.col("new_severity")) | (F.col("old_primary_reason") != F.col("new_primary_reason"))
    return both.where(differs).select(*KEY, *(f"{prefix}_{c}" for c in VERDICT for prefix in ("old", "new")))
