"""Dwell hotspots: connected clusters of neighbouring grid cells with heavy
unknown-zone dwell.

Cells are vertices and grid neighbours at distance 1 are edges, so the graph
comes from an equi-join on neighbour ids (six per cell), never from pairs of
arbitrary cells.  Components are found by min-label propagation with pointer
jumping: each round every cell takes the smallest label among itself, its
neighbours and its label's label.  Rounds are checkpointed to cut lineage,
and the loop on the driver only reads how many labels changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig
from hexfleet.functions.grid import disk_offsets
from hexfleet.operators.enrich import dwell
from hexfleet.sources.store import checkpointed


def neighbour_edges(cells: DataFrame) -> DataFrame:
    """(src, dst) for every pair of distinct cells in ``cells`` at grid distance 1."""
    around = cells.select(
        F.col("cell").alias("src"), F.explode(disk_offsets(F.lit(1))).alias("offset")
    ).where(F.col("offset") != 0)
    candidates = around.select("src", (F.col("src") + F.col("offset")).alias("dst"))
    return candidates.join(cells.select(F.col("cell").alias("dst")), "dst", "left_semi")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(cell, component) where component is the smallest cell of its component."""
    edges = checkpointed(edges)
    labels = checkpointed(vertices.select("cell", F.col("cell").alias("label")))
    while True:
        via_edges = edges.join(labels.withColumnRenamed("cell", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nbr_label")
        )
        parent = labels.select(F.col("cell").alias("label"), F.col("label").alias("grand"))
        updated = (
            labels.join(via_edges, labels.cell == via_edges.src, "left")
            .join(parent, "label", "left")
            .select(
                "cell",
                F.least(F.col("label"), F.coalesce("nbr_label", "label"), F.coalesce("grand", "label")).alias(
                    "new_label"
                ),
                F.col("label").alias("old_label"),
            )
        )
        updated = checkpointed(updated)
        changed = updated.where(F.col("new_label") != F.col("old_label")).limit(1).count()
        labels = updated.select("cell", F.col("new_label").alias("label"))
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def dwell_hotspot_clusters(
    enriched: DataFrame, min_pings: int = 10, config: DetectionConfig = DEFAULT_DETECTION
) -> DataFrame:
    """One row per connected cluster of hot cells (at least ``min_pings`` dwell pings)."""
    dwell_pings = enriched.where(F.col("cell").isNotNull() & dwell(F.col("zone"), F.col("speed_kmh"), config))
    per_cell = dwell_pings.groupBy("cell").agg(F.count(F.lit(1)).alias("pings"))
    hot = checkpointed(per_cell.where(F.col("pings") >= F.lit(min_pings)))
    components = connected_components(hot.select("cell"), neighbour_edges(hot.select("cell")))
    members = dwell_pings.join(components, "cell")
    return members.groupBy(F.col("component").alias("cluster_id")).agg(
        F.count_distinct("cell").alias("cells"),
        F.count(F.lit(1)).alias("dwell_pings"),
        F.count_distinct("truck_id").alias("trucks"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
    )
