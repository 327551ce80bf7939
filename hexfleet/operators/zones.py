"""Zone catalog tables and their grid covers.

A spatial join of pings against zone shapes becomes an equi-join on cell id:
each zone is expanded to the cells it covers (a few dozen per zone, so the
expansion is tiny and happens once), and pings are never expanded.

Overlaps are resolved in catalog order, in opposite directions for the two kinds:
the earliest authorized location wins a cell, while the latest restricted zone
wins.  Every entry carries its 0-based ``list_pos`` so both rules are explicit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DEFAULT_GRID, DetectionConfig, GridSpec
from hexfleet.functions.grid import add_cell, disk_offsets


def authorized_locations(catalog: DataFrame) -> DataFrame:
    """One row per ``authorized_locations`` entry with its 0-based ``list_pos``."""
    return catalog.select(F.posexplode("authorized_locations").alias("list_pos", "loc")).select(
        F.col("list_pos").cast("int").alias("list_pos"),
        F.col("loc.name").alias("name"),
        F.col("loc.type").alias("type"),
        F.col("loc.lat").alias("lat"),
        F.col("loc.lon").alias("lon"),
    )


def restricted_zones(catalog: DataFrame) -> DataFrame:
    """One row per ``restricted_zones`` entry with its 0-based ``list_pos``."""
    return catalog.select(F.posexplode("restricted_zones").alias("list_pos", "zone")).select(
        F.col("list_pos").cast("int").alias("list_pos"),
        F.col("zone.name").alias("name"),
        F.col("zone.type").alias("type"),
        F.col("zone.lat").alias("lat"),
        F.col("zone.lon").alias("lon"),
        F.col("zone.radius_km").alias("radius_km"),
    )


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Authorized and restricted entries in one table, keyed by (kind, list_pos).

    ``radius_km`` is NULL for authorized entries.  Depot, category arrays and work
    hours are not part of the output; detection reads only these two lists.
    """
    auth = authorized_locations(catalog).select(
        F.lit("authorized").alias("kind"),
        "list_pos",
        "name",
        "type",
        "lat",
        "lon",
        F.lit(None).cast("double").alias("radius_km"),
    )
    restr = restricted_zones(catalog).select(
        F.lit("restricted").alias("kind"), "list_pos", "name", "type", "lat", "lon", "radius_km"
    )
    return auth.unionByName(restr)


def zone_layer(catalog: DataFrame) -> DataFrame:
    """Map markers: authorized points and restricted circles with ``radius_m``."""
    return catalog_entries(catalog).select(
        "kind",
        "list_pos",
        "name",
        "type",
        "lat",
        "lon",
        (F.col("radius_km") * F.lit(1000.0)).alias("radius_m"),
    )


def combine_locations(catalog: DataFrame) -> DataFrame:
    """Depot, construction sites, quarries and disposal zones as one ordered list.

    ``pos`` numbers the concatenation from 0 and duplicates are kept, so the
    result can seed an authorized-locations list whose order decides overlaps.
    """
    parts = F.concat(
        F.array(F.struct(F.lit("depot").alias("category"), F.col("depot").alias("loc"))),
        F.transform("construction_sites", lambda x: F.struct(F.lit("construction_sites").alias("category"), x.alias("loc"))),
        F.transform("quarries", lambda x: F.struct(F.lit("quarries").alias("category"), x.alias("loc"))),
        F.transform("disposal_zones", lambda x: F.struct(F.lit("disposal_zones").alias("category"), x.alias("loc"))),
    )
    return catalog.select(F.posexplode(parts).alias("pos", "item")).select(
        F.col("pos").cast("int").alias("pos"),
        F.col("item.category").alias("category"),
        F.col("item.loc.name").alias("name"),
        F.col("item.loc.lat").alias("lat"),
        F.col("item.loc.lon").alias("lon"),
        F.col("item.loc.type").alias("type"),
    )


def _expand_disk(entries: DataFrame, rings_col: str, grid: GridSpec) -> DataFrame:
    with_center = add_cell(entries, "lat", "lon", out="center", grid=grid)
    return with_center.where(F.col("center").isNotNull()).select(
        "*", F.explode(disk_offsets(F.col(rings_col))).alias("offset")
    ).withColumn("cell", F.col("center") + F.col("offset"))


def authorized_disks(
    catalog: DataFrame, grid: GridSpec = DEFAULT_GRID, config: DetectionConfig = DEFAULT_DETECTION
) -> DataFrame:
    """Every (entry, cell) pair of the authorized covers, before overlaps are resolved."""
    entries = authorized_locations(catalog).withColumn("rings", F.lit(config.authorized_rings))
    return _expand_disk(entries, "rings", grid).select(
        "list_pos", "cell", F.concat(F.col("type"), F.lit(":"), F.col("name")).alias("zone")
    )


def restricted_disks(
    catalog: DataFrame, grid: GridSpec = DEFAULT_GRID, config: DetectionConfig = DEFAULT_DETECTION
) -> DataFrame:
    """Every (entry, cell) pair of the restricted covers, before overlaps are resolved.

    A zone smaller than ``restricted_large_radius_km`` covers one ring, others two;
    the radius only selects the ring count.
    """
    entries = restricted_zones(catalog).withColumn(
        "rings",
        F.when(F.col("radius_km") < F.lit(config.restricted_large_radius_km), F.lit(config.restricted_small_rings))
        .otherwise(F.lit(config.restricted_large_rings)),
    )
    return _expand_disk(entries, "rings", grid).select("list_pos", "cell", F.col("name").alias("zone"))


def authorized_cells(
    catalog: DataFrame, grid: GridSpec = DEFAULT_GRID, config: DetectionConfig = DEFAULT_DETECTION
) -> DataFrame:
    """Authorized cover unique on ``cell``; the earliest entry wins an overlap."""
    return (
        authorized_disks(catalog, grid, config)
        .groupBy("cell")
        .agg(F.min(F.struct("list_pos", "zone")).alias("w"))
        .select("cell", F.col("w.zone").alias("zone"), F.col("w.list_pos").alias("list_pos"))
    )


def restricted_cells(
    catalog: DataFrame, grid: GridSpec = DEFAULT_GRID, config: DetectionConfig = DEFAULT_DETECTION
) -> DataFrame:
    """Restricted cover unique on ``cell``; the latest entry wins an overlap."""
    return (
        restricted_disks(catalog, grid, config)
        .groupBy("cell")
        .agg(F.max(F.struct("list_pos", "zone")).alias("w"))
        .select("cell", F.col("w.zone").alias("zone"), F.col("w.list_pos").alias("list_pos"))
    )


def cover_row_bound(catalog: DataFrame, config: DetectionConfig = DEFAULT_DETECTION) -> int:
    """Upper bound on the rows of both covers, read from the one-row catalog.

    A disk of k rings has 3k(k+1)+1 cells, so the bound follows from the entry
    counts alone; it is what makes broadcasting the covers safe.
    """
    def disk(k: int) -> int:
        return 3 * k * (k + 1) + 1

    row = catalog.select(
        F.coalesce(F.sum(F.size("authorized_locations")), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.size("restricted_zones")), F.lit(0)).alias("r"),
    ).first()
    big = max(config.restricted_small_rings, config.restricted_large_rings)
    return max(int(row["a"]), 0) * disk(config.authorized_rings) + max(int(row["r"]), 0) * disk(big)


def zone_overlaps(
    catalog: DataFrame, grid: GridSpec = DEFAULT_GRID, config: DetectionConfig = DEFAULT_DETECTION
) -> DataFrame:
    """Pairs of catalog entries whose unresolved covers share cells.

    Self-join on ``cell`` of the (entry, cell) table; the pair is ordered by
    (kind, list_pos) with 'authorized' before 'restricted'.
    """
    disks = authorized_disks(catalog, grid, config).select(
        F.lit(0).alias("k"), F.lit("authorized").alias("kind"), "list_pos", "cell"
    ).unionByName(
        restricted_disks(catalog, grid, config).select(
            F.lit(1).alias("k"), F.lit("restricted").alias("kind"), "list_pos", "cell"
        )
    ).distinct()
    a = disks.select(*[F.col(c).alias(f"a_{c}") for c in disks.columns])
    b = disks.select(*[F.col(c).alias(f"b_{c}") for c in disks.columns])
    pairs = a.join(
        b,
        (F.col("a_cell") == F.col("b_cell"))
        & (F.struct("a_k", "a_list_pos") < F.struct("b_k", "b_list_pos")),
    )
    return (
        pairs.groupBy("a_kind", "a_list_pos", "b_kind", "b_list_pos")
        .agg(F.count(F.lit(1)).alias("shared_cells"))
        .select(
            "a_kind",
            F.col("a_list_pos").alias("a_pos"),
            "b_kind",
            F.col("b_list_pos").alias("b_pos"),
            "shared_cells",
        )
    )
