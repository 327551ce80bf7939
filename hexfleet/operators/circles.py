"""Pings inside the true circles of restricted zones, beside those their cells catch.

A circle of any size is covered by a few square tiles of latitude and longitude,
of a size that fits the circle.  Pings look up their tile of each size in use, and
only those found there have their distance measured.  Cells are looked up in the
same join, so pings are read once and never paired with all zones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_DETECTION, DEFAULT_GRID, DetectionConfig, ExecutionConfig, GridSpec, execution_config
from hexfleet.functions.geo import EARTH_RADIUS_KM, haversine_km
from hexfleet.functions.grid import add_cell, valid_position
from hexfleet.operators.movement import KEY, with_date
from hexfleet.operators.zones import cover_row_bound, restricted_disks, restricted_zones

#: Tiles of level k are 180 / 2^k degrees wide; those of the last are about 20 m.
LAST_LEVEL = 20
#: Level under which the cells of the hexagon grid are looked up.
CELLS = -1
#: Added to a circle's reach in degrees, against rounding at its edge.
MARGIN = 1e-7


def _tile(lat, lon, level):
    """One number for the tile of ``level`` at whole tile steps ``lat`` and ``lon``; longitudes wrap."""
    return lat * F.lit(1 << (LAST_LEVEL + 2)) + F.pmod(lon, F.pow(F.lit(2.0), level + 1).cast("bigint"))


def circle_tiles(zones: DataFrame) -> DataFrame:
    """(level, tile) of every tile that a zone's circle may touch, at most six for each zone."""
    reach = F.col("radius_km") / F.lit(EARTH_RADIUS_KM)
    lat = F.radians("lat")
    # Circles that hold a pole reach all longitudes.
    aside = F.when(F.abs(lat) + reach < F.lit(math.pi / 2), F.degrees(F.asin(F.sin(reach) / F.cos(lat)))).otherwise(180.0)
    spans = zones.where(F.col("radius_km") >= 0).select(
        "*", (F.degrees(reach) + MARGIN).alias("up"), (aside + MARGIN).alias("aside")
    )
    fitting = F.floor(F.log2(F.lit(90.0) / F.greatest("up", "aside")))
    sized = spans.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(LAST_LEVEL), fitting)).cast("int"))
    size = F.lit(180.0) / F.pow(F.lit(2.0), F.col("level"))

    def steps(centre, reach, least, most):
        low, high = F.greatest(centre - reach, F.lit(least)), F.least(centre + reach, F.lit(most))
        return F.sequence(F.floor(low / size), F.floor(high / size))

    return (
        sized.withColumn("row", F.explode(steps(F.col("lat") + 90, F.col("up"), 0.0, 180.0)))
        .withColumn("column", F.explode(steps(F.col("lon") + 180, F.col("aside"), -360.0, 720.0)))
        .select("list_pos", "level", _tile(F.col("row"), F.col("column"), F.col("level")).alias("tile"))
        .distinct()
    )


def restricted_circle_days(
    pings: DataFrame,
    catalog: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    config: DetectionConfig = DEFAULT_DETECTION,
    execution: ExecutionConfig | None = None,
) -> DataFrame:
    """Per truck-day and restricted zone: pings in the circle and pings in the zone's cells.

    Zones are judged each by itself; those without a position or a radius are left out.
    """
    execution = execution or execution_config(pings.sparkSession)
    zones = restricted_zones(catalog).where(
        valid_position(F.col("lat"), F.col("lon")) & F.col("radius_km").isNotNull() & ~F.isnan("radius_km")
    )
    circles = circle_tiles(zones)
    # At most LAST_LEVEL + 1 numbers, however many zones there are.
    levels = sorted(row["level"] for row in circles.select("level").distinct().collect())
    cells = restricted_disks(catalog, grid, config).select("list_pos", F.lit(CELLS).alias("level"), F.col("cell").alias("tile"))
    lookup = circles.unionByName(cells).join(
        zones.select("list_pos", F.col("name").alias("zone"), "lat", "lon", "radius_km"), "list_pos"
    )
    if cover_row_bound(catalog, config) <= execution.broadcast_max_rows:
        lookup = F.broadcast(lookup)

    def place(level: int):
        row, column = (F.floor((F.col(c) + half) / F.lit(180.0 / 2**level)) for c, half in (("latitude", 90), ("longitude", 180)))
        return F.struct(F.lit(level).alias("level"), _tile(row, column, F.lit(level)).alias("tile"))

    places = F.array(F.struct(F.lit(CELLS).alias("level"), F.col("cell").alias("tile")), *map(place, levels))
    found = (
        add_cell(with_date(pings), "latitude", "longitude", grid=grid)
        .where(F.col("cell").isNotNull())
        .select(*KEY, "timestamp", "latitude", "longitude", F.explode(places).alias("at"))
        .select(*KEY, "timestamp", "latitude", "longitude", "at.*")
        .join(lookup, ["level", "tile"])
    )
    by_cell = F.col("level") == CELLS
    inside = ~by_cell & (haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= F.col("radius_km"))
    return (
        found.withColumn("inside", inside)
        .where(by_cell | F.col("inside"))
        .groupBy(*KEY, "list_pos", "zone")
        .agg(
            F.count_if("inside").alias("circle_pings"),
            F.count_if(by_cell).alias("cell_pings"),
            F.min(F.when(F.col("inside"), F.col("timestamp"))).alias("first_inside"),
            F.max(F.when(F.col("inside"), F.col("timestamp"))).alias("last_inside"),
        )
    )
