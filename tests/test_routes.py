"""Plans are matched with pings by tiles, in joins that hold no table whole."""

import datetime as dt

from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_GRID
from hexfleet.functions.grid import add_cell, disk_offsets, tile_of, tiles_around

STOPS = "route_id STRING, truck_id STRING, service_date DATE, seq INT, stop_name STRING, lat DOUBLE, lon DOUBLE"
PINGS = "truck_id STRING, timestamp TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE"
DAY = dt.date(2025, 3, 3)
LAT, LON = DEFAULT_GRID.origin_lat, DEFAULT_GRID.origin_lon


def _plan(spark):
    """Two stops some kilometres apart and pings beside the first one, all made up for the test."""
    stops = spark.createDataFrame(
        [("R", "T", DAY, 1, "yard", LAT, LON), ("R", "T", DAY, 2, "pit", LAT + 0.05, LON), ("R", "T", DAY, 3, "?", None, None)], STOPS
    )
    at = dt.datetime(2025, 3, 3, 8)
    # Cells are some 300 m apart: half a kilometre is within three rings, two are not.
    near, far = LAT - 0.005, LAT - 0.02
    pings = [("T", at + dt.timedelta(minutes=m), lat, LON) for m, lat in ((0, far), (9, near), (5, near))]
    return stops, spark.createDataFrame(pings, PINGS)


def test_tiles_around_a_cell_hold_its_whole_disk(spark):
    points = spark.range(400).select((LAT + (F.col("id") % 20 - 10) / 300).alias("lat"), (LON + (F.col("id") / 20 - 10) / 200).alias("lon"))
    for rings in (0, 1, 3):
        cells = add_cell(points, "lat", "lon").select("cell", F.explode(disk_offsets(F.lit(rings))).alias("offset"))
        held = F.array_contains(tiles_around(F.col("cell"), rings), tile_of(F.col("cell") + F.col("offset"), rings))
        assert cells.where(~held).count() == 0
        assert cells.select(F.max(F.size(tiles_around(F.col("cell"), rings)))).first()[0] <= 4
