"""Grid laws: disk sizes, distance to the cell centre, and the two overlap rules."""

import math
import random

from pyspark.sql import functions as F

from hexfleet.functions.grid import add_cell, cell_center, disk_offsets, hex_distance
from hexfleet.operators.zones import authorized_cells, restricted_cells
from hexfleet.sources.tables import ZONE_CATALOG_SCHEMA


def catalog(spark, authorized, restricted):
    row = {
        "catalog_id": "test",
        "depot": None,
        "construction_sites": [],
        "quarries": [],
        "disposal_zones": [],
        "restricted_zones": restricted,
        "authorized_locations": authorized,
        "work_hours": {"start_hour": 7, "end_hour": 17},
    }
    return spark.createDataFrame([row], ZONE_CATALOG_SCHEMA)


def test_disk_sizes(spark):
    df = spark.range(0, 8).select(F.col("id").cast("int").alias("k"))
    got = {r["k"]: r["n"] for r in df.select("k", F.size(disk_offsets(F.col("k"))).alias("n")).collect()}
    assert got == {k: 3 * k * (k + 1) + 1 for k in range(8)}


def test_disk_members_are_within_k_rings(spark):
    df = spark.createDataFrame([((1 << 61) + (1 << 30),)], "c BIGINT")
    rows = df.select("c", F.explode(disk_offsets(F.lit(3))).alias("o")).select(
        hex_distance(F.col("c") + F.col("o"), F.col("c")).alias("d")
    ).collect()
    assert max(r["d"] for r in rows) == 3 and len(rows) == 37


def test_points_lie_within_one_edge_of_their_centre(spark):
    rnd = random.Random(7)
    pts = [(47.0 + rnd.random() * 0.6, 8.1 + rnd.random() * 0.8) for _ in range(3000)]
    df = add_cell(spark.createDataFrame(pts, "latitude DOUBLE, longitude DOUBLE"), "latitude", "longitude")
    lat, lon = cell_center(F.col("cell"))
    rows = df.select("latitude", "longitude", lat.alias("clat"), lon.alias("clon")).collect()
    worst = 0.0
    for r in rows:
        dy = math.radians(r["latitude"] - r["clat"]) * 6371000
        dx = math.radians(r["longitude"] - r["clon"]) * 6371000 * math.cos(math.radians(47.214))
        worst = max(worst, math.hypot(dx, dy))
    assert worst <= 200.0 + 1e-6


def test_invalid_positions_have_no_cell(spark):
    rows = [(None, 8.3), (47.2, None), (float("nan"), 8.3), (95.0, 8.3), (47.2, 181.0), (47.2, 8.3)]
    df = add_cell(spark.createDataFrame(rows, "latitude DOUBLE, longitude DOUBLE"), "latitude", "longitude")
    cells = [r["cell"] for r in df.collect()]
    assert cells[:5] == [None] * 5 and cells[5] is not None


def test_first_authorized_entry_wins_overlap(spark):
    # Made-up catalog: two locations 700 m apart, plus a repeat of the first.
    auth = [
        {"name": "a", "lat": 47.2, "lon": 8.3, "type": "site"},
        {"name": "b", "lat": 47.2063, "lon": 8.3, "type": "quarry"},
        {"name": "a", "lat": 47.2, "lon": 8.3, "type": "site"},
    ]
    cover = authorized_cells(catalog(spark, auth, [])).collect()
    assert len({r["cell"] for r in cover}) == len(cover)
    a_cells = {r["cell"] for r in cover if r["zone"] == "site:a"}
    assert len(a_cells) == 37
    assert all(r["list_pos"] == 0 for r in cover if r["zone"] == "site:a")
    assert 0 < sum(1 for r in cover if r["zone"] == "quarry:b") < 37


def test_last_restricted_zone_wins_and_radius_picks_rings(spark):
    restr = [
        {"name": "small", "lat": 47.1, "lon": 8.4, "radius_km": 0.99, "type": "park"},
        {"name": "large", "lat": 47.3, "lon": 8.4, "radius_km": 1.0, "type": "park"},
        {"name": "later", "lat": 47.1, "lon": 8.4, "radius_km": 0.5, "type": "school"},
    ]
    cover = restricted_cells(catalog(spark, [], restr)).collect()
    by_zone = {}
    for r in cover:
        by_zone.setdefault(r["zone"], 0)
        by_zone[r["zone"]] += 1
    assert by_zone == {"large": 19, "later": 7}
