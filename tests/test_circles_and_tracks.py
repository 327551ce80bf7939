"""True circles of restricted zones, and thinned tracks, against plain Python."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from hexfleet.operators.circles import restricted_circle_days
from hexfleet.operators.simplify import simplify_trajectories
from hexfleet.plans import reports
from hexfleet.sources import tables

START = dt.datetime(2025, 3, 4, 8)


def km(a_lat, a_lon, b_lat, b_lon):
    u, v = (
        np.array([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))])
        for p, q in ((a_lat, a_lon), (b_lat, b_lon))
    )
    return 6371 * 2 * math.asin(min(1.0, float(np.linalg.norm(u - v)) / 2))


def test_circles_of_every_size_and_place(spark):
    # Made-up zones and pings, also at the poles and the date line.
    rng = random.Random(3)
    centres = [(47.2, 8.4), (0.0, 179.9999), (10.0, -180.0), (89.9, 20.0), (-90.0, 0.0), (60.0, 0.0)]
    zones = [(f"z{i}", *rng.choice(centres), r, "park") for i, r in enumerate([0.0, 0.01, 0.3, 1.0, 1.5, 20.0, 400.0, 3000.0, 9000.0, 15000.0, 21000.0] * 3)]
    zones += [("none", 47.2, 8.4, None, "park"), ("nowhere", None, 8.4, 1.0, "park"), ("z0", 47.2, 8.4, 1.0, "park")]
    catalog = spark.createDataFrame([("c", None, [], [], [], zones, [], None)], tables.ZONE_CATALOG_SCHEMA)
    points = [*centres, (None, 8.4), (91.0, 0.0), (float("nan"), 1.0), (90.0, 180.0)]
    for lat, lon in centres:
        for reach in (1e-4, 0.003, 0.01, 0.2, 3, 40):
            points += [(max(-90.0, min(90.0, lat + rng.uniform(-reach, reach))), (lon + 180 + rng.uniform(-reach, reach)) % 360 - 180) for _ in range(6)]
    pings = [("T", START + dt.timedelta(seconds=i), *p, 1.0) for i, p in enumerate(points)]
    found = restricted_circle_days(spark.createDataFrame(pings, tables.PINGS_SCHEMA), catalog).collect()
    got = {r["list_pos"]: (r["circle_pings"], r["first_inside"], r["last_inside"]) for r in found if r["circle_pings"]}
    want = {}
    for i, (_, lat, lon, radius, _) in enumerate(zones):
        if radius is None or lat is None:
            continue
        times = [t for _, t, a, b, _ in pings if a is not None and abs(a) <= 90 and km(lat, lon, a, b) <= radius + 1e-9]
        if times:
            want[i] = (len(times), min(times), max(times))
    assert got == want
    assert {r["list_pos"] for r in found} <= {i for i, z in enumerate(zones) if z[1] is not None and z[3] is not None}


def test_cells_are_counted_for_each_zone_by_itself(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = reports.restricted_circle_days(spark, data_dir).collect()
    assert len(rows) == len({(r["truck_id"], r["date"], r["list_pos"]) for r in rows})
    # A ping that the resolved cover catches lies in the own cells of at least one zone.
    resolved = sum(r["restricted_ping_count"] for r in reports.decisions_for(spark, data_dir).collect())
    assert 0 < resolved <= sum(r["cell_pings"] for r in rows)


def gap(p, a, b):
    d, q = b - a, p - a
    at = 0.0 if not d.any() else min(1.0, max(0.0, float(q @ d) / float(d @ d)))
    return float(np.linalg.norm(q - at * d))


def check_track(all_points, kept, error=50.0):
    """Kept points are a part of the track, near all others, and none is needless."""
    scale = math.cos(math.radians(47.214))
    plane = [6371000 * np.array([math.radians(p[2]) * scale, math.radians(p[1])]) for p in all_points]
    at, i = [], 0
    for p in kept:
        i = all_points.index(p, i)
        at.append(i)
        i += 1
    # Of equal points, either may be the last one kept.
    assert kept[0] == all_points[0] and kept[-1] == all_points[-1]
    at[-1] = len(all_points) - 1
    for a, b in zip(at, at[1:]):
        assert all(gap(plane[k], plane[a], plane[b]) <= error + 0.01 for k in range(a + 1, b))
    for a, b in zip(at, at[2:]):
        assert any(gap(plane[k], plane[a], plane[b]) > error - 0.01 for k in range(a + 1, b))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_thinned_tracks_keep_their_shape(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    days = {}
    for r in tables.read_pings(spark, data_dir).collect():
        if r["latitude"] is not None and r["longitude"] is not None and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180:
            days.setdefault((r["truck_id"], r["timestamp"].date()), []).append((r["timestamp"], r["latitude"], r["longitude"]))
    rows = reports.simplify_trajectories(spark, data_dir).collect()
    assert {(r["truck_id"], r["date"]) for r in rows} == {k for k, v in days.items() if len(v) > 1}
    for r in rows:
        points = sorted(days[r["truck_id"], r["date"]])
        assert (r["n_input"], r["n_points"]) == (len(points), len(r["points"]))
        check_track(points, [tuple(p) for p in r["points"]])


def test_thinning_across_hours(spark):
    rng = random.Random(5)
    # A walk with long straight parts, one with none, and a truck that never moves.
    straight = [(START + dt.timedelta(seconds=20 * i), 47.0 + 1e-5 * i, 8.0 + 1e-3 * (i // 400 % 2) + 1e-6 * rng.random()) for i in range(1200)]
    wild, lat, lon = [], 47.0, 8.0
    for i in range(900):
        lat, lon = lat + rng.gauss(0, 2e-4), lon + rng.gauss(0, 2e-4)
        wild.append((START + dt.timedelta(seconds=37 * i), lat, lon))
    still = [(START + dt.timedelta(minutes=i), 47.0, 8.0) for i in range(300)]
    tracks = {"straight": straight, "wild": wild, "still": still, "pair": still[:2]}
    rows = [(k, *p, None) for k, points in tracks.items() for p in points] + [("alone", START, 47.0, 8.0, None)]
    found = {r["truck_id"]: r for r in simplify_trajectories(spark.createDataFrame(rows, tables.PINGS_SCHEMA)).collect()}
    assert set(found) == set(tracks)
    for name, points in tracks.items():
        check_track(points, [tuple(p) for p in found[name]["points"]])
    assert found["still"]["n_points"] == 2 and found["straight"]["n_points"] < 12
