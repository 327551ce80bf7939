"""Days with the same route, against a comparison of all pairs."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from hexfleet.operators.enrich import assign_cells
from hexfleet.operators.movement import with_date
from hexfleet.operators.twins import same_route_days
from hexfleet.sources import tables

SCHEMA = "truck_id string, timestamp timestamp_ntz, latitude double, longitude double, speed_kmh double"


def check(pings):
    routes = defaultdict(set)
    for r in assign_cells(with_date(pings)).where("cell is not null").select("truck_id", "date", "cell").distinct().collect():
        routes[r.truck_id, r.date].add(r.cell)

    def similarity(a, b):
        return len(routes[a] & routes[b]) / len(routes[a] | routes[b])

    rows = same_route_days(pings).collect()
    assert sorted((r.truck_id, r.date, r.cells) for r in rows) == sorted((*k, len(v)) for k, v in routes.items())
    missed = having = 0
    for r in rows:
        key = (r.truck_id, r.date)
        if r.twin_truck_id is None:
            assert r.twin_date is None and r.similarity is None
            lost = any(k[0] != r.truck_id and similarity(key, k) >= 0.8 for k in routes)
            missed += lost
            having += lost
        else:
            twin = (r.twin_truck_id, r.twin_date)
            assert twin[0] != r.truck_id and r.similarity == similarity(key, twin) >= 0.8
            having += 1
    assert missed <= -(-having // 100)
    return having


def test_twins_among_made_up_routes(spark):
    rng = random.Random(5)
    spots = [(47.0 + 0.01 * i, 8.0 + 0.01 * j) for i in range(12) for j in range(12)]
    base = [rng.sample(spots, 30) for _ in range(6)]
    rows = []
    for truck in range(60):
        for day in range(3):
            # Some days keep to a common route, some leave out or add a few places, one truck repeats itself.
            route = list(base[0] if truck % 3 == 0 else base[truck % 6])
            route = route[rng.choice([0, 0, 1, 3, 6, 9]) :] + rng.sample(spots, rng.choice([0, 1, 3]))
            if truck == 59:
                route = [(10.0 + k, 20.0) for k in range(5)]
            at = dt.datetime(2025, 3, 1 + day, 8)
            rows += [(f"T{truck}", at + dt.timedelta(minutes=i), *p, 1.0) for i, p in enumerate(route)]
    rows += rows[:50] + [("T99", dt.datetime(2025, 3, 1), None, 8.0, 1.0), ("T98", dt.datetime(2025, 3, 1), 47.0, float("nan"), 1.0)]
    rng.shuffle(rows)
    assert check(spark.createDataFrame(rows, SCHEMA)) > 100
    assert same_route_days(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_twins_of_stored_pings(spark, data_root, folder):
    check(tables.read_pings(spark, os.path.join(data_root, folder)))
