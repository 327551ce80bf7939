"""Block-stitched sequences equal a brute-force walk over each key in order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hexfleet.operators import movement
from hexfleet.operators.sequence import consecutive_pairs, label_runs

SCHEMA = "k STRING, ts TIMESTAMP_NTZ, lat DOUBLE, zone STRING"


def rows(seed: int, n: int = 600):
    """Made-up rows: one hot key, tied timestamps, NULL positions and states, repeats."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 3, 6, 0, 0)
    out = []
    for _ in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b"])
        ts = base + dt.timedelta(seconds=rnd.choice([0, 30, 60]) * rnd.randint(0, 400))
        lat = rnd.choice([None, 47.1, 47.2, 47.3])
        zone = rnd.choice(["x", "y", None])
        out.append((key, ts, lat, zone))
    # Exact repeats and a key with a single row.
    out += out[:20] + [("single", base, 47.0, "x")]
    return out


def sort_key(r):
    # Nulls order after values, as in the helpers.
    return (r[1], r[2] is None, r[2] or 0.0, r[3] is None, r[3] or "")


def brute_pairs(data):
    by_key = {}
    for r in data:
        by_key.setdefault(r[0], []).append(r)
    pairs = []
    for key, items in by_key.items():
        items.sort(key=sort_key)
        for a, b in zip(items, items[1:]):
            pairs.append((key, a[1], a[2], a[3], b[1], b[2], b[3]))
    return sorted(pairs, key=str)


def brute_runs(data):
    by_key = {}
    for r in data:
        by_key.setdefault(r[0], []).append(r)
    runs = []
    for key, items in by_key.items():
        items.sort(key=sort_key)
        current = None
        for r in items:
            if current is None or current[1] != r[3]:
                current = [key, r[3], r[1], 0]
                runs.append(current)
            current[3] += 1
    return sorted((tuple(r) for r in runs), key=str)


@pytest.mark.parametrize("block_seconds", [60, 600, 86400])
def test_pairs_match_brute_force(spark, block_seconds):
    data = rows(1)
    df = spark.createDataFrame(data, SCHEMA).repartition(7)
    got = consecutive_pairs(df, ["k"], ["ts", "lat"], payload=["zone"], block_seconds=block_seconds).select(
        "k", "prev.ts", "prev.lat", "prev.zone", "cur.ts", "cur.lat", "cur.zone"
    )
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_pairs(data)


@pytest.mark.parametrize("block_seconds", [60, 900, 86400])
def test_runs_match_brute_force(spark, block_seconds):
    data = rows(2)
    df = spark.createDataFrame(data, SCHEMA).repartition(5)
    labelled = label_runs(df, ["k"], ["ts", "lat"], F.col("zone"), payload=["zone"], block_seconds=block_seconds)
    got = labelled.groupBy("k", "run_start").agg(
        F.first("run_state").alias("state"), F.min("ts").alias("start"), F.count(F.lit(1)).alias("n")
    ).select("k", "state", "start", "n")
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_runs(data)
    starts = labelled.where("is_run_start").count()
    assert starts == len(brute_runs(data))


def test_block_width_from_session_setting(spark):
    data = rows(4)
    df = spark.createDataFrame(data, SCHEMA)
    spark.conf.set("hexfleet.sequence.blockSeconds", "120")
    try:
        got = consecutive_pairs(df, ["k"], ["ts", "lat"], payload=["zone"]).select(
            "k", "prev.ts", "prev.lat", "prev.zone", "cur.ts", "cur.lat", "cur.zone"
        )
        assert sorted((tuple(r) for r in got.collect()), key=str) == brute_pairs(data)
    finally:
        spark.conf.unset("hexfleet.sequence.blockSeconds")


def test_gaps_below_a_second_are_no_jumps(spark):
    # Made-up fixes: 1 m in half a second is 8 km/h, 1 km in half a second is impossible.
    day = dt.datetime(2025, 3, 3, 8)
    step = dt.timedelta(seconds=0.5)
    fixes = [("A", day, 47.0, 8.0), ("A", day + step, 47.00001, 8.0), ("A", day + 2 * step, 47.01, 8.0)]
    pings = spark.createDataFrame([(*f, 8.0) for f in fixes], "truck_id STRING, timestamp TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, speed_kmh DOUBLE")
    found = movement.implied_speed_violations(pings).first()
    assert (found["pairs"], found["jumps"]) == (2, 1)
