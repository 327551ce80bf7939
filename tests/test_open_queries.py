"""Queries whose output is not fixed by SQL: checked by laws, brute force or round trip."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from hexfleet.operators import clusters
from hexfleet.operators.clusters import dwell_hotspot_clusters
from hexfleet.operators.maplayers import sample_days
from hexfleet.plans import detection, reports
from hexfleet.sources import store


def test_sample_is_repeatable_and_sized(spark):
    days = spark.createDataFrame(
        [(f"T{i}", dt.date(2025, 3, 1 + i % 20)) for i in range(300)], "truck_id STRING, date DATE"
    )
    first = {tuple(r) for r in sample_days(days.repartition(7), 8, 1).collect()}
    again = {tuple(r) for r in sample_days(days.repartition(3), 8, 1).collect()}
    assert first == again and len(first) == 8
    few = sample_days(days.limit(5), 8, 1).count()
    assert few == 5


def test_approx_queries_stay_within_stated_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {r["cell"]: r["trucks"] for r in reports.cell_heatmap(spark, data_dir).collect()}
    approx = reports.approx_cell_truck_counts(spark, data_dir).collect()
    bad = sum(1 for r in approx if abs(r["trucks_est"] - exact[r["cell"]]) > max(1, 0.05 * exact[r["cell"]]))
    assert bad <= 0.01 * len(approx)
    assert all(1 <= r["trucks_est"] <= r["pings"] for r in approx)
    values = sorted(r["dwell_unknown_pings"] for r in detection.truck_day_features(spark, data_dir).collect())
    n = len(values)
    est = detection.approx_fleet_baseline(spark, data_dir).first()
    for p, col in ((0.5, "dwell_unknown_p50"), (0.9, "dwell_unknown_p90"), (0.95, "dwell_unknown_p95")):
        v = est[col]
        assert v in values
        assert sum(1 for x in values if x < v) <= (p + 0.01) * n
        assert sum(1 for x in values if x <= v) >= (p - 0.01) * n


def test_speed_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pings = spark.read.parquet(os.path.join(data_dir, "gps_pings.parquet")).withColumn("date", F.to_date("timestamp"))
    speeds = {}
    for r in pings.select("truck_id", "date", "speed_kmh").collect():
        s = r["speed_kmh"]
        if s is not None and s == s:
            speeds.setdefault((r["truck_id"], r["date"]), []).append(s)
    for r in reports.approx_speed_quantiles(spark, data_dir).collect():
        vals = sorted(speeds.get((r["truck_id"], r["date"]), []))
        assert r["n_speeds"] == len(vals)
        for p, v in ((0.5, r["speed_p50"]), (0.9, r["speed_p90"])):
            if not vals:
                assert v is None
                continue
            assert v in vals
            assert sum(1 for x in vals if x < v) <= (p + 0.01) * len(vals)
            assert sum(1 for x in vals if x <= v) >= (p - 0.01) * len(vals)


def test_hotspot_clusters_match_brute_force(spark):
    # Made-up dwell pings: cells of two blobs plus one isolated hot cell.
    rnd = random.Random(3)
    rows = []
    centres = [(47.20, 8.30), (47.30, 8.50), (47.10, 8.10)]
    for ci, (lat0, lon0) in enumerate(centres):
        for _ in range(400 if ci < 2 else 12):
            spread = 0.004 if ci < 2 else 0.0
            rows.append((f"T{rnd.randint(1, 9)}", lat0 + rnd.uniform(-spread, spread), lon0 + rnd.uniform(-spread, spread)))
    df = spark.createDataFrame(rows, "truck_id STRING, latitude DOUBLE, longitude DOUBLE")
    from hexfleet.functions.grid import add_cell, cell_q, cell_r

    enriched = add_cell(df, "latitude", "longitude").withColumn("zone", F.lit("unknown")).withColumn(
        "speed_kmh", F.lit(0.0)
    )
    got = {r["cluster_id"]: (r["cells"], r["dwell_pings"]) for r in dwell_hotspot_clusters(enriched).collect()}
    counts = {}
    for r in enriched.select("cell", cell_q(F.col("cell")).alias("q"), cell_r(F.col("cell")).alias("r")).collect():
        key = (r["cell"], r["q"], r["r"])
        counts[key] = counts.get(key, 0) + 1
    hot = {k: v for k, v in counts.items() if v >= 10}
    by_qr = {(q, r): c for (c, q, r) in hot}
    parent = {c: c for (c, _, _) in hot}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for (c, q, r) in hot:
        for dq, dr in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)):
            other = by_qr.get((q + dq, r + dr))
            if other is not None:
                a, b = find(c), find(other)
                parent[max(a, b)] = min(a, b)
    want = {}
    for (c, _, _), v in hot.items():
        root = find(c)
        cells, pings = want.get(root, (0, 0))
        want[root] = (cells + 1, pings + v)
    fixed = {}
    for root, val in want.items():
        members = [c for (c, _, _) in hot if find(c) == root]
        fixed[min(members)] = val
    assert got == fixed


def test_export_round_trip_keeps_values(spark, data_root):
    import json

    data_dir = os.path.join(data_root, "odd")
    back = {(r["truck_id"], r["date"]): r for r in publishing_export(spark, data_dir).collect()}
    orig = detection.decisions_for(spark, data_dir).collect()
    assert len(back) == len(orig)
    for r in orig:
        b = back[(r["truck_id"], r["date"])]
        ev = {k: v for k, v in r["evidence"].asDict(recursive=True).items() if v is not None}
        assert json.loads(b["evidence_json"]) == ev
        assert b["restricted_zone_hit"] == r["restricted_zone_hit"]
        assert b["avg_speed"] == r["avg_speed"] and b["final_score"] == r["final_score"]


def publishing_export(spark, data_dir):
    return detection.export_decisions(spark, data_dir)


def test_daily_upsert_is_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = sorted(map(tuple, detection.daily_incremental_detection(spark, data_dir).collect()), key=str)
    again = sorted(map(tuple, detection.daily_incremental_detection(spark, data_dir).collect()), key=str)
    assert first == again and len(first) == len({(r[0], r[1]) for r in first})


def test_unflagged_days_and_drilldown_centre(spark, data_root):
    from hexfleet.operators import maplayers

    data_dir = os.path.join(data_root, "sf0.001")
    enriched = detection.enriched_pings(spark, data_dir)
    decisions = detection.decisions_for(spark, data_dir)
    via_pings = {tuple(r) for r in maplayers.normal_days(enriched, decisions).collect()}
    via_decisions = {tuple(r) for r in reports.normal_days(spark, data_dir).collect()}
    assert via_pings == via_decisions
    depot = (45.5, 9.25)
    centre = maplayers.drilldown_center(enriched, decisions, depot).collect()
    assert len(centre) == 1 and centre[0]["center_lat"] is not None
    empty = decisions.where(F.lit(False))
    assert tuple(maplayers.drilldown_center(enriched, empty, depot).first()) == depot


def test_decisions_csv_keeps_odd_names(spark, tmp_path):
    """Made-up zone names with outer spaces, quotes, commas and line breaks survive the export."""
    names = [" park ", 'the "old" quarry', "a,b", "two\nlines", None]
    schema = store.DECISIONS_CSV_SCHEMA
    rows = [tuple(name if f.name == "restricted_zone_hit" else f"T{i}" if f.name == "truck_id" else None for f in schema) for i, name in enumerate(names)]
    evidence = F.from_json(F.lit("{}"), store.EVIDENCE_JSON_SCHEMA)
    store.write_decisions_csv(spark.createDataFrame(rows, schema).withColumn("evidence", evidence), str(tmp_path / "csv"))
    found = {r.truck_id: r.restricted_zone_hit for r in store.read_decisions_csv(spark, str(tmp_path / "csv")).collect()}
    assert found == {f"T{i}": name for i, name in enumerate(names)}


def test_components_follow_a_long_chain(spark):
    cells = spark.range(300).select(F.col("id").alias("cell"))
    forward = spark.range(299).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    edges = forward.union(forward.select("dst", "src"))
    assert {r.component for r in clusters.connected_components(cells, edges).collect()} == {0}
