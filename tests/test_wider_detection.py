"""Verdicts per unit and over uploads, stored baselines, explanations and rule limits."""

import datetime as dt
import os
from itertools import groupby

from pyspark.sql import functions as F

from hexfleet.operators import units
from hexfleet.operators.baseline import baseline_for_ranges
from hexfleet.plans import detection, reports
from hexfleet.sources import store, tables
from hexfleet.sources.uploads import parse_upload_lines

PING = ["truck_id", "timestamp", "latitude", "longitude", "speed_kmh"]


def by_key(rows, *key):
    found = {tuple(r[k] for k in key): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_units_divide_truck_days(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = detection.detect_per_unit(spark, data_dir).collect()
    by_key(rows, "truck_id", "unit_id", "date")
    sender = {}
    for m in tables.read_unit_messages(spark, data_dir).collect():
        if m["unit_id"] is not None:
            k = (m["truck_id"], m["timestamp"], m["received_at"])
            sender[k] = min(m["unit_id"], sender.get(k, m["unit_id"]))
    counts = {}
    for p in tables.read_stored_pings(spark, data_dir).collect():
        k = (p["truck_id"], sender.get((p["truck_id"], p["timestamp"], p["received_at"])), p["timestamp"].date())
        counts[k] = counts.get(k, 0) + 1
    assert {(r["truck_id"], r["unit_id"], r["date"]): r["n_pings"] for r in rows} == counts


def test_without_messages_units_change_nothing(spark, data_root):
    stored = tables.read_stored_pings(spark, os.path.join(data_root, "sf0.001"))
    none = spark.createDataFrame([], tables.UNIT_MESSAGES_SCHEMA)
    added = units.add_unit(stored, none)
    assert added.count() == stored.count() and added.where("unit_id IS NOT NULL").count() == 0


def test_whole_fleet_counts_each_report_once(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = by_key(detection.detect_whole_fleet(spark, data_dir).collect(), "truck_id", "date")

    def reports_of(df):
        known = [tuple(r[c] for c in PING) for r in df.collect()]
        return {(*r[:4], None if r[4] != r[4] else r[4]) for r in known}

    uploaded = reports_of(parse_upload_lines(tables.read_upload_lines(spark, data_dir))[0])
    counts, days = {}, {(r[0], r[1].date()) for r in uploaded}
    for r in uploaded | reports_of(tables.read_pings(spark, data_dir)):
        counts[r[0], r[1].date()] = counts.get((r[0], r[1].date()), 0) + 1
    assert {k: r["n_pings"] for k, r in rows.items()} == counts
    assert {k for k, r in rows.items() if r["uploaded"]} == days


def test_ranges_follow_stored_summaries(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = detection.baseline_for_date_range(spark, data_dir).collect()
    days = detection.truck_day_features(spark, data_dir).collect()
    assert {r["last_date"] for r in rows} == {d["date"] for d in days}
    assert all(r["truck_days"] == sum(r["first_date"] <= d["date"] <= r["last_date"] for d in days) for r in rows)

    daily = detection.store_daily_dwell(spark, data_dir)
    history = detection.baseline_history(spark, data_dir).collect()
    # All dates, each date alone, and a range without any.
    far = (dt.date(1, 1, 1), dt.date(9999, 12, 31))
    ranges = [far, far, (far[0], far[0]), (far[1], far[0])] + [(h["date"], h["date"]) for h in history]
    found = by_key(baseline_for_ranges(daily, spark.createDataFrame(ranges, "first_date DATE, last_date DATE")).collect(), "first_date", "last_date")
    assert tuple(found[far][3:]) == tuple(detection.fleet_baseline(spark, data_dir).first())
    assert tuple(found[far[0], far[0]][2:]) == (0, None, None, None) == tuple(found[far[1], far[0]][2:])
    for h in history:
        assert tuple(found[h["date"], h["date"]][2:]) == tuple(h)[1:]


def test_one_changed_date_is_written_alone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    before = {tuple(r) for r in detection.store_daily_dwell(spark, data_dir).collect()}
    path = detection.output_path(spark, data_dir, "daily_dwell")
    day = str(max(r[2] for r in before))
    # The date's summary is spoiled on purpose; writing that date anew mends it.
    store.write_parquet(spark.createDataFrame([(99, 99)], "dwell BIGINT, truck_days BIGINT"), f"{path}/date={day}")
    assert {tuple(r) for r in detection.store_daily_dwell(spark, data_dir, day).collect()} == before


def first_nulls(row, columns):
    return tuple((row[c] is not None, row[c]) for c in columns)


def minutes(run):
    return (run[-1]["timestamp"] - run[0]["timestamp"]).total_seconds() / 60


def test_explanations_describe_the_longest_incident(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = by_key(reports.explain_flagged_days(spark, data_dir).collect(), "truck_id", "date", "reason")
    pings = {}
    for p in detection.enriched_pings(spark, data_dir).collect():
        pings.setdefault((p["truck_id"], p["date"]), []).append(p)
    states = {
        "restricted_violation": lambda p: p["restricted_violation"] or None,
        "off_hours": lambda p: "" if p["hour"] < 7 or p["hour"] > 18 else None,
        "dwell_outlier": lambda p: "" if p["zone"] == "unknown" and p["speed_kmh"] is not None and p["speed_kmh"] < 5 else None,
    }
    expected = 0
    for d in detection.score_truck_days(spark, data_dir).where("is_anomaly").collect():
        day = sorted(pings[d["truck_id"], d["date"]], key=lambda p: first_nulls(p, PING[1:]))
        for reason, state in states.items():
            if d["evidence"][reason] is None:
                continue
            expected += 1
            runs = [list(g) for s, g in groupby(day, state) if s is not None]
            longest = max(runs, key=minutes)
            r = rows[d["truck_id"], d["date"], reason]
            assert r["incidents"] == len(runs) and abs(r["total_min"] - sum(map(minutes, runs))) < 1e-6
            assert (r["place"], r["start_ts"], r["minutes"]) == (state(longest[0]) or None, longest[0]["timestamp"], minutes(longest))
            placed = [p["latitude"] for p in longest if p["latitude"] is not None and p["longitude"] is not None]
            assert (r["center_lat"] is None) == (not placed)
            assert not placed or abs(r["center_lat"] - sum(placed) / len(placed)) < 1e-9
            assert f"{r['start_ts']:%H:%M}" in r["explanation"] and f" {int(r['minutes'])} minutes" in r["explanation"]
            assert r["place"] is None or r["place"] in r["explanation"]
    assert expected == len(rows) > 0


def test_stops_inside_zones(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    days, want = {}, {}
    for p in detection.enriched_pings(spark, data_dir).collect():
        if p["cell"] is not None and p["speed_kmh"] is not None and p["speed_kmh"] >= 0:
            days.setdefault((p["truck_id"], p["date"]), []).append(p)
    for (truck, date), day in days.items():
        day.sort(key=lambda p: tuple(p[c] for c in PING[1:]))
        for zone, run in groupby(day, lambda p: p["zone"] if p["speed_kmh"] < 5 and p["zone"] != "unknown" else None):
            if zone is not None:
                want.setdefault((zone, date), []).append((truck, minutes(list(run))))
    got = by_key(reports.zone_dwell_summary(spark, data_dir).collect(), "zone", "date")
    assert set(got) == set(want)
    for key, stops in want.items():
        r = got[key]
        assert (r["stops"], r["trucks"], r["longest_min"]) == (len(stops), len({t for t, _ in stops}), max(m for _, m in stops))
        assert abs(r["stopped_min"] - sum(m for _, m in stops)) < 1e-6


def test_rule_limits(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = by_key(reports.tune_rule_limits(spark, data_dir).collect(), "restricted_min", "off_hours_max")
    assert len(rows) == 110
    now = reports.evaluate_detection(spark, data_dir).first()
    same = rows[3, 5]
    assert [same[c] for c in ("tp", "fp", "fn", "tn")] == [
        now[c] for c in ("true_positives", "false_positives", "false_negatives", "true_negatives")
    ]
    assert round(same["f1"], 3) == now["f1"]
    assert len({r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in rows.values()}) == 1
    for (m, o), r in rows.items():
        for after in (rows.get((m + 1, o)), rows.get((m, o + 1))):
            assert after is None or (after["tp"] <= r["tp"] and after["fp"] <= r["fp"])
    missed = reports.detection_errors(spark, data_dir).where(
        (F.col("outcome") == "false_negative") & (F.col("anomaly_type") == "restricted_zone")
    )
    assert same["missed_restricted"] == missed.count()


def test_rule_limits_without_labels(spark, data_root):
    scored = detection.decisions_for(spark, os.path.join(data_root, "sf0.001"), keep_unrounded=True)
    rows = reports.evaluation.tune_rule_limits(scored, spark.createDataFrame([], tables.LABELS_SCHEMA)).collect()
    assert len(rows) == 110 and all(r["tp"] == r["tn"] == 0 for r in rows)
