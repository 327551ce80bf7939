"""Runs from files, reports on saved runs, reviews, zone previews and route deviation."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from hexfleet.operators import enrich, reviews, zone_preview
from hexfleet.plans import detection, runs
from hexfleet.sources import store, tables

HEADER = "truck_id,timestamp,latitude,longitude,speed_kmh\n"
NAME = ' Gravel "Süd", pit\nB '


@pytest.fixture
def files(spark, tmp_path):
    """Made-up pings and a small catalog as files, with odd values and lines that don't fit."""
    place = {"name": "yard", "lat": 47.214, "lon": 8.371, "type": "depot"}
    catalog = {
        "catalog_id": "test",
        "depot": place,
        "construction_sites": [],
        "quarries": [],
        "disposal_zones": [],
        "restricted_zones": [{"name": NAME, "lat": 47.3, "lon": 8.5, "radius_km": 0.5, "type": "park"}],
        "authorized_locations": [place],
        "work_hours": {"start_hour": 7, "end_hour": 17},
    }
    (tmp_path / "catalog.json").write_text(json.dumps(catalog, indent=2, ensure_ascii=False), encoding="utf-8")
    good = [f"TRK-1,2025-03-04 10:{m:02d}:00,47.3,8.5,{speed}" for m, speed in enumerate(["12.5", "", "NaN", "3.0"])]
    good += ['"TRK-2, ""b""",2025-03-04 05:00:00,,,7.0'] * 6
    bad = ["TRK-1,yesterday,47.3,8.5,1.0", "TRK-1,2025-03-04 11:00:00", "TRK-1,2025-03-04 11:00:00,47.3,8.5,fast", ",2025-03-04 11:00:00,1,1,1"]
    return good, bad, tmp_path


def folder_of(path, *parts):
    path.mkdir()
    for i, lines in enumerate(parts):
        (path / f"{i}.csv").write_text(HEADER + "\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_files_are_scored_and_bad_lines_kept_apart(spark, files):
    good, bad, tmp = files
    catalog, out = str(tmp / "catalog.json"), str(tmp / "run")
    found = runs.detect_from_files(spark, folder_of(tmp / "one", good + bad), catalog, out).collect()
    by_truck = {r["truck_id"]: r for r in found}
    assert set(by_truck) == {"TRK-1", 'TRK-2, "b"'}
    assert by_truck["TRK-1"]["primary_reason"] == f"restricted_zone:{NAME}"
    assert (by_truck["TRK-1"]["n_pings"], by_truck["TRK-1"]["avg_speed"]) == (4, 7.8)
    assert json.loads(by_truck['TRK-2, "b"']["evidence_json"]) == {"off_hours": {"pings": 6}}
    assert spark.read.parquet(f"{out}/rejected_lines").count() == len(bad)
    # Neither the order of lines nor their split into files matters.
    again = runs.detect_from_files(spark, folder_of(tmp / "two", good[5:], good[:5][::-1]), catalog, str(tmp / "run2")).collect()
    assert sorted(again) == sorted(found)
    # Another run into the same folder replaces the first.
    few = runs.detect_from_files(spark, folder_of(tmp / "three", good[:1]), catalog, out).collect()
    assert [(r["truck_id"], r["n_pings"]) for r in few] == [("TRK-1", 1)]
    assert runs.saved_run(spark, out)[0].count() == 1


def test_report_follows_the_saved_decisions(spark, files):
    good, _, tmp = files
    out = str(tmp / "run")
    runs.detect_from_files(spark, folder_of(tmp / "one", good), str(tmp / "catalog.json"), out)
    catalog = tables.read_zone_catalog_json(spark, str(tmp / "catalog.json"))
    day = dt.date(2025, 3, 4)
    labels = spark.createDataFrame([("TRK-1", day, True, "restricted_zone"), ("TRK-9", day, True, None)], tables.LABELS_SCHEMA)
    report = runs.report_saved_run(spark, out, labels, catalog).first()
    assert (report["truck_days"], report["flagged"], report["high"], report["paired_days"], report["true_positives"]) == (2, 2, 2, 1, 1)
    assert [r["truck_id"] for r in report["first_high"]] == ["TRK-1", 'TRK-2, "b"']
    # The other truck never had a position, so it has no track to draw.
    assert [r["truck_id"] for r in spark.read.parquet(f"{out}/map_overview").collect()] == ["TRK-1"]
    # Decisions changed by hand show in the report.
    changed = store.checkpointed(store.read_results(spark, f"{out}/enriched_pings", f"{out}/decisions_csv")[1])
    changed = changed.withColumn("is_anomaly", F.lit(False)).withColumn("severity", F.lit("none"))
    store.write_decisions_csv(changed, f"{out}/decisions_csv")
    report = runs.report_saved_run(spark, out, labels, catalog).first()
    assert (report["flagged"], report["false_negatives"], report["first_high"]) == (0, 1, [])


def test_unfinished_run_is_refused(spark, tmp_path):
    runs._write_manifest(spark, str(tmp_path), finished=False)
    with pytest.raises(ValueError, match="not finished"):
        runs.saved_run(spark, str(tmp_path))


def test_reviews_merge_in_any_order_and_only_once(spark, tmp_path):
    day, at = dt.date(2025, 3, 4), dt.datetime(2025, 3, 5, 9)
    decisions = spark.createDataFrame(
        [(t, day, t != "C", "high", "reason") for t in "ABCD"], "truck_id STRING, date DATE, is_anomaly BOOLEAN, severity STRING, primary_reason STRING"
    )
    first = [("A", day, "unclear", at), ("A", day, "true_positive", at + dt.timedelta(days=1)), ("B", day, "unclear", at)]
    late = [("B", day, "false_positive", at + dt.timedelta(hours=1)), ("A", day, "false_positive", at - dt.timedelta(days=1))]
    expected = {
        ("A", day, "high", "reason", "true_positive", at + dt.timedelta(days=1), 3),
        ("B", day, "high", "reason", "false_positive", at + dt.timedelta(hours=1), 2),
        ("D", day, "high", "reason", "open", None, 0),
    }
    for name, batches in (("ab", [first, late, first]), ("ba", [late + late, first])):
        source = str(tmp_path / name)
        for batch in batches:
            days = runs.merge_day_reviews(spark, source, decisions, spark.createDataFrame(batch, reviews.REVIEW_SCHEMA))
        assert {tuple(r) for r in days.collect()} == expected
        assert spark.read.parquet(detection.output_path(spark, source, "day_reviews")).count() == 5
        labels = spark.read.parquet(detection.output_path(spark, source, "training_labels"))
        assert {tuple(r) for r in labels.collect()} == {("A", day, True), ("B", day, False)}


def test_preview_equals_two_whole_detections(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pings, catalog = tables.read_pings(spark, data_dir), tables.read_zone_catalog(spark, data_dir)
    # The changed catalog drops the first authorized place and moves the restricted zones.
    changed = catalog.withColumn("authorized_locations", F.slice("authorized_locations", 2, 1000)).withColumn(
        "restricted_zones", F.transform("restricted_zones", lambda z: z.withField("lat", z["lat"] + 0.01))
    )

    def verdicts(given):
        rows = detection.decisions_of(enrich.enrich_pings(pings, given))[0].collect()
        return {(r["truck_id"], r["date"]): (r["severity"], r["final_score"], r["primary_reason"]) for r in rows}

    old, new = verdicts(catalog), verdicts(changed)
    expected = {(*k, *(x for pair in zip(old[k], new[k]) for x in pair)) for k in old if old[k][::2] != new[k][::2]}
    assert expected
    assert {tuple(r) for r in zone_preview.preview_zone_change(pings, catalog, changed).collect()} == expected
    assert zone_preview.preview_zone_change(pings, catalog, catalog).count() == 0
