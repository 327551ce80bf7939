"""Scoring thresholds, reasons, evidence and rounding on made-up feature rows."""

import pytest

from hexfleet.operators.baseline import fleet_baseline
from hexfleet.operators.scoring import score_truck_days

FEATURES = (
    "truck_id STRING, date DATE, n_pings BIGINT, restricted_zone_hit STRING, restricted_ping_count BIGINT, "
    "off_hours_pings BIGINT, dwell_unknown_pings BIGINT, unique_cells_visited BIGINT, "
    "unique_zones_visited BIGINT, avg_speed DOUBLE"
)


def feats(spark, rows):
    import datetime as dt

    full = [
        (f"T{i}", dt.date(2025, 3, 3), 10, hit, rpc, off, dwell, 1, 1, 10.0)
        for i, (hit, rpc, off, dwell) in enumerate(rows)
    ]
    return spark.createDataFrame(full, FEATURES)


def scored(spark, rows, p90):
    out = score_truck_days(feats(spark, rows), p90).orderBy("truck_id").collect()
    return sorted(out, key=lambda r: int(r["truck_id"][1:]))


def test_rule_thresholds(spark):
    rows = scored(spark, [("z", 2, 0, 0), ("z", 3, 0, 0), (None, 0, 5, 0), (None, 0, 6, 0)], 5.0)
    assert [r["rule_score"] for r in rows] == [0.0, 1.0, 0.0, 0.85]
    assert rows[1]["primary_reason"] == "restricted_zone:z"
    assert rows[3]["primary_reason"] == "off_hours_activity:6_pings"
    assert [r["severity"] for r in rows] == ["none", "high", "none", "high"]


def test_dwell_with_zero_baseline(spark):
    rows = scored(spark, [(None, 0, 0, d) for d in (0, 1, 2, 3)], 0.0)
    assert [r["final_score"] for r in rows] == [0.0, 0.35, 0.525, 0.7]
    assert [r["severity"] for r in rows] == ["none", "low", "low", "medium"]
    assert rows[1]["primary_reason"] == "none"
    assert rows[3]["primary_reason"] == "excessive_dwell_unknown:3_pings"


def test_dwell_at_and_over_baseline(spark):
    rows = scored(spark, [(None, 0, 0, 5), (None, 0, 0, 6)], 5.0)
    assert [r["statistical_score"] for r in rows] == [0.0, 0.55]
    assert [r["primary_reason"] for r in rows] == ["none", "none"]


def test_threshold_sees_unrounded_score(spark):
    (row,) = scored(spark, [(None, 0, 0, 15)], 7.0)
    assert row["final_score"] == 0.55
    assert row["severity"] == "low" and row["is_anomaly"] is False


def test_all_signals_give_three_evidence_entries(spark):
    (row,) = scored(spark, [("z", 4, 9, 40)], 2.0)
    ev = row["evidence"]
    assert row["primary_reason"] == "restricted_zone:z"
    assert ev["restricted_violation"]["ping_count"] == 4
    assert ev["off_hours"]["pings"] == 9
    assert ev["dwell_outlier"]["pings"] == 40 and ev["dwell_outlier"]["fleet_p90"] == 2.0


def test_exact_interpolated_baseline(spark):
    base = fleet_baseline(feats(spark, [(None, 0, 0, d) for d in (0, 0, 1, 4, 12)])).first()
    assert base["dwell_unknown_p50"] == pytest.approx(1.0)
    assert base["dwell_unknown_p90"] == pytest.approx(8.8)
    assert base["dwell_unknown_p95"] == pytest.approx(10.4)
