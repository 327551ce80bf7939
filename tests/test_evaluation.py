"""Evaluation metrics on a replay of the published confusion matrix."""

import datetime as dt

from hexfleet.operators.evaluation import evaluate, label_coverage

DECISIONS = "truck_id STRING, date DATE, is_anomaly BOOLEAN, severity STRING, final_score DOUBLE, primary_reason STRING"
LABELS = "truck_id STRING, date DATE, is_anomaly BOOLEAN, anomaly_type STRING"


def test_golden_confusion_matrix(spark):
    # Made-up decisions and labels with the published confusion counts: 261 normal days,
    # 14 off-hours and 18 off-route days caught, 7 restricted-zone days missed.
    day = dt.date(2025, 3, 3)
    groups = [(261, False, False, None), (14, True, True, "off_hours"), (18, True, True, "off_route"),
              (7, False, True, "restricted_zone")]
    dec, lab = [], []
    i = 0
    for n, predicted, actual, kind in groups:
        for _ in range(n):
            dec.append((f"T{i:04d}", day, predicted, "high" if predicted else "none", 0.0, "none"))
            lab.append((f"T{i:04d}", day, actual, kind))
            i += 1
    dec.append(("unlabelled", day, True, "high", 1.0, "none"))
    lab.append(("no-pings", day, True, "off_hours"))
    m = evaluate(spark.createDataFrame(dec, DECISIONS), spark.createDataFrame(lab, LABELS)).first()
    assert (m["true_positives"], m["false_positives"], m["false_negatives"], m["true_negatives"]) == (32, 0, 7, 261)
    assert (m["precision"], m["recall"], m["f1"]) == (1.0, 0.821, 0.901)
    cov = label_coverage(spark.createDataFrame(dec, DECISIONS), spark.createDataFrame(lab, LABELS)).first()
    assert (cov["paired"], cov["labels_without_decision"], cov["decisions_without_label"]) == (300, 1, 1)


def test_no_positives_gives_zero_metrics(spark):
    day = dt.date(2025, 3, 3)
    dec = spark.createDataFrame([("a", day, False, "none", 0.0, "none")], DECISIONS)
    lab = spark.createDataFrame([("a", day, False, None)], LABELS)
    m = evaluate(dec, lab).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
