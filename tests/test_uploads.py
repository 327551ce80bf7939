"""Upload line rules on made-up tracker files."""
from hexfleet.plans.detection import output_path
from hexfleet.sources.uploads import classify_upload_lines, parse_upload_lines, upload_quality_report

HEADER = "truck_id,timestamp,latitude,longitude,speed_kmh"

# Made-up upload lines covering each rule.
LINES = [
    ("f1.csv", 1, "﻿" + HEADER + "\r"),
    ("f1.csv", 2, "TRK-000001,2025-03-03 07:00:00,47.1,8.3,12.5\r"),
    ("f1.csv", 3, "trk-000002,2025-03-03T07:02:00,47.1,8.3,NaN"),
    ("f1.csv", 4, " TRK-000003 , 2025-03-03 07:04:00 , 47.1 , 8.3 , "),
    ("f1.csv", 5, ""),
    ("f1.csv", 6, "\r"),
    ("f1.csv", 7, "TRK-000004,2025-03-03 07:06:00,47.1"),
    ("f1.csv", 8, "TRK-000005,2025-02-30 07:06:00,47.1,8.3,1.0"),
    ("f1.csv", 9, "TRK-000006,2025-03-03 07:06:00,91.0,8.3,1.0"),
    ("f1.csv", 10, "TRK-000007,2025-03-03 07:06:00,,,1.0"),
    ("f1.csv", 11, "TRK-00008,2025-03-03 07:06:00,47.1,8.3,1.0"),
    ("f1.csv", 12, "deadbeef" * 40),
    ("f1.csv", 13, "TRK-000009,2025-03-03 07:06:00,47.1,8.3,fast"),
    ("f1.csv", 14, "TRK-000010,2025-03-03 07:06:00,47.1,8.3,-1.0"),
    ("f2.csv", 1, "truck_id;timestamp"),
]


def test_classes_and_values(spark):
    df = spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING")
    kinds = {(r["file_name"], r["line_no"]): r["kind"] for r in classify_upload_lines(df).collect()}
    assert kinds[("f1.csv", 1)] == "header"
    assert [kinds[("f1.csv", i)] for i in (2, 3, 4, 14)] == ["valid"] * 4
    assert [kinds[("f1.csv", i)] for i in (5, 6)] == ["blank", "blank"]
    assert all(kinds[("f1.csv", i)] == "invalid" for i in (7, 8, 9, 10, 11, 12, 13))
    valid, quarantine = parse_upload_lines(df)
    got = {r["line_no"]: r for r in valid.collect()}
    assert got[3]["truck_id"] == "TRK-000002" and got[3]["speed_kmh"] is None
    assert got[4]["truck_id"] == "TRK-000003" and got[4]["speed_kmh"] is None
    assert got[2]["speed_kmh"] == 12.5 and str(got[3]["timestamp"]) == "2025-03-03 07:02:00"
    assert got[14]["speed_kmh"] == -1.0
    reasons = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert reasons[7] == "field_count" and reasons[8] == "timestamp" and reasons[9] == "latitude"
    assert reasons[11] == "truck_id" and reasons[13] == "speed_kmh"


def test_kept_lines_are_parsed_once(spark, capsys):
    df = spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING")
    for found in parse_upload_lines(df):
        found.explain()
        assert capsys.readouterr().out.count("split(") == 1


def test_quality_report(spark):
    df = spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING")
    rep = {r["file_name"]: r for r in upload_quality_report(df).collect()}
    f1 = rep["f1.csv"]
    assert f1["lines"] == 1 + f1["valid"] + f1["invalid"] + f1["blank"]
    assert (f1["valid"], f1["invalid"], f1["blank"]) == (4, 7, 2)
    assert f1["header_ok"] is True and f1["crlf"] is True
    assert rep["f2.csv"]["header_ok"] is False and rep["f2.csv"]["crlf"] is False
