"""Parsing of tracker CSV uploads kept as raw lines.

Some trackers upload daily CSV files instead of streaming pings.  Each stored
line is classified as header, blank, valid or invalid with column expressions
only (no Python per line), valid lines become typed pings and every other
non-blank line is kept in quarantine with the reason it was rejected.

Line rules: one trailing carriage return is dropped, and on line 1 a leading
byte-order mark.  Fields are split on commas and trimmed of spaces.  A valid
line has exactly five fields: a ``TRK-`` id with six digits (any case, output
upper case), a ``YYYY-MM-DD HH:MM:SS`` timestamp (space or ``T``) that is a real
calendar time, latitude and longitude decimals within range, and a decimal
speed, where ``NaN`` or empty means unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Expected first line of every upload file.
UPLOAD_HEADER = "truck_id,timestamp,latitude,longitude,speed_kmh"

TRUCK_PATTERN = r"(?i)^TRK-[0-9]{6}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

PING_COLUMNS = ["file_name", "line_no", "truck_id", "timestamp", "latitude", "longitude", "speed_kmh"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _clean_line() -> Column:
    no_cr = F.regexp_replace(F.col("line"), r"\r\z", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def _decimal(field: Column) -> Column:
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def classify_upload_lines(lines: DataFrame) -> DataFrame:
    """Every line with its class (``header``, ``blank``, ``valid``, ``invalid``), the
    parsed ping fields for valid lines and a ``reason`` for invalid ones.

    Each step's columns are worked out once for a line and then only looked at.
    """
    kept = ["file_name", "line_no", "line", "__clean"]
    split = lines.withColumn("__clean", _clean_line()).withColumn("__fields", F.split("__clean", ",", -1))
    f0, f1, f2, f3, f4 = (F.col(f"__f{i}") for i in range(5))
    texts = split.select(*kept, F.size("__fields").alias("__n"), *[F.trim(F.get("__fields", i)).alias(f"__f{i}") for i in range(5)])
    speed_unknown = (f4 == "") | (f4 == "NaN")
    typed = texts.select(
        *kept,
        "__n",
        f0.rlike(TRUCK_PATTERN).alias("__truck_ok"),
        speed_unknown.alias("__speed_unknown"),
        F.upper(f0).alias("truck_id"),
        F.when(f1.rlike(TIMESTAMP_PATTERN), F.regexp_replace(f1, "T", " ").try_cast("timestamp_ntz")).alias("timestamp"),
        _decimal(f2).alias("latitude"),
        _decimal(f3).alias("longitude"),
        F.when(~speed_unknown, _decimal(f4)).alias("speed_kmh"),
    )
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when(F.col("__n") != 5, F.lit("field_count"))
        .when(~F.col("__truck_ok"), F.lit("truck_id"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp"))
        .when(lat.isNull() | ~lat.between(-90.0, 90.0), F.lit("latitude"))
        .when(lon.isNull() | ~lon.between(-180.0, 180.0), F.lit("longitude"))
        .when(~F.col("__speed_unknown") & F.col("speed_kmh").isNull(), F.lit("speed_kmh"))
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.trim(F.col("__clean")) == "", F.lit("blank"))
        .when(reason.isNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    # A filter on a plain column would repeat the parsing for every use of a field in its condition.
    found = typed.select("*", F.inline(F.array(F.struct(kind.alias("kind"), reason.alias("__reason")))))
    return found.select(
        "file_name",
        "line_no",
        "line",
        "kind",
        F.when(F.col("kind") == "invalid", F.col("__reason")).alias("reason"),
        (F.col("line_no") == 1).alias("is_header_line"),
        (F.col("__clean") == F.lit(UPLOAD_HEADER)).alias("header_ok"),
        F.col("line").endswith("\r").alias("has_cr"),
        "truck_id",
        "timestamp",
        "latitude",
        "longitude",
        "speed_kmh",
    )


def parse_upload_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid pings, quarantined lines) of a table of raw upload lines."""
    classified = classify_upload_lines(lines)
    valid = classified.where(F.col("kind") == "valid").select(*PING_COLUMNS)
    quarantine = classified.where(F.col("kind") == "invalid").select(*QUARANTINE_COLUMNS)
    return valid, quarantine


def upload_quality_report(lines: DataFrame) -> DataFrame:
    """Per uploaded file: lines, valid, invalid and blank counts, header check and CRLF use."""
    classified = classify_upload_lines(lines)
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "valid").alias("valid"),
        F.count_if(F.col("kind") == "invalid").alias("invalid"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.coalesce(F.max(F.when(F.col("is_header_line"), F.col("header_ok"))), F.lit(False)).alias("header_ok"),
        F.max("has_cr").alias("crlf"),
    )
