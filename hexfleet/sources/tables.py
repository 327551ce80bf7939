"""Typed readers for the fleet tables.

Every reader declares its schema, so a malformed file fails or yields NULLs
instead of silently changing a column's type.  Parquet readers select the
declared columns by name, which keeps the scan pruned to what is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PINGS_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed_kmh", T.DoubleType()),
    ]
)

STORED_PINGS_SCHEMA = T.StructType(
    PINGS_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())]
)

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)

ROUTE_STOPS_SCHEMA = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("truck_id", T.StringType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

UNIT_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("unit_id", T.LongType()),
    ]
)

LOCATION_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("type", T.StringType()),
    ]
)

RESTRICTED_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
        T.StructField("type", T.StringType()),
    ]
)

ZONE_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("catalog_id", T.StringType()),
        T.StructField("depot", LOCATION_TYPE),
        T.StructField("construction_sites", T.ArrayType(LOCATION_TYPE)),
        T.StructField("quarries", T.ArrayType(LOCATION_TYPE)),
        T.StructField("disposal_zones", T.ArrayType(LOCATION_TYPE)),
        T.StructField("restricted_zones", T.ArrayType(RESTRICTED_TYPE)),
        T.StructField("authorized_locations", T.ArrayType(LOCATION_TYPE)),
        T.StructField(
            "work_hours",
            T.StructType(
                [
                    T.StructField("start_hour", T.IntegerType()),
                    T.StructField("end_hour", T.IntegerType()),
                ]
            ),
        ),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_stored_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ping store: one row per report the server stored, ``received_at`` included."""
    return _read_parquet(spark, table_path(data_dir, "gps_pings"), STORED_PINGS_SCHEMA)


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five telemetry fields of the ping store."""
    return read_stored_pings(spark, data_dir).select(*PINGS_SCHEMA.fieldNames())


#: Column of the CSV readers that holds the text of a line that doesn't fit the schema.
BAD_LINE = "bad_line"


def read_pings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered telemetry CSV with ``truck_id,timestamp,latitude,longitude,speed_kmh``.

    A line with too few or too many fields, or with a value of another type, keeps what
    could be read and has its text in ``bad_line``, which is null for all others.
    """
    return (
        spark.read.schema(T.StructType([*PINGS_SCHEMA.fields, T.StructField(BAD_LINE, T.StringType())]))
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", BAD_LINE)
        .option("columnPruning", False)
        .csv(path)
    )


def read_zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone catalog document as one row of nested columns."""
    return _read_parquet(spark, table_path(data_dir, "zone_catalog"), ZONE_CATALOG_SCHEMA)


def read_zone_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """A zone catalog kept as a multi-line JSON document."""
    return spark.read.schema(ZONE_CATALOG_SCHEMA).option("multiLine", True).json(path)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-truth day labels with a declared schema."""
    return _read_parquet(spark, table_path(data_dir, "day_labels"), LABELS_SCHEMA)


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Day labels from headered CSV: ``True``/``False`` text, empty type is NULL."""
    return spark.read.schema(LABELS_SCHEMA).option("header", True).csv(path)


def read_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispatch plan: ordered stops of each truck's day."""
    return _read_parquet(spark, table_path(data_dir, "route_stops"), ROUTE_STOPS_SCHEMA)


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the tracker CSV files uploaded in batches."""
    return _read_parquet(spark, table_path(data_dir, "ping_uploads"), UPLOAD_LINES_SCHEMA)


def read_unit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which physical tracker unit sent which report."""
    return _read_parquet(spark, table_path(data_dir, "unit_messages"), UNIT_MESSAGES_SCHEMA)
