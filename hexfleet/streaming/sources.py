"""Streaming readers of arriving ping and upload files.

Files are picked up in arrival (modification-time) order, a bounded number per
micro-batch; each file is read whole.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexfleet.sources.tables import STORED_PINGS_SCHEMA, UPLOAD_LINES_SCHEMA


def ping_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 4) -> DataFrame:
    """Stored pings (with ``received_at``) arriving as Parquet files in ``source_dir``."""
    return (
        spark.readStream.schema(STORED_PINGS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(source_dir)
    )


def upload_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Upload lines (file_name, line_no, line) arriving as Parquet files in ``source_dir``."""
    return (
        spark.readStream.schema(UPLOAD_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(source_dir)
    )
