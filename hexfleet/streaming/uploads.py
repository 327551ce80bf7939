"""Continuous ingest of tracker CSV uploads with the batch parsing rules.

Each micro-batch holds whole files.  Lines of files whose name is already in
the ping store are skipped, valid pings and quarantined lines are written under
the batch's epoch number (overwritten if the batch is replayed), so a restart
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hexfleet.sources.store import path_exists
from hexfleet.sources.uploads import PING_COLUMNS, parse_upload_lines


class UploadIngestWriter:
    """``foreachBatch`` handler appending parsed uploads to the ping store."""

    def __init__(self, store_dir: str, quarantine_dir: str):
        self.store_dir = store_dir.rstrip("/")
        self.quarantine_dir = quarantine_dir.rstrip("/")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        lines = batch
        if path_exists(spark, self.store_dir):
            done = (
                spark.read.parquet(self.store_dir)
                .where(F.col("epoch") != F.lit(epoch))
                .select("file_name")
                .distinct()
            )
            lines = lines.join(done, "file_name", "left_anti")
        valid, quarantine = parse_upload_lines(lines)
        quarantine.write.mode("overwrite").parquet(f"{self.quarantine_dir}/epoch={epoch}")
        valid.write.mode("overwrite").parquet(f"{self.store_dir}/epoch={epoch}")

    def stored(self, spark) -> DataFrame:
        return spark.read.parquet(self.store_dir).select(*PING_COLUMNS)


def start_upload_ingest(
    lines: DataFrame, writer: UploadIngestWriter, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    stream = lines.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()
