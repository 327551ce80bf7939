"""Continuous enrichment: every arriving ping is placed on the grid, matched to
zones and appended to a date-partitioned table.

The catalog is read once at start; its covers are broadcast into the
stream-static join.  The file sink and the checkpoint give exactly-once output:
a restart resumes from the last committed batch without repeating or skipping
rows.  No watermark is set, so no ping is ever dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hexfleet.operators.enrich import enrich_pings


def start_enriched_sink(
    pings: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending enriched pings (``received_at`` kept) to ``out_dir`` by date."""
    enriched = enrich_pings(pings, catalog, keep=("received_at",))
    writer = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("date")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_dir)
