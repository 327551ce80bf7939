"""Truck-day features (and, optionally, decisions) maintained from the ping stream.

Late data rule: the watermark at a row is the greatest device timestamp among
rows received strictly earlier, minus ``late_days``; a row older than its
watermark is dropped (this removes rolled-back clocks but keeps pings that are
days late).  The rule is evaluated per row, in arrival order, with the running
maximum carried across micro-batches.

State is event-sourced so that replays are harmless: every micro-batch writes
its own partial aggregates and its watermark row under its epoch number
(overwriting on replay), then the truck-days of the dates it touched are
re-derived from all partials and written with dynamic partition overwrite, which
upserts them by (truck_id, date).  A restart resumes from the checkpoint and
reads the carried maximum back from the epoch rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig
from hexfleet.operators.enrich import NO_VIOLATION, dwell, enrich_pings, off_hours
from hexfleet.operators.features import FEATURE_COLUMNS
from hexfleet.operators.scoring import score_truck_days
from hexfleet.sources.store import path_exists

EPOCH_SCHEMA = T.StructType(
    [
        T.StructField("max_ts", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def _ts_literal(value):
    """A TIMESTAMP_NTZ literal for a wall-clock value read back from a table (or NULL)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


#: Arrivals of one minute are put in order together.
BLOCK_MICROS = 60_000_000


def with_watermark_flags(batch: DataFrame, carried_max, late_days: int) -> DataFrame:
    """Add ``keep``: False for rows older than their arrival-order watermark.

    The running maximum is computed per minute of arrival and stitched across
    minutes through a small table of one row for each, so no single task sees the
    batch, or an hour of a large fleet.
    """
    arrival = F.unix_micros("received_at")
    block = F.floor(arrival / F.lit(BLOCK_MICROS))
    rows = batch.withColumn("__arr", arrival).withColumn("__block", block)
    earlier_in_block = Window.partitionBy("__block").orderBy("__arr").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__seen_in_block", F.max("timestamp").over(earlier_in_block))
    blocks = rows.groupBy("__block").agg(F.max("timestamp").alias("__block_max"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("__block", F.max("__block_max").over(before).alias("__seen_before_block"))
    joined = rows.join(F.broadcast(carry), "__block", "left")
    prior = _ts_literal(carried_max)
    seen = F.greatest(prior, F.col("__seen_before_block"), F.col("__seen_in_block"))
    mark = seen - F.expr(f"INTERVAL {int(late_days)} DAYS")
    return joined.withColumn("keep", seen.isNull() | (F.col("timestamp") >= mark)).drop(
        "__arr", "__block", "__seen_in_block", "__seen_before_block"
    )


def partial_features(enriched: DataFrame, config: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Mergeable per-truck-day partial aggregates of one batch."""
    restricted = F.col("restricted_violation") != F.lit(NO_VIOLATION)
    speed_dec = F.col("speed_kmh").try_cast("decimal(24,6)")
    return enriched.groupBy("truck_id", "date").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.max(F.when(restricted, F.col("restricted_violation"))).alias("restricted_zone_hit"),
        F.count_if(restricted).alias("restricted_ping_count"),
        F.count_if(F.coalesce(off_hours(F.col("hour"), config), F.lit(False))).alias("off_hours_pings"),
        F.count_if(dwell(F.col("zone"), F.col("speed_kmh"), config)).alias("dwell_unknown_pings"),
        F.collect_set("cell").alias("cells"),
        F.collect_set("zone").alias("zones"),
        F.sum(speed_dec).alias("speed_sum"),
        F.count(speed_dec).alias("speed_n"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Final features from any number of partial rows per truck-day."""
    mean = F.sum("speed_sum") / F.sum("speed_n")
    return partials.groupBy("truck_id", "date").agg(
        F.sum("n_pings").cast("bigint").alias("n_pings"),
        F.max("restricted_zone_hit").alias("restricted_zone_hit"),
        F.sum("restricted_ping_count").cast("bigint").alias("restricted_ping_count"),
        F.sum("off_hours_pings").cast("bigint").alias("off_hours_pings"),
        F.sum("dwell_unknown_pings").cast("bigint").alias("dwell_unknown_pings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("cells")))).cast("bigint").alias("unique_cells_visited"),
        F.size(F.array_distinct(F.flatten(F.collect_list("zones")))).cast("bigint").alias("unique_zones_visited"),
        F.when(F.sum("speed_n") > 0, F.round(mean, 1).cast("double")).alias("avg_speed"),
    )


class TruckDayStateWriter:
    """``foreachBatch`` handler keeping the feature (and decision) tables current."""

    def __init__(
        self,
        catalog: DataFrame,
        state_dir: str,
        late_days: int = 5,
        stored_p90: float | None = None,
        config: DetectionConfig = DEFAULT_DETECTION,
    ):
        self.catalog = catalog
        self.state_dir = state_dir.rstrip("/")
        self.late_days = late_days
        self.stored_p90 = stored_p90
        self.config = config

    @property
    def epochs_path(self) -> str:
        return f"{self.state_dir}/epochs"

    @property
    def partials_path(self) -> str:
        return f"{self.state_dir}/partials"

    @property
    def features_path(self) -> str:
        return f"{self.state_dir}/features"

    @property
    def decisions_path(self) -> str:
        return f"{self.state_dir}/decisions"

    def _carried_max(self, spark: SparkSession, epoch: int):
        if not path_exists(spark, self.epochs_path):
            return None
        row = (
            spark.read.schema(EPOCH_SCHEMA).parquet(self.epochs_path)
            .where(F.col("epoch") < F.lit(epoch))
            .agg(F.max("max_ts").alias("m"))
            .first()
        )
        return row["m"] if row else None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = self._carried_max(spark, epoch)
        flagged = with_watermark_flags(batch, carried, self.late_days).persist()
        try:
            kept = flagged.where("keep").drop("keep")
            partial = partial_features(enrich_pings(kept, self.catalog), self.config)
            partial.write.mode("overwrite").parquet(f"{self.partials_path}/epoch={epoch}")
            stats = flagged.agg(
                F.max("timestamp").alias("batch_max"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(~F.col("keep")).alias("dropped"),
            )
            stats.select(
                F.greatest(_ts_literal(carried), F.col("batch_max")).alias("max_ts"),
                "rows",
                "dropped",
            ).coalesce(1).write.mode("overwrite").parquet(f"{self.epochs_path}/epoch={epoch}")
        finally:
            flagged.unpersist()
        self._refresh(spark, epoch)

    def _refresh(self, spark: SparkSession, epoch: int) -> None:
        touched = spark.read.parquet(f"{self.partials_path}/epoch={epoch}").select("date").distinct()
        partials = spark.read.parquet(self.partials_path).drop("epoch").join(F.broadcast(touched), "date", "left_semi")
        features = merge_partials(partials)
        (
            features.select("truck_id", *FEATURE_COLUMNS, "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.features_path)
        )
        if self.stored_p90 is not None:
            fresh = spark.read.parquet(self.features_path).join(F.broadcast(touched), "date", "left_semi")
            decisions = score_truck_days(fresh, self.stored_p90, self.config).select(
                "truck_id", "is_anomaly", "severity", "primary_reason", "rule_score", "statistical_score",
                "final_score", "date",
            )
            (
                decisions.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date")
                .parquet(self.decisions_path)
            )


def start_truck_day_state(
    pings: DataFrame,
    writer: TruckDayStateWriter,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that feeds ``writer`` one micro-batch at a time."""
    stream = pings.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    if available_now:
        stream = stream.trigger(availableNow=True)
    return stream.start()


def dropped_rows(spark: SparkSession, writer: TruckDayStateWriter) -> DataFrame:
    """Rows seen and rows dropped as too late, over all committed batches."""
    return spark.read.schema(EPOCH_SCHEMA).parquet(writer.epochs_path).agg(
        F.sum("rows").alias("rows"), F.sum("dropped").alias("dropped")
    )
