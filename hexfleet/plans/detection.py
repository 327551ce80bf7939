"""Detection jobs: from raw pings and the zone catalog to published decisions.

Each job takes a session and the folder holding the fleet tables and returns a
DataFrame.  Jobs that publish tables write them under the session's workspace
(see :mod:`hexfleet.sources.store`), one folder per input folder, replacing
earlier output, and return what they wrote read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexfleet.config import DEFAULT_DETECTION, DetectionConfig
from hexfleet.operators import baseline as baseline_ops
from hexfleet.operators import enrich as enrich_ops
from hexfleet.operators import features as feature_ops
from hexfleet.operators import scoring as scoring_ops
from hexfleet.operators import zones as zone_ops
from hexfleet.operators import units as unit_ops
from hexfleet.sources import store, tables
from hexfleet.sources.uploads import parse_upload_lines

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("cell", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("zone_type", T.StringType()),
        T.StructField("restricted_violation", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]
)


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job publishes table ``name`` for the input folder ``data_dir``."""
    return store.workspace(spark, store.dataset_tag(data_dir), name)


# ---------------------------------------------------------------------------
# Shared building blocks (lazy, nothing written)
# ---------------------------------------------------------------------------


def enriched_pings(spark: SparkSession, data_dir: str, keep_received: bool = False) -> DataFrame:
    """Every stored ping on the grid with its zones, hour and date."""
    source = tables.read_stored_pings(spark, data_dir) if keep_received else tables.read_pings(spark, data_dir)
    keep = ("received_at",) if keep_received else ()
    return enrich_ops.enrich_pings(source, tables.read_zone_catalog(spark, data_dir), keep=keep)


def features_of(enriched: DataFrame, config: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Truck-day features, materialised once in the checkpoint directory.

    Features feed both the fleet baseline and the scoring; materialising them
    keeps the ping scan to one pass and makes both read identical numbers.
    """
    return store.checkpointed(feature_ops.truck_day_features(enriched, config))


def decisions_of(enriched: DataFrame, config: DetectionConfig = DEFAULT_DETECTION, keep_unrounded: bool = False):
    """(decisions with the eight features, baseline) for a set of enriched pings."""
    features = features_of(enriched, config)
    baseline = baseline_ops.fleet_baseline(features)
    decisions = scoring_ops.score_truck_days(
        features, baseline, config, keep_features=True, keep_unrounded=keep_unrounded
    )
    return decisions, baseline


def decisions_for(spark: SparkSession, data_dir: str, keep_unrounded: bool = False) -> DataFrame:
    """Decisions of the whole ping store, computed in this session."""
    return decisions_of(enriched_pings(spark, data_dir), keep_unrounded=keep_unrounded)[0]


# ---------------------------------------------------------------------------
# Catalog and grid
# ---------------------------------------------------------------------------


def load_zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the authorized and restricted location tables in catalog order."""
    catalog = tables.read_zone_catalog(spark, data_dir)
    entries = zone_ops.catalog_entries(catalog)
    auth_path = output_path(spark, data_dir, "zones_authorized")
    restr_path = output_path(spark, data_dir, "zones_restricted")
    store.write_parquet(zone_ops.authorized_locations(catalog), auth_path)
    store.write_parquet(zone_ops.restricted_zones(catalog), restr_path)
    auth = spark.read.parquet(auth_path).select(
        F.lit("authorized").alias("kind"), "list_pos", "name", "type", "lat", "lon",
        F.lit(None).cast("double").alias("radius_km"),
    )
    restr = spark.read.parquet(restr_path).select(
        F.lit("restricted").alias("kind"), "list_pos", "name", "type", "lat", "lon", "radius_km"
    )
    return auth.unionByName(restr).select(*entries.columns)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cell of every ping."""
    pings = tables.read_pings(spark, data_dir)
    return enrich_ops.assign_cells(pings).select("truck_id", "timestamp", "latitude", "longitude", "cell")


def authorized_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorized cover: 3-ring disks, earliest catalog entry wins."""
    return zone_ops.authorized_cells(tables.read_zone_catalog(spark, data_dir))


def restricted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restricted cover: 1- or 2-ring disks, latest catalog entry wins."""
    return zone_ops.restricted_cells(tables.read_zone_catalog(spark, data_dir))


def combine_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depot, sites, quarries and disposal zones as one ordered list."""
    return zone_ops.combine_locations(tables.read_zone_catalog(spark, data_dir))


def zone_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorized markers and restricted circles for the map."""
    return zone_ops.zone_layer(tables.read_zone_catalog(spark, data_dir))


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries whose covers share cells."""
    return zone_ops.zone_overlaps(tables.read_zone_catalog(spark, data_dir))


# ---------------------------------------------------------------------------
# Enrichment, features, baseline, scoring
# ---------------------------------------------------------------------------


def publish_enriched_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched ping table partitioned by date and return it read back."""
    path = output_path(spark, data_dir, "enriched_pings")
    store.write_enriched(enriched_pings(spark, data_dir), path)
    return store.read_parquet(spark, path, ENRICHED_SCHEMA)


def flag_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restricted, off-hours and dwell flags of every enriched ping."""
    return enrich_ops.flag_pings(enriched_pings(spark, data_dir))


def truck_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight measures per truck-day."""
    return feature_ops.truck_day_features(enriched_pings(spark, data_dir))


def fleet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fleet dwell p50, p90 and p95."""
    return baseline_ops.fleet_baseline(feature_ops.truck_day_features(enriched_pings(spark, data_dir)))


def approx_fleet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet dwell percentiles from a mergeable quantile summary."""
    return baseline_ops.approx_fleet_baseline(feature_ops.truck_day_features(enriched_pings(spark, data_dir)))


def baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell percentiles per date."""
    return baseline_ops.baseline_history(feature_ops.truck_day_features(enriched_pings(spark, data_dir)))


def score_truck_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision columns per truck-day (without the audit features)."""
    return decisions_for(spark, data_dir).select(*scoring_ops.DECISION_COLUMNS)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full detection run, publishing every intermediate table.

    Writes the enriched pings (by date), the truck-day features, the fleet
    baseline of this run and the decision table with its audit features, and
    returns the decision table read back.
    """
    enriched_path = output_path(spark, data_dir, "enriched_pings")
    store.write_enriched(enriched_pings(spark, data_dir), enriched_path)
    enriched = store.read_parquet(spark, enriched_path, ENRICHED_SCHEMA)

    features_path = output_path(spark, data_dir, "truck_day_features")
    store.write_parquet(feature_ops.truck_day_features(enriched), features_path)
    features = spark.read.parquet(features_path)

    baseline_path = output_path(spark, data_dir, "fleet_baseline")
    store.write_parquet(
        baseline_ops.fleet_baseline(features).withColumn("computed_at", F.current_timestamp()).coalesce(1),
        baseline_path,
    )
    baseline = spark.read.parquet(baseline_path)

    decisions_path = output_path(spark, data_dir, "decisions")
    store.write_decisions(scoring_ops.score_truck_days(features, baseline, keep_features=True), decisions_path)
    return (
        spark.read.parquet(decisions_path)
        .withColumn("date", F.col("date").cast("date"))
        .select(*scoring_ops.AUDIT_COLUMNS)
    )


def export_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write decisions as a headered CSV folder (evidence as JSON) and read them back."""
    path = output_path(spark, data_dir, "decisions_csv")
    store.write_decisions_csv(decisions_for(spark, data_dir), path)
    return store.read_decisions_csv(spark, path)


def daily_incremental_detection(
    spark: SparkSession, data_dir: str, day: str = "2025-03-12", stored_p90: float = 5.0
) -> DataFrame:
    """Score one day against a stored baseline and upsert it into the decision table.

    The decision table is partitioned by date and the day's partition is
    replaced as a whole (dynamic partition overwrite).  Because the day is always
    rescored from every ping of that day, replacing its partition is exactly an
    upsert on (truck_id, date): reruns and late pings replace earlier rows and
    other dates are untouched.
    """
    target = F.lit(day).cast("date")
    # A range on the raw timestamp (not a function of it) reaches the Parquet
    # scan, so row groups of other days are skipped.
    start = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    end = F.lit(day).cast("date") + F.expr("INTERVAL 1 DAY")
    pings = tables.read_pings(spark, data_dir).where(
        (F.col("timestamp") >= start) & (F.col("timestamp") < end.cast("timestamp_ntz"))
    )
    enriched = enrich_ops.enrich_pings(pings, tables.read_zone_catalog(spark, data_dir))
    features = feature_ops.truck_day_features(enriched)
    decisions = scoring_ops.score_truck_days(features, stored_p90, keep_features=True).select(
        "truck_id", "is_anomaly", "severity", "primary_reason", "rule_score", "statistical_score",
        "final_score", "n_pings", "restricted_ping_count", "off_hours_pings", "dwell_unknown_pings", "date",
    )
    path = output_path(spark, data_dir, "decision_table")
    # The day's own folder is replaced, so a day without pings loses its earlier rows
    # and other days stay as they are.
    store.write_parquet(decisions.drop("date"), f"{path}/date={day}")
    table = spark.read.schema(decisions.schema).parquet(path).where(F.col("date") == target)
    return table.select(
        "truck_id", "date", "is_anomaly", "severity", "primary_reason", "rule_score", "statistical_score",
        "final_score", "n_pings", "restricted_ping_count", "off_hours_pings", "dwell_unknown_pings",
    )


def late_ping_decision_changes(spark: SparkSession, data_dir: str, stored_p90: float = 5.0) -> DataFrame:
    """Truck-days whose verdict differs between the next-morning view and the full data.

    The early view keeps pings stored by 05:00 UTC on the day after their date.
    Both views are aggregated in one pass, the early one with conditional
    measures, and scored with the same stored baseline.
    """
    enriched = enriched_pings(spark, data_dir, keep_received=True)
    cutoff = (F.unix_date("date").cast("bigint") + F.lit(1)) * F.lit(86400) + F.lit(5 * 3600)
    early = F.unix_micros("received_at") <= cutoff * F.lit(1_000_000)
    cfg = DEFAULT_DETECTION
    restricted = F.col("restricted_violation") != ""
    off = F.coalesce(enrich_ops.off_hours(F.col("hour"), cfg), F.lit(False))
    dwelling = enrich_ops.dwell(F.col("zone"), F.col("speed_kmh"), cfg)
    both = store.checkpointed(
        enriched.groupBy("truck_id", "date").agg(
            F.count(F.lit(1)).alias("final_n"),
            F.max(F.when(restricted, F.col("restricted_violation"))).alias("final_hit"),
            F.count_if(restricted).alias("final_rpc"),
            F.count_if(off).alias("final_off"),
            F.count_if(dwelling).alias("final_dwell"),
            F.count_if(early).alias("early_n"),
            F.max(F.when(restricted & early, F.col("restricted_violation"))).alias("early_hit"),
            F.count_if(restricted & early).alias("early_rpc"),
            F.count_if(off & early).alias("early_off"),
            F.count_if(dwelling & early).alias("early_dwell"),
        )
    )

    def view(prefix: str) -> DataFrame:
        feats = both.select(
            "truck_id",
            "date",
            F.col(f"{prefix}_n").alias("n_pings"),
            F.col(f"{prefix}_hit").alias("restricted_zone_hit"),
            F.col(f"{prefix}_rpc").alias("restricted_ping_count"),
            F.col(f"{prefix}_off").alias("off_hours_pings"),
            F.col(f"{prefix}_dwell").alias("dwell_unknown_pings"),
        )
        return scoring_ops.score_truck_days(feats, stored_p90, passthrough=("n_pings",)).select(
            "truck_id", "date", F.col("is_anomaly").alias(f"{prefix}_flag"),
            F.col("severity").alias(f"{prefix}_severity"), F.col("n_pings").alias(f"{prefix}_pings"),
        )

    final = view("final")
    early_view = view("early").where(F.col("early_pings") > 0)
    joined = final.join(early_view, ["truck_id", "date"], "left")
    changed = (
        F.col("early_pings").isNull()
        | (F.col("early_flag") != F.col("final_flag"))
        | (F.col("early_severity") != F.col("final_severity"))
    )
    return joined.where(changed).select(
        "truck_id",
        "date",
        "early_severity",
        "final_severity",
        F.coalesce(F.col("early_pings"), F.lit(0)).cast("bigint").alias("early_pings"),
        F.col("final_pings").cast("bigint").alias("final_pings"),
    )


# ---------------------------------------------------------------------------
# Detection over other groups and inputs
# ---------------------------------------------------------------------------

VERDICT_COLUMNS = [
    "is_anomaly", "severity", "primary_reason", "rule_score", "statistical_score", "final_score",
    "n_pings", "restricted_zone_hit", "restricted_ping_count", "off_hours_pings", "dwell_unknown_pings",
]


def publish_verdicts(spark: SparkSession, features: DataFrame, path: str, passthrough: str) -> DataFrame:
    """Score features against their own baseline and write the decision table to ``path``."""
    features = store.checkpointed(features)
    decisions = scoring_ops.score_truck_days(
        features, baseline_ops.fleet_baseline(features), keep_features=True, passthrough=(passthrough,)
    )
    store.write_parquet(decisions, path)
    return spark.read.parquet(path)


def detect_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for each physical tracker unit and day, also where units share a tracker id."""
    pings = unit_ops.add_unit(tables.read_stored_pings(spark, data_dir), tables.read_unit_messages(spark, data_dir))
    enriched = enrich_ops.enrich_pings(pings, tables.read_zone_catalog(spark, data_dir), keep=("unit_id",))
    features = feature_ops.truck_day_features(enriched, split_by=("unit_id",))
    decisions = publish_verdicts(spark, features, output_path(spark, data_dir, "unit_decisions"), "unit_id")
    return decisions.select("truck_id", "unit_id", "date", *VERDICT_COLUMNS)


def detect_whole_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts over stored pings and uploaded files together, each report counted once.

    Lines that can't be read are written to a quarantine table with their reason.
    """
    valid, quarantine = parse_upload_lines(tables.read_upload_lines(spark, data_dir))
    store.write_parquet(quarantine.distinct(), output_path(spark, data_dir, "fleet_quarantine"))
    pings = unit_ops.merge_reports(tables.read_pings(spark, data_dir), valid)
    enriched = enrich_ops.enrich_pings(pings, tables.read_zone_catalog(spark, data_dir), keep=("uploaded",))
    features = feature_ops.truck_day_features(enriched, also=(F.max("uploaded").alias("uploaded"),))
    decisions = publish_verdicts(spark, features, output_path(spark, data_dir, "fleet_decisions"), "uploaded")
    return decisions.select("truck_id", "date", "uploaded", *VERDICT_COLUMNS)


def store_daily_dwell(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Write the dwell summary of every date, or only that of ``day`` anew, and return all."""
    path = output_path(spark, data_dir, "daily_dwell")
    pings = tables.read_pings(spark, data_dir)
    if day is not None:
        start = F.lit(day).cast("date")
        pings = pings.where(
            (F.col("timestamp") >= start.cast("timestamp_ntz"))
            & (F.col("timestamp") < F.date_add(start, 1).cast("timestamp_ntz"))
        )
    enriched = enrich_ops.enrich_pings(pings, tables.read_zone_catalog(spark, data_dir))
    daily = baseline_ops.daily_dwell_counts(feature_ops.truck_day_features(enriched))
    if day is None:
        store.write_parquet(daily.repartition("date"), path, partition_by=["date"])
    else:
        # A day that lost its pings gets an empty folder, so its old summary goes as well.
        store.write_parquet(daily.drop("date").coalesce(1), f"{path}/date={day}")
    return spark.read.schema("dwell BIGINT, truck_days BIGINT, date DATE").parquet(path)


def baseline_for_date_range(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Dwell percentiles of the ``days`` dates up to each date, from stored daily summaries."""
    daily = store_daily_dwell(spark, data_dir)
    ranges = daily.select(F.date_sub("date", days - 1).alias("first_date"), F.col("date").alias("last_date"))
    return baseline_ops.baseline_for_ranges(daily, ranges)
