"""Detection runs that are saved in a folder of their own, and what is done with them later.

A run's folder holds ``enriched_pings`` (Parquet by date), ``fleet_baseline``,
``decisions_csv`` and ``manifest``.  The manifest is written first as unfinished and last
as finished, so a run that stopped halfway is never taken for a whole one.  Running
again into the same folder replaces all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexfleet.operators import baseline, enrich, evaluation, maplayers, reports, reviews, scoring, zones
from hexfleet.plans.detection import ENRICHED_SCHEMA, features_of, output_path
from hexfleet.sources import store, tables


def _write_manifest(spark: SparkSession, folder: str, finished: bool) -> None:
    row = spark.range(1).select(F.lit(finished).alias("finished"), F.current_timestamp().alias("written_at"))
    store.write_parquet(row.coalesce(1), f"{folder}/manifest")


def save_run(enriched: DataFrame, folder: str) -> None:
    """Score enriched pings and save them with their baseline and decisions."""
    spark = enriched.sparkSession
    _write_manifest(spark, folder, finished=False)
    store.write_enriched(enriched, f"{folder}/enriched_pings")
    features = features_of(store.read_parquet(spark, f"{folder}/enriched_pings", ENRICHED_SCHEMA))
    fleet = baseline.fleet_baseline(features)
    store.write_parquet(fleet.coalesce(1), f"{folder}/fleet_baseline")
    store.write_decisions_csv(scoring.score_truck_days(features, fleet, keep_features=True), f"{folder}/decisions_csv")
    _write_manifest(spark, folder, finished=True)


def saved_run(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(enriched pings, decisions) of a finished run, with their types."""
    manifest = spark.read.parquet(f"{folder}/manifest").first()
    if manifest is None or not manifest["finished"]:
        raise ValueError(f"the detection run in {folder} was not finished")
    return store.read_results(spark, f"{folder}/enriched_pings", f"{folder}/decisions_csv")


def detect_from_files(spark: SparkSession, pings_csv: str, catalog_json: str, folder: str) -> DataFrame:
    """Score the truck-days of a ping CSV under a zone catalog JSON document.

    ``pings_csv`` names a file or a folder of files with the header
    ``truck_id,timestamp,latitude,longitude,speed_kmh``.  Lines that don't fit it, or
    have no truck or time, can't be scored: they go to ``rejected_lines`` in the
    run's folder.  Returns the saved decisions read back, with evidence as JSON text.
    """
    lines = tables.read_pings_csv(spark, pings_csv)
    fits = F.col(tables.BAD_LINE).isNull() & F.col("truck_id").isNotNull() & F.col("timestamp").isNotNull()
    store.write_parquet(lines.where(~fits), f"{folder}/rejected_lines")
    catalog = tables.read_zone_catalog_json(spark, catalog_json)
    save_run(enrich.enrich_pings(lines.where(fits).drop(tables.BAD_LINE), catalog), folder)
    return store.read_decisions_csv(spark, f"{folder}/decisions_csv")


def report_saved_run(spark: SparkSession, folder: str, labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row about a saved run: severities, accuracy against labels and its first high days.

    The decisions are those that were saved; no ping is scored again.  The overview,
    drilldown and zone layers of the map are written to ``map_overview``,
    ``map_drilldown`` and ``map_zones`` in the run's folder.
    """
    enriched, decisions = saved_run(spark, folder)
    store.write_parquet(maplayers.overview_layer(enriched, decisions), f"{folder}/map_overview")
    store.write_parquet(maplayers.drilldown_layer(enriched, decisions), f"{folder}/map_drilldown")
    store.write_parquet(zones.zone_layer(catalog), f"{folder}/map_zones")

    counts = decisions.agg(
        F.count(F.lit(1)).alias("truck_days"),
        F.count_if("is_anomaly").alias("flagged"),
        *(F.count_if(F.col("severity") == level).alias(level) for level in ("high", "medium", "low")),
    )
    accuracy = evaluation.evaluate(decisions, labels).withColumnRenamed("total_truck_days", "paired_days")
    first = reports.high_severity(decisions).select("truck_id", "date", "final_score", "primary_reason").limit(3)
    first = first.agg(F.array_sort(F.collect_list(F.struct("*"))).alias("first_high"))
    # Three tables of one row each.
    return counts.crossJoin(accuracy).crossJoin(first)


def merge_day_reviews(spark: SparkSession, data_dir: str, decisions: DataFrame, arriving: DataFrame) -> DataFrame:
    """Add reviews to the stored ones and return every flagged day with its review status.

    ``arriving`` holds truck_id, date, status and reviewed_at.  Reviews that are
    stored already are not added again, so a merge can be repeated.  The days that
    reviews have closed are written as training labels.
    """
    path = output_path(spark, data_dir, "day_reviews")
    known = spark.read.schema(reviews.REVIEW_SCHEMA).parquet(path) if store.path_exists(spark, path) else arriving.limit(0)
    reviews.unseen_reviews(arriving, known).write.mode("append").parquet(path)
    stored = spark.read.schema(reviews.REVIEW_SCHEMA).parquet(path)
    days = store.checkpointed(reviews.reviewed_days(decisions, stored))
    store.write_parquet(reviews.training_labels(days), output_path(spark, data_dir, "training_labels"))
    return days
