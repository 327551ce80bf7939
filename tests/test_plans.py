"""Physical plan checks: enrichment stays map-side and JVM-side, scans are pruned."""

import os

from hexfleet.plans import detection


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_covers_and_keeps_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    enriched = detection.enriched_pings(spark, data_dir)
    plan = plan_text(enriched)
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    raw = spark.read.parquet(os.path.join(data_dir, "gps_pings.parquet")).count()
    assert enriched.count() == raw


def test_features_scan_reads_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = plan_text(detection.truck_day_features(spark, data_dir))
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in plan else True


def test_step_operators_compose_to_enrichment(spark, data_root):
    from pyspark.sql import functions as F

    from hexfleet.operators import enrich, zones
    from hexfleet.sources import tables

    data_dir = os.path.join(data_root, "odd")
    pings = tables.read_pings(spark, data_dir)
    catalog = tables.read_zone_catalog(spark, data_dir)
    stepwise = (
        enrich.assign_cells(pings.withColumn("speed_kmh", F.when(~F.isnan("speed_kmh"), F.col("speed_kmh"))))
        .transform(lambda df: enrich.classify_zones(df, zones.authorized_cells(catalog)))
        .transform(lambda df: enrich.mark_restricted(df, zones.restricted_cells(catalog)))
        .transform(enrich.add_time_parts)
        .select(*enrich.ENRICHED_COLUMNS)
    )
    combined = enrich.enrich_pings(pings, catalog)
    assert stepwise.exceptAll(combined).count() == 0
    assert combined.exceptAll(stepwise).count() == 0


def test_decisions_ignore_input_order_and_partitioning(spark, data_root):
    from pyspark.sql import functions as F

    from hexfleet.operators.enrich import enrich_pings
    from hexfleet.operators.scoring import detect_anomalies
    from hexfleet.sources import tables

    data_dir = os.path.join(data_root, "odd")
    pings = tables.read_pings(spark, data_dir)
    catalog = tables.read_zone_catalog(spark, data_dir)
    shuffled = pings.orderBy(F.rand(5)).repartition(11)
    a, _ = detect_anomalies(enrich_pings(pings, catalog))
    b, _ = detect_anomalies(enrich_pings(shuffled, catalog))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_shuffled_zone_lookup_beyond_the_broadcast_bound(spark, data_root):
    from hexfleet.operators.enrich import enrich_pings
    from hexfleet.sources import tables

    data_dir = os.path.join(data_root, "odd")
    pings = tables.read_pings(spark, data_dir)
    catalog = tables.read_zone_catalog(spark, data_dir)
    broadcast = enrich_pings(pings, catalog)
    spark.conf.set("hexfleet.covers.broadcastMaxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich_pings(pings, catalog)
        plan = plan_text(shuffled)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0
    finally:
        spark.conf.unset("hexfleet.covers.broadcastMaxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_published_results_reload_with_types(spark, data_root):
    from hexfleet.plans import detection
    from hexfleet.sources import store

    data_dir = os.path.join(data_root, "sf0.001")
    detection.publish_enriched_pings(spark, data_dir)
    detection.export_decisions(spark, data_dir)
    enriched, decisions = store.read_results(
        spark,
        detection.output_path(spark, data_dir, "enriched_pings"),
        detection.output_path(spark, data_dir, "decisions_csv"),
    )
    assert dict(enriched.dtypes)["date"] == "date" and dict(decisions.dtypes)["date"] == "date"
    assert dict(decisions.dtypes)["evidence"].startswith("struct<restricted_violation")
    assert decisions.count() == detection.decisions_for(spark, data_dir).count()
