"""Where jobs write their tables, and the writers and readers of those tables.

Jobs publish to a shared folder: the ``hexfleet.workspace`` setting when given,
else a ``hexfleet`` folder beside the session's checkpoint directory, which a
cluster points at shared storage.  Only a local session without either setting
gets a fresh temporary folder (and uses it as checkpoint directory as well).
"""

from __future__ import annotations

import os
import re
import tempfile
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORKSPACE_CONF = "hexfleet.workspace"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, set only when it is missing.

    On a local master a missing setting gets a fresh temporary folder; on a
    cluster it is an error, because checkpoints must live on shared storage.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hexfleet-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for published tables: the configured workspace or one beside the
    checkpoint directory, with ``parts`` appended."""
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        ckpt = ensure_checkpoint_dir(spark)
        base = ckpt.rstrip("/") + "-hexfleet"
        spark.conf.set(WORKSPACE_CONF, base)
    clean = [re.sub(r"[^A-Za-z0-9_.=-]", "_", p) for p in parts]
    return "/".join([base.rstrip("/"), *clean])


def dataset_tag(data_dir: str) -> str:
    """A short name for an input folder, used to keep each input's outputs apart.

    A checksum of the whole path tells folders apart that end alike.
    """
    path = data_dir.rstrip("/")
    return f"{os.path.basename(path) or 'data'}-{zlib.crc32(path.encode()):08x}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_enriched(enriched: DataFrame, path: str) -> None:
    """Publish enriched pings as Parquet partitioned by date, replacing earlier output.

    Readers that filter on date then read only the matching folders.
    """
    write_parquet(enriched, path, partition_by=["date"])


def write_decisions(decisions: DataFrame, path: str) -> None:
    """Publish the decision table (decisions plus features) as Parquet by date."""
    write_parquet(decisions, path, partition_by=["date"])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a published table back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local or shared)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint directory and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


EVIDENCE_JSON_SCHEMA = "restricted_violation STRUCT<zone: STRING, ping_count: BIGINT>, off_hours STRUCT<pings: BIGINT>, dwell_outlier STRUCT<pings: BIGINT, fleet_p90: DOUBLE>"

DECISIONS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("severity", T.StringType()),
        T.StructField("primary_reason", T.StringType()),
        T.StructField("rule_score", T.DoubleType()),
        T.StructField("statistical_score", T.DoubleType()),
        T.StructField("final_score", T.DoubleType()),
        T.StructField("evidence_json", T.StringType()),
        T.StructField("n_pings", T.LongType()),
        T.StructField("restricted_zone_hit", T.StringType()),
        T.StructField("restricted_ping_count", T.LongType()),
        T.StructField("off_hours_pings", T.LongType()),
        T.StructField("dwell_unknown_pings", T.LongType()),
        T.StructField("unique_cells_visited", T.LongType()),
        T.StructField("unique_zones_visited", T.LongType()),
        T.StructField("avg_speed", T.DoubleType()),
    ]
)


#: Texts keep their outer spaces, and quotes are doubled as other readers expect.
CSV_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_decisions_csv(decisions: DataFrame, path: str) -> None:
    """Headered CSV folder of the audit table; the evidence struct becomes JSON text
    holding only the entries that fired (``{}`` when none did)."""
    cols = [
        F.to_json(F.col("evidence")).alias("evidence_json") if f.name == "evidence_json" else F.col(f.name)
        for f in DECISIONS_CSV_SCHEMA.fields
    ]
    (
        decisions.select(*cols)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def read_decisions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The audit table back from CSV with dates, booleans and counts restored."""
    return (
        spark.read.schema(DECISIONS_CSV_SCHEMA)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def evidence_from_json(col: str = "evidence_json"):
    """Parse evidence JSON text back into the evidence struct."""
    return F.from_json(F.col(col), EVIDENCE_JSON_SCHEMA)


def read_results(spark: SparkSession, enriched_path: str, decisions_csv_path: str):
    """(enriched pings, decisions) reloaded from published output.

    Dates come back as DATE from the partition folders, evidence as a struct
    parsed from its JSON text, and a missing restricted zone as NULL.
    """
    enriched = spark.read.parquet(enriched_path).withColumn("date", F.col("date").cast("date"))
    decisions = read_decisions_csv(spark, decisions_csv_path).withColumn("evidence", evidence_from_json())
    return enriched, decisions
