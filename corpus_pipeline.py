"""Preparation of a text corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
its predecessor kept and the data folder, and returns the documents that it
keeps; the last one returns them tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexfleet.llm import bpe, decontamination, jobs, langid, near_copies, secrets

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Under this share of n-grams known to its best language, a text is in none.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language resembles."""
    found = langid.identify_languages(docs, langid.learn_filters(docs))
    return found.filter((F.col("lang_pred") != langid.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return near_copies.drop_near_copies(docs).select(COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, jobs.read_table(spark, data_dir, "benchmark"))
    return leaks.filter(F.size("leaks") == 0).select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets that look live, and count the characters anew."""
    redacted = secrets.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode_texts(docs, jobs.default_tokenizer()).select(*COLUMNS, "token_ids")


STAGES = [
    ("language_identification", keep_known_languages),
    ("near_copies", keep_one_copy),
    ("benchmark_decontamination", drop_leaks),
    ("secret_redaction", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Every stage's result is written to the workspace and read again, so a later
    failure never repeats an earlier stage's work.
    """
    docs = jobs.read_table(spark, data_dir, "documents")
    folder = jobs.new_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
