"""Jobs over the tables of a data folder: ``f(spark, data_dir) -> DataFrame``.

Each applies one operator of this package to its whole table and returns one row
per document, conversation or query, with digests of the texts that the
operator made so that results can be compared cheaply.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexfleet.llm import bpe, chat, decontamination, langid, near_copies, near_vectors, passages, phrases, ranking, secrets, substrings, topk, toxicity
from hexfleet.llm.rows import held_out
from hexfleet.session import ship_package
from hexfleet.sources.store import workspace

TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, by any path that Spark can read."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run's tables, in the shared workspace."""
    return workspace(spark, f"{name}-{uuid.uuid4().hex}")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as chat text and report what parsing that text gives back."""
    return chat.read_back(chat.format_conversations(conversations))


def default_tokenizer() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    tokenizer = default_tokenizer()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer).select("doc_id", "token_ids")
    return bpe.decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with filters learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out("doc_id"))
    filters = langid.learn_filters(docs.filter(~F.col("held_out")))
    return langid.identify_languages(docs.select("doc_id", "held_out", "text"), filters).drop("text")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document and tell live-looking ones from copied examples."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")

    return secrets.find_secrets(docs).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.span_list(F.col("base")), 256).alias("base_sha256"),
        F.coalesce(secrets.span_list(F.col("judged")), F.lit("")).alias("spans"),
        F.coalesce(F.size(F.filter("judged", lambda s: s["live"])), F.lit(0)).cast("long").alias("n_live"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out("doc_id")), model).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings of highest inner product for every hundredth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = topk.quantised(embeddings, "vec_id", "embedding", scale=1024)
    return topk.top_k(vectors, vectors.filter(F.col("id") % 100 == 0), k=10)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the window that shows it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of fifty words that an earlier document holds out of every document."""
    docs = read_table(spark, data_dir, "documents")
    return passages.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut strings of fifty bytes that an earlier document holds out of every document."""
    docs = read_table(spark, data_dir, "documents")
    return substrings.drop_repeated_substrings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return near_copies.link_near_copies(read_table(spark, data_dir, "documents"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand strongest collocations of every language."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near copies of every embedding among those of its label."""
    return near_vectors.link_near_vectors(read_table(spark, data_dir, "embeddings"))
