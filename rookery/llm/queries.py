"""Ready-made jobs over a folder of tables: ``documents``, ``labels``, ``benchmark``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import (decontamination, mixing, near_duplicates, personal_data, quality, secrets_ledger, sharding,
                         spans, token_files, toxicity)
from rookery.operators.pagerank import state_root

SHARDS = 24
BYTE_BPE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: str = "text") -> F.Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(spaced) - F.length(F.regexp_replace(spaced, "w", ""))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts, copies together."""
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("copies_of"))
    placed = sharding.balanced_shards(rows, ["copies_of"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw a fifth of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List and count the personal data in every document."""
    kinds = personal_data.BASE + personal_data.ADDED
    found = personal_data.personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *(spans.count(F.col("base"), k).alias(f"n_{k}") for k in personal_data.BASE),
                        F.sha2(spans.in_order(F.col("base"), kinds), 256).alias("base_sha256"),
                        spans.in_order(F.col("spans"), kinds).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and drop those unlike their language."""
    return quality.quality(table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents into a fresh ledger and list each one's secrets."""
    docs = table(spark, folder, "documents")
    store = f"{state_root(spark)}/secrets-{uuid.uuid4().hex}"
    secrets_ledger.scan(store, docs)
    kinds = secrets_ledger.BASE + secrets_ledger.ADDED
    base = F.filter("findings", lambda s: s["kind"].isin(secrets_ledger.BASE))
    return secrets_ledger.findings_by_path(store, docs, "doc_id").withColumn("base", base).select(
        "doc_id", *(spans.count(F.col("base"), k).alias(f"n_{k}") for k in secrets_ledger.BASE),
        F.sha2(spans.in_order(F.col("base"), kinds), 256).alias("base_sha256"),
        spans.in_order(F.col("findings"), kinds).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that each document holds, paraphrased ones too."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files and list them as read back."""
    files = f"{state_root(spark)}/tokens-{uuid.uuid4().hex}"
    manifest = token_files.write_token_files(table(spark, folder, "documents"), files,
                                             os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE), END_OF_DOCUMENT)
    return token_files.read_token_files(manifest)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources by weights 3, 1, 2 in turn to one and a half times the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count().alias("words"))
    mix = mixing.copies(docs, "words", [3, 1, 2], 1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def near_duplicates_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), words=3, percent=85)
