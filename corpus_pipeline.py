"""From raw documents to training shards, one stage after another.

Each stage takes the documents that its predecessor kept and returns a table
with the same columns; the last returns where each document went.  ``run``
writes every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from rookery.llm.queries import SHARDS, table, word_count
from rookery.operators.pagerank import save


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely toxic than not.  Null texts are kept."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return docs.where(F.col("text").isNull() | (toxicity.score(model)("text") < 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each group whose texts
    share 80% of their five-word shingles.  Rows without an id come last.  Rows
    are told apart by a number of their own, written once so that it stays."""
    rows = save(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "text"), words=5, percent=80)
    members = save(groups.select(F.col("doc_id").alias("__row"), "component_id")
                   .join(rows.select("__row", "doc_id"), "__row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = members.groupBy("component_id").agg(first.alias("__row")).select("__row")
    dropped = members.select("__row").join(kept, "__row", "left_anti")
    return rows.join(dropped, "__row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, paraphrased or not."""
    return decontamination.clean(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources weigh 3, 1, 2 in turn and all
    together hold one and a half times the words.  Rows without an id are kept once."""
    sizes = docs.select("doc_id", "source", word_count().alias("words"))
    times = (mixing.copies(sizes, "words", [3, 1, 2], 1.5).where("doc_id is not null and copies != 1")
             .groupBy(F.col("doc_id").alias("__id")).agg(F.min("copies").alias("__copies")))
    mixed = docs.join(times, docs["doc_id"] == F.col("__id"), "left")
    again = F.explode(F.array_repeat(F.lit(0), F.coalesce("__copies", F.lit(1)))).alias("__copy")
    return mixed.select(*(docs[c] for c in docs.columns), again).drop("__copy")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, lang, shard, slot``: even shards, documents that share lines together."""
    lines = F.filter(F.transform(F.split("text", r"[\r\n]+"), F.trim), lambda line: line != "")
    rows = docs.select("doc_id", "source", "lang", F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))).alias("lines"))
    return sharding.balanced_shards(rows, ["lines"], SHARDS).select("doc_id", "source", "lang", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
