"""Token totals kept current by signed changes instead of recounts.

A rollup store is a folder with one sub-folder per committed batch:

- ``ledger``: what each changed document counts now (``n_tokens`` is null once
  it is deleted);
- ``deltas``: the signed change of documents and tokens per source, language
  and tokenizer version.

Totals are the sum of all deltas.  A batch is written aside and appears by one
rename, so a stopped commit leaves nothing and a repeated one changes nothing.
"""

from __future__ import annotations

import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.encoding import encoder, in_blocks
from rookery.sources import fs

LEDGER = "doc_id long, source string, lang string, version string, n_tokens long"


def _count(batches, tokenizer: str):
    code = encoder(tokenizer)
    for batch in batches:
        n = [len(ids) // code.dtype.itemsize for texts in in_blocks(batch.column("text").to_pylist()) for ids in code.encode(texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "source", "lang", "deleted")] + [pa.array(n, pa.int64())],
            ["doc_id", "source", "lang", "deleted", "n_tokens"])


def _committed(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    found = [f"{store}/committed/{b}/{table}" for b in fs.names(spark, f"{store}/committed")]
    if not found:
        return spark.createDataFrame([], schema + ", batch long")
    return spark.read.schema(schema + ", batch long").parquet(*found)


def commit(store: str, batch: int, changes: DataFrame, tokenizer: str, version: str) -> bool:
    """Apply one batch of ``changes (doc_id, text, source, lang, deleted)``.

    A row that isn't ``deleted`` inserts its document, or revises it if the
    store has it.  Deleting an unknown document changes nothing.  Returns False,
    having done nothing, if ``batch`` was committed before.  A new batch older
    than those committed is an error: its changes may be outdated.

    A null text counts no tokens; null sources and languages have totals of
    their own.  Rows without ``doc_id`` are ignored.  If a batch holds several
    rows for one document, a deletion wins, then the largest count.
    """
    spark = changes.sparkSession
    final = f"{store}/committed/{int(batch):012d}"
    if fs.exists(spark, final):
        return False
    latest = max(map(int, fs.names(spark, f"{store}/committed")), default=batch)
    if batch < latest:
        raise ValueError(f"batch {batch} comes after batch {latest}")
    texts = changes.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), "source", "lang", F.coalesce("deleted", F.lit(False)).alias("deleted"),
        F.when(F.coalesce("deleted", F.lit(False)), None).otherwise(F.col("text")).alias("text"))
    counted = texts.mapInArrow(partial(_count, tokenizer=tokenizer),
                               "doc_id long, source string, lang string, deleted boolean, n_tokens long")
    new = counted.groupBy("doc_id").agg(F.max(F.struct("deleted", "n_tokens", "source", "lang")).alias("new"))
    old = (_committed(spark, store, "ledger", LEDGER).where(F.col("version") == version)
           .groupBy("doc_id").agg(F.max(F.struct("batch", "n_tokens", "source", "lang")).alias("old")))
    aside = f"{store}/aside-{uuid.uuid4().hex}"
    # The replaced count is written beside the new one, so deltas need no second join.
    (new.join(old, "doc_id", "left")
     .select("doc_id", "new.source", "new.lang", F.lit(version).alias("version"),
             F.when(~F.col("new.deleted"), F.col("new.n_tokens")).alias("n_tokens"),
             F.lit(int(batch)).cast("long").alias("batch"), "old")
     .write.parquet(f"{aside}/ledger"))
    rows = spark.read.parquet(f"{aside}/ledger")
    signed = (rows.where("n_tokens is not null")
              .select("source", "lang", "version", F.lit(1).alias("d"), F.col("n_tokens").alias("t"))
              .union(rows.where("old.n_tokens is not null")
                     .select("old.source", "old.lang", "version", F.lit(-1).alias("d"), -F.col("old.n_tokens"))))
    (signed.groupBy("source", "lang", "version").agg(F.sum("d").alias("documents"), F.sum("t").alias("tokens"))
     .withColumn("batch", F.lit(int(batch)).cast("long")).write.parquet(f"{aside}/deltas"))
    fs.mkdirs(spark, f"{store}/committed")
    return fs.rename(spark, aside, final)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, version, documents, tokens`` over all committed batches;
    combinations whose documents are all gone are left out."""
    deltas = _committed(spark, store, "deltas",
                        "source string, lang string, version string, documents long, tokens long")
    return (deltas.groupBy("source", "lang", "version")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))
