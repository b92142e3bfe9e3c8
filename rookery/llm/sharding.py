"""Even shards that keep linked documents together: balanced label propagation.

Documents are linked through hubs they share (a text hash, a duplicate group, a
site), so a hub with a million members costs a million links, not their square.

1. Linked documents start on shards dealt by hash.  Each round, a hub takes the
   shard where most of its members are, and each document asks to move to the
   shard of most of its hubs.  A hub's vote is split among its members, so one
   line that everybody has counts less than one that two documents share.
2. A shard admits newcomers up to a quota, hub by hub in blocks.  Who isn't
   admitted stays and asks again next round.
3. Shards are then made even to the row.  Documents whose hub came together
   keep their shard as far as it has room; the others fill the free places in
   hub order, so a hub too large for one shard is cut into few long runs.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rookery.llm.ranks import numbered
from rookery.operators.pagerank import save

BLOCKS = 4096


def _most(keys: list[str], label: str, counted: DataFrame) -> DataFrame:
    """For each key, the ``label`` with the largest ``n``, the smaller on ties."""
    best = F.max(F.struct("n", (-F.col(label)).alias("least")))
    return counted.groupBy(*keys).agg(best.alias("best")).select(*keys, (-F.col("best.least")).alias(label))


def _propagate(links: DataFrame, leading: DataFrame, shards: int, quota: int, rounds: int) -> DataFrame:
    """``doc_id, shard`` of the documents whose hub came together on one shard."""
    seats = save(links.select("doc_id").distinct()
                 .select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")), "seats")
    for left in reversed(range(rounds)):
        hubs = _most(["hub"], "shard", links.join(seats, "doc_id").groupBy("hub", "shard").agg(F.count("*").alias("n")))
        asked = links.join(hubs, "hub").groupBy("doc_id", "shard").agg(F.sum(1 / F.col("members")).alias("n"))
        wish = _most(["doc_id"], "shard", asked).withColumnRenamed("shard", "wish")
        state = save(seats.join(wish, "doc_id").join(leading, "doc_id")
                     .withColumn("block", F.pmod(F.xxhash64("hub"), F.lit(BLOCKS)).cast("int")), "wishes")
        # One row per shard and block at most, whatever the number of documents.
        load = state.groupBy("shard").agg(F.count("*").alias("load")).withColumnRenamed("shard", "wish")
        entering = state.where("wish != shard").groupBy("wish", "block").agg(F.count("*").alias("n"))
        so_far = F.sum("n").over(Window.partitionBy("wish").orderBy("n", "block"))
        admitted = (entering.withColumn("so_far", so_far).join(F.broadcast(load), "wish", "left")
                    .where(F.col("so_far") + F.coalesce("load", F.lit(0)) <= quota).select("wish", "block", F.lit(True).alias("in")))
        seats = save(state.join(F.broadcast(admitted), ["wish", "block"], "left")
                     .select("doc_id", F.when(F.col("in"), F.col("wish")).otherwise(F.col("shard")).alias("shard"), "wish", "hub"), "seats")
        if not left or seats.where("wish != shard").isEmpty():
            break
        seats = seats.select("doc_id", "shard")
    # A hub that found no room as a whole gives up its places and is dealt out in one run.
    whole = seats.groupBy("hub").agg(F.bool_and(F.col("wish") == F.col("shard")).alias("whole")).where("whole")
    return seats.join(whole, "hub").select("doc_id", "shard")


def balanced_shards(docs: DataFrame, hubs: list[str], shards: int, rounds: int = 4, slack: float = 1.25) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within it).

    Shard sizes differ by one row at most.  ``docs`` needs ``doc_id`` and the
    columns ``hubs``, each a 64-bit value or an array of them; pass narrow rows,
    they are sorted as they are.
    While documents move, a shard may hold ``slack`` times its even share.

    A null hub links its document with nothing.  Rows without ``doc_id`` or
    repeated under one ``doc_id`` are placed row by row.  An empty table gives
    an empty result.
    """
    total = docs.count()
    caps = [total // shards + (j < total % shards) for j in range(shards)]
    many = {h for h in hubs if isinstance(docs.schema[h].dataType, ArrayType)}
    values = lambda h: F.coalesce(h, F.array().cast("array<long>")) if h in many else F.array(h)
    hashed = lambda i, h: F.transform(values(h), lambda v: F.when(v.isNotNull(), F.xxhash64(F.lit(i), v)))
    pairs = (docs.where("doc_id is not null").select("doc_id", F.explode(F.concat(*(hashed(i, h) for i, h in enumerate(hubs)))).alias("hub"))
             .where("hub is not null").distinct())
    shared = pairs.groupBy("hub").agg(F.count("*").alias("members")).where("members > 1")
    links = save(pairs.join(shared, "hub"), "links")
    # The hub with the fewest members says most about a document.
    leading = save(links.groupBy("doc_id").agg(F.min(F.struct("members", "hub"))["hub"].alias("hub")), "leading")
    seats = _propagate(links, leading, shards, int(slack * max(caps)), rounds)

    order = ["__hub", *(F.array_min(h) if h in many else h for h in hubs), "doc_id"]
    placed = leading.withColumnRenamed("hub", "__hub").join(seats.withColumnRenamed("shard", "__shard"), "doc_id", "left")
    joined = save(docs.join(placed, "doc_id", "left"), "seated")
    seated = numbered(joined.where("__shard is not null"), ["__shard", *order], "__row")
    loads = {r["__shard"]: r["n"] for r in seated.groupBy("__shard").agg(F.count("*").alias("n")).collect()}
    starts = [0, *accumulate(loads.get(j, 0) for j in range(shards))]
    kept = [min(caps[j], loads.get(j, 0)) for j in range(shards)]
    at = lambda values, index: F.array(*(F.lit(v).cast("long") for v in values))[index]
    slot = F.col("__row") - at(starts, F.col("__shard"))
    seated = seated.withColumn("slot", slot).drop("__row")
    fits = F.col("slot") < at(kept, F.col("__shard"))

    rest = numbered(joined.where("__shard is null").drop("__shard")
                    .unionByName(seated.where(~fits).drop("__shard", "slot")), order, "__row")
    ends = list(accumulate(c - k for c, k in zip(caps, kept)))
    shard = F.size(F.filter(F.array(*(F.lit(e).cast("long") for e in ends)), lambda e: e <= F.col("__row")))
    filled = (rest.withColumn("shard", shard)
              .withColumn("slot", F.col("__row") - at([0, *ends], F.col("shard")) + at(kept, F.col("shard"))).drop("__row"))
    return seated.where(fits).withColumnRenamed("__shard", "shard").unionByName(filled).drop("__hub")
