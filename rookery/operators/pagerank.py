"""Static PageRank on DataFrames, for many graphs in one loop.

With N vertices, ``out(u)`` the edges leaving u (parallel edges counted) and
reset probability 0.15::

    r_0(v)   = 1
    r_i+1(v) = 0.15 + 0.85 * sum over edges u->v of r_i(u) / out(u)
    score(v) = r_k(v) * N / sum over w of r_k(w)

The mass of a vertex with no out-edge is dropped each round and restored only
by the final rescale; isolated vertices count towards N.  A *graph key* (for
instance scope and direction) lets one loop run many graphs side by side:
every join and grouping carries the key, and each key is rescaled on its own.

Plan shape per round: the weighted edges (parallel edges collapsed once and
kept partitioned by source) join the ranks on the source, messages are summed
per target with map-side combining, and a zero message per vertex keeps every
vertex in the result.  Lineage is cut by saving the ranks every few rounds,
so the plan does not grow with the iteration count and a lost executor only
recomputes from the last saved round.  Saved tables go to the folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESET = 0.15
DAMPING = 1.0 - RESET
# Rounds between lineage cuts.
CUT_EVERY = 5


def state_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    Intermediate tables of iterative jobs are written there, so they survive
    the loss of an executor.  The setting is read from the session and never
    invented here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "iterative jobs save their state there")
    return folder.rstrip("/")


def save(df: DataFrame, label: str = "state", partition_by: list[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it
    back: the plan runs once, the lineage is cut, and the reloaded table
    carries size statistics for the planner.  ``partition_by`` lays the table
    out in folders, so filters on those columns read only what they need."""
    spark = df.sparkSession
    path = f"{state_root(spark)}/rookery-{uuid.uuid4().hex}-{label}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def spread_hubs(edges: DataFrame, keys: list[str] = (), end: str = "src"):
    """Keep saved ``edges`` in memory for a loop that joins them on ``end``.

    They are hash-partitioned by ``(keys..., end, salt)``, so each round reads
    them in place.  A vertex with more edges than an average partition holds (a
    hub account) has them spread over several salts by a hash of the other end;
    ``salted`` sends the vertex's value to each salt.  Returns ``(edges,
    heavy)``; ``heavy`` lists the split vertices, at most one row per shuffle
    partition, so it is broadcast.  Lost blocks are rebuilt from the saved table.
    """
    keys = list(keys)
    other = "dst" if end == "src" else "src"
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target = max(1, -(-edges.count() // parts))
    degree = edges.groupBy(*keys, end).agg(F.count("*").alias("deg"))
    heavy = save(degree.where(F.col("deg") > target).select(
        *keys, end, F.ceil(F.col("deg") / target).cast("int").alias("salts")), "heavy")
    salt = F.when(F.col("salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(other), F.col("salts").cast("long")).cast("int"))
    spread = (edges.join(F.broadcast(heavy), [*keys, end], "left")
              .select(*edges.columns, salt.alias("salt"))
              .repartition(parts, *keys, end, "salt")
              .persist(StorageLevel.MEMORY_AND_DISK))
    return spread, heavy


def salted(values: DataFrame, heavy: DataFrame, keys: list[str] = (), end: str = "src") -> DataFrame:
    """``values`` (``keys..., id, ...``) with ``id`` named ``end`` and each row
    once per ``salt`` of its vertex."""
    salts = F.when(F.col("salts").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("salts") - 1))
    named = values.withColumnRenamed("id", end)
    return (named.join(F.broadcast(heavy), [*keys, end], "left")
            .select(*named.columns, F.explode(salts).alias("salt")))


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by saving it (see ``save``)."""
    return save(df)


def check_iterations(iterations) -> int:
    if iterations is None or int(iterations) != iterations or iterations < 1:
        raise ValueError(f"PageRank needs at least one iteration, got {iterations!r}")
    return int(iterations)


def transition(edges: DataFrame, keys: list[str] = ()) -> DataFrame:
    """``(keys..., src, dst, p)``: parallel edges collapsed, ``p`` the share of
    the source's out-edges going to ``dst``.  An ``n`` column, when present,
    gives the number of parallel edges a row stands for."""
    keys = list(keys)
    n = F.sum("n") if "n" in edges.columns else F.count("*")
    pairs = edges.groupBy(*keys, "src", "dst").agg(n.alias("n"))
    out = pairs.groupBy(*keys, "src").agg(F.sum("n").alias("out"))
    return (pairs.join(out, [*keys, "src"])
            .select(*keys, "src", "dst", (F.col("n") / F.col("out")).alias("p")))


def materialize_graph(vertices: DataFrame, edges: DataFrame, keys: list[str] = ()):
    """Save the collapsed edges and the vertex set once, before the loop.

    Both are read in every round; saving them cuts the lineage back to the
    archive scan, so a round's plan is only the join and the sum.  Returns
    ``(edges, vertices, heavy)``, edges and ``heavy`` as from ``spread_hubs``.
    """
    keys = list(keys)
    w, heavy = spread_hubs(save(transition(edges, keys), "edges"), keys)
    return w, save(vertices.select(*keys, "id"), "vertices"), heavy


def initial_ranks(vertices: DataFrame, keys: list[str] = ()) -> DataFrame:
    return vertices.select(*keys, "id", F.lit(1.0).alias("x"))


def step(w: DataFrame, ranks: DataFrame, vertices: DataFrame, keys: list[str] = (),
         reset: float = RESET, personal: DataFrame | None = None,
         *, heavy: DataFrame) -> DataFrame:
    """One round of the recurrence over all graph keys at once.

    ``w`` and ``heavy`` come from ``spread_hubs``.  ``personal`` (``keys...,
    id, e``) replaces the uniform reset by a reset vector:
    ``r(v) = e(v) + (1 - reset) * incoming(v)``.
    """
    keys = list(keys)
    msgs = (w.join(salted(ranks, heavy, keys), [*keys, "src", "salt"])
            .select(*keys, F.col("dst").alias("id"), (F.col("x") * F.col("p")).alias("m")))
    if personal is None:
        zeros = vertices.select(*keys, "id", F.lit(0.0).alias("m"))
        base = F.lit(reset)
        summed = msgs.unionByName(zeros).groupBy(*keys, "id").agg(F.sum("m").alias("s"))
        return summed.select(*keys, "id", (base + (1.0 - reset) * F.col("s")).alias("x"))
    zeros = personal.select(*keys, "id", F.lit(0.0).alias("m"), "e")
    summed = (msgs.withColumn("e", F.lit(0.0)).unionByName(zeros)
              .groupBy(*keys, "id").agg(F.sum("m").alias("s"), F.sum("e").alias("e")))
    return summed.select(*keys, "id", (F.col("e") + (1.0 - reset) * F.col("s")).alias("x"))


def rescale(ranks: DataFrame, keys: list[str] = (), total: str = "count") -> DataFrame:
    """Rescale each key's ranks to sum to its vertex count (or to 1).

    The per-key totals are one row per graph key, so they are broadcast.
    """
    keys = list(keys)
    agg = ranks.groupBy(*keys).agg(F.sum("x").alias("sx"), F.count("*").alias("nv"))
    target = F.col("nv") if total == "count" else F.lit(1.0)
    scaled = F.col("x") * target / F.col("sx")
    if keys:
        return ranks.join(F.broadcast(agg), keys).select(*keys, "id", scaled.alias("score"))
    row = agg.first()
    if row is None:
        return ranks.select("id", F.col("x").alias("score"))
    factor = (row["nv"] if total == "count" else 1.0) / row["sx"]
    return ranks.select("id", (F.col("x") * F.lit(factor)).alias("score"))


def pagerank(vertices: DataFrame, edges: DataFrame, iterations: int = 5,
             keys: list[str] = (), reset: float = RESET) -> DataFrame:
    """Fixed-iteration static PageRank: ``(keys..., id, score)``.

    ``vertices`` holds ``(keys..., id)``, the full vertex set of each graph;
    ``edges`` holds ``(keys..., src, dst)``.  Scores of one key sum to its
    vertex count; with no edges every score is 1.
    """
    iterations = check_iterations(iterations)
    keys = list(keys)
    w, vertices, heavy = materialize_graph(vertices, edges, keys)
    ranks = initial_ranks(vertices, keys)
    for i in range(1, iterations + 1):
        ranks = step(w, ranks, vertices, keys, reset, heavy=heavy)
        if i % CUT_EVERY == 0 or i == iterations:
            ranks = save(ranks, "ranks")
    w.unpersist()
    return rescale(ranks, keys)


def pagerank_snapshots(vertices: DataFrame, edges: DataFrame, counts,
                       keys: list[str] = (), reset: float = RESET) -> DataFrame:
    """``(iterations, keys..., id, score)`` for each count in ``counts``.

    Each count is an independent static run from r0; as the runs share their
    first rounds, one loop to the largest count saves the ranks after each
    requested count and rescales them separately.
    """
    counts = sorted({check_iterations(k) for k in counts})
    keys = list(keys)
    w, vertices, heavy = materialize_graph(vertices, edges, keys)
    ranks = initial_ranks(vertices, keys)
    out = None
    for i in range(1, counts[-1] + 1):
        ranks = step(w, ranks, vertices, keys, reset, heavy=heavy)
        if i in counts or i % CUT_EVERY == 0:
            ranks = save(ranks, "ranks")
        if i in counts:
            snap = rescale(ranks, keys).select(F.lit(i).alias("iterations"), *keys, "id", "score")
            out = snap if out is None else out.unionByName(snap)
    w.unpersist()
    return out


def pagerank_until(vertices: DataFrame, edges: DataFrame, stops: dict[str, int],
                   key: str = "graph", reset: float = RESET) -> DataFrame:
    """Static PageRank for many graphs, each with its own iteration count.

    ``stops`` maps each value of the ``key`` column to its iteration count.
    All graphs advance together; after round i the graphs whose count is i
    are rescaled, saved and dropped from the loop.
    """
    stops = {g: check_iterations(k) for g, k in stops.items()}
    if not stops:
        return vertices.sparkSession.createDataFrame([], f"{key} string, id bigint, score double")
    w, vertices, heavy = materialize_graph(vertices, edges, [key])
    ranks = initial_ranks(vertices, [key])
    done = []
    for i in range(1, max(stops.values()) + 1):
        ranks = step(w, ranks, vertices, [key], reset, heavy=heavy)
        ending = [g for g, k in stops.items() if k == i]
        if ending or i % CUT_EVERY == 0:
            ranks = save(ranks, "ranks")
        if ending:
            finished = F.col(key).isin(*ending)
            done.append(save(rescale(ranks.where(finished), [key]), "scores"))
            ranks = ranks.where(~finished)
            vertices = vertices.where(~finished)
    w.unpersist()
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def _check_limit(rounds: int, max_rounds: int | None, what: str) -> None:
    if max_rounds is not None and rounds >= max_rounds:
        raise RuntimeError(f"{what} has not converged after {rounds} rounds")


def _max_change(new: DataFrame, old: DataFrame, keys: list[str]) -> float | None:
    """Largest relative change of a rank between two saved rank tables."""
    return (new.alias("n").join(old.alias("o"), [*keys, "id"], "full")
            .select(F.max(F.abs(F.coalesce(F.col("n.x"), F.lit(0.0))
                                - F.coalesce(F.col("o.x"), F.lit(0.0)))
                          / F.greatest(F.col("n.x"), F.col("o.x"))).alias("d"))
            .first()["d"])


def converged_pagerank(vertices: DataFrame, edges: DataFrame, keys: list[str] = (),
                       tolerance: float = 1e-9, max_rounds: int | None = None,
                       reset: float = RESET, check_every: int = CUT_EVERY) -> tuple[DataFrame, int]:
    """Iterate to the fixed point; returns ``(keys..., id, score)`` and rounds.

    Every ``check_every`` rounds the ranks are saved and compared with the
    last saved ones; the loop stops when no rank moved by more than
    ``tolerance`` relative over those rounds (so also in the last one).  The
    map is a contraction by 0.85 per round, so the remaining error is below
    ``tolerance * 0.85 / 0.15`` relative.  With ``max_rounds`` set, a loop that
    needs more rounds raises an error.
    """
    keys = list(keys)
    w, vertices, heavy = materialize_graph(vertices, edges, keys)
    ranks = initial_ranks(vertices, keys)
    last = save(ranks, "ranks")
    rounds = 0
    while True:
        _check_limit(rounds, max_rounds, "PageRank")
        ranks = step(w, ranks, vertices, keys, reset, heavy=heavy)
        rounds += 1
        if rounds % check_every == 0:
            ranks = save(ranks, "ranks")
            delta = _max_change(ranks, last, keys)
            last = ranks
            if delta is None or delta <= tolerance:
                break
    w.unpersist()
    return rescale(ranks, keys), rounds


def personalized_pagerank(vertices: DataFrame, edges: DataFrame, source_id: int,
                          tolerance: float = 1e-9, max_rounds: int | None = None,
                          reset: float = RESET, check_every: int = CUT_EVERY) -> DataFrame:
    """Random walks restarting at one vertex: ``(id, score)``, scores sum to 1.

    Fixed point of ``p(v) = reset * [v is the source] + (1 - reset) * sum over
    edges u->v of p(u) / out(u)``, starting from all mass at the source and
    checked every ``check_every`` rounds as in ``converged_pagerank``.
    Vertices with zero score are left out.
    """
    w, vertices, heavy = materialize_graph(vertices, edges)
    personal = save(vertices.select("id", F.when(F.col("id") == F.lit(source_id), reset)
                                    .otherwise(0.0).alias("e")), "personal")
    ranks = save(personal.where(F.col("e") > 0).select("id", (F.col("e") / reset).alias("x")),
                 "ranks")
    last = ranks
    for i in count(1):
        _check_limit(i - 1, max_rounds, "personalised PageRank")
        ranks = step(w, ranks, vertices, [], reset, personal, heavy=heavy).where(F.col("x") > 0)
        if i % check_every == 0:
            ranks = save(ranks, "ranks")
            delta = _max_change(ranks, last, [])
            last = ranks
            if delta is None or delta <= tolerance:
                break
    w.unpersist()
    return rescale(ranks, [], total="one")
