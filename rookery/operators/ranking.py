"""Player rankings: PageRank on the win graph and on its reverse.

``innerPRgraph`` is PageRank on the winner-to-loser edges (high for players
who lose a lot); ``outerPRgraph`` is PageRank on the reversed edges, which
measures strength.  Every scope uses the full vertex set (every distinct
player of the input, whatever the scope) and its own rescale.

All rankings of a job (several scopes, both directions, or one graph per
archive) run in one PageRank loop keyed by ``(group..., scope, direction)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.tags import ALL_GAMES, event_class, player_id, scope_rule
from rookery.operators.graph import _colour_slots
from rookery.operators.pagerank import check_iterations, pagerank, pagerank_until, save

INNER, OUTER = "inner", "outer"

# Columns of the wide ranking: the score of each direction overall and for
# three classes, with the suffix each scope gets.
WIDE_SCOPES: list[tuple[str, str]] = [
    (ALL_GAMES, ""), ("Classical", "Class"), ("Bullet", "Bullet"), ("Blitz", "Blitz")]
WIDE_COLUMNS: list[str] = (
    ["name"] + [f"innerPRgraph{s}" for _, s in WIDE_SCOPES]
    + [f"outerPRgraph{s}" for _, s in WIDE_SCOPES])


def _literal_array(values: list[str]):
    return F.array(*[F.lit(v) for v in values])


def ranking_graphs(records: DataFrame, scopes: list[str], group: list[str] = ()):
    """Vertices and edges of every ``(group..., scope, direction)`` graph.

    ``group`` columns (such as ``archive``) split the input into independent
    graphs, each with its own vertex set.  Returns ``(names, vertices, edges)``
    where ``names`` is ``(group..., id, name)``.
    """
    group = list(group)
    # The four tags a ranking needs, parsed once and shared by both branches.
    records = save(records.select(*group, "event_tag", "white", "black", "result"), "matches")
    names = (_colour_slots(records, *group).select(*group, "name").distinct()
             .select(*group, player_id("name").alias("id"), "name"))
    graph_keys = F.explode(F.array(*[
        F.struct(F.lit(s).alias("scope"), F.lit(d).alias("direction"))
        for s in scopes for d in (INNER, OUTER)])).alias("k")
    vertices = names.select(*group, "id", graph_keys).select(
        *group, "k.scope", "k.direction", "id")
    cls = event_class("event_tag")
    decisive = (records.where(F.col("result").isin("1-0", "0-1")
                              & F.col("white").isNotNull() & F.col("black").isNotNull())
                .select(*group, cls.alias("event"),
                        player_id(F.when(F.col("result") == "1-0", F.col("white"))
                                  .otherwise(F.col("black"))).alias("w"),
                        player_id(F.when(F.col("result") == "1-0", F.col("black"))
                                  .otherwise(F.col("white"))).alias("l")))
    kept = F.filter(_literal_array(scopes), lambda s: scope_rule(s, F.col("event")))
    edges = (decisive.select(*group, "w", "l", F.explode(kept).alias("scope"))
             .select(*group, "scope", F.explode(F.array(
                 F.struct(F.lit(INNER).alias("direction"), F.col("w").alias("src"),
                          F.col("l").alias("dst")),
                 F.struct(F.lit(OUTER).alias("direction"), F.col("l").alias("src"),
                          F.col("w").alias("dst")))).alias("e"))
             .select(*group, "scope", "e.direction", "e.src", "e.dst"))
    return names, vertices, edges


def rank_long(records: DataFrame, scopes: list[str], iterations: int = 5,
              group: list[str] = ()) -> DataFrame:
    """``(group..., scope, name, innerPRgraph, outerPRgraph)`` for every scope."""
    iterations = check_iterations(iterations)
    group = list(group)
    names, vertices, edges = ranking_graphs(records, scopes, group)
    scores = pagerank(vertices, edges, iterations, keys=[*group, "scope", "direction"])
    both = scores.groupBy(*group, "scope", "id").agg(
        F.max(F.when(F.col("direction") == INNER, F.col("score"))).alias("innerPRgraph"),
        F.max(F.when(F.col("direction") == OUTER, F.col("score"))).alias("outerPRgraph"))
    return both.join(names, [*group, "id"]).select(
        *group, "scope", "name", "innerPRgraph", "outerPRgraph")


def player_ranking(records: DataFrame, iterations: int = 5, scope: str = ALL_GAMES) -> DataFrame:
    """``name, innerPRgraph, outerPRgraph`` for one scope."""
    return rank_long(records, [scope], iterations).select(
        "name", "innerPRgraph", "outerPRgraph")


def player_ranking_wide(records: DataFrame, iterations: int = 5) -> DataFrame:
    """The eight-column wide ranking from one loop over four scopes."""
    iterations = check_iterations(iterations)
    names, vertices, edges = ranking_graphs(records, [s for s, _ in WIDE_SCOPES])
    scores = pagerank(vertices, edges, iterations, keys=["scope", "direction"])
    cols = []
    for d, prefix in ((INNER, "innerPRgraph"), (OUTER, "outerPRgraph")):
        for s, suffix in WIDE_SCOPES:
            cols.append(F.max(F.when((F.col("scope") == s) & (F.col("direction") == d),
                                     F.col("score"))).alias(prefix + suffix))
    wide = scores.groupBy("id").agg(*cols)
    return wide.join(names, "id").select(*WIDE_COLUMNS)


def top_ranked(ranking: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest ``outerPRgraph`` scores, ties by name, with rank 1..n.

    The order-and-limit runs as a per-partition top-n and a merge of those.
    """
    top = ranking.orderBy(F.col("outerPRgraph").desc(), F.col("name").cast("binary")).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("outerPRgraph").desc(), F.col("name").cast("binary"))
    return top.select(F.row_number().over(w).alias("rank"), "name", "outerPRgraph",
                      "innerPRgraph")


def rank_requests(records: DataFrame, requests: list[dict]) -> DataFrame:
    """Rank players for many requests in one loop.

    Each request is a dict with ``key`` (a string), ``iterations``, ``scope``
    and ``archives`` (the archive names it reads).  Its vertices are the
    players of those archives, its edges the in-scope decisive games there.
    Decisive games are first collapsed per ``(archive, class, winner, loser)``
    and player names per archive, so each request only sums small tables.
    Returns ``key, name, innerPRgraph, outerPRgraph``.
    """
    spark = records.sparkSession
    base = save(records.select("archive", "event_tag", "white", "black", "result"), "requests-in")
    names = save(_colour_slots(base, "archive").select("archive", "name").distinct()
                 .select("archive", "name", player_id("name").alias("id")), "requests-names")
    w = F.when(F.col("result") == "1-0", F.col("white")).otherwise(F.col("black"))
    lo = F.when(F.col("result") == "1-0", F.col("black")).otherwise(F.col("white"))
    pairs = save(base.where(F.col("result").isin("1-0", "0-1") & F.col("white").isNotNull()
                            & F.col("black").isNotNull())
                 .groupBy("archive", event_class("event_tag").alias("event"),
                          player_id(w).alias("w"), player_id(lo).alias("l"))
                 .agg(F.count("*").alias("n")), "requests-pairs")
    plan = [(str(r["key"]), a, r["scope"]) for r in requests for a in r["archives"]]
    if not plan:
        return spark.createDataFrame(
            [], "key string, name string, innerPRgraph double, outerPRgraph double")
    # One row per (request, archive): as many rows as requests name archives.
    req = F.broadcast(spark.createDataFrame(plan, "key string, archive string, scope string"))
    directions = F.explode(F.array(F.lit(INNER), F.lit(OUTER))).alias("direction")
    graph = F.concat_ws("/", "key", "direction")
    vertices = (names.join(req, "archive").select("key", "id").distinct()
                .select("key", "id", directions).select(graph.alias("graph"), "id"))
    kept = pairs.join(req, "archive").where(scope_rule(F.col("scope"), F.col("event")))
    edges = (kept.select("key", "n", F.explode(F.array(
        F.struct(F.lit(INNER).alias("direction"), F.col("w").alias("src"), F.col("l").alias("dst")),
        F.struct(F.lit(OUTER).alias("direction"), F.col("l").alias("src"), F.col("w").alias("dst"))
    )).alias("e")).select(F.concat_ws("/", "key", "e.direction").alias("graph"),
                          "e.src", "e.dst", "n"))
    stops = {f"{r['key']}/{d}": int(r["iterations"]) for r in requests for d in (INNER, OUTER)}
    scores = pagerank_until(vertices, edges, stops)
    split = (scores.withColumn("key", F.regexp_extract("graph", r"^(.*)/[a-z]+$", 1))
             .withColumn("direction", F.regexp_extract("graph", r"/([a-z]+)$", 1)))
    both = split.groupBy("key", "id").agg(
        F.max(F.when(F.col("direction") == INNER, F.col("score"))).alias("innerPRgraph"),
        F.max(F.when(F.col("direction") == OUTER, F.col("score"))).alias("outerPRgraph"))
    who = names.select("id", "name").distinct()
    return both.join(who, "id").select("key", "name", "innerPRgraph", "outerPRgraph")
