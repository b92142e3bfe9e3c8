"""Graph algorithms on the win graph, as iterative DataFrame jobs.

Every loop saves its state each round (see ``pagerank.save``), so plans stay
small and a lost executor only recomputes the current round.  Vertices are
``(id)`` tables and edges ``(src, dst)`` tables; results join names back.
Aggregations over neighbours combine map-side, so a hub with millions of
opponents does not gather them in one task, and its edges are spread over
several partitions.  Searches run until nothing changes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.tags import ALL_GAMES, scope_rule
from rookery.operators.pagerank import salted, save, spread_hubs


def _simple_pairs(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs without self-loops."""
    return edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every non-loop edge, each pair once."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _changed(new: DataFrame, old: DataFrame, col: str) -> bool:
    """True when some vertex holds a different ``col`` value (or is new)."""
    diff = new.alias("n").join(old.alias("o"), "id", "left").where(
        ~F.col(f"n.{col}").eqNullSafe(F.col(f"o.{col}")))
    return diff.limit(1).count() > 0


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id linked by edges in either direction.

    Min-label propagation: each round a vertex takes the smallest label among
    itself and its neighbours; the loop stops when no label changes (after at
    most the diameter of the graph plus one rounds).
    """
    und, heavy = spread_hubs(save(undirected(edges), "cc-edges"))
    labels = save(vertices.select("id", F.col("id").alias("component")), "cc-labels")
    while True:
        offers = (und.join(salted(labels, heavy), ["src", "salt"])
                  .select(F.col("dst").alias("id"), "component"))
        new = save(offers.unionByName(labels).groupBy("id")
                   .agg(F.min("component").alias("component")), "cc-labels")
        if not _changed(new, labels, "component"):
            labels = new
            break
        labels = new
    und.unpersist()
    return labels


def _propagate_min(vertices: DataFrame, pairs: DataFrame, heavy: DataFrame, label: str) -> DataFrame:
    """``(id, label)``: the smallest id among vertices that reach each vertex
    along ``pairs`` (the vertex itself included); ``pairs`` and ``heavy`` come
    from ``spread_hubs``."""
    labels = save(vertices.select("id", F.col("id").alias(label)), "scc-fwd")
    while True:
        offers = (pairs.join(salted(labels, heavy), ["src", "salt"])
                  .select(F.col("dst").alias("id"), label))
        new = save(offers.unionByName(labels).groupBy("id").agg(F.min(label).alias(label)),
                   "scc-fwd")
        if not _changed(new, labels, label):
            return new
        labels = new


def strongly_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id of each strongly connected component.

    Forward-backward colouring.  Each phase first removes vertices that have
    no incoming or no outgoing edge among those left (they are components on
    their own); then every vertex takes the smallest id that reaches it, and
    from each such root a backward search inside its colour collects the
    vertices that also reach back: that is the root's component, and the root
    is its smallest id.  Found components are removed and the next phase runs
    on the rest.
    """
    left = save(vertices.select("id"), "scc-v")
    pairs = save(_simple_pairs(edges), "scc-e")
    found = []
    while True:
        # Trim vertices without an in-edge or an out-edge among those left.
        while True:
            has_out = pairs.select(F.col("src").alias("id")).distinct()
            has_in = pairs.select(F.col("dst").alias("id")).distinct()
            keep = left.join(has_out, "id", "left_semi").join(has_in, "id", "left_semi")
            trimmed = left.join(keep, "id", "left_anti")
            if trimmed.limit(1).count() == 0:
                break
            found.append(save(trimmed.select("id", F.col("id").alias("component")), "scc-out"))
            left = save(keep, "scc-v")
            pairs = save(pairs.join(left.withColumnRenamed("id", "src"), "src", "left_semi")
                         .join(left.withColumnRenamed("id", "dst"), "dst", "left_semi"), "scc-e")
        if left.limit(1).count() == 0:
            break
        cached, heavy = spread_hubs(pairs)
        colour = _propagate_min(left, cached, heavy, "colour")
        cached.unpersist()
        coloured = save(pairs.join(colour.withColumnRenamed("id", "src")
                                   .withColumnRenamed("colour", "cs"), "src")
                        .join(colour.withColumnRenamed("id", "dst")
                              .withColumnRenamed("colour", "cd"), "dst")
                        .where(F.col("cs") == F.col("cd"))
                        .select("src", "dst", F.col("cs").alias("colour")), "scc-col")
        coloured, heavy = spread_hubs(coloured, end="dst")
        reach = save(colour.where(F.col("id") == F.col("colour"))
                     .select("id", F.col("colour").alias("component")), "scc-back")
        while True:
            offers = (coloured.join(salted(reach, heavy, end="dst"), ["dst", "salt"])
                      .where(F.col("colour") == F.col("component"))
                      .select(F.col("src").alias("id"), "component"))
            new = save(offers.unionByName(reach).dropDuplicates(["id"]), "scc-back")
            if new.count() == reach.count():
                reach = new
                break
            reach = new
        coloured.unpersist()
        found.append(reach)
        left = save(left.join(reach, "id", "left_anti"), "scc-v")
        pairs = save(pairs.join(left.withColumnRenamed("id", "src"), "src", "left_semi")
                     .join(left.withColumnRenamed("id", "dst"), "dst", "left_semi"), "scc-e")
        if left.limit(1).count() == 0:
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``, the number of vertices sharing each component."""
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return components.join(sizes, "component")


def hops_from(vertices: DataFrame, edges: DataFrame, source_id: int) -> DataFrame:
    """``(id, hops)``: fewest edges on a path from the source, following edge
    direction; unreachable vertices are absent.  Breadth-first, one frontier
    per round."""
    pairs, heavy = spread_hubs(save(_simple_pairs(edges), "bfs-e"))
    seen = save(vertices.where(F.col("id") == F.lit(source_id))
                .select("id", F.lit(0).alias("hops")), "bfs-seen")
    frontier = seen
    for level in count(1):
        nxt = (pairs.join(salted(frontier, heavy), ["src", "salt"])
               .select(F.col("dst").alias("id")).distinct()
               .join(seen, "id", "left_anti"))
        frontier = save(nxt.select("id", F.lit(level).alias("hops")), "bfs-front")
        if frontier.limit(1).count() == 0:
            break
        seen = save(seen.unionByName(frontier), "bfs-seen")
    pairs.unpersist()
    return seen


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, triangles, neighbours)`` on the simple undirected graph.

    Edges are oriented from the lower to the higher (degree, id) end, so each
    vertex keeps at most about sqrt(2m) higher neighbours.  For each oriented
    edge (u, v) the common higher neighbours of u and v close a triangle,
    found exactly once; no pairs of neighbours are enumerated.
    """
    und = save(undirected(edges), "tri-und")
    deg = und.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("deg"))
    ranked = (und.join(deg.withColumnRenamed("id", "src").withColumnRenamed("deg", "ds"), "src")
              .join(deg.withColumnRenamed("id", "dst").withColumnRenamed("deg", "dd"), "dst"))
    oriented = save(ranked.where(
        (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst"))))
        .select("src", "dst"), "tri-or")
    higher = oriented.groupBy("src").agg(F.collect_list("dst").alias("nb"))
    closed = (oriented
              .join(higher.withColumnRenamed("nb", "nu"), "src")
              .join(higher.withColumnRenamed("src", "dst").withColumnRenamed("nb", "nv"), "dst")
              .select("src", "dst", F.explode(F.array_intersect("nu", "nv")).alias("w")))
    per_vertex = (closed.select(F.explode(F.array("src", "dst", "w")).alias("id"))
                  .groupBy("id").agg(F.count("*").alias("triangles")))
    return (vertices.select("id").join(per_vertex, "id", "left").join(deg, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                    F.coalesce("deg", F.lit(0)).cast("bigint").alias("neighbours")))


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, core)``: the largest k for which the vertex is in a k-core of the
    undirected graph, 0 without neighbours.

    Each vertex starts from its number of neighbours.  In every round it takes
    the largest k such that k neighbours hold k or more; where nothing changes,
    these are the core numbers.  Neighbours are counted per value first, so a
    hub sorts its distinct values and not its neighbours.
    """
    both, heavy = spread_hubs(save(undirected(edges), "core-edges"))
    core = save(both.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("core")), "core")
    downwards = Window.partitionBy("id").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        held = (both.join(salted(core, heavy), ["src", "salt"])
                .groupBy(F.col("dst").alias("id"), "core").agg(F.count("*").alias("n")))
        new = save(held.select("id", F.least("core", F.sum("n").over(downwards)).alias("core"))
                   .groupBy("id").agg(F.max("core").alias("core")), "core")
        if not _changed(new, core, "core"):
            break
        core = new
    both.unpersist()
    return vertices.select("id").join(core, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """``(id, community)`` by synchronous label propagation.

    Each vertex starts with its own id and, each round, takes the label most
    common among its opponents in decisive games (weighted by the number of
    games, either direction; ties to the smallest label).  Vertices without
    opponents keep their own label.  The result is defined as the labels after
    ``rounds`` rounds: synchronous labels may swing between two states for
    ever, so there need be no fixed point to wait for.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    weighted, heavy = spread_hubs(
        save(both.groupBy("src", "dst").agg(F.count("*").alias("w")), "lpa-e"))
    labels = save(vertices.select("id", F.col("id").alias("community")), "lpa-l")
    for _ in range(rounds):
        votes = (weighted.join(salted(labels, heavy), ["src", "salt"])
                 .groupBy(F.col("dst").alias("id"), "community").agg(F.sum("w").alias("votes")))
        best = votes.groupBy("id").agg(
            F.min(F.struct((-F.col("votes")).alias("k"), F.col("community").alias("c"))).alias("b"))
        new = (labels.join(best, "id", "left")
               .select("id", F.coalesce(F.col("b.c"), F.col("community")).alias("community")))
        labels = save(new, "lpa-l")
    weighted.unpersist()
    return labels


def graph_summary(records: DataFrame, games_rows: int | None = None,
                  scopes: list[str] = (ALL_GAMES, "Classical", "Bullet", "Blitz", "Rapid")) -> DataFrame:
    """Per scope: records, games rows, vertices, edges, distinct pairs,
    self-loops, sinks (in-edges but no out-edge) and isolated vertices.

    All scopes are computed together: each decisive record is exploded into
    the scopes that keep it, and per-scope degrees come from one group-by.
    """
    from rookery.operators.games import classify, in_games_table
    from rookery.operators.graph import _colour_slots
    from rookery.functions.tags import player_id

    scopes = list(scopes)
    base = save(classify(records).select(
        "event_class", "white", "black", "result", in_games_table().alias("is_game")), "gs-rec")
    totals = base.agg(F.count("*").alias("records"),
                      F.sum(F.col("is_game").cast("long")).alias("games_rows")).first()
    n_vertices = _colour_slots(base).select("name").distinct().count()
    kept = F.filter(F.array(*[F.lit(s) for s in scopes]),
                    lambda s: scope_rule(s, F.col("event_class")))
    e = (base.where(F.col("result").isin("1-0", "0-1") & F.col("white").isNotNull()
                    & F.col("black").isNotNull())
         .select(F.explode(kept).alias("scope"),
                 player_id(F.when(F.col("result") == "1-0", F.col("white")).otherwise(F.col("black"))).alias("src"),
                 player_id(F.when(F.col("result") == "1-0", F.col("black")).otherwise(F.col("white"))).alias("dst")))
    e = save(e, "gs-edges")
    edge_stats = e.groupBy("scope").agg(
        F.count("*").alias("edges"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_loops"))
    pairs = e.select("scope", "src", "dst").distinct().groupBy("scope").agg(
        F.count("*").alias("distinct_pairs"))
    ends = e.select("scope", F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("x"))
    per_vertex = ends.groupBy("scope", "x.id").agg(F.sum("x.o").alias("o"), F.sum("x.i").alias("i"))
    vstats = per_vertex.groupBy("scope").agg(
        F.count("*").alias("touched"),
        F.count_if((F.col("i") > 0) & (F.col("o") == 0)).alias("sinks"))
    scope_rows = F.explode(F.array(*[F.lit(s) for s in scopes])).alias("scope")
    spark = records.sparkSession
    out = (spark.range(1).select(scope_rows)
           .join(edge_stats, "scope", "left").join(pairs, "scope", "left")
           .join(vstats, "scope", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "scope",
        F.lit(totals["records"]).cast("bigint").alias("records"),
        F.lit(totals["games_rows"] or 0).cast("bigint").alias("games_rows"),
        F.lit(n_vertices).cast("bigint").alias("vertices"),
        F.coalesce("edges", zero).alias("edges"),
        F.coalesce("distinct_pairs", zero).alias("distinct_pairs"),
        F.coalesce("self_loops", zero).alias("self_loops"),
        F.coalesce("sinks", zero).alias("sinks"),
        (F.lit(n_vertices) - F.coalesce("touched", zero)).cast("bigint").alias("isolated"))
