"""The win graph: players as vertices, decisive games as winner-to-loser edges.

Vertices are every distinct White or Black name of any record, whatever the
class or result.  An edge comes from each in-scope record with result ``1-0``
or ``0-1`` and both names present; parallel edges and self-loops stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.tags import ALL_GAMES, event_class, in_scope, player_id


def _colour_slots(records: DataFrame, *extra: str) -> DataFrame:
    """One row per player slot of each record: ``name, as_white`` plus extras."""
    slots = F.array(
        F.struct(F.col("white").alias("name"), F.lit(True).alias("as_white")),
        F.struct(F.col("black").alias("name"), F.lit(False).alias("as_white")),
    )
    return (records.select(*extra, F.explode(slots).alias("s"))
            .select(*extra, "s.name", "s.as_white").where(F.col("name").isNotNull()))


def distinct_players(records: DataFrame) -> DataFrame:
    """Every distinct name with how often it played each colour.

    Names are compared exactly (no trimming or case folding).  The counts are
    aggregated map-side first, so a name in a large share of games costs no
    more than any other.
    """
    return (_colour_slots(records).groupBy("name").agg(
        F.sum(F.col("as_white").cast("long")).alias("games_as_white"),
        F.count_if(~F.col("as_white")).alias("games_as_black")))


def player_names(records: DataFrame) -> DataFrame:
    """The vertex names: ``name``, one row each."""
    return _colour_slots(records).select("name").distinct()


def player_ids(names: DataFrame) -> DataFrame:
    """``name, id`` for a table of names."""
    return names.select("name", player_id("name").alias("id"))


def matches(records: DataFrame, scope: str = ALL_GAMES) -> DataFrame:
    """In-scope decisive records with both players: ``event, winner, white, black``
    plus every other column of ``records``."""
    return (records.withColumn("event", event_class("event_tag"))
            .where(in_scope(scope, "event")
                   & F.col("result").isin("1-0", "0-1")
                   & F.col("white").isNotNull() & F.col("black").isNotNull())
            .withColumn("winner", F.when(F.col("result") == "1-0", "W").otherwise("B")))


def win_edges(records: DataFrame, scope: str = ALL_GAMES, keep: list[str] = ()) -> DataFrame:
    """One edge per in-scope decisive record, from winner to loser.

    Columns ``src, dst, event, winner, white, black`` and any ``keep`` columns.
    """
    m = matches(records, scope)
    w = F.col("winner") == "W"
    return m.select(
        player_id(F.when(w, F.col("white")).otherwise(F.col("black"))).alias("src"),
        player_id(F.when(w, F.col("black")).otherwise(F.col("white"))).alias("dst"),
        "event", "winner", "white", "black", *keep)


def reverse(edges: DataFrame) -> DataFrame:
    """The same edges pointing from loser to winner."""
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *others)


def edge_degrees(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, out_edges)`` and ``(id, in_edges)``; a self-loop counts in both."""
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_edges"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_edges"))
    return out_deg, in_deg


def vertices_with_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, name, out_edges, in_edges`` for every vertex, zeros included."""
    out_deg, in_deg = edge_degrees(edges)
    return (vertices.join(out_deg, "id", "left").join(in_deg, "id", "left")
            .select("id", "name",
                    F.coalesce("out_edges", F.lit(0)).alias("out_edges"),
                    F.coalesce("in_edges", F.lit(0)).alias("in_edges")))


def player_vertices(records: DataFrame, scope: str = ALL_GAMES) -> DataFrame:
    """The vertex table: every player with id, name and edge counts."""
    return vertices_with_degrees(player_ids(player_names(records)), win_edges(records, scope))


def event_subgraph(edges: DataFrame, event: str) -> DataFrame:
    """Edges whose class equals ``event`` exactly; vertices are not filtered."""
    return edges.where(F.col("event") == F.lit(event))


def weighted_edges(edges: DataFrame, keys: list[str] = ()) -> DataFrame:
    """One row per distinct ``(keys..., src, dst)``: ``games`` and
    ``weight`` = games / all edges leaving src.

    Parallel edges are counted map-side; the out-degree comes from a second,
    map-side-combined aggregate joined back on the source.
    """
    keys = list(keys)
    pairs = edges.groupBy(*keys, "src", "dst").agg(F.count("*").alias("games"))
    out = edges.groupBy(*keys, "src").agg(F.count("*").alias("out"))
    return (pairs.join(out, [*keys, "src"])
            .select(*keys, "src", "dst", "games",
                    (F.col("games") / F.col("out")).alias("weight")))


def degree_distribution(vertex_degrees: DataFrame) -> DataFrame:
    """How many vertices have each out-degree and each in-degree."""
    both = vertex_degrees.select(F.explode(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("out_edges").alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.col("in_edges").alias("degree")),
    )).alias("d")).select("d.direction", "d.degree")
    return both.groupBy("direction", "degree").agg(F.count("*").alias("players"))
