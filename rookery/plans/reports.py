"""Ready-made jobs over a folder of landing tables.

Each function takes a SparkSession and the folder holding the Parquet tables
``pgn_chunks`` (the landed archive chunks), ``archives`` (the catalogue) and
``ranking_runs`` (ranking requests), and returns a DataFrame.  They compose
the sources and operators of the package; nothing here collects data to the
driver except small parameter lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.tags import ALL_GAMES, event_class, scope_rule, winner_code
from rookery.operators import components as comp
from rookery.operators import games as g
from rookery.operators import graph as gr
from rookery.operators import moves as mv
from rookery.operators import pagerank as pr
from rookery.operators import players as pl
from rookery.operators import ranking as rk
from rookery.operators import stats as st
from rookery.sources.chunks import game_records, read_chunks, with_ordinal

# The player the distance and personalised scores start from in these jobs.
FOCUS_PLAYER = "IronBishop_BOT"
# Speed classes of the long-form ranking, after the default scope.
ALL_CLASSES = ["Classical", "Bullet", "Blitz", "Rapid", "UltraBullet", "Correspondence"]
MAIN_SCOPES = [ALL_GAMES, "Classical", "Bullet", "Blitz", "Rapid"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def chunks(spark: SparkSession, folder: str) -> DataFrame:
    return read_chunks(spark, os.path.join(folder, "pgn_chunks.parquet"))


def records(spark: SparkSession, folder: str) -> DataFrame:
    return game_records(chunks(spark, folder))


def match_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with only the four tags that the win graph needs."""
    tags = [("Event", "event_tag"), ("White", "white"), ("Black", "black"), ("Result", "result")]
    return game_records(chunks(spark, folder), tags=tags, extra=[])


def ordered_records(spark: SparkSession, folder: str) -> DataFrame:
    return with_ordinal(records(spark, folder))


def records_with_moves(spark: SparkSession, folder: str) -> DataFrame:
    return mv.with_moves(game_records(chunks(spark, folder), movetext=True))


def games(spark: SparkSession, folder: str) -> DataFrame:
    return g.games_table(records(spark, folder))


# Records and their tags.

def pgn_tags(spark, folder):
    return records(spark, folder).select("archive", *g.RECORD_COLUMNS)


def pgn_header_subset(spark, folder):
    return match_records(spark, folder).select("archive", "event_tag", "white", "black", "result")


def event_class_counts(spark, folder):
    return (records(spark, folder).groupBy("event_tag")
            .agg(F.count("*").alias("records"))
            .select("event_tag", event_class("event_tag").alias("event_class"), "records"))


def winner_code_counts(spark, folder):
    return (records(spark, folder).groupBy("result").agg(F.count("*").alias("records"))
            .select("result", winner_code("result").alias("winner"), "records"))


def standard_speed_games(spark, folder):
    return g.standard_speed_games(records(spark, folder)).select(
        "archive", "event_class", "white", "black", "result")


def game_ordinal(spark, folder):
    return ordered_records(spark, folder).select("ordinal", "archive", "site", "white", "black")


def complete_games(spark, folder):
    return g.complete_games(records(spark, folder)).select("archive", *g.RECORD_COLUMNS)


def games_table(spark, folder):
    return games(spark, folder)


def malformed_records_quarantine(spark, folder, table: str = "checkedGames",
                                 quarantine_table: str = "checkedGamesQuarantine"):
    """Write the games table and, beside it, the records it leaves out with
    the first reason each fails; return the latter."""
    from rookery.plans.loads import games_with_quarantine_load
    return games_with_quarantine_load(ordered_records(spark, folder), table, quarantine_table)


def decisive_games(spark, folder):
    return g.decisive_games(records(spark, folder)).select(
        "archive", "event_class", "white", "black", "winner")


def event_scope(spark, folder):
    """Records kept by each requested scope, per class.

    Records are first counted per class (a handful of rows); the requested
    scopes, one small list, are then applied to those counts.
    """
    scopes = [r["scope"] for r in table(spark, folder, "ranking_runs")
              .where(F.col("scope").isNotNull()).select("scope").distinct().collect()]
    per_class = (records(spark, folder).withColumn("event_class", event_class("event_tag"))
                 .where(F.col("event_class").isNotNull())
                 .groupBy("event_class").agg(F.count("*").alias("records")))
    kept = F.filter(F.array(*[F.lit(s) for s in scopes]) if scopes else F.array().cast("array<string>"),
                    lambda s: scope_rule(s, F.col("event_class")))
    return per_class.select(F.explode(kept).alias("scope"), "event_class", "records")


def scoped_matches(spark, folder):
    return (gr.matches(ordered_records(spark, folder))
            .select(F.col("ordinal").alias("game_id"), "event", "winner", "white", "black"))


# The win graph.

def distinct_players(spark, folder):
    return gr.distinct_players(records(spark, folder))


def player_id_table(spark, folder):
    return gr.player_ids(gr.player_names(records(spark, folder))).select("name", "id")


def player_vertices(spark, folder):
    return gr.player_vertices(records(spark, folder))


def win_edges(spark, folder):
    return gr.win_edges(records(spark, folder))


def reversed_edges(spark, folder):
    return gr.reverse(gr.win_edges(records(spark, folder)))


def event_subgraph(spark, folder, event: str = "Blitz"):
    r = records(spark, folder)
    vertices = gr.player_ids(gr.player_names(r))
    return gr.vertices_with_degrees(vertices, gr.event_subgraph(gr.win_edges(r), event))


def weighted_win_edges(spark, folder):
    return gr.weighted_edges(gr.win_edges(records(spark, folder)))


def degree_distribution(spark, folder):
    return gr.degree_distribution(gr.player_vertices(records(spark, folder)))


def _graph(spark, folder):
    """Saved ``names (id, name)`` and ``edges (src, dst)`` of the default scope."""
    r = pr.save(match_records(spark, folder).select("event_tag", "white", "black", "result"), "graph-in")
    names = pr.save(gr.player_ids(gr.player_names(r)), "graph-v")
    edges = pr.save(gr.win_edges(r).select("src", "dst"), "graph-e")
    return names, edges


def player_components(spark, folder):
    names, edges = _graph(spark, folder)
    c = comp.with_component_size(comp.connected_components(names, edges))
    return names.join(c, "id").select("name", "id", "component", "size")


def strongly_connected_players(spark, folder):
    names, edges = _graph(spark, folder)
    c = comp.with_component_size(comp.strongly_connected_components(names, edges))
    return names.join(c, "id").select("name", "id", "component", "size")


def _focus_id(names: DataFrame, name: str):
    row = names.where(F.col("name") == F.lit(name)).select("id").first()
    return None if row is None else row["id"]


def distance_from_player(spark, folder, source: str = FOCUS_PLAYER):
    names, edges = _graph(spark, folder)
    sid = _focus_id(names, source)
    if sid is None:
        return spark.createDataFrame([], "name string, hops int")
    return (names.join(comp.hops_from(names, edges, sid), "id")
            .select("name", F.col("hops").cast("int").alias("hops")))


def triangle_count(spark, folder):
    names, edges = _graph(spark, folder)
    return names.join(comp.triangles(names, edges), "id").select("name", "triangles", "neighbours")


def player_core_number(spark, folder):
    names, edges = _graph(spark, folder)
    return names.join(comp.core_numbers(names, edges), "id").select("name", F.col("core").alias("core_number"))


def player_communities(spark, folder):
    names, edges = _graph(spark, folder)
    c = comp.label_propagation(names, edges).withColumnRenamed("community", "component")
    return (names.join(comp.with_component_size(c), "id")
            .select("name", "id", F.col("component").alias("community"), "size"))


def graph_summary(spark, folder):
    return comp.graph_summary(records(spark, folder))


# Rankings.

def player_ranking(spark, folder, iterations: int = 5, scope: str = ALL_GAMES):
    return rk.player_ranking(records(spark, folder), iterations, scope)


def pagerank_runs(spark, folder, counts=(1, 5, 10)):
    """Static PageRank of the default scope for several iteration counts.

    Runs from r0 with the same recurrence share their first rounds, so one
    loop to the largest count keeps the ranks after each requested count.
    """
    r = records(spark, folder)
    names, vertices, edges = rk.ranking_graphs(r, [ALL_GAMES])
    inner_v = vertices.where(F.col("direction") == rk.INNER).select("id")
    inner_e = edges.where(F.col("direction") == rk.INNER).select("src", "dst")
    scores = pr.pagerank_snapshots(inner_v, inner_e, counts)
    return scores.join(names, "id").select(
        F.col("iterations").cast("int").alias("iterations"), "id", "name", "score")


def player_ranking_wide(spark, folder):
    return rk.player_ranking_wide(records(spark, folder), 5)


def player_ranking_by_scope(spark, folder):
    return rk.rank_long(records(spark, folder), [ALL_GAMES] + ALL_CLASSES, 5)


def player_ranking_by_month(spark, folder):
    return rk.rank_long(records(spark, folder), [ALL_GAMES], 5, group=["archive"]).select(
        "archive", "name", "innerPRgraph", "outerPRgraph")


def top_ranked_players(spark, folder):
    return rk.top_ranked(player_ranking(spark, folder), 100)


def pagerank_converged(spark, folder):
    names, vertices, edges = rk.ranking_graphs(records(spark, folder), [ALL_GAMES])
    scores, rounds = pr.converged_pagerank(vertices, edges, keys=["scope", "direction"])
    both = scores.groupBy("id").agg(
        F.max(F.when(F.col("direction") == rk.INNER, F.col("score"))).alias("innerPRgraph"),
        F.max(F.when(F.col("direction") == rk.OUTER, F.col("score"))).alias("outerPRgraph"))
    return both.join(names, "id").select("name", "innerPRgraph", "outerPRgraph",
                                         F.lit(rounds).cast("int").alias("rounds"))


def personalized_pagerank(spark, folder, source: str = FOCUS_PLAYER):
    names, edges = _graph(spark, folder)
    sid = _focus_id(names, source)
    if sid is None:
        return spark.createDataFrame([], "name string, score double")
    scores = pr.personalized_pagerank(names.select("id"), edges, sid)
    return names.join(scores.where(F.col("score") > 0), "id").select("name", "score")


def ranking_rating_correlation(spark, folder):
    """Per main scope, Pearson correlation of outerPRgraph with players' mean
    usable rating over their in-scope records."""
    r = records(spark, folder)
    ranks = rk.rank_long(r, MAIN_SCOPES, 5)
    cls = event_class("event_tag")
    kept = F.filter(F.array(*[F.lit(s) for s in MAIN_SCOPES]), lambda s: scope_rule(s, cls))
    slots = r.select(F.explode(kept).alias("scope"), F.explode(F.array(
        F.struct(F.col("white").alias("name"), F.col("white_elo").alias("elo")),
        F.struct(F.col("black").alias("name"), F.col("black_elo").alias("elo")))).alias("s"))
    rated = (slots.select("scope", "s.name", F.when(F.col("s.elo").rlike("^[0-9]+$"),
                                                     F.col("s.elo").try_cast("double")).alias("elo"))
             .where(F.col("name").isNotNull() & F.col("elo").isNotNull())
             .groupBy("scope", "name").agg(F.avg("elo").alias("mean_rating")))
    joined = rated.join(ranks, ["scope", "name"])
    return (joined.groupBy("scope").agg(
        F.count("*").alias("players"),
        F.when((F.count("*") >= 2) & (F.stddev_pop("outerPRgraph") > 0)
               & (F.stddev_pop("mean_rating") > 0),
               F.corr("outerPRgraph", "mean_rating")).alias("correlation")))


# Reports over games rows and records.

def games_per_month(spark, folder):
    return st.games_per_month(games(spark, folder))


def opening_popularity(spark, folder):
    return st.opening_popularity(games(spark, folder))


def time_control_breakdown(spark, folder):
    return st.time_control_breakdown(games(spark, folder))


def termination_stats(spark, folder):
    return st.termination_stats(games(spark, folder))


def rating_gap_outcomes(spark, folder):
    return st.rating_gap_outcomes(games(spark, folder))


def white_score_by_class(spark, folder):
    return st.white_score_by_class(games(spark, folder))


def rating_histogram(spark, folder):
    return st.rating_histogram(games(spark, folder))


def most_active_players(spark, folder):
    return st.most_active_players(games(spark, folder), 20)


def upset_games(spark, folder):
    return st.upset_games(games(spark, folder))


def games_by_hour(spark, folder):
    return st.games_by_hour(games(spark, folder))


def player_rating_history(spark, folder):
    return st.player_rating_history(games(spark, folder))


def player_rating_trend(spark, folder):
    return st.player_rating_trend(games(spark, folder))


def player_opening_repertoire(spark, folder):
    return st.player_opening_repertoire(games(spark, folder))


def approx_rating_quantiles(spark, folder):
    return st.approx_rating_quantiles(games(spark, folder))


def approx_most_active_players(spark, folder):
    return st.heavy_players(games(spark, folder), 0.01)


def head_to_head(spark, folder):
    return pl.head_to_head(records(spark, folder))


def player_win_loss_record(spark, folder):
    return pl.win_loss_record(records(spark, folder))


def player_first_last_seen(spark, folder):
    return pl.first_last_seen(records(spark, folder))


def player_win_streaks(spark, folder):
    return pl.win_streaks(ordered_records(spark, folder))


def player_sessions(spark, folder, longest_break: int = 60):
    return pl.sessions(ordered_records(spark, folder), longest_break)


def rating_before_game(spark, folder):
    return pl.rating_before_game(ordered_records(spark, folder))


def games_cube(spark, folder):
    return st.games_cube(games(spark, folder))


def monthly_active_players(spark, folder):
    return pl.monthly_active_players(records(spark, folder))


def bot_share_by_month(spark, folder):
    return pl.bot_share_by_month(records(spark, folder))


def tournament_standings(spark, folder):
    return pl.tournament_standings(ordered_records(spark, folder))


def approx_monthly_active_players(spark, folder):
    return pl.approx_monthly_active_players(records(spark, folder))


def event_kinds(spark, folder):
    return pl.event_kinds(records(spark, folder))


def duplicate_games(spark, folder):
    return pl.duplicate_games(records(spark, folder))


def games_dedup(spark, folder):
    return pl.games_dedup(ordered_records(spark, folder))


def archive_inventory(spark, folder):
    c = chunks(spark, folder)
    return pl.archive_inventory(c, table(spark, folder, "archives"), game_records(c))


def late_chunks(spark, folder):
    return pl.late_chunks(chunks(spark, folder), table(spark, folder, "archives"))


def archive_delivery_check(spark, folder):
    return pl.archive_delivery_check(chunks(spark, folder), table(spark, folder, "chunk_manifest"))


def ranking_run_validation(spark, folder):
    from rookery.plans.requests import validate
    return validate(table(spark, folder, "ranking_runs"), table(spark, folder, "archives")).select(
        "run_id", "accepted", "reason", "matched_archives", "table_name")


def result_prediction(spark, folder, cutoff: str = "2020.10.01"):
    from rookery.operators.ratings import predict_white_score
    ranked = g.games_table(ordered_records(spark, folder), keep=["ordinal"])
    return predict_white_score(ranked, cutoff)


def elo_rating_replay(spark, folder, period: str = "month"):
    from rookery.operators.ratings import elo_replay
    return elo_replay(games(spark, folder), period)


# Reports over moves.

def moves_table_load(spark, folder, table: str = "moves"):
    """Replace catalog table ``table`` with one row per move of all archives."""
    from rookery.plans.loads import moves_table_load as load
    return load(with_ordinal(records_with_moves(spark, folder)), table)


def opening_explorer(spark, folder, depth: int = 10):
    return mv.opening_explorer(records_with_moves(spark, folder), depth)


def evaluation_loss_by_rating(spark, folder):
    return mv.evaluation_loss(records_with_moves(spark, folder))


def thinking_time_by_move(spark, folder):
    return mv.thinking_time(records_with_moves(spark, folder))


def frequent_move_patterns(spark, folder, least_share: float = 0.02, longest: int = 4):
    return mv.frequent_patterns(records_with_moves(spark, folder), least_share, longest)


def opening_by_rating_band(spark, folder):
    return st.opening_by_rating_band(games(spark, folder))


def records_table_load(spark, folder, out: str | None = None):
    """The records table of ``loads.records_table_load``, written to ``out``
    (by default a fresh folder under the session's checkpoint folder)."""
    import uuid

    from rookery.plans.loads import records_table_load as load
    target = out or f"{pr.state_root(spark)}/records-{uuid.uuid4().hex}"
    return load(spark, chunks(spark, folder), target)
