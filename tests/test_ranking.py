"""PageRank and rankings on a small archive with scores worked out by hand
from the recurrence (and, for ALL_GAMES, from GraphX's static PageRank)."""

from __future__ import annotations

import pytest

from rookery.operators.graph import player_vertices, win_edges
from rookery.operators.ranking import player_ranking, player_ranking_wide, rank_long

# Made-up games: (event, white, black, result).
GOLDEN = [
    ("Rated Blitz game", "alice", "bob", "1-0"),
    ("Rated Blitz tournament https://example.org/t/1", "bob", "alice", "0-1"),
    ("Rated Bullet game", "alice", "carol", "1-0"),
    ("Rated Classical game", "carol", "bob", "0-1"),
    ("Rated Rapid game", "carol", "dave", "1-0"),
    ("Rated Blitz game", "dave", "erin", "1/2-1/2"),
    ("Rated Correspondence game", "erin", "alice", "1-0"),
    ("Rated Bullet game", "bob", "dave", "*"),
]
PLAYERS = ["alice", "bob", "carol", "dave", "erin"]

EXPECTED = {
    ("ALL_GAMES", 1): ([0.227273, 1.085859, 1.944444, 1.515152, 0.227273],
                       [2.159091, 0.871212, 1.515152, 0.227273, 0.227273]),
    ("ALL_GAMES", 5): ([0.531665, 0.832942, 1.390304, 1.713424, 0.531665],
                       [1.848021, 0.998930, 1.034582, 0.559233, 0.559233]),
    ("Classical", 5): ([0.854701, 0.854701, 1.581197, 0.854701, 0.854701],
                       [0.854701, 1.581197, 0.854701, 0.854701, 0.854701]),
    ("Bullet", 5): ([0.854701, 0.854701, 1.581197, 0.854701, 0.854701],
                    [1.581197, 0.854701, 0.854701, 0.854701, 0.854701]),
    ("Blitz", 5): ([0.854701, 1.581197, 0.854701, 0.854701, 0.854701],
                   [1.581197, 0.854701, 0.854701, 0.854701, 0.854701]),
    ("B", 5): ([0.854701, 1.339031, 1.096866, 0.854701, 0.854701],
               [2.014925, 0.746269, 0.746269, 0.746269, 0.746269]),
    ("Correspondence", 5): ([1.581197, 0.854701, 0.854701, 0.854701, 0.854701],
                            [0.854701, 0.854701, 0.854701, 0.854701, 1.581197]),
    ("blitz", 5): ([1.0] * 5, [1.0] * 5),
}


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, "event_tag string, white string, black string, result string")


@pytest.mark.parametrize("scope,k", sorted(EXPECTED))
def test_golden_scores(spark, golden, scope, k):
    got = {r["name"]: (r["innerPRgraph"], r["outerPRgraph"])
           for r in player_ranking(golden, k, scope).collect()}
    inner, outer = EXPECTED[(scope, k)]
    for i, name in enumerate(PLAYERS):
        assert got[name][0] == pytest.approx(inner[i], abs=1e-6)
        assert got[name][1] == pytest.approx(outer[i], abs=1e-6)


def test_wide_columns_equal_single_scope_runs(spark, golden):
    wide = {r["name"]: r for r in player_ranking_wide(golden, 5).collect()}
    for scope, suffix in (("ALL_GAMES", ""), ("Classical", "Class"), ("Bullet", "Bullet"), ("Blitz", "Blitz")):
        inner, outer = EXPECTED[(scope, 5)]
        for i, name in enumerate(PLAYERS):
            assert wide[name]["innerPRgraph" + suffix] == pytest.approx(inner[i], abs=1e-6)
            assert wide[name]["outerPRgraph" + suffix] == pytest.approx(outer[i], abs=1e-6)


def test_long_form_sums_to_vertex_count(spark, golden):
    rows = rank_long(golden, ["ALL_GAMES", "Rapid", "UltraBullet"], 5).collect()
    for scope in ("ALL_GAMES", "Rapid", "UltraBullet"):
        mine = [r for r in rows if r["scope"] == scope]
        assert len(mine) == 5
        assert sum(r["innerPRgraph"] for r in mine) == pytest.approx(5.0)
        assert sum(r["outerPRgraph"] for r in mine) == pytest.approx(5.0)


def test_iterations_below_one_are_rejected(spark, golden):
    for k in (0, -3, None):
        with pytest.raises(ValueError):
            player_ranking(golden, k)


def test_graph_counts(spark, golden):
    assert win_edges(golden).count() == 5
    v = {r["name"]: (r["out_edges"], r["in_edges"]) for r in player_vertices(golden).collect()}
    assert v == {"alice": (3, 0), "bob": (1, 2), "carol": (1, 2), "dave": (0, 1), "erin": (0, 0)}


def test_long_run_cuts_lineage(spark, golden):
    rows = player_ranking(golden, 12).collect()
    assert sum(r["outerPRgraph"] for r in rows) == pytest.approx(5.0)
