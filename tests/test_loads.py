"""Table loads can be repeated, and incremental loads follow what is published.
All archives and games here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from rookery.operators import pagerank as pr
from rookery.operators.players import win_streaks
from rookery.operators.ratings import elo_replay

TAGS = ("Event", "White", "Black", "Result", "UTCDate", "UTCTime", "WhiteElo", "BlackElo",
        "ECO", "Opening", "TimeControl", "Termination")


def game(white: str, black: str = "bob") -> str:
    values = ("Rated Blitz game", white, black, "1-0", "2020.01.01", "10:00:00", "1500", "1500",
              "B20", "Sicilian", "300+0", "Normal")
    return "\n".join(f'[{t} "{v}"]' for t, v in zip(TAGS, values)) + "\n\n1. e4 1-0\n\n"


def put(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def catalogue(spark, *rows):
    return spark.createDataFrame([(n, dt.datetime(2020, 1, d)) for n, d in rows],
                                 "archive string, published_at timestamp")


def test_streak_counts_a_game_that_names_one_player(spark):
    rows = [(0, None, "bob", "0-1", "10:00:00"), (1, "bob", "ann", "1-0", "11:00:00"),
            (2, "bob", "bob", "1-0", "12:00:00")]
    games = spark.createDataFrame([(o, w, b, r, "2020.01.01", t) for o, w, b, r, t in rows],
                                  "ordinal long, white string, black string, result string, "
                                  "utc_date string, utc_time string")
    got = {r["name"]: (r["games"], r["longest_win_streak"]) for r in win_streaks(games).collect()}
    assert got == {"bob": (2, 2), "ann": (1, 0)}


def test_pagerank_raises_at_its_limit(spark):
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long")
    with pytest.raises(RuntimeError):
        pr.converged_pagerank(vertices, edges, max_rounds=5)
    with pytest.raises(RuntimeError):
        pr.personalized_pagerank(vertices, edges, 1, max_rounds=5)


def test_ratings_stay_sensible_with_thousands_of_games_in_a_month(spark):
    games = spark.range(5000).selectExpr(
        "'2020.01.05' AS Date", "'ann' AS WightName", "'bob' AS BlackName",
        "if(id % 4 = 0, 'B', 'W') AS Winner")
    got = {r["name"]: r["rating"] for r in elo_replay(games).collect()}
    # Three wins in four are worth 191 points between equals.
    assert 100 < got["ann"] - got["bob"] < 200
    assert got["ann"] + got["bob"] == pytest.approx(3000)
