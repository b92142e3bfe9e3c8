"""Records parsed from landed chunks agree with a line-by-line parse of the
assembled archive text."""

from __future__ import annotations

from collections import Counter

import pytest

from rookery.functions.tags import RECORD_COLUMNS
from rookery.operators.games import GAMES_NAMES, games_table
from rookery.sources.chunks import game_records, read_chunks, with_ordinal
from tests import brute
from tests.conftest import table_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_text_parse(spark, folder):
    path = table_dir(folder) + "/pgn_chunks.parquet"
    chunks = read_chunks(spark, path)
    got = Counter(tuple(r) for r in game_records(chunks)
                  .select("archive", *RECORD_COLUMNS, "site").collect())
    want = Counter((r["archive"], *[r[c] for c in RECORD_COLUMNS], r["site"])
                   for r in brute.records(path))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_games_table_matches_text_parse(spark, folder):
    path = table_dir(folder) + "/pgn_chunks.parquet"
    got = games_table(game_records(read_chunks(spark, path)))
    assert got.columns == GAMES_NAMES
    want = Counter(brute.games_rows(brute.records(path)))
    assert Counter(tuple(r) for r in got.collect()) == want


def test_ordinal_is_dense_and_in_text_order(spark):
    path = table_dir("sf0.01") + "/pgn_chunks.parquet"
    chunks = read_chunks(spark, path)
    got = {r["ordinal"]: (r["archive"], r["white"], r["site"])
           for r in with_ordinal(game_records(chunks)).collect()}
    want = {r["ordinal"]: (r["archive"], r["white"], r["site"]) for r in brute.records(path)}
    assert got == want


def test_head_fragment_tags_join_previous_record(spark):
    # Made-up chunks: the third chunk continues the game of the first one
    # with two tag lines, after a comment-only chunk.
    rows = [
        ("a.pgn", 1, '[Event "Rated Blitz game"]\n[White "x"]\n', ),
        ("a.pgn", 2, "; note\n"),
        ("a.pgn", 5, '[ECO "B20"]\n[White "ignored"]\n\n1. e4 1-0\n\n[Event "Rated Bullet game"]\n[White "y"]\n'),
        ("a.pgn", (3 << 20) + 7, '[Black "late"]\n'),
    ]
    import datetime as dt
    ts = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(a, s, ts, b) for a, s, b in rows],
                               "archive string, seq bigint, landed_at timestamp, body string")
    got = sorted((r["white"], r["eco"], r["black"]) for r in game_records(df).collect())
    assert got == [("x", "B20", None), ("y", None, "late")]


def test_quarantine_and_games_tables_cover_every_record(spark):
    from rookery.plans import reports
    folder = table_dir("sf0.01")
    q = reports.malformed_records_quarantine(spark, folder, "gamesCheck", "gamesCheckQuarantine")
    records = game_records(read_chunks(spark, folder + "/pgn_chunks.parquet")).count()
    assert q.count() + spark.table("gamesCheck").count() == records
    assert q.where("reason IS NULL").count() == 0
    assert "time-control" in spark.table("gamesCheck").columns
