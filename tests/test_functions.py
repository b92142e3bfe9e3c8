"""Scalar rules: player ids, speed class, winner code, table names."""

from __future__ import annotations

import pytest

from rookery.functions.tags import event_class, player_id, winner_code

# Ids of the name-based (version 3) UUIDs of the names' UTF-8 bytes.
IDS = {
    "alice": -8156879788420213188,
    "bob": -7199862690317456936,
    "carol": -5087883444426431832,
    "?": -6453356609274991779,
    "Żółw": -8700413698976863199,
}


def test_player_ids(spark):
    df = spark.createDataFrame([(n,) for n in IDS], "name string")
    got = {r["name"]: r["id"] for r in df.select("name", player_id("name").alias("id")).collect()}
    assert got == IDS


def test_event_class_and_winner(spark):
    rows = [("Rated Blitz game", "1-0"), ("Rated Blitz tournament https://x/t/1", "0-1"),
            ("Casual Blitz game", "1/2-1/2"), ("?", "*"), ("", None), (None, "x")]
    df = spark.createDataFrame(rows, "event_tag string, result string")
    got = [(r[0], r[1]) for r in df.select(event_class("event_tag"), winner_code("result")).collect()]
    assert got == [("Blitz", "W"), ("Blitz", "B"), ("", "D"), ("", "D"), ("", None), (None, "D")]
