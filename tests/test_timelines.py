"""Players' games in time order, on made-up games."""

from __future__ import annotations

import pytest

from rookery.operators.players import first_last_seen, rating_before_game, sessions
from rookery.functions.tags import RECORD_COLUMNS

SCHEMA = "ordinal long, site string, " + ", ".join(f"{c} string" for c in RECORD_COLUMNS)


def records(spark, *rows):
    """Rows of ``white, black, white_elo, black_elo, time, site``; Blitz on one day or the next."""
    full = [(i, site, "Rated Blitz game", w, b, "1-0", "2020.01.02" if t >= "24" else "2020.01.01",
             f"{int(t[:2]) % 24:02}{t[2:]}", we, be, "B20", "x", "60+0", "Normal") for i, (w, b, we, be, t, site) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_sessions_run_over_midnight_and_count_copies_once(spark):
    r = records(spark, ("a", "b", "1", "1", "22:30:00", "s1"), ("a", "c", "1", "1", "23:30:00", "s2"), ("a", "c", "1", "1", "23:30:00", "s2"),
                ("b", "a", "1", "1", "24:30:00", None), ("a", "a", "1", "1", "25:30:01", "s3"), (None, "a", "1", "1", "25:40:00", None))
    got = sorted((x.name, x.games, round(x.minutes, 3)) for x in sessions(r).collect())
    assert got == [("a", 2, 9.983), ("a", 3, 120.0), ("b", 1, 0.0), ("b", 1, 0.0), ("c", 1, 0.0)]


def test_last_known_rating(spark):
    r = records(spark, ("a", "b", "1500", "?", "10:00:00", "s"), ("b", "a", "1400", "1510", "10:00:00", "s"), ("a", "b", "?", "1401", "10:00:01", "s"),
                ("a", "a", "?", "1600", "13:00:00", "s"), ("a", "b", "1700", "1402", "26:00:00", "s"))
    got = {x.ordinal: tuple(x)[1:] for x in rating_before_game(r).collect()}
    assert got == {0: (1500, None, None, None), 1: (1400, 1510, None, None), 2: (None, 1401, 1510, 1400),
                   3: (None, 1600, 1510, 1510), 4: (1700, 1402, 1600, 1401)}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    r = records(spark, ("a", "b", "1", "1", "02:30:00", "s"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = first_last_seen(r).selectExpr("unix_seconds(first_seen) AS at", "active_months").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.at, row.active_months) == (1577845800, 1)
