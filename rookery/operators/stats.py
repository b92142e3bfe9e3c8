"""Reports over the games table: openings, time controls, outcomes, ratings.

Each function takes the games rows (``games_table``) and returns a small
aggregate.  All of them are single-pass group-bys with map-side partial
aggregation, so a hot value (a popular opening, the 2020-04 archive, a bot
account) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.tags import rating_value


def _score(winner: str = "Winner") -> F.Column:
    """White's score in a game: 1 for W, 0 for B, 0.5 for D."""
    w = F.col(winner)
    return F.when(w == "W", 1.0).when(w == "B", 0.0).otherwise(0.5)


def _outcome_counts() -> list[F.Column]:
    return [
        F.count("*").alias("games"),
        F.count_if(F.col("Winner") == "W").alias("white_wins"),
        F.count_if(F.col("Winner") == "B").alias("black_wins"),
        F.count_if(F.col("Winner") == "D").alias("draws"),
    ]


def _white_score() -> F.Column:
    return ((F.col("white_wins") + 0.5 * F.col("draws")) / F.col("games")).alias("white_score")


def games_per_month(games: DataFrame) -> DataFrame:
    """Games per calendar month of play (``YYYY.MM`` of Date) and class."""
    return (games.groupBy(F.substring("Date", 1, 7).alias("month"), "Event")
            .agg(F.count("*").alias("games")))


def games_cube(games: DataFrame) -> DataFrame:
    """Games and distinct players by month, class and result, with every
    subtotal; a null stands for all values.  Players are made distinct per cell
    before the cells are added up."""
    cell = ["month", "Event", "Winner"]
    rows = games.withColumn("month", F.substring("Date", 1, 7))
    total = F.grouping_id().alias("total")
    counts = rows.groupBy(*cell).agg(F.count("*").alias("games")).cube(*cell).agg(total, F.sum("games").alias("games"))
    names = rows.select(*cell, F.explode(F.array("WightName", "BlackName")).alias("name")).distinct()
    players = names.cube(*cell).agg(total, F.count_distinct("name").alias("players"))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in ("total", *cell)]
    # Without games there is no grand total either.
    return (counts.alias("c").join(players.alias("p"), same).where("games > 0")
            .select(*(f"c.{k}" for k in cell), "games", "players"))


def most_frequent(df: DataFrame, group: list[str], value: str, out: str,
                  count_out: str | None = None) -> DataFrame:
    """Per group, the most frequent ``value`` (ties to the smallest value).

    Counted per ``(group, value)`` first, then reduced per group with a
    minimum over ``(-count, value)``, both map-side combined.
    """
    counted = df.groupBy(*group, value).agg(F.count("*").alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("k"), F.col(value).alias("v")))
    agg = counted.groupBy(*group).agg(best.alias("_b"))
    cols = [*group, F.col("_b.v").alias(out)]
    if count_out:
        cols.append((-F.col("_b.k")).alias(count_out))
    return agg.select(*cols)


def opening_popularity(games: DataFrame) -> DataFrame:
    """Per ECO code: games, results, White's score and the top opening name."""
    per_eco = games.groupBy("ECO").agg(*_outcome_counts())
    top = most_frequent(games, ["ECO"], "Opening", "top_opening")
    return (per_eco.join(top, "ECO")
            .select("ECO", "games", "white_wins", "black_wins", "draws", _white_score(),
                    "top_opening"))


def time_control_breakdown(games: DataFrame) -> DataFrame:
    """Games per class and time control, with base and increment seconds."""
    tc = F.col("time_control")
    ok = tc.rlike(r"^[0-9]+\+[0-9]+$")
    return (games.groupBy("Event", "time_control").agg(F.count("*").alias("games"))
            .select("Event", "time_control",
                    F.when(ok, F.substring_index(tc, "+", 1).try_cast("bigint")).alias("base_seconds"),
                    F.when(ok, F.substring_index(tc, "+", -1).try_cast("bigint")).alias("increment_seconds"),
                    "games"))


def termination_stats(games: DataFrame) -> DataFrame:
    """Per class, the count and share of each termination reason.

    The share divides by the class total over the small aggregated table.
    """
    counted = games.groupBy("Event", "Termination").agg(F.count("*").alias("games"))
    per_class = Window.partitionBy("Event")
    return counted.withColumn("share", F.col("games") / F.sum("games").over(per_class))


def white_score_by_class(games: DataFrame) -> DataFrame:
    """White's results and score per speed class."""
    return (games.groupBy("Event").agg(*_outcome_counts())
            .select("Event", "games", "white_wins", "black_wins", "draws", _white_score()))


def rated_games(games: DataFrame) -> DataFrame:
    """Games with both ratings usable (all ASCII digits), as bigints."""
    return (games.withColumn("w_rating", rating_value("WightRating"))
            .withColumn("b_rating", rating_value("BlackRating"))
            .where(F.col("w_rating").isNotNull() & F.col("b_rating").isNotNull()))


def rating_gap_outcomes(games: DataFrame) -> DataFrame:
    """White's actual and Elo-expected score per 100-point rating-gap band."""
    gap = F.col("w_rating") - F.col("b_rating")
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), -gap / 400.0))
    return (rated_games(games)
            .groupBy((F.floor(gap / 100) * 100).cast("bigint").alias("band"))
            .agg(F.count("*").alias("games"), F.avg(_score()).alias("white_score"),
                 F.avg(expected).alias("expected")))


def rating_slots(games: DataFrame, *extra: str) -> DataFrame:
    """One row per usable rating of each game: ``name, rating`` plus extras;
    White's and Black's ratings are counted separately."""
    both = F.explode(F.array(
        F.struct(F.col("WightName").alias("name"), rating_value("WightRating").alias("rating")),
        F.struct(F.col("BlackName").alias("name"), rating_value("BlackRating").alias("rating"))))
    return (games.select(*extra, both.alias("s")).select(*extra, "s.name", "s.rating")
            .where(F.col("rating").isNotNull()))


def rating_histogram(games: DataFrame) -> DataFrame:
    """Ratings per class in bands of 100 points, both colours counted."""
    return (rating_slots(games, "Event")
            .groupBy("Event", (F.floor(F.col("rating") / 100) * 100).cast("bigint").alias("band"))
            .agg(F.count("*").alias("ratings")))


def player_slots(games: DataFrame, *extra: str) -> DataFrame:
    """One row per player slot of each game: ``name`` plus extras."""
    return games.select(*extra, F.explode(F.array("WightName", "BlackName")).alias("name"))


def most_active_players(games: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` players with most games (self-play twice), ties by name."""
    counted = player_slots(games).groupBy("name").agg(F.count("*").alias("games"))
    order = [F.col("games").desc(), F.col("name")]
    top = counted.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "name", "games")


def upset_games(games: DataFrame, margin: int = 400) -> DataFrame:
    """Decisive games won by the player rated at least ``margin`` lower."""
    r = rated_games(games).where(F.col("Winner").isin("W", "B"))
    gap = F.when(F.col("Winner") == "W", F.col("b_rating") - F.col("w_rating")).otherwise(
        F.col("w_rating") - F.col("b_rating"))
    return (r.withColumn("gap", gap).where(F.col("gap") >= margin)
            .select("WightName", "BlackName", "Winner", "WightRating", "BlackRating", "Event",
                    "Date", "Time", "gap"))


def games_by_hour(games: DataFrame) -> DataFrame:
    """Games per class and UTC hour (first two characters of Time, 00-23)."""
    hh = F.substring("Time", 1, 2)
    ok = hh.rlike("^([01][0-9]|2[0-3])$")
    return (games.where(ok).groupBy("Event", hh.cast("int").alias("hour"))
            .agg(F.count("*").alias("games")))


def player_rating_history(games: DataFrame) -> DataFrame:
    """Per player, class and month: usable ratings, their mean, min and max."""
    monthly = games.withColumn("month", F.substring("Date", 1, 7))
    return (rating_slots(monthly, "Event", "month")
            .groupBy("name", "Event", "month")
            .agg(F.count("*").alias("games"), F.avg("rating").alias("mean_rating"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")))


def player_rating_trend(games: DataFrame) -> DataFrame:
    """Per player and class: mean rating of the first and the last month, the
    change between them, and the rated games from one to the other.  Months
    that aren't ``YYYY.MM`` with 01 to 12 are left out."""
    months = player_rating_history(games).where(F.col("month").rlike(r"^[0-9]{4}\.(0[1-9]|1[0-2])\z"))
    end = F.struct("month", "mean_rating")
    return (months.groupBy("name", "Event")
            .agg(F.min(end).alias("a"), F.max(end).alias("b"), F.sum("games").alias("games"))
            .select("name", "Event", F.col("a.month").alias("first_month"), F.col("b.month").alias("last_month"),
                    F.col("a.mean_rating").alias("first_rating"), F.col("b.mean_rating").alias("last_rating"),
                    (F.col("b.mean_rating") - F.col("a.mean_rating")).alias("rating_change"), "games"))


def player_opening_repertoire(games: DataFrame) -> DataFrame:
    """Each White player's most frequent ECO code (ties to the smallest)."""
    total = games.groupBy(F.col("WightName").alias("name")).agg(F.count("*").alias("white_games"))
    top = most_frequent(games.withColumnRenamed("WightName", "name"), ["name"], "ECO",
                        "top_eco", "top_eco_games")
    return total.join(top, "name").select("name", "white_games", "top_eco", "top_eco_games")


def approx_rating_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile rating per class.

    ``percentile_approx`` keeps a mergeable summary per partition; its rank
    error is at most ``1 / accuracy`` of the ratings, and every answer is a
    rating that occurs.
    """
    q = F.percentile_approx("rating", [0.5, 0.9, 0.99], accuracy)
    return (rating_slots(games, "Event").groupBy("Event").agg(q.alias("q"))
            .select("Event", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_players(games: DataFrame, share: float = 0.01) -> DataFrame:
    """Players holding at least ``share`` of all player slots.

    Slot counts are summed map-side per name, so the shuffle carries one row
    per name and partition; the total comes from the same aggregate.  The
    counts are exact, which meets any error bound on them.
    """
    counted = player_slots(games).groupBy("name").agg(F.count("*").alias("games_estimate"))
    total = counted.agg(F.sum("games_estimate").alias("t")).first()["t"] or 0
    return counted.where(F.col("games_estimate") >= F.lit(total * share))


def opening_by_rating_band(games: DataFrame, width: int = 200) -> DataFrame:
    """White's results per ECO code and band of the players' mean rating.

    Only games with both ratings usable count; ``band`` is the mean of the
    two ratings rounded down to a multiple of ``width``.  Shows which
    openings work at which level.
    """
    mean = (F.col("w_rating") + F.col("b_rating")) / 2
    band = (F.floor(mean / width) * width).cast("bigint")
    return (rated_games(games).groupBy("ECO", band.alias("band")).agg(*_outcome_counts())
            .select("ECO", "band", "games", "white_wins", "black_wins", "draws", _white_score()))
