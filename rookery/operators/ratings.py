"""Rating models: Elo replayed by rating periods, and result prediction.

Elo is replayed period by period (a month by default).  Within a period every
game uses both players' ratings from the start of the period, so a period is
one join and one map-side-combined sum instead of a sequential scan over all
games.  A player with ``n`` games changes by

    k * sum(score - expected) / (1 + n * k * ln(10) / 800)

For a few games this is close to Elo's own sum.  With many it settles at the
rating that explains the period's results, so it never grows without bound: the
denominator bounds the curvature of the results' likelihood, which makes this
one safe step towards its maximum for all players at once.

Result prediction fits a linear model (Spark MLlib) of White's score on what
is known before the game: the Elo-expected score from the two ratings, the
rating gap, whether both ratings are known, and the speed class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.tags import STANDARD_CLASSES, rating_value
from rookery.operators.pagerank import save

START_RATING = 1500.0
K_FACTOR = 32.0


def _white_score() -> F.Column:
    w = F.col("Winner")
    return F.when(w == "W", 1.0).when(w == "B", 0.0).otherwise(0.5)


def elo_replay(games: DataFrame, period: str = "month", k: float = K_FACTOR,
               start: float = START_RATING) -> DataFrame:
    """``name, period, games, rating``: each player's rating after every
    period in which it played, replaying games in time order.

    ``period`` is ``month``, ``week`` or ``day`` of the game's UTCDate; games
    without a valid date are left out.  Self-play changes nothing.
    """
    day = F.try_to_timestamp(F.col("Date"), F.lit("yyyy.MM.dd"))
    timed = (games.where(F.col("Date").rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"))
             .select(F.date_trunc(period, day).cast("date").alias("period"),
                     F.col("WightName").alias("w"), F.col("BlackName").alias("b"),
                     _white_score().alias("s"))
             .where(F.col("period").isNotNull() & (F.col("w") != F.col("b"))))
    timed = save(timed, "elo-games", partition_by=["period"])
    periods = [r["period"] for r in timed.select("period").distinct().orderBy("period").collect()]
    spark = games.sparkSession
    ratings = spark.createDataFrame([], "name string, rating double")
    history = []
    damping = k * math.log(10.0) / 800.0
    for p in periods:
        g = timed.where(F.col("period") == F.lit(p))
        rw = ratings.select(F.col("name").alias("w"), F.col("rating").alias("rw"))
        rb = ratings.select(F.col("name").alias("b"), F.col("rating").alias("rb"))
        j = (g.join(rw, "w", "left").join(rb, "b", "left")
             .select("w", "b", "s", F.coalesce("rw", F.lit(start)).alias("rw"),
                     F.coalesce("rb", F.lit(start)).alias("rb")))
        e = 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("rb") - F.col("rw")) / 400.0))
        deltas = j.select(F.explode(F.array(
            F.struct(F.col("w").alias("name"), (k * (F.col("s") - e)).alias("d")),
            F.struct(F.col("b").alias("name"), (k * (e - F.col("s"))).alias("d")))).alias("x"))
        change = deltas.groupBy("x.name").agg(F.sum("x.d").alias("d"), F.count("*").alias("n"))
        updated = (ratings.join(change, "name", "full")
                   .select("name", (F.coalesce("rating", F.lit(start))
                                    + F.coalesce(F.col("d") / (1.0 + F.col("n") * damping), F.lit(0.0)))
                           .alias("rating"), F.coalesce("n", F.lit(0)).alias("n")))
        updated = save(updated, "elo-ratings")
        history.append(updated.where(F.col("n") > 0).select(
            "name", F.lit(p).alias("period"), F.col("n").cast("bigint").alias("games"), "rating"))
        ratings = updated.select("name", "rating")
    if not history:
        return spark.createDataFrame([], "name string, period date, games bigint, rating double")
    out = history[0]
    for h in history[1:]:
        out = out.unionByName(h)
    return out


def prediction_features(games: DataFrame) -> DataFrame:
    """Add the model inputs: Elo-expected score, scaled gap, rated flag and
    one indicator per speed class."""
    rw, rb = rating_value("WightRating"), rating_value("BlackRating")
    rated = rw.isNotNull() & rb.isNotNull()
    gap = F.when(rated, (rw - rb).cast("double")).otherwise(0.0)
    expected = 1.0 / (1.0 + F.pow(F.lit(10.0), -gap / 400.0))
    cols = [gap.alias("f_gap"), F.when(rated, expected).otherwise(0.5).alias("f_expected"),
            rated.cast("double").alias("f_rated")]
    cols += [(F.col("Event") == c).cast("double").alias(f"f_{c.lower()}") for c in STANDARD_CLASSES]
    return games.select("*", *cols)


def predict_white_score(games: DataFrame, cutoff: str = "2020.10.01") -> DataFrame:
    """Train on games dated before ``cutoff`` and predict White's score for
    the others: ``ordinal, white_score`` in [0, 1]."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = prediction_features(games).withColumn("label", _white_score())
    inputs = [c for c in data.columns if c.startswith("f_")]
    train = data.where(F.col("Date") < F.lit(cutoff))
    test = data.where(F.col("Date") >= F.lit(cutoff))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4),
    ]).fit(train)
    pred = model.transform(test)
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("prediction")))
    return pred.select("ordinal", clipped.alias("white_score"))
