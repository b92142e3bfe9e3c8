"""From parsed records to the published games table, and the record filters.

Every function takes a records DataFrame (one row per game record, one
nullable string column per tag, as produced by the sources) and returns a
DataFrame.  None of them shuffles: the games table is a projection and a
filter over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.tags import (
    RECORD_COLUMNS,
    TAG_COLUMNS,
    event_class,
    in_scope,
    is_standard,
    winner_code,
)

# Published games columns, in order, with the record column each comes from.
# The names, including the "Wight" spelling, are the published interface.
GAMES_COLUMNS: list[tuple[str, str]] = [
    ("Event", "event_class"),
    ("WightName", "white"),
    ("BlackName", "black"),
    ("Winner", "winner"),
    ("WightRating", "white_elo"),
    ("BlackRating", "black_elo"),
    ("ECO", "eco"),
    ("Opening", "opening"),
    ("time_control", "time_control"),
    ("Date", "utc_date"),
    ("Time", "utc_time"),
    ("Termination", "termination"),
]
GAMES_NAMES: list[str] = [n for n, _ in GAMES_COLUMNS]

# Written tables and CSV files spell the time control column with a hyphen.
WRITTEN_TIME_CONTROL = "time-control"


def classify(records: DataFrame) -> DataFrame:
    """Add ``event_class`` and ``winner`` to records."""
    return records.withColumn("event_class", event_class("event_tag")).withColumn(
        "winner", winner_code("result"))


def is_complete() -> F.Column:
    """All twelve used tags are present ('' counts as present)."""
    cond = F.lit(True)
    for c in RECORD_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_games(records: DataFrame) -> DataFrame:
    """Records carrying all twelve tags, whatever their class."""
    return records.where(is_complete())


def standard_speed_games(records: DataFrame) -> DataFrame:
    """Records whose class is exactly Classical, Bullet, Blitz or Rapid."""
    return records.withColumn("event_class", event_class("event_tag")).where(
        is_standard("event_class"))


def decisive_games(records: DataFrame) -> DataFrame:
    """Records won by one side (winner W or B), any class."""
    return classify(records).where(F.col("winner").isin("W", "B"))


def scoped(records: DataFrame, scope: str) -> DataFrame:
    """Records kept by a ranking scope (prefix of the class, or ALL_GAMES)."""
    return records.withColumn("event_class", event_class("event_tag")).where(
        in_scope(scope, "event_class"))


def in_games_table() -> F.Column:
    """Condition for a classified record to be a published game row."""
    return is_complete() & is_standard("event_class")


def games_table(records: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The published games rows: complete, standard-speed records.

    ``Event`` is the speed class and ``Winner`` the winner code; the other
    ten columns are raw tag values.  Repeated and republished games stay.
    ``keep`` passes extra record columns (such as ``archive``) through, first.
    """
    return (classify(records).where(in_games_table())
            .select(*keep, *[F.col(src).alias(name) for name, src in GAMES_COLUMNS]))


def for_writing(games: DataFrame) -> DataFrame:
    """Rename ``time_control`` to the published ``time-control``."""
    return games.withColumnRenamed("time_control", WRITTEN_TIME_CONTROL)


def rejection_reason() -> F.Column:
    """Why a classified record is not a games row, null when it is one.

    The first absent tag, in tag order, gives ``missing:<Tag>``; otherwise a
    non-standard class gives ``class:<class>``.
    """
    reason = F.when(~is_standard("event_class"),
                    F.concat(F.lit("class:"), F.coalesce(F.col("event_class"), F.lit(""))))
    for tag, col in reversed(TAG_COLUMNS):
        reason = F.when(F.col(col).isNull(), F.lit("missing:" + tag)).otherwise(reason)
    return reason


def quarantine(records: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Every record left out of the games table, with its first failing reason."""
    return (classify(records).withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull()).select(*keep, "reason"))
