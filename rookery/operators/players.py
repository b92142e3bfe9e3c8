"""Per-player and per-archive reports over parsed records.

Records are counted whatever their class or result unless a function says
otherwise.  Player names are compared exactly.  Aggregations combine map-side
before they shuffle, so the bot account that plays in a tenth of all games
only adds one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.tags import RECORD_COLUMNS, event_class, rating_value, winner_code
from rookery.operators.games import classify, in_games_table
from rookery.operators.graph import _colour_slots
from rookery.sources.chunks import RECORD_SPLIT, RECORD_START


def head_to_head(records: DataFrame) -> DataFrame:
    """Every pairing of two different players: games, wins of each, draws.

    ``player_a`` is the smaller name in code-point order (Spark's default
    string order compares UTF-8 bytes, which is code-point order).
    """
    r = (records.where(F.col("white").isNotNull() & F.col("black").isNotNull()
                       & (F.col("white") != F.col("black")))
         .withColumn("winner", winner_code("result")))
    a_is_white = F.col("white") < F.col("black")
    a = F.when(a_is_white, F.col("white")).otherwise(F.col("black"))
    b = F.when(a_is_white, F.col("black")).otherwise(F.col("white"))
    white_won = F.col("winner") == "W"
    black_won = F.col("winner") == "B"
    a_won = F.when(a_is_white, white_won).otherwise(black_won)
    b_won = F.when(a_is_white, black_won).otherwise(white_won)
    return (r.groupBy(a.alias("player_a"), b.alias("player_b"))
            .agg(F.count("*").alias("games"),
                 F.sum(F.coalesce(a_won, F.lit(False)).cast("long")).alias("a_wins"),
                 F.sum(F.coalesce(b_won, F.lit(False)).cast("long")).alias("b_wins"),
                 F.count_if(F.col("winner") == "D").alias("draws")))


def win_loss_record(records: DataFrame) -> DataFrame:
    """Per player: games, wins, losses, draws and games without a result."""
    slots = _colour_slots(records.withColumn("winner", winner_code("result")), "winner")
    mine = F.when(F.col("as_white"), F.lit("W")).otherwise(F.lit("B"))
    theirs = F.when(F.col("as_white"), F.lit("B")).otherwise(F.lit("W"))
    w = F.col("winner")
    return slots.groupBy("name").agg(
        F.count("*").alias("games"),
        F.count_if(w == mine).alias("wins"),
        F.count_if(w == theirs).alias("losses"),
        F.count_if(w == "D").alias("draws"),
        F.sum(w.isNull().cast("long")).alias("no_result"))


def played_at(records: DataFrame) -> F.Column:
    """UTC time of a record from UTCDate ``YYYY.MM.DD`` and UTCTime
    ``HH:MM:SS``; null unless both are present and form a valid moment."""
    d, t = F.col("utc_date"), F.col("utc_time")
    shaped = d.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$") & t.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    # With its offset written out, the time doesn't depend on the session's zone.
    ts = F.try_to_timestamp(F.concat(d, F.lit(" "), t, F.lit("+00")), F.lit("yyyy.MM.dd HH:mm:ssX"))
    return F.when(shaped, ts)


def played_on(records: DataFrame) -> F.Column:
    """UTCDate as a date, null unless it is a valid ``YYYY.MM.DD``."""
    d = F.col("utc_date")
    return F.when(d.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"),
                  F.try_to_timestamp(d, F.lit("yyyy.MM.dd")).cast("date"))


def first_last_seen(records: DataFrame) -> DataFrame:
    """Per player: first and last time played, and distinct active months."""
    timed = records.withColumn("ts", played_at(records)).where(F.col("ts").isNotNull())
    month = F.substring("utc_date", 1, 7)
    return (_colour_slots(timed.withColumn("month", month), "ts", "month").groupBy("name")
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count_distinct("month").cast("int").alias("active_months")))


def monthly_active_players(records: DataFrame) -> DataFrame:
    """Per archive: distinct players and records."""
    players = (_colour_slots(records, "archive").groupBy("archive")
               .agg(F.count_distinct("name").alias("players")))
    counts = records.groupBy("archive").agg(F.count("*").alias("records"))
    return counts.join(players, "archive", "left").select(
        "archive", F.coalesce("players", F.lit(0)).alias("players"), "records")


def bot_share_by_month(records: DataFrame, suffix: str = "_BOT") -> DataFrame:
    """Per archive: records, those with an automated account, and their share.
    An account is automated if its name ends in exactly ``suffix``."""
    bot = F.count_if(F.col("white").endswith(suffix) | F.col("black").endswith(suffix))
    return (records.groupBy("archive").agg(F.count("*").alias("games"), bot.alias("bot_games"))
            .withColumn("bot_share", F.col("bot_games") / F.col("games")))


def approx_monthly_active_players(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per archive, the distinct player count estimated with HyperLogLog++
    (relative standard deviation ``rsd``): one small sketch per partition."""
    return (_colour_slots(records, "archive").groupBy("archive")
            .agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("players_estimate")))


def event_kinds(records: DataFrame) -> DataFrame:
    """Profile of Event values: first word, class and kind of event."""
    e = F.col("event_tag")
    kind = (F.when(e.contains(" tournament "), "tournament")
            .when(e.contains(" swiss "), "swiss")
            .when(e.endswith(" game"), "game").otherwise("other"))
    return (records.groupBy(F.substring_index(e, " ", 1).alias("mode"),
                            event_class("event_tag").alias("event_class"), kind.alias("kind"))
            .agg(F.count("*").alias("records")))


def _tags_json() -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in RECORD_COLUMNS]))


def duplicate_games(records: DataFrame) -> DataFrame:
    """Game URLs (Site) held by two or more records, and whether copies agree."""
    j = _tags_json()
    return (records.where(F.col("site").isNotNull()).groupBy("site")
            .agg(F.count("*").alias("copies"), F.count_distinct("archive").alias("archives"),
                 (F.min(j) == F.max(j)).alias("identical"))
            .where(F.col("copies") >= 2))


def games_dedup(records_with_ordinal: DataFrame) -> DataFrame:
    """Games rows with republished copies removed: per Site the record with
    the smallest ordinal; records without a Site are all kept."""
    from rookery.operators.games import GAMES_COLUMNS
    g = classify(records_with_ordinal).where(in_games_table())
    cols = [F.col(src).alias(name) for name, src in GAMES_COLUMNS]
    with_site = (g.where(F.col("site").isNotNull()).groupBy("site")
                 .agg(F.min(F.struct("ordinal", *cols)).alias("first"))
                 .select("site", *[F.col("first." + n) for n, _ in GAMES_COLUMNS]))
    without = g.where(F.col("site").isNull()).select("site", *cols)
    return with_site.unionByName(without)


def tournament_standings(records_with_ordinal: DataFrame) -> DataFrame:
    """Games, points and rank of each player in each tournament or swiss event.

    The last word of Event names the tournament.  A win is worth 1 point and
    code ``D`` half a point to each side; equal points share a rank.  Of games
    republished under one Site only the first counts.
    """
    e = F.col("event_tag")
    played = (records_with_ordinal.where(e.contains(" tournament ") | e.contains(" swiss "))
              .where("white is not null and black is not null and result is not null")
              .select("site", "ordinal", F.substring_index(e, " ", -1).alias("tournament"), "white", "black",
                      winner_code("result").alias("winner")))
    # Games without a Site are told apart by their ordinal.
    single = F.when(F.col("site").isNull(), F.col("ordinal")).alias("single")
    first = (played.groupBy("site", single)
             .agg(F.min(F.struct("ordinal", "tournament", "white", "black", "winner")).alias("g")).select("g.*"))
    points = F.when(F.col("winner") == "D", 0.5).when(F.col("winner") == F.col("side.wins"), 1.0).otherwise(0.0)
    sides = F.array(F.struct(F.col("white").alias("name"), F.lit("W").alias("wins")),
                    F.struct(F.col("black").alias("name"), F.lit("B").alias("wins")))
    by_points = Window.partitionBy("tournament").orderBy(F.desc("points"))
    return (first.select("tournament", "winner", F.explode(sides).alias("side"))
            .groupBy("tournament", F.col("side.name").alias("name"))
            .agg(F.count("*").alias("games"), F.sum(points).alias("points"))
            .withColumn("rank", F.rank().over(by_points)))


def win_streaks(records_with_ordinal: DataFrame) -> DataFrame:
    """Each player's longest run of consecutive wins in time order.

    Ties in time are broken by ordinal; a game that names only one player
    counts for that player.  To keep a busy player from landing in
    one task, games are first summarised per player and UTC hour with a
    window over that small group (games in the hour, wins before the first
    non-win, wins after the last one, longest run inside); the hour summaries
    are then folded in time order per player with an associative merge.
    """
    r = records_with_ordinal.withColumn("ts", played_at(records_with_ordinal)).where(
        F.col("ts").isNotNull() & ~F.col("white").eqNullSafe(F.col("black")))
    slots = (_colour_slots(r.withColumn("winner", winner_code("result")), "ts", "ordinal", "winner")
             .withColumn("won", F.coalesce(
                 F.col("winner") == F.when(F.col("as_white"), "W").otherwise("B"), F.lit(False)))
             .withColumn("bucket", F.date_trunc("hour", "ts")))
    in_bucket = Window.partitionBy("name", "bucket").orderBy("ts", "ordinal")
    runs = slots.withColumn(
        "losses_before", F.sum((~F.col("won")).cast("long")).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - (~F.col("won")).cast("long"))
    per_run = (runs.where("won").groupBy("name", "bucket", "losses_before")
               .agg(F.count("*").alias("run")))
    per_bucket_games = slots.groupBy("name", "bucket").agg(
        F.count("*").alias("n"), F.count_if(~F.col("won")).alias("nonwins"))
    runs_summary = per_run.groupBy("name", "bucket").agg(
        F.max("run").alias("best"),
        F.max(F.when(F.col("losses_before") == 0, F.col("run"))).alias("head"),
        F.max_by("run", "losses_before").alias("last_run"),
        F.max("losses_before").alias("last_lb"))
    buckets = (per_bucket_games.join(runs_summary, ["name", "bucket"], "left")
               .select("name", "bucket", "n",
                       (F.col("nonwins") == 0).alias("all_won"),
                       F.coalesce("head", F.lit(0)).alias("head"),
                       F.when(F.col("last_lb") == F.col("nonwins"), F.col("last_run"))
                       .otherwise(F.lit(0)).alias("tail"),
                       F.coalesce("best", F.lit(0)).alias("best")))
    # Fold the hour summaries in time order: (best, tail) carried forward.
    seq = F.array_sort(F.collect_list(F.struct("bucket", "all_won", "head", "tail", "best", "n")))
    zero = F.struct(F.lit(0).cast("bigint").alias("best"), F.lit(0).cast("bigint").alias("tail"))

    def merge(acc, b):
        joined = acc["tail"] + b["head"]
        best = F.greatest(acc["best"], b["best"], joined)
        tail = F.when(b["all_won"], acc["tail"] + b["n"]).otherwise(b["tail"])
        return F.struct(best.cast("bigint").alias("best"), tail.cast("bigint").alias("tail"))

    return (buckets.groupBy("name")
            .agg(F.sum("n").alias("games"), seq.alias("seq"))
            .select("name", "games",
                    F.aggregate("seq", zero, merge)["best"].alias("longest_win_streak")))


def sessions(records_with_ordinal: DataFrame, longest_break: int = 60) -> DataFrame:
    """Each player's playing sessions: games of which each starts at most
    ``longest_break`` minutes after the one before.

    Records with a valid time count, republished ones (the same Site) once.
    Time is cut into slices of one break: games of a slice always belong
    together, so they are summed first, and a player who is never offline
    leaves one row per slice to put in order.
    """
    width = 60 * longest_break
    timed = records_with_ordinal.select(
        "site", "ordinal", "white", "black", F.unix_seconds(played_at(records_with_ordinal)).alias("at")).where("at is not null")
    single = F.when(F.col("site").isNull(), F.col("ordinal"))
    games = timed.groupBy("site", single).agg(F.min_by(F.struct("white", "black", "at"), "ordinal").alias("g"))
    slices = (games.select("g.at", F.explode(F.array_distinct(F.array("g.white", "g.black"))).alias("name")).where("name is not null")
              .groupBy("name", F.floor(F.col("at") / width).alias("slice"))
              .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n")))
    in_order = Window.partitionBy("name").orderBy("slice")
    opens = F.col("first") - F.lag("last").over(in_order) > width
    numbered = slices.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("long")).withColumn("session", F.sum("opens").over(in_order))
    return (numbered.groupBy("name", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("games"))
            .select("name", F.timestamp_seconds("first").alias("first_start"), F.timestamp_seconds("last").alias("last_start"),
                    "games", ((F.col("last") - F.col("first")) / 60).alias("minutes")))


def rating_before_game(records_with_ordinal: DataFrame) -> DataFrame:
    """Both players' ratings in each timed games row, and their last known ones
    from an earlier game of the same class.

    Of games at the same earlier time the largest ordinal counts, and of a game
    against oneself White's rating.  A player's games are put in order hour by
    hour; each hour passes its last known rating on to the later ones, so no task
    orders all games of a busy player.
    """
    games = classify(records_with_ordinal).where(in_games_table()).select(
        "ordinal", F.col("event_class").alias("class"), F.unix_seconds(played_at(records_with_ordinal)).alias("at"),
        F.explode(F.array(*(F.struct(F.col(c).alias("name"), rating_value(c + "_elo").alias("rating"), F.lit(c == "white").alias("as_white"))
                            for c in ("white", "black")))).alias("s")).where("at is not null")
    known = F.when(F.col("rating").isNotNull(), F.struct("at", "ordinal", "as_white", "rating"))
    slots = games.select("ordinal", "class", "at", "s.*").withColumns({"hour": F.floor(F.col("at") / 3600), "known": known})
    hour = ["name", "class", "hour"]
    within = Window.partitionBy(*hour).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("name", "class").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (slots.groupBy(*hour).agg(F.max("known").alias("last"))
             .select(*hour, F.max("last").over(earlier).alias("carried")))
    before = slots.withColumn("near", F.max("known").over(within)).join(hours, hour).select(
        "ordinal", "as_white", "rating", F.coalesce("near", "carried")["rating"].alias("previous"))
    side = lambda value, white, name: F.max(F.when(F.col("as_white") == white, F.col(value))).alias(name)
    return before.groupBy("ordinal").agg(
        side("rating", True, "white_rating"), side("rating", False, "black_rating"),
        side("previous", True, "white_previous"), side("previous", False, "black_previous"))


def archive_inventory(chunks: DataFrame, archives: DataFrame, records: DataFrame) -> DataFrame:
    """Per catalogued archive: chunk rows, distinct chunks, repeats, records,
    games rows, text bytes and first and last landing times."""
    raw = chunks.groupBy("archive").agg(
        F.count("*").alias("chunk_rows"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    distinct = (chunks.select("archive", "seq", F.octet_length("body").alias("size"))
                .dropDuplicates(["archive", "seq"]).groupBy("archive")
                .agg(F.count("*").alias("chunks"), F.sum("size").alias("text_bytes")))
    recs = (classify(records).groupBy("archive")
            .agg(F.count("*").alias("records"),
                 F.sum(in_games_table().cast("long")).alias("games_rows")))
    zero = F.lit(0).cast("bigint")
    return (archives.select("archive", "codec")
            .join(raw, "archive", "left").join(distinct, "archive", "left")
            .join(recs, "archive", "left")
            .select("archive", "codec",
                    F.coalesce("chunk_rows", zero).alias("chunk_rows"),
                    F.coalesce("chunks", zero).alias("chunks"),
                    (F.coalesce("chunk_rows", zero) - F.coalesce("chunks", zero)).alias("redelivered"),
                    F.coalesce("records", zero).alias("records"),
                    F.coalesce("games_rows", zero).alias("games_rows"),
                    F.coalesce("text_bytes", zero).cast("bigint").alias("text_bytes"),
                    "first_landed", "last_landed"))


def late_chunks(chunks: DataFrame, archives: DataFrame) -> DataFrame:
    """Chunks that landed after their archive was published, with the delay
    in hours and the number of records starting in the chunk.

    The catalogue is one row per archive, so it is broadcast.
    """
    pub = archives.where(F.col("published_at").isNotNull()).select("archive", "published_at")
    starts = F.size(F.filter(F.split("body", RECORD_SPLIT), lambda p: p.rlike(RECORD_START)))
    d = (chunks.select("archive", "seq", "landed_at", starts.cast("bigint").alias("games"))
         .dropDuplicates(["archive", "seq"]))
    late = d.join(F.broadcast(pub), "archive").where(F.col("landed_at") > F.col("published_at"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("published_at")) / 3.6e9
    return late.select("archive", "seq", "landed_at", delay.alias("delay_hours"), "games")


def archive_delivery_check(chunks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Chunks that are ``missing``, ``altered`` or ``unlisted`` against
    ``manifest (archive, seq, sha256)``; repeated deliveries count once.

    Bodies are hashed where they are read, so only digests are shuffled.
    """
    landed = (chunks.select("archive", "seq", F.sha2("body", 256).alias("landed"))
              .dropDuplicates(["archive", "seq"]))
    listed = (manifest.select("archive", "seq", F.lower("sha256").alias("listed"))
              .dropDuplicates(["archive", "seq"]))
    problem = (F.when(F.col("landed").isNull(), "missing").when(F.col("listed").isNull(), "unlisted")
               .when(F.col("landed") != F.col("listed"), "altered"))
    return (landed.join(listed, ["archive", "seq"], "full")
            .select("archive", F.col("seq").cast("bigint").alias("seq"), problem.alias("problem"))
            .where("problem is not null"))
