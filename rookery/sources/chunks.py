"""Game records from the landing table of archive chunks.

Archives arrive as chunks: rows ``(archive, seq, landed_at, body)`` where the
bodies of the distinct ``(archive, seq)`` pairs, in ``seq`` order, make up the
archive file's text.  A chunk may be delivered twice (identical copies), and
chunks land out of order.

A *record* is a block of text that starts at a line beginning with
``[Event `` and runs to the next such line or the end of the archive.  Text
before an archive's first record is no record.

The work is done chunk by chunk, so no task ever holds a whole archive:

* each body is split in place at its record starts and the pieces are parsed,
  records and text before a chunk's first record alike.  That is the only time
  the text is read: the parsed rows, a small part of it, are saved without
  copies, and everything below works on them;
* text at the head of a chunk, before its first record start, belongs to the
  last record of an earlier chunk.  Most chunks have none, or just blank and
  comment lines.  Otherwise the owning record is found by a two-level prefix
  scan over ``seq`` blocks and the values are merged into it (the first value
  wins, in text order);
* the dense game ordinal is an exclusive prefix sum of record counts over
  ``(archive, seq)``, computed per block of ``2**SEQ_BLOCK_BITS`` seq values
  and then over the small table of block totals.

Chunk boundaries are assumed to fall at line ends, as they do when an export
is cut between lines.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.tags import RECORD_COLUMNS, TAG_COLUMNS, with_tags
from rookery.operators.pagerank import save

# Split point between records inside a body: the line end before "[Event ".
RECORD_SPLIT = r"\n(?=\[Event )"
# A piece that opens a record; a byte order mark may precede the first one.
RECORD_START = r"^\uFEFF?\[Event "
# The first line that is neither blank nor a tag or comment line.
MOVETEXT = r"(?md)^(?!\uFEFF?[\[;])[^\n]*\S[^\n]*$"

# Width of the seq blocks of the prefix scans: a block holds at most this many
# chunks, and the table of block totals stays small for dense seq numbers.
SEQ_BLOCK_BITS = 20

# The Site tag, read by the same rules; its last path segment names the game.
SITE = [("Site", "site")]
TAG_VALUES = RECORD_COLUMNS + ["site"]


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The landing table of archive chunks, stored as Parquet."""
    return spark.read.parquet(path)


def _pieces(chunks: DataFrame, tags, extra, movetext: bool) -> DataFrame:
    """Each chunk row split at its record starts, one parsed row per piece:
    ``archive, seq, piece, landed_at, is_record`` and the values."""
    pieces = chunks.select("archive", "seq", "landed_at",
                           F.posexplode(F.split("body", RECORD_SPLIT)).alias("piece", "text"))
    keep = ["archive", "seq", "piece", "landed_at", "is_record"]
    pieces = pieces.withColumn("is_record", F.col("text").rlike(RECORD_START))
    if movetext:
        pieces = pieces.withColumn("movetext", F.nullif(F.regexp_extract("text", MOVETEXT, 0), F.lit("")))
        keep.append("movetext")
    return with_tags(pieces, "text", keep, tags, extra)


def _block(seq: str = "seq"):
    return F.shiftright(F.col(seq), SEQ_BLOCK_BITS)


def _owner_of_heads(starts: DataFrame, heads: DataFrame) -> DataFrame:
    """For each head fragment ``(archive, seq)``, the seq of the nearest
    earlier chunk holding a record start, as ``owner_seq``.

    ``starts`` has one row per chunk with a record start.  The lookup runs
    inside the fragment's seq block first; fragments with no earlier start in
    their block take the largest start of the earlier blocks, read from the
    small table of per-block maxima.
    """
    heads_b = heads.select("archive", "seq", _block().alias("blk"))
    starts_b = starts.select("archive", "seq", _block().alias("blk"))
    near = starts_b.join(heads_b.select("archive", "blk").distinct(),
                         ["archive", "blk"], "left_semi")
    both = (near.withColumn("is_head", F.lit(False))
            .unionByName(heads_b.withColumn("is_head", F.lit(True))))
    in_block = Window.partitionBy("archive", "blk").orderBy("seq").rangeBetween(
        Window.unboundedPreceding, -1)
    local = (both.withColumn(
        "local_owner", F.max(F.when(~F.col("is_head"), F.col("seq"))).over(in_block))
        .where("is_head"))
    block_max = starts_b.groupBy("archive", "blk").agg(F.max("seq").alias("blk_max"))
    # Largest start of the blocks before each fragment's block, from the small
    # table of block maxima (one row per block that holds a start).
    earlier = Window.partitionBy("archive").orderBy("blk").rangeBetween(
        Window.unboundedPreceding, -1)
    prev_any = (block_max.withColumn("is_head", F.lit(False))
                .unionByName(local.select("archive", "blk").distinct()
                             .withColumn("blk_max", F.lit(None).cast("bigint"))
                             .withColumn("is_head", F.lit(True)))
                .withColumn("prev_any", F.max("blk_max").over(earlier))
                .where("is_head").select("archive", "blk", "prev_any"))
    return (local.join(prev_any, ["archive", "blk"], "left")
            .select("archive", "seq",
                    F.coalesce("local_owner", "prev_any").alias("owner_seq"))
            .where(F.col("owner_seq").isNotNull()))


def _merge_heads(records: DataFrame, heads: DataFrame, values: list[str]) -> DataFrame:
    """Fill ``values`` missing from a record with those of the head fragments
    that continue it (text of later chunks before their own first record)."""
    last = records.groupBy("archive", "seq").agg(F.max("piece").alias("piece"))
    owned = heads.join(_owner_of_heads(last, heads), ["archive", "seq"])
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("seq", c)))[c].alias("h_" + c)
    merged = (owned.groupBy("archive", F.col("owner_seq")).agg(*map(first, values))
              .withColumnRenamed("owner_seq", "seq").join(last, ["archive", "seq"]))
    filled = [F.coalesce(c, "h_" + c).alias(c) if c in values else F.col(c) for c in records.columns]
    return records.join(merged, ["archive", "seq", "piece"], "left").select(*filled)


def game_records(chunks: DataFrame, tags=TAG_COLUMNS, extra=SITE, movetext: bool = False) -> DataFrame:
    """One row per record of every archive: ``archive, seq, piece, landed_at``
    and one nullable string column per tag (the first value of that tag).

    ``tags`` defaults to the twelve tags of a game row; ``extra`` adds more
    (the Site tag by default), and ``movetext`` the line with the moves.
    Repeated deliveries of a chunk give one set of records; republished games
    stay.  The parsed rows are saved in the session's checkpoint folder.
    """
    values = [c for _, c in [*tags, *extra]] + ["movetext"] * movetext
    placed = chunks.where("archive is not null and seq is not null")
    found = F.col("is_record") | F.coalesce(*values).isNotNull()
    parsed = save(_pieces(placed, tags, extra, movetext).where(found).dropDuplicates(["archive", "seq", "piece"]), "records")
    records, heads = parsed.where("is_record").drop("is_record"), parsed.where("not is_record")
    return records if heads.isEmpty() else _merge_heads(records, heads, values)


def chunk_pieces(chunks: DataFrame) -> DataFrame:
    """Chunks free of repeats, parsed one by one as a stream needs them: their
    records (``is_record``), and text that continues an earlier chunk's game."""
    return _pieces(chunks, TAG_COLUMNS, SITE, False).where(F.col("is_record") | F.coalesce(*TAG_VALUES).isNotNull())


def open_ends(pieces: DataFrame) -> DataFrame:
    """What chunks still to come may bear on, one narrow row each: the last
    record of every chunk, and text that continues an earlier game.  ``open``
    marks records that lack a tag; the others keep only their place."""
    values = F.struct("piece", *TAG_VALUES)
    last = pieces.where("is_record").groupBy("archive", "seq").agg(F.max_by(values, "piece").alias("v")).select("archive", "seq", "v.*")
    complete = reduce(and_, (F.col(c).isNotNull() for c in RECORD_COLUMNS))
    last = last.select("archive", "seq", "piece", F.lit(True).alias("is_record"), (~complete).alias("open"),
                       *(F.when(~complete, F.col(c)).alias(c) for c in TAG_VALUES))
    return last.unionByName(pieces.where("not is_record").select(
        "archive", "seq", "piece", "is_record", F.lit(False).alias("open"), *TAG_VALUES))


def continued(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The open records among all ``open_ends`` so far, as they were parsed and
    with the tags that other chunks hold for them."""
    records = ends.where("is_record")
    return records.where("open"), _merge_heads(records, ends.where("not is_record"), TAG_VALUES).where("open")


def with_ordinal(records: DataFrame) -> DataFrame:
    """Add ``ordinal``: the record's dense position over all archives.

    ``records`` must be all that ``game_records`` returned.  Archives are
    ordered by name (byte order), records by their place in the archive text.
    The offset of each chunk is the number of records in the chunks before it,
    an exclusive prefix sum computed per seq block (bounded work per task) plus
    the sum over earlier blocks (a small table).
    """
    counts = records.groupBy("archive", "seq").agg(
        F.count("*").alias("n"), F.min("piece").alias("first_piece")).withColumn("blk", _block())
    in_block = Window.partitionBy("archive", "blk").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    chunk_off = counts.withColumn("local_off", F.coalesce(F.sum("n").over(in_block), F.lit(0)))
    totals = counts.groupBy("archive", "blk").agg(F.sum("n").alias("blk_n"))
    # One row per non-empty seq block: small enough for a single ordered pass.
    everything_before = Window.orderBy(
        F.col("archive").cast("binary"), "blk").rowsBetween(Window.unboundedPreceding, -1)
    block_off = totals.select(
        "archive", "blk", F.coalesce(F.sum("blk_n").over(everything_before), F.lit(0)).alias("blk_off"))
    offsets = (chunk_off.join(block_off, ["archive", "blk"])
               .select("archive", "seq", (F.col("blk_off") + F.col("local_off")).alias("base"),
                       "first_piece"))
    return (records.join(offsets, ["archive", "seq"])
            .withColumn("ordinal", F.col("base") + F.col("piece") - F.col("first_piece"))
            .drop("base", "first_piece"))
