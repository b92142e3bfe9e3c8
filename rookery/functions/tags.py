"""Tag extraction and the scalar rules applied to PGN records.

A record is the text of one game: its tag lines ``[Name "value"]``, a blank
line and the movetext.  All functions here return Spark Columns, so they run
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve tags a game row is built from, with the column each one fills,
# in the order of the records table.
TAG_COLUMNS: list[tuple[str, str]] = [
    ("Event", "event_tag"),
    ("White", "white"),
    ("Black", "black"),
    ("Result", "result"),
    ("UTCDate", "utc_date"),
    ("UTCTime", "utc_time"),
    ("WhiteElo", "white_elo"),
    ("BlackElo", "black_elo"),
    ("ECO", "eco"),
    ("Opening", "opening"),
    ("TimeControl", "time_control"),
    ("Termination", "termination"),
]

RECORD_COLUMNS: list[str] = [c for _, c in TAG_COLUMNS]

# The speed classes kept in the games table, exact case.
STANDARD_CLASSES: list[str] = ["Classical", "Bullet", "Blitz", "Rapid"]

# The scope value that stands for the four standard classes.
ALL_GAMES = "ALL_GAMES"

# One tag line: a name, a space, a quoted value (first to last quote on the
# line, escapes kept), the closing bracket, optional blanks or tabs and an
# optional CR.  (?d) makes only LF a line end, (?m) anchors at every line.
# A byte order mark may stand before the first one.
TAG_LINE = r'(?md)^\uFEFF?\[([A-Za-z0-9_]+) "(.*)"\][ \t]*\r?$'


def tag_arrays(text: Column | str) -> list[Column]:
    """``_tag_names`` and ``_tag_values``: every tag line of ``text`` in order."""
    text = F.col(text) if isinstance(text, str) else text
    return [F.regexp_extract_all(text, F.lit(TAG_LINE), 1).alias("_tag_names"),
            F.regexp_extract_all(text, F.lit(TAG_LINE), 2).alias("_tag_values")]


def tag_values(tags: list[tuple[str, str]] = TAG_COLUMNS,
               extra: list[tuple[str, str]] = ()) -> list[Column]:
    """Columns holding the first value of each wanted tag, read from the
    ``_tag_names`` / ``_tag_values`` arrays of ``tag_arrays``; a tag that does
    not occur gives null, a tag given twice keeps its first value."""
    names, values = F.col("_tag_names"), F.col("_tag_values")
    cols = []
    for tag, name in list(tags) + list(extra):
        pos = F.array_position(names, tag).cast("int")
        cols.append(F.when(pos > 0, F.element_at(values, pos)).alias(name))
    return cols


def with_tags(df, text: str, keep: list[str], tags: list[tuple[str, str]] = TAG_COLUMNS,
              extra: list[tuple[str, str]] = ()):
    """``keep`` columns plus one column per tag, parsed from ``text``.

    Tags are read from the header block first (the text before the first
    blank line), which is short next to the movetext.  Only a record whose
    header lacks one of the wanted tags is scanned in full, and since the
    header comes first, the first value of each tag is the same either way.
    Each scan reads tag names and values as two arrays, built in their own
    projection: Spark keeps an expensive expression used by several columns
    in a projection of its own instead of evaluating it once per column.
    The tag columns leave through a one-row ``inline``, which filters on them
    are not pushed below: they test the parsed values and parse nothing again.
    """
    wanted = [t for t, _ in list(tags) + list(extra)]
    header = F.split(F.col(text), r"\n\r?\n", 2)[0]
    names_h = F.regexp_extract_all(header, F.lit(TAG_LINE), 1)
    values_h = F.regexp_extract_all(header, F.lit(TAG_LINE), 2)
    first = df.select(*keep, F.col(text).alias("_text"), names_h.alias("_names_h"),
                      values_h.alias("_values_h"))
    missing = F.lit(False)
    for t in wanted:
        missing = missing | ~F.array_contains(F.col("_names_h"), t)
    full = first.select(
        *keep, "_names_h", "_values_h",
        F.when(missing, F.regexp_extract_all(F.col("_text"), F.lit(TAG_LINE), 1)).alias("_tag_names"),
        F.when(missing, F.regexp_extract_all(F.col("_text"), F.lit(TAG_LINE), 2)).alias("_tag_values"))
    cols = []
    for tag, name in list(tags) + list(extra):
        ph = F.array_position(F.col("_names_h"), tag).cast("int")
        pf = F.array_position(F.col("_tag_names"), tag).cast("int")
        cols.append(F.when(ph > 0, F.element_at(F.col("_values_h"), ph))
                    .when(pf > 0, F.element_at(F.col("_tag_values"), pf)).alias(name))
    return full.select(*keep, F.inline(F.array(F.struct(*cols))))


def event_class(event_tag: Column | str = "event_tag") -> Column:
    """Speed class by position: from the 7th character to the next space.

    ``Rated Blitz game`` gives ``Blitz``; ``Casual Blitz game`` gives ``''``
    because the word after ``Casual`` starts one character later; values
    shorter than 7 characters give ``''`` and null stays null.
    """
    e = F.col(event_tag) if isinstance(event_tag, str) else event_tag
    return F.substring_index(F.substring(e, 7, 1 << 30), " ", 1)


def winner_code(result: Column | str = "result") -> Column:
    """``1-0`` is ``W``, ``0-1`` is ``B``, any other value ``D``; null stays null."""
    r = F.col(result) if isinstance(result, str) else result
    return F.when(r == "1-0", "W").when(r == "0-1", "B").when(r.isNotNull(), "D")


def is_standard(cls: Column | str = "event_class") -> Column:
    """True for the four standard speed classes, exact case."""
    c = F.col(cls) if isinstance(cls, str) else cls
    return c.isin(*STANDARD_CLASSES)


def in_scope(scope: str, cls: Column | str = "event_class") -> Column:
    """Ranking scope rule: the class starts with ``scope``, case sensitive.

    ``ALL_GAMES`` instead keeps exactly the four standard classes.  The empty
    scope keeps every non-null class; an unknown scope keeps nothing.
    """
    c = F.col(cls) if isinstance(cls, str) else cls
    if scope == ALL_GAMES:
        return F.coalesce(is_standard(c), F.lit(False))
    return F.coalesce(c.startswith(F.lit(scope)), F.lit(False))


def scope_rule(scope: Column, cls: Column) -> Column:
    """``in_scope`` with the scope as a column, for many scopes at once."""
    return F.coalesce(
        F.when(scope == ALL_GAMES, cls.isin(*STANDARD_CLASSES))
        .otherwise(cls.startswith(scope)),
        F.lit(False),
    )


def player_id(name: Column | str = "name") -> Column:
    """Stable 64-bit id of a player name.

    The low 64 bits of the version-3 (MD5) name-based UUID of the name's UTF-8
    bytes: digest bytes 9 to 16 read big-endian, with the top bit set and the
    next one cleared, so every id is negative.  The 64 bits are assembled from
    a 60-bit and a 2-bit piece so that no cast overflows.
    """
    n = F.col(name) if isinstance(name, str) else name
    digest = F.md5(n)
    low60 = F.conv(F.substring(digest, 18, 15), 16, 10).cast("bigint")
    top2 = F.conv(F.substring(digest, 17, 1), 16, 10).cast("bigint").bitwiseAND(F.lit(3))
    return (low60.bitwiseOR(F.shiftleft(top2, 60))
            .bitwiseOR(F.shiftleft(F.lit(1).cast("bigint"), 63)))


def rating_value(rating: Column | str) -> Column:
    """The rating as a bigint when it is all ASCII digits, else null."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r.rlike("^[0-9]+$"), r.try_cast("bigint"))
