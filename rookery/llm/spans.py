"""Positions of pattern matches in texts, with built-in functions only.

A span is ``struct<start, end, kind, value>`` in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,value:string>"
# Matches located together.
BLOCK = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def found(text: Column, kind: str, pattern: str, needs: str | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``, which must
    not match the empty string.

    Cutting the text at the matches gives what lies between them, and the
    lengths of both add up to the positions.  ``needs`` is a quick pattern that
    every text with a match contains; others aren't searched.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text after the last match has no match beside it and is left out.
    pairs = F.filter(F.arrays_zip(between.alias("between"), matches.alias("match")), lambda p: p["match"].isNotNull())
    length = lambda pair: F.length(pair["between"]) + F.length(pair["match"])

    def add(state, pair):
        end = state["at"] + length(pair)
        span = F.struct((end - F.length(pair["match"])).alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def located(blocks):
        """Adding to a list copies it, so lists are built per block and then joined."""
        sizes = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, pair: total + length(pair)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda known, n: F.concat(known, F.array(F.element_at(known, -1) + n)))
        none = F.array().cast(f"array<{SPAN}>")
        return _let(starts, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.aggregate(
            b, F.struct(F.get(at, i).alias("at"), none.alias("spans")), add)["spans"])))

    cut = lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / BLOCK).cast("int")),
                                lambda i: F.slice(p, i * BLOCK + 1, F.lit(BLOCK)))
    spans = _let(_let(pairs, cut), located)
    return F.when(text.rlike(needs or pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of ``spans``, comma-joined, by start and then by kind
    as listed in ``kinds``."""
    place = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s["end"].alias("end"),
                                                  s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
