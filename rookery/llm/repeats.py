"""Periodic runs of words, found through a grammar of the texts.

A run is a stretch of words that repeats with some period ``q`` at least four
times, and that no neighbouring word extends.  Texts are compressed together
into a run-length grammar by recompression: blocks of one repeated symbol
become new symbols, then pairs do, in turns, until no symbol occurs twice.
Which symbols are joined depends on the symbols alone, so equal stretches of
words get equal symbols but for a few at their ends.

That gives quick exact answers to how far the words from two places agree:
climb while both places start a symbol of the next level, then descend where
the symbols differ.  A run of period ``q`` covers a place that is a multiple of
``2q`` and agrees there with the place ``q`` words on for at least ``q`` words.
So for each period only those grid places are tried, and their agreement to the
right and to the left gives the ends of the run.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST, TIMES = 6, 4
# Words compressed together.  A longer text is compressed alone.
BLOCK_WORDS = 400_000
# Grid places looked at together.
PLACES = 2_000_000


class Level(NamedTuple):
    """Symbols of one level and how the next one joins them."""
    symbols: np.ndarray
    left: np.ndarray  # symbols up to the next one with another name, itself included
    up: np.ndarray  # place of the joined symbol on the next level
    first: np.ndarray  # place of the first symbol of each joined one


def _remaining(symbols: np.ndarray) -> np.ndarray:
    """How many equal symbols follow each place, itself included."""
    ends = np.append(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1, len(symbols))
    return np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(symbols))


def _joined(symbols: np.ndarray, turn: int, rng: np.random.Generator) -> np.ndarray:
    """Whether each symbol starts a joined one: blocks and pairs in turns."""
    starts = np.ones(len(symbols), bool)
    if turn % 2 == 0:
        starts[1:] = symbols[1:] != symbols[:-1]
    else:
        # Each symbol is drawn to the left or the right half of the alphabet.
        # A left one and the right one after it are a pair.
        right = rng.integers(0, 2, symbols.max() + 1).astype(bool)[symbols]
        pairs, other = ~right[:-1] & right[1:], right[:-1] & ~right[1:]
        starts[1:] = ~(pairs if pairs.sum() >= other.sum() else other)
    return starts


def grammar(words: np.ndarray) -> list[Level]:
    """All levels over ``words``, numbers from 0 that start and end with marks
    found nowhere else."""
    rng = np.random.default_rng(12)
    symbols, levels, turn, distinct = words, [], 0, 0
    while True:
        starts = _joined(symbols, turn, rng)
        first = np.flatnonzero(starts)
        levels.append(Level(symbols, _remaining(symbols), np.cumsum(starts) - 1, first))
        if distinct == len(symbols):
            return levels
        size = np.diff(first, append=len(symbols))
        # A block is named by its symbol and length, a pair by both symbols.
        other = size if turn % 2 == 0 else np.where(size == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
        names = symbols[first] * (other.max() + 1) + other
        symbols, seen = pd.factorize(names)
        distinct, turn = len(seen), turn + 1


def _mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    out = []
    for level in levels:
        n, joined = len(level.symbols), len(level.first)
        symbols = level.symbols[::-1]
        last = np.append(level.first[1:], n) - 1
        out.append(Level(symbols, _remaining(symbols), joined - 1 - level.up[::-1], n - 1 - last[::-1]))
    return out


def common_words(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on agree with those from ``b`` on, for many
    pairs of different places at once."""
    origin, a, b = a, a.copy(), b.copy()
    top = np.zeros(len(a), np.int64)
    active = np.arange(len(a))

    def advance(level: Level, who: np.ndarray) -> np.ndarray:
        """Step over equal symbols, a whole block at a time; who moved."""
        x, y = a[who], b[who]
        same = level.symbols[x] == level.symbols[y]
        who, x, y = who[same], x[same], y[same]
        step = np.minimum(level.left[x], level.left[y])
        a[who], b[who] = x + step, y + step
        return who

    def aligned(level: Level, who: np.ndarray) -> np.ndarray:
        x, y = a[who], b[who]
        return (level.first[level.up[x]] == x) & (level.first[level.up[y]] == y)

    for h, level in enumerate(levels[:-1]):
        ready = aligned(level, active)
        moved = advance(level, active[~ready])
        active = np.concatenate([active[ready], moved[aligned(level, moved)]])
        a[active], b[active] = level.up[a[active]], level.up[b[active]]
        top[active] = h + 1
        if not len(active):
            break
    for h in range(top.max(initial=0), -1, -1):
        who = np.flatnonzero(top >= h)
        below = who[top[who] > h]
        a[below], b[below] = levels[h].first[a[below]], levels[h].first[b[below]]
        while len(who):
            who = advance(levels[h], who)
    return a - origin


def _candidates(words: np.ndarray, longest: int):
    """``(places, periods)`` of grid places that agree with the place one period
    on, in their first, middle and last word of that period."""
    places, periods, found = [], [], 0
    for q in range(1, longest // TIMES + 1):
        at = np.arange(0, len(words) - 2 * q + 1, 2 * q)
        for ahead in (0, q // 2, q - 1):
            at = at[words[at + ahead] == words[at + ahead + q]]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), q))
            found += len(at)
        if found > PLACES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, found = [], [], 0
    if places:
        yield np.concatenate(places), np.concatenate(periods)


def periodic_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in ``words``, by start and
    period.  ``longest`` is the number of words of the longest text, which marks
    separate from the others."""
    forward = backward = None
    found = [np.empty((0, 3), np.int64)]
    for at, q in _candidates(words, longest):
        if forward is None:
            forward = grammar(words)
            backward = _mirrored(forward)
        right = common_words(forward, at, at + q)
        keep = right >= q
        at, q, right = at[keep], q[keep], right[keep]
        # Words before both places, which the mirrored grammar counts from the end.
        before = common_words(backward, len(words) - at, len(words) - at - q)
        length = before + right + q
        runs = np.column_stack([at - before, length, q])[length >= np.maximum(SHORTEST, TIMES * q)]
        found.append(np.unique(runs, axis=0))
    # A stretch with period q also has the periods 2q, 3q and so on.
    runs = pd.DataFrame(np.concatenate(found)).groupby([0, 1], as_index=False)[2].min()
    return runs.sort_values([0, 2]).to_numpy()


def _blocks(batches: Iterable[pa.RecordBatch]):
    """Documents with their words, as many together as a grammar takes."""
    ids, texts, n = [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            for key, text in zip(*(c.to_pylist() for c in batch.slice(start, 100).columns)):
                # Bytes are split at ASCII white space only.
                found = (text or "").encode().split()
                if texts and n + len(found) > BLOCK_WORDS:
                    yield ids, texts
                    ids, texts, n = [], [], 0
                ids.append(key)
                texts.append(found)
                n += len(found) + 1
    if ids:
        yield ids, texts


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, with a mark of its own before each text and after
    the last, and each text's start."""
    known: dict[bytes, int] = {}
    marks = np.cumsum([0, *(len(t) + 1 for t in texts)])
    words = np.empty(marks[-1] + 1, np.int64)
    for at, text in zip(marks.tolist(), texts):
        words[at + 1:at + 1 + len(text)] = [known.setdefault(w, len(known)) for w in text]
    words[marks] = len(known) + np.arange(len(marks))
    return words, marks[:-1] + 1


def _find(batches):
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for ids, texts in _blocks(batches):
        words, starts = _numbered(texts)
        runs = periodic_runs(words, max(map(len, texts)))
        cuts = np.searchsorted(runs[:, 0], np.append(starts, len(words))).tolist()
        own_runs, collapsed = [], []
        for text, at, a, b in zip(texts, starts.tolist(), cuts, cuts[1:]):
            own = [{"start": s - at, "length": n, "period": q} for s, n, q in runs[a:b].tolist()]
            if own:
                keep = np.ones(len(text), bool)
                for r in own:
                    keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                text = [text[i] for i in np.flatnonzero(keep)]
            own_runs.append(own)
            collapsed.append(b" ".join(text).decode())
        for i in range(0, len(ids), 1000):
            part = slice(i, i + 1000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[part], pa.int64()), pa.array(own_runs[part], pa.list_(run)), pa.array(collapsed[part], pa.string())],
                ["doc_id", "runs", "collapsed"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs (doc_id, text)``.

    ``runs`` lists every run of at least six words and four periods, by start
    and period, counted in words from 0.  ``collapsed`` is the text without the
    words that a run repeats, each run's first period staying, joined by blanks.
    Words are what ASCII white space separates.

    A null or empty text has no runs and collapses to an empty text.  Repeated
    rows and rows without ``doc_id`` each get their own result.  An empty table
    gives an empty result.
    """
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        _find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one with its exponent in
    thousandths, and digests of all runs and of the collapsed text.  Of runs of
    equal length the first one counts; without a run these four are null."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    found = repeated_stretches(docs).withColumn("best", best)
    start, length, period = -F.col("best")["col2"], F.col("best")["length"], -F.col("best")["col3"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
