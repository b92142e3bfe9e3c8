"""Finding benchmark passages in a corpus, changed words and all.

A text holds an item when at least 65% of the item's words stand in it in order
and close together, half of its closing words, which hold the answer, among them.

1. One pass over all texts counts how often each of the benchmark's words occurs,
   which gives the words' TF-IDF weights, and multiplies the texts' passages with
   random directions.  The benchmark's own passages weigh as much as all of those.
2. A randomised singular value decomposition (Nyström's method) of the weighted
   passages finds a latent space of 128 dimensions from these products.
3. A second pass over all texts places every stretch in that space.  Stretches
   whose cosine with an item is high enough are candidates.
4. Candidates are checked in word order by the longest common subsequence.

Items of fewer than five words are searched as exact phrases.  Larger benchmarks
are searched in blocks of items, with these steps for each.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.batches import few_rows_at_once, small

# Items searched at a time: every task holds their words and vectors.
BLOCK_ITEMS = 2_000
SHARE = 0.65
# Items of fewer words are exact phrases.
LEAST_WORDS = 5
# Words per cell; a stretch is a series of cells.
CELL = 16
DIMENSIONS = 128
# Further dimensions that the decomposition computes for accuracy and then drops.
SPARE = 16
# Least cosine of a candidate.
COSINE = 0.5
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no blanks between words.
_UNSPACED = re.compile("[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")
_WIDE_PUNCTUATION = re.compile("[\u3000-\u3004\u3008-\u303F\uFF00-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65]")
# ASCII punctuation separates words.
_WORDS = bytes(b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Words without regard to case in any script: ``É`` equals ``é``, ``SS`` equals ``ß``.
    In scripts without blanks each character is a word."""
    text = (text or "").casefold()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_PUNCTUATION.sub(" ", text))
    return text.encode().translate(_WORDS).split()


def numbers(text: str | None, index: dict[bytes, int]) -> np.ndarray:
    """The text's words as term numbers, -1 for those no item has."""
    return np.fromiter(map(index.get, found := words(text), repeat(-1)), np.int64, len(found))


def in_blocks(texts: list[str | None], characters: int = 1_000_000):
    """Index ranges of ``texts`` that hold about so many characters, so that the
    arrays over their words stay small whatever the batch."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= characters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _gathered(batches, characters: int):
    """The texts of several small batches at a time, about so many characters."""
    texts, held = [], 0
    for batch in batches:
        own = batch.column(0).to_pylist()
        texts += own
        held += sum(len(t or "") for t in own)
        if held >= characters:
            yield texts
            texts, held = [], 0
    if texts:
        yield texts


def _cells(each: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words in rows of ``CELL``, the last row of a text filled up
    with -1, and the text of each row."""
    lengths = np.array([len(x) for x in each])
    rows = -(-lengths // CELL)
    first = np.cumsum(rows) - rows
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    cells = np.full((rows.sum(), CELL), -1, np.int64)
    cells[np.repeat(first, lengths) + within // CELL, within % CELL] = np.concatenate(each)
    return cells, np.repeat(np.arange(len(each)), rows)


def _placed(cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of each cell's words in a table with one row per term.  Its last
    row, all zeros, stands for unknown words."""
    total = np.zeros((len(cells), rows.shape[1]), rows.dtype)
    for a in range(0, len(cells), 2048):
        for column in cells[a:a + 2048].T:
            total[a:a + 2048] += rows[column]
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def _multiplied(each: list[np.ndarray], basis: np.ndarray) -> np.ndarray:
    """``A'A basis`` for the matrix ``A`` of these passages' word counts, one
    passage per cell, each of about length one."""
    cells, _ = _cells(each)
    known = np.maximum((cells >= 0).sum(axis=1, keepdims=True), 1)
    passages = _placed(cells, basis.astype(np.float32)) / known.astype(np.float32)
    # Short numbers sort faster.
    flat = cells.ravel().astype(np.int16 if len(basis) < 2**15 else np.int64)
    order = np.argsort(flat, kind="stable")
    terms, begins = np.unique(flat[order], return_index=True)
    product = np.zeros(basis.shape)
    for term, a, b in zip(terms.tolist(), begins.tolist(), [*begins[1:].tolist(), len(order)]):
        if term >= 0:
            product[term] = passages[order[a:b] // CELL].sum(axis=0)
    return product


def _products(batches, index: dict[bytes, int], basis: np.ndarray):
    """How often this partition's texts hold each term, and the term's row of ``_multiplied``."""
    times, total = np.zeros(len(basis), np.int64), np.zeros(basis.shape)
    for texts in _gathered(batches, 4_000_000):
        for a, b in in_blocks(texts, 4_000_000):
            each = [numbers(t, index) for t in texts[a:b]]
            times += np.bincount(np.concatenate(each) + 1, minlength=len(times) + 1)[1:]
            total += _multiplied(each, basis)
    used = np.flatnonzero(times)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(times[used]), *(pa.array(c) for c in total[used].T)],
                                     ["term", "n", *(f"d{i}" for i in range(total.shape[1]))])


def _latent_space(docs: DataFrame, index: dict[bytes, int], items: list[np.ndarray]) -> np.ndarray:
    """Each term's latent vector, its TF-IDF weight included, and a row of zeros
    for unknown words.  All ``docs`` take part."""
    size = min(DIMENSIONS + SPARE, len(index))
    names = [f"d{i}" for i in range(size)]
    schema = ", ".join(["term long, n long", *(f"{d} double" for d in names)])
    start = np.random.default_rng(0).standard_normal((len(index) + 1, size))
    start[-1] = 0
    start = np.linalg.qr(start)[0]
    parts = docs.select("text").mapInArrow(partial(_products, index=index, basis=start), schema)
    with few_rows_at_once(docs.sparkSession):
        rows = parts.groupBy("term").agg(*(F.sum(c).alias(c) for c in ["n", *names])).toPandas()
    terms = rows["term"].to_numpy(np.int64)
    frequency, texts = np.zeros(len(index)), np.zeros(start.shape)
    frequency[terms], texts[terms] = rows["n"], rows[names]
    weight = np.append(np.log1p(max(frequency.sum(), 1) / (frequency + 1)), 0)[:, None]
    # The weighted passages' products with ``start / weight`` are these products, weighted.
    own, texts = weight * _multiplied(items, start), weight * texts
    product = own / max(np.linalg.norm(own), 1e-9) + texts / max(np.linalg.norm(texts), 1e-9)
    small = (start[:-1] / weight[:-1]).T @ product[:-1]
    values, turn = np.linalg.eigh(small + small.T)
    kept = values > 1e-6 * values[-1]
    return weight * np.linalg.svd(product @ (turn[:, kept] / np.sqrt(values[kept])), full_matrices=False)[0][:, :DIMENSIONS]


@dataclass
class Searcher:
    """What a task needs to search texts: terms, their latent vectors, items."""

    index: dict[bytes, int]
    space: np.ndarray
    item_ids: list[int]
    items: list[np.ndarray]

    @cached_property
    def groups(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Up to 256 items that take equally many cells: that number, the items,
        their latent vectors, which terms each has, and how many words these make.
        The lighter half of each item's terms and the heavier one are kept apart:
        a stretch that repeats common words doesn't make up for rare ones."""
        by: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            if len(item) >= LEAST_WORDS:
                by.setdefault(-(-len(item) // CELL) + 1, []).append(i)
        groups, heavy = [], np.linalg.norm(self.space, axis=1)
        for size, members in sorted(by.items()):
            for part in (members[a:a + 256] for a in range(0, len(members), 256)):
                has = np.zeros((len(self.index) + 1, 2 * len(part)), np.uint8 if (size + 2) * CELL < 256 else np.int32)
                times = np.zeros(has.shape[1], has.dtype)
                for k, i in enumerate(part):
                    terms = np.array(sorted(self.times[i], key=heavy.__getitem__))
                    for column, half in zip((k, k + len(part)), np.array_split(terms, 2)):
                        has[half, column] = 1
                        times[column] = sum(self.times[i][t] for t in half.tolist())
                vectors = np.array([self.space[self.items[i]].sum(axis=0) for i in part])
                groups.append((size, np.array(part), _unit(vectors), has, times))
        return groups

    @cached_property
    def times(self) -> list[Counter[int]]:
        """How often each item has each of its terms."""
        return [Counter(item.tolist()) for item in self.items]

    @cached_property
    def phrases(self) -> tuple[np.ndarray, dict[tuple[int, ...], list[int]]]:
        """Whether a phrase begins with each term (the last entry stands for
        unknown words), and the items of each phrase."""
        begins, phrases = np.zeros(len(self.index) + 1, bool), {}
        for i, item in enumerate(self.items):
            if len(item) < LEAST_WORDS:
                begins[item[0]] = True
                phrases.setdefault(tuple(item.tolist()), []).append(i)
        return begins, phrases


def _candidates(cells: np.ndarray, text: np.ndarray, s: Searcher):
    """``(text, item, words)`` of each stretch near an item in the latent space
    that, with a cell more on either side, has enough of the item's words."""
    placed = _placed(cells, s.space)
    stretch, size = placed.copy(), 1
    for cells_needed, items, vectors, has, times in s.groups:
        for size in range(size, cells_needed):
            stretch[:-size] += placed[size:]
            beyond = np.flatnonzero(text[size:] != text[:-size])
            stretch[beyond] -= placed[beyond + size]
        size = cells_needed
        own = _placed(cells, has)
        held = own.copy()
        held[1:] += own[:-1]
        for i in range(1, size + 1):
            held[:-i] += own[i:]
        held = np.minimum(held, times)
        held = held[:, :len(items)] + held[:, len(items):]
        least = np.ceil(SHARE * np.array([len(s.items[i]) for i in items]) - 1e-9).astype(has.dtype)
        nearest = COSINE * np.sqrt(np.einsum("ij,ij->i", stretch, stretch))[:, None]
        for a, k in np.argwhere((held >= least) & (stretch @ vectors.T >= nearest)).tolist():
            near = slice(max(a - 1, 0), a + size + 1)
            region = cells[near][text[near] == text[a]].ravel().tolist()
            # Words that the stretch repeats were counted each time.
            i, found = int(items[k]), set(region)
            if sum(n for term, n in s.times[i].items() if term in found) >= least[k]:
                yield int(text[a]), i, region


def common(item: np.ndarray, region: list[int]) -> int:
    """Length of the longest common subsequence, a whole row of bits per step."""
    places: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        places[term] = places.get(term, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for term in region:
        if here := row & places.get(term, 0):
            row = ((row + here) | (row - here)) & full
    return len(item) - row.bit_count()


def confirmed(region: list[int], item: np.ndarray) -> float:
    """Share of the item's words that the region holds in order, 0 if that is
    too little or the item's closing words are missing."""
    share = common(item, region) / len(item)
    closing = item[-max(3, len(item) // 4):]
    return share if share >= SHARE and common(closing, region) >= 0.5 * len(closing) else 0.0


def found_items(texts: list[str | None], s: Searcher) -> dict[tuple[int, int], float]:
    """``(text, item)`` numbers of the items that texts hold, with the share of
    the item's words found in order."""
    hits: dict[tuple[int, int], float] = {}
    begins, phrases = s.phrases
    for a, b in in_blocks(texts):
        each = [numbers(t, s.index) for t in texts[a:b]]
        for text, found in enumerate(each if phrases else []):
            for start in np.flatnonzero(begins[found]):
                stretch = tuple(found[start:start + LEAST_WORDS - 1].tolist())
                for n in range(1, len(stretch) + 1):
                    hits.update(((a + text, i), 1.0) for i in phrases.get(stretch[:n], ()))
        for text, i, region in _candidates(*_cells(each), s):
            if share := confirmed(region, s.items[i]):
                hits[a + text, i] = max(share, hits.get((a + text, i), 0.0))
    return hits


def _search(batches, s: Searcher):
    for batch in batches:
        ids = batch.column(0).to_pylist()
        hits = found_items(batch.column(1).to_pylist(), s)
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[t] for t, _ in hits], pa.int64()), pa.array([s.item_ids[i] for _, i in hits], pa.int64()),
             pa.array(list(hits.values()), pa.float64())], ["doc_id", "item_id", "share"])


def searcher(docs: DataFrame, benchmark: DataFrame) -> Searcher | None:
    """Fit a searcher for the items of ``benchmark (item_id, text)``, few enough
    for every task to hold.  Items without any word cannot be searched for."""
    rows = sorted((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").collect() if words(r["text"]))
    if not rows:
        return None
    index = {w: i for i, w in enumerate(sorted({w for _, text in rows for w in words(text)}))}
    items = [numbers(t, index) for _, t in rows]
    return Searcher(index, _latent_space(docs, index, items).astype(np.float32), [i for i, _ in rows], items)


def _searchers(docs: DataFrame, benchmark: DataFrame) -> list[Searcher]:
    """One searcher for each block of items."""
    items = benchmark.where("item_id is not null")
    blocks = -(-items.count() // BLOCK_ITEMS)
    parts = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) for i in range(blocks))
    return [s for part in parts if (s := searcher(docs, part))]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share``: the benchmark items that each text holds and
    the share of the item's words found in order.

    Texts that are null, empty or free of benchmark passages give no row; an
    empty table or benchmark gives none at all.  Rows repeated under one
    ``doc_id`` give repeated rows.
    """
    schema = "doc_id long, item_id long, share double"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = [rows.mapInArrow(partial(_search, s=s), schema) for s in _searchers(docs, benchmark)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.  Null and
    empty texts hold none."""
    for fitted in _searchers(docs, benchmark):
        docs = docs.where(~_leaks(fitted)("text"))
    return docs


def _leaks(fitted: Searcher):
    @F.arrow_udf("boolean")
    def leaks(texts: pa.Array) -> pa.Array:
        found = []
        for part in small(texts):
            held = {t for t, _ in found_items(part.to_pylist(), fitted)}
            found += (i in held for i in range(len(part)))
        return pa.array(found, pa.bool_())

    return leaks
