"""The latent search for benchmark items against a search that tries every stretch."""

from __future__ import annotations

import numpy as np
import pytest

from rookery.llm import decontamination as dc
from tests.conftest import table_dir


def leaks_by_trying_all(texts: dict[int, str], items: dict[int, str]) -> set[tuple[int, int]]:
    """Check each item in word order at every eighth word of every text."""
    index = {w: i for i, w in enumerate(sorted({w for t in items.values() for w in dc.words(t)}))}
    wanted = {i: dc.numbers(t, index) for i, t in items.items()}
    hits = set()
    for doc, text in texts.items():
        found = dc.numbers(text, index)
        for item, terms in wanted.items():
            has = np.cumsum(np.append(0, np.isin(found, terms)))
            for a in range(0, len(found), 8):
                b = min(a + len(terms) + 16, len(found))
                if has[b] - has[a] >= dc.SHARE * len(terms) and dc.confirmed(found[a:b].tolist(), terms):
                    hits.add((doc, item))
    return hits


def test_latent_search_finds_what_trying_all_finds(spark):
    folder = table_dir("sf0.001")
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    # Made-up leaks: each item with every sixth word exchanged, inside another text.
    host = max((t for t in texts.values() if t), key=len)[:1500]
    for item, text in items.items():
        changed = " ".join("xxyyz" if i % 6 == 5 else w for i, w in enumerate(text.split()))
        texts[10_000_000 + item] = f"{host} {changed} {host}"
    want = leaks_by_trying_all(texts, items)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in dc.benchmark_leaks(docs, bench).collect()}
    assert len(want) >= len(items) * 0.9
    assert len(got & want) >= 0.95 * len(want)
    # Stretches that begin between the tried ones may hold a little more.
    assert len(got - want) <= 0.05 * len(want)


@pytest.mark.parametrize("size", [1, 3])
def test_benchmarks_are_searched_in_blocks(spark, monkeypatch, size):
    monkeypatch.setattr(dc, "BLOCK_ITEMS", size)
    # Made-up words; one text holds two items, one is repeated, one is null.
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(5)]
    texts = [(1, f"{items[0][1]} and {items[4][1]}"), (2, items[3][1]), (2, items[3][1]), (3, None), (4, "w1x1 w2x2")]
    docs, bench = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in dc.benchmark_leaks(docs, bench).collect()) == [(1, 0), (1, 4), (2, 3), (2, 3)]
    assert sorted(r.doc_id for r in dc.clean(docs, bench).collect()) == [3, 4]


def test_all_texts_fit_the_latent_space(spark, monkeypatch):
    seen, fit = [], dc._latent_space
    monkeypatch.setattr(dc, "_latent_space", lambda docs, *rest: seen.append(docs.count()) or fit(docs, *rest))
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('one two three four five ', id) as text")
    bench = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert dc.searcher(docs, bench) and seen == [9000]


def test_one_pass_finds_the_leading_directions(spark, monkeypatch):
    monkeypatch.setattr(dc, "DIMENSIONS", 3)
    # Three groups of words that never meet span the space; rare mixtures don't.
    groups = [" ".join(f"g{g}w{k}" for k in range(16)) for g in range(3)]
    items = [dc.words(t) for t in groups]
    index = {w: i for i, w in enumerate(sorted({w for item in items for w in item}))}
    docs = spark.createDataFrame([(t,) for t in groups * 20] + [("g0w1 g1w2",), ("g2w3 unknown",), ("",), (None,)], "text string")
    space = dc._unit(dc._latent_space(docs, index, [dc.numbers(t, index) for t in groups])[:-1])
    same = np.array([[v[:2] == w[:2] for v in index] for w in index])
    assert np.allclose(space @ space.T, same, atol=0.05)


def test_empty_tables_hold_no_leaks(spark):
    docs, bench = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "five words of some text")], "item_id long, text string")
    assert dc.benchmark_leaks(docs, bench).isEmpty() and dc.benchmark_leaks(docs, some).isEmpty()
    assert dc.clean(docs, some).isEmpty()
