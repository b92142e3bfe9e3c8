"""Periodic runs against a plain search over all periods and places."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from rookery.llm import repeats


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rng: random.Random) -> str:
    words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(80))]
    if words and rng.random() < 0.6:
        period = rng.randrange(1, len(words) + 1)
        words = words[:rng.randrange(9)] + (words[:period] * 12)[:rng.randrange(1, 150)] + words[:5]
    return " ".join(words)


def test_runs_of_many_texts(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "one", "é é " * 9, "x " * 50_000, "a b " * 3, "a b " * 2 + "a\tb\n\na b", *(made_up_text(rng) for _ in range(800))]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "y " * 6, 0), (9, texts[9], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = repeats.repeated_stretches(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "y " * 6 if row.doc_id is None else texts[row.doc_id] or ""
        words = text.encode().split()
        want = plain_runs(words) if len(words) < 1000 else [(0, 50_000, 1)]
        assert [tuple(r) for r in row.runs] == want, text
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repeats.repeated_stretches(docs.limit(0)).collect() == []


def test_agreement_of_all_places():
    rng = random.Random(4)
    for _ in range(30):
        words, _ = repeats._numbered([made_up_text(rng).encode().split() for _ in range(3)])
        a, b = (x.ravel() for x in np.meshgrid(range(len(words)), range(len(words))))
        a, b = a[a != b], b[a != b]
        levels = repeats.grammar(words)
        for levels, line in ((levels, words), (repeats._mirrored(levels), words[::-1])):
            agree = np.zeros((len(line) + 1, len(line) + 1), int)
            for i in range(len(line) - 1, -1, -1):
                agree[i, :-1] = np.where(line == line[i], agree[i + 1, 1:] + 1, 0)
            assert (repeats.common_words(levels, a, b) == agree[a, b]).all()


def test_report_of_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8), (2, "plain")], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeats_report(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (2, 0, 8, 2, 4000, digest("0,8,2\n8,8,1\n"), digest("a b c")),
                   2: (0, None, None, None, None, digest(""), digest("plain"))}
