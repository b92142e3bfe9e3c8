"""Text operations against plain Python, on small made-up rows with odd cases."""

from __future__ import annotations

import itertools
import os
import re
import subprocess
import sys
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rookery.llm import decontamination, mixing, near_duplicates, personal_data, quality, secrets_ledger, sharding
from rookery.llm import spans, token_files, token_rollups, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, score double"
WORDS = [f"w{i}" for i in range(60)]
PROSE = " ".join(WORDS)


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, an empty text, copies, a near copy, odd blanks, and a column named
    like a result."""
    texts = [None, "", PROSE, PROSE, PROSE + " end", "a  b\n\n c  d ", "Ünï cödé " * 40, "x" * 5000, "one two"]
    rows = [(i, t, None if i == 1 else f"s{i % 3}", None if i == 2 else "en", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_tokenizer_starts_no_threads():
    """A task has one core; threads of its own would take those of other tasks."""
    code = """if True:
        import os, sys
        from rookery.llm.encoding import encoder
        own = encoder(sys.argv[1])
        before = len(os.listdir("/proc/self/task"))
        own.encode([f"one two{i}" for i in range(2000)])
        print(len(os.listdir("/proc/self/task")) - before)"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    done = subprocess.run([sys.executable, "-c", code, tokenizer()], env=env, capture_output=True, text=True, check=True)
    assert int(done.stdout) == 0


def test_near_duplicates_group_copies(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    assert [got[i] for i in (2, 3, 4)] == [(2, True), (2, False), (2, False)]
    assert all(got[i] == (i, True) for i in (0, 1, 5, 6, 7, 8))


def test_near_duplicates_hold_few_texts_at_once(spark, monkeypatch):
    """Batches of texts that reach Python are small, and the session's setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)

    usual_save, rows = near_duplicates.save, {}

    def noted(df, label):
        rows[label] = int(spark.conf.get(setting))
        return usual_save(df, label)

    monkeypatch.setattr(near_duplicates, "save", noted)
    docs = spark.range(0, 3000, 1, 2).selectExpr("id as doc_id", "concat('one two three ', id div 2) as text")
    assert near_duplicates.near_duplicate_groups(docs, 3, 85).where("kept").count() == 1500
    assert rows["signatures"] <= 500 and rows["shingles"] <= 500
    assert spark.conf.get(setting) == usual


def test_only_texts_of_near_pairs_are_cut_again(spark, monkeypatch):
    """Also when ids of different partitions end in the same bits."""
    usual_save, cut = near_duplicates.save, []

    def noted(df, label):
        saved = usual_save(df, label)
        if label == "shingles":
            cut.append(saved.count())
        return saved

    monkeypatch.setattr(near_duplicates, "save", noted)
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(50)]  # made-up words
    rows = [((part << 33) + i, t if part == 0 else f"{t} end" if i == 0 else f"{part} ".join(t.split()))
            for part in range(4) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("not kept").count() == 3 and 0 < max(cut) < 20


def test_one_row_of_each_group_stays(spark):
    rows = [(None, PROSE), (5, PROSE), (3, PROSE + " end"), (3, PROSE), (None, "one two"), (None, "one two"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == [3, 8, 9, None]


def test_token_files_round_trip(docs):
    folder = tempfile.mkdtemp(prefix="rookery-tokens-")
    got = token_files.read_token_files(token_files.write_token_files(docs, folder, tokenizer(), 2)).collect()
    encode, start = Tokenizer.from_file(tokenizer()).encode, 0
    for row, doc in zip(sorted(got), sorted(docs.collect())):
        ids = encode(doc.text or "", add_special_tokens=False).ids + [2]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(raw))
        start += len(ids)


def test_rollups_follow_changes_and_ignore_repeats(spark):
    store = tempfile.mkdtemp(prefix="rookery-rollups-")
    schema = "doc_id long, text string, source string, lang string, deleted boolean"
    first = spark.createDataFrame([(1, "a b", "s", "en", False), (2, "a", "s", "en", None), (3, None, None, None, False)], schema)
    second = spark.createDataFrame([(1, "a b c", "t", "en", False), (2, None, None, None, True), (9, None, None, None, True)], schema)
    assert token_rollups.commit(store, 1, first, tokenizer(), "v1")
    assert token_rollups.commit(store, 2, second, tokenizer(), "v1")
    assert not token_rollups.commit(store, 2, second, tokenizer(), "v1")
    got = {tuple(r) for r in token_rollups.totals(spark, store).collect()}
    assert got == {("t", "en", "v1", 1, 3), (None, None, "v1", 1, 0)}
    with pytest.raises(ValueError):
        token_rollups.commit(store, 0, first, tokenizer(), "v1")
    assert {tuple(r) for r in token_rollups.totals(spark, store).collect()} == got


def test_shards_are_even_and_keep_copies_together(spark):
    rows = spark.range(100).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 90, F.col("id") % 30).alias("hub"))
    got = sharding.balanced_shards(rows, ["hub"], 7).collect()
    by_shard = {j: sorted(r.slot for r in got if r.shard == j) for j in range(7)}
    assert sorted(len(x) for x in by_shard.values()) == [14] * 5 + [15] * 2
    assert all(x == list(range(len(x))) for x in by_shard.values())
    cut = sum(len({r.shard for r in got if r.hub == h}) > 1 for h in range(30))
    assert cut <= 7


def test_texts_that_share_a_line_go_to_one_shard(spark):
    # Made-up lines: one that all texts have, one that each five share, one of its own.
    rows = [(i, f"All have this.\nGroup {i // 5} has this.\r\nOnly {i} has this.", "s", "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = {r.doc_id: r.shard for r in corpus_pipeline.shard(spark, docs, "").collect()}
    together = sum(len({got[5 * k + i] for i in range(5)}) == 1 for k in range(120))
    assert len(got) == 600 and together >= 80


def test_mix_meets_its_targets(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"),
                                   (F.col("id") % 50).alias("words"))
    got = mixing.copies(rows, "words", [3, 1, 2], 1.5).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert len(got) == 3 and all(abs(r.taken - r.target) <= 50 and r.most <= 2 for r in got)


@pytest.mark.parametrize("sizes, targets", [
    ([300, 100], [450, 150]), ([300, 100, 200], [450, 150, 300]), ([0, 5], [0, 7.5]), ([1, 100, 1000], [2, 200, 1449.5]), ([], [])])
def test_targets_share_what_caps_cut_off(spark, sizes, targets):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = sorted((r.source, r.target) for r in mixing.targets(rows, [3, 1, 2], 1.5, 2).collect())
    assert [t for _, t in got] == pytest.approx(targets)


def test_personal_data_positions(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b@example.com or 10.0.0.1, 300.1.1.1, card 4111 1111 1111 1111 and +1 (265) 555-5428."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = personal_data.personal_data(rows).select("doc_id", spans.in_order(F.col("base"), personal_data.BASE).alias("s")).collect()
    got = {r.doc_id: r.s for r in found}
    want = [("email", "a.b@example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (265) 555-5428")]
    assert got == {1: ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in want), 2: "", 3: ""}


def test_positions_of_many_matches(spark):
    sizes = [0, 1, 63, 64, 65, 129, 40_000]
    texts = spark.createDataFrame([(n, "é " + "ab1 c22 " * (n // 2) + "x333" * (n % 2)) for n in sizes], "n int, text string")
    for r in texts.select("n", "text", spans.found(F.col("text"), "digits", "[0-9]+").alias("spans")).collect():
        assert [(s.start, s.end, s.value) for s in r.spans] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", r.text)]
        assert len(r.spans) == r.n


def test_ledger_searches_each_text_once_per_rules(spark):
    # A made-up credential.
    rows = spark.createDataFrame([("a", "token = 'abcdefghijkl123'"), ("b", "token = 'abcdefghijkl123'"), ("c", None)], "path string, text string")
    store = tempfile.mkdtemp(prefix="rookery-ledger-")
    secrets_ledger.scan(store, rows)
    secrets_ledger.scan(store, rows)
    assert len(os.listdir(f"{store}/scans")) == 1
    assert "abcdefghijkl123" not in str(spark.read.option("recursiveFileLookup", True).parquet(f"{store}/scans").collect())
    got = {r.path: len(r.findings) for r in secrets_ledger.findings_by_path(store, rows, "path").collect()}
    assert got == {"a": 1, "b": 1, "c": 0}


def test_quality_counts(docs):
    got = {r.doc_id: r for r in quality.quality(docs).collect()}
    assert (got[0].n_words, got[0].kept) == (0, False)
    assert (got[2].n_words, got[2].n_repeat_words, got[2].base_failed) == (60, 0, False)
    assert (got[6].n_words, got[6].n_repeat_words, got[6].base_failed) == (80, 80, True)


def test_quality_drops_word_lists_however_many(spark):
    # Made-up words: prose has a common word in every fourth place, lists have two in all.
    rare = ["".join(x) for x in itertools.product("bcdfg", "aeiou", "lmnrs", "aeiou")]
    usual = quality.COMMON["en"]
    prose = [" ".join(usual[(i + k) // 4 % 12] if i % 4 == 0 else rare[(i * 7 + k) % 625] for i in range(200)) for k in range(5)]
    lists = [" ".join(["the", "of", *(rare[(i * 11 + k) % 625] for i in range(200))]) for k in range(60)]
    rows = spark.createDataFrame(list(enumerate(prose + lists)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    assert {r.doc_id for r in quality.quality(rows).where("kept").collect()} == set(range(5))


def test_leaks_found_with_changed_words(spark):
    item = " ".join(f"rare{i}" for i in range(20))
    changed = item.replace("rare5", "other").replace("rare11", "another")
    rows = [(1, f"{PROSE} {item}. {PROSE}"), (2, f"{PROSE} {changed}"), (3, PROSE), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    got = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (2, 7)}


def test_leaks_found_when_the_rarest_words_are_changed(spark):
    # Made-up words; the texts share the item's other words, in another order.
    usual = WORDS[12::-1]
    item, changed = (" ".join(w if i % 2 else f"{w} {name}{i}" for i, w in enumerate(usual)) for name in ("rare", "other"))
    docs = spark.createDataFrame([(i, PROSE) for i in range(20)] + [(99, f"{changed}. {PROSE}")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()] == [(99, 7)]


def test_short_and_unspaced_items_are_found(spark):
    # Made-up items: exact phrases of one to four words, and a sentence without blanks.
    items = [(1, "Quorl"), (2, "who was first?"), (3, "天空是什么颜色的呢"), (4, "?"), (5, "何色")]
    texts = [(1, "a quorl."), (2, "Who was  FIRST"), (3, "who was the first"), (4, f"{PROSE}我问:天空是什么颜色的呢?蓝色。"), (5, "空是天"), (6, "それは何色ですか"), (7, None)]
    got = decontamination.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 2), (4, 3), (6, 5)}


def test_leaks_found_in_accented_capitals(spark):
    # Made-up words.
    item = " ".join(f"é{c}ñü" for c in "abcdefghijklmnop") + " straße"
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{PROSE} {item.upper()} {PROSE}"), (2, PROSE)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()] == [(1, 7)]
    assert [r.doc_id for r in decontamination.clean(docs, bench).collect()] == [2]


def test_toxicity_without_examples_scores_nothing(spark, docs):
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert docs.select(toxicity.score(model)("text").alias("p")).where("p > 0.01").isEmpty()


def test_toxicity_holds_few_texts_at_once(spark, monkeypatch):
    """Batches of texts that reach Python are small, and the session's setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    usual_save, rows = toxicity.save, {}

    def noted(df, label):
        rows[label] = int(spark.conf.get(setting))
        return usual_save(df, label)

    monkeypatch.setattr(toxicity, "save", noted)
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 2 = 0, 'vile', 'kind') as text")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as toxic"))
    assert rows["toxic-features"] <= 500 and spark.conf.get(setting) == usual
    scored = docs.select("text", toxicity.score(model)("text").alias("p"))
    assert scored.where("(text = 'vile') != (p >= 0.5)").isEmpty()


def test_toxicity_learns_from_every_text(spark):
    """A word that only 20 of 400 toxic texts hold counts, however small the
    groups are that the texts are dealt into.  All texts are made up."""
    texts = [(i, "nasty" if i % 2 and i % 40 != 1 else "vile" if i % 2 else "kind") for i in range(800)]
    docs = spark.createDataFrame([(i, f"{w} {PROSE}") for i, w in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, max_positive=40, max_unlabelled=80, apart=2.0)
    assert model.weights[b"vile"] > 0 and model.weights[b"nasty"] > 0 > model.weights[b"kind"]
    assert b"w1" not in model.weights
