"""Quality by how far a text strays from its language, built-in functions only.

Each text gets two histograms: characters by class, and the common words of its
language against all others.  The mean histogram of all documents of a language
is its reference; for words, documents weigh by their share of common words, so
any number of word lists leaves it as it is.  A text is dropped when its
Jensen-Shannon distance from the reference is too large; short texts, whose
histograms are noise, are exempt.
Plain counts (repeated lines and phrases, symbols) come from the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.pagerank import save

SPACE = r"\x20\x09-\x0D"
# Frequent function words per language.
COMMON = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "ein", "des"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
# Characters by class; what none matches counts as other.
CLASSES = ["a-z", "A-Z", "0-9", SPACE, r".,;:!?'\"()\-", r"#*$%&|<>", r"\u0080-￿"]
WINDOW = 8
MIN_WORDS = 60
MAX_CHARACTER_DISTANCE = 0.27
# Of the distance that a text without any common word has in its language.
MAX_WORD_SHARE = 0.75


def _share(counts: list[Column]) -> Column:
    total = sum(counts[1:], counts[0])
    return F.array(*(c / F.greatest(total, F.lit(1)) for c in counts))


def repeated_words(windows: Column, marked: Column) -> Column:
    """Words in windows found twice or more, from ``marked``: the positions of
    such windows in order."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(marked, start, lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")))["n"]


def measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of each row of ``docs (doc_id, text, lang)``."""
    text = F.col("text")
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words)
    n = F.size("words")
    hashes = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)),
                                             lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<long>"))
    rows = rows.withColumn("windows", hashes)
    # Only texts that repeat a window are sorted; equal windows then lie side by side.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    same = lambda s, k: F.coalesce(F.get("placed", k)["h"] == s["h"], F.lit(False))
    twice = F.array_sort(F.transform(F.filter("placed", lambda s, k: same(s, k - 1) | same(s, k + 1)), lambda s: s["i"]))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    count = lambda cls: F.length(F.regexp_replace(text, f"[^{cls}]+", ""))
    common = F.lit(None).cast("array<string>")
    for lang, listed in COMMON.items():
        common = F.when(F.col("lang") == lang, F.array(*map(F.lit, listed))).otherwise(common)
    rows = (rows.withColumn("lines", lines).withColumn("listed", common)
            .withColumn("usual", F.filter(F.transform("words", F.lower), lambda w: F.array_contains("listed", w))))
    # ``usual`` is read outside the lambda too: an expression that is read only once
    # would be moved into it and computed again for every listed word.
    rows = rows.select(
        "doc_id", "lang", F.size("usual").alias("n_usual"), n.cast("long").alias("n_words"), F.length(text).alias("characters"),
        *(count(c).alias(f"c{i}") for i, c in enumerate(CLASSES)),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated_words(F.col("windows"), twice), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("listed", lambda c: F.size(F.filter("usual", lambda w: w == c))).alias("usual"))
    classes = [F.col(f"c{i}") for i in range(len(CLASSES))]
    usual = [F.coalesce(F.get("usual", F.lit(i)), F.lit(0)) for i in range(12)]
    others = F.col("n_words") - F.greatest("n_usual", F.lit(0))
    return rows.select(
        "doc_id", "lang", "n_words", (F.col("characters") - F.col("c3")).cast("long").alias("word_chars"),
        F.col("c5").cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        _share([*classes, F.col("characters") - sum(classes[1:], classes[0])]).alias("by_class"),
        _share([*usual, others]).alias("by_word"))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def quality(docs: DataFrame) -> DataFrame:
    """Measures, distances and verdict for each row of ``docs (doc_id, text, lang)``:
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, character_distance, word_distance``.

    ``base_failed`` marks texts of fewer than 20 words and those with more than
    30% of their words in repeated phrases.  A null text is an empty one.
    Documents without ``lang`` are compared with each other; a language without
    listed words is compared by characters alone.
    """
    rows = save(measures(docs), "measures")
    sizes = {"by_class": len(CLASSES) + 1, "by_word": 13}
    without = [0.0] * 12 + [1.0]
    weight = 1 - F.col("by_word")[12]
    means = [F.avg(F.col("by_class")[i]).alias(f"by_class{i}") for i in range(sizes["by_class"])]
    means += [F.coalesce(F.try_divide(F.sum(weight * F.col("by_word")[i]), F.sum(weight)), F.lit(x)).alias(f"by_word{i}")
              for i, x in enumerate(without)]
    references = (rows.where(F.col("n_words") >= MIN_WORDS).groupBy(F.col("lang").alias("of")).agg(*means)
                  .select("of", *(F.array(*(F.col(f"{c}{i}") for i in range(k))).alias(f"usual_{c}") for c, k in sizes.items()))
                  .withColumn("word_limit", MAX_WORD_SHARE * distance(F.array(*map(F.lit, without)), F.col("usual_by_word"))))
    judged = (rows.join(references, F.col("lang").eqNullSafe(F.col("of")), "left")
              .withColumn("character_distance", distance(F.col("by_class"), F.col("usual_by_class")))
              .withColumn("word_distance", distance(F.col("by_word"), F.col("usual_by_word"))))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    near = ((F.col("n_words") < MIN_WORDS) | (F.col("character_distance") <= MAX_CHARACTER_DISTANCE)
            & (F.col("word_distance") <= F.col("word_limit")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.coalesce(near, F.lit(True))).alias("kept"),
                         "character_distance", "word_distance")
