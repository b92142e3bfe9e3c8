"""Personal data by weak supervision, with built-in functions only.

Candidate spans come from broad patterns.  Three labelers vote on each: does
its form hold up (checksums, digit counts), is it in a gazetteer (number
prefixes, domain endings, titles), and does a cue word stand before it?  No
span is labelled by hand.  Expectation-maximisation estimates from the votes
alone how reliable each labeler is for each kind, and a logistic classifier
over span features learns from the resulting probabilities.

Votes and features are few-valued, so both fits work on a table of counts per
combination whose size doesn't depend on the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm import spans
from rookery.operators.pagerank import save

BASE = ["email", "ip", "card", "phone"]
ADDED = ["spelled_email", "local_phone", "iban", "person"]
_LOCAL = "[A-Za-z0-9._%+-]"
# The possessive forms match what the plain ones do, in time linear in the text.
PATTERNS = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11,}+", r"[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    "spelled_email": (r"\b[A-Za-z0-9._-]{2,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{2,64}\x20?[\[(]dot[\])]\x20?[A-Za-z]{2,10}\b", r"[\[(]at[\])]"),
    "local_phone": (r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])", "[0-9]{3}[.-][0-9]{4}"),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}\b", "[A-Z]{2}[0-9]{2}"),
    "person": (r"\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?", r"\b(?:M|D|H|F|S)"),
}
CUES = r"(?i)(?:mail|write|contact|call|phone|tel|fax|card|visa|pay|account|iban|server|host|address|name|signed)[^\n]{0,30}$"
# Domain endings, first digits of payment cards, and calling codes that count as known.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4-7]|6)",
    "phone": r"^\+(?:1|33|34|44|49)",
    "spelled_email": r"(?i)(?:com|org|net|edu|de|fr|es|uk)$",
    "local_phone": r"^\(?[2-9]",
    "iban": "^(?:DE|FR|ES|GB|IT|NL|AT|BE|CH|PT)",
    "person": r"^(?:Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _holds_up(kind: Column, value: Column) -> Column:
    """Whether a match has the form its kind demands."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
            .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .when(kind == "iban", F.length(F.regexp_replace(value, " ", "")).between(15, 34))
            .otherwise(F.lit(True)))


def _candidates(text: Column) -> Column:
    """Spans of all kinds with votes and features: ``holds``, ``known``, ``cued``,
    ``long`` and ``lone`` (white space or an end on both sides)."""
    every = F.concat(*(spans.found(text, kind, *PATTERNS[kind]) for kind in BASE + ADDED))

    def known(s):
        vote = F.lit(False)
        for kind, pattern in GAZETTEER.items():
            vote = F.when(s["kind"] == kind, s["value"].rlike(pattern)).otherwise(vote)
        return vote

    def judged(s):
        before = F.substring(text, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40)))
        around = F.concat(F.substring(text, s["start"], F.least(s["start"], F.lit(1))), F.substring(text, s["end"] + 1, F.lit(1)))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
                        _holds_up(s["kind"], s["value"]).alias("holds"), known(s).alias("known"),
                        before.rlike(CUES).alias("cued"), (s["end"] - s["start"] > 14).alias("long"),
                        around.rlike(r"^\s*$").alias("lone"))

    return F.transform(every, judged)


VOTES, FEATURES = ("holds", "known", "cued"), ("holds", "known", "cued", "long", "lone")


def reliabilities(counts: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Chance of being personal data for each combination of votes, by
    expectation-maximisation over ``(votes, count)``.

    Starts from labelers that are right four times in five; counts of one are
    added so that a labeler is never held infallible.
    """
    width = len(counts[0][0])
    share, hit, false = 0.5, [0.8] * width, [0.2] * width
    for _ in range(rounds):
        chance = {}
        for votes, _n in counts:
            yes = share * math.prod(h if v else 1 - h for v, h in zip(votes, hit))
            no = (1 - share) * math.prod(f if v else 1 - f for v, f in zip(votes, false))
            chance[votes] = yes / (yes + no)
        total = sum(n for _, n in counts)
        real = sum(n * chance[v] for v, n in counts)
        share = (real + 1) / (total + 2)
        hit = [(sum(n * chance[v] for v, n in counts if v[i]) + 4) / (real + 5) for i in range(width)]
        false = [(sum(n * (1 - chance[v]) for v, n in counts if v[i]) + 1) / (total - real + 5) for i in range(width)]
    return chance


def classifier(rows: list[tuple[tuple[bool, ...], float, int]], steps: int = 300) -> list[float]:
    """Weights and bias of a logistic model for ``(features, chance, count)``."""
    width, total = len(rows[0][0]), sum(n for *_, n in rows)
    w = [0.0] * (width + 1)
    for _ in range(steps):
        slope = [0.01 * x for x in w]
        for x, chance, n in rows:
            p = 1 / (1 + math.exp(-(w[-1] + sum(a for a, on in zip(w, x) if on))))
            for i in [i for i, on in enumerate(x) if on] + [width]:
                slope[i] += (p - chance) * n / total
        w = [a - 2.0 * g for a, g in zip(w, slope)]
    return w


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for each row of ``docs (doc_id, text)``.

    ``base`` holds the spans of the four base kinds that keep their form;
    ``spans`` adds those of other kinds that the classifier takes for personal
    data and that don't overlap a base span.  A null text has no spans.
    """
    rows = save(docs.select("doc_id", _candidates(F.coalesce("text", F.lit(""))).alias("found")), "candidates")
    one = rows.where(F.size("found") > 0).select(F.explode("found").alias("s")).select("s.*")
    counts = one.groupBy("kind", *FEATURES).agg(F.count("*").alias("n")).collect()
    accepted = F.lit(False)
    for kind in ADDED:
        of = [r for r in counts if r["kind"] == kind]
        if not of:
            continue
        votes: dict[tuple[bool, ...], int] = {}
        for r in of:
            votes[tuple(r[v] for v in VOTES)] = votes.get(tuple(r[v] for v in VOTES), 0) + r["n"]
        chance = reliabilities(list(votes.items()))
        w = classifier([(tuple(r[f] for f in FEATURES), chance[tuple(r[v] for v in VOTES)], r["n"]) for r in of])
        accepted = accepted | ((F.col("s.kind") == kind) & (
            sum((F.when(F.col(f"s.{f}"), x).otherwise(0.0) for f, x in zip(FEATURES, w)), F.lit(w[-1])) > 0))
    # The verdict per kind and features, as a set of few strings that each span is looked up in.
    name = lambda s: F.concat_ws("|", s["kind"], *(s[f].cast("string") for f in FEATURES))
    combos = one.sparkSession.createDataFrame([(r.asDict(),) for r in counts] or [({},)], f"s struct<kind:string,{','.join(f'{f}:boolean' for f in FEATURES)}>")
    taken = [r["name"] for r in combos.where(accepted).select(name(F.col("s")).alias("name")).collect()]
    base = F.filter("found", lambda s: s["kind"].isin(BASE) & s["holds"])
    added = F.filter("found", lambda s: name(s).isin(taken) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))) if taken else F.slice("found", 1, 0)
    return rows.withColumn("base", base).select("doc_id", "base", F.concat("base", added).alias("spans"))
