"""Mixing sources to target weights by entropy balancing.

Among all ways to repeat or drop documents that give each source its target of
words, entropy balancing takes the one nearest to "every document once", counted
in documents.  Its rates have the form ``min(cap, exp(tilt * size))`` with one
tilt per source: a source that must shrink gives up its longest documents first
and keeps as many different ones as it can; one that must grow repeats few.

The tilts solve a convex dual problem by Newton steps.  A rate depends on the
source and the size only, so the steps run on counts per source and size, and
a source with a third of all documents costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.ranks import numbered
from rookery.operators.pagerank import save

TOLERANCE = 1e-6
# Tilt of a source whose target takes every document as often as the cap allows.
FULL = 1e5


def targets(sizes: DataFrame, weights: list[int], share: float, cap: float) -> DataFrame:
    """``source, source_size, target`` for ``sizes (source, source_size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``cap`` times its source's
    size; what is cut off is shared among the others by weight again until
    none exceeds its cap.
    """
    # One row per source, so a single ordered window is small.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[F.pmod(turn, F.lit(len(weights))).cast("int")].cast("double")
    # Sources reach their caps in the order of cap per weight.  With those before
    # it at their caps, a source gets its weight of what is left; the first that
    # stays below its cap sets the level for all after it.
    rows = sizes.withColumn("weight", weight).withColumn("limit", cap * F.col("source_size")) \
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = lambda total, c: total - F.coalesce(F.sum(c).over(before), F.lit(0.0))
    rows = rows.withColumn("level", left(share * F.sum("source_size").over(everything), "limit")
                           / left(F.sum("weight").over(everything), "weight"))
    # Of sources that reach their caps together, the first has the highest level.
    below = F.struct("full_at", (-F.col("level")).alias("minus"))
    first = -F.min(F.when(F.col("level") < F.col("full_at"), below)).over(everything)["minus"]
    return rows.select("source", "source_size",
                       F.least("limit", F.coalesce(first * F.col("weight"), "limit")).alias("target"))


def tilts(counts: DataFrame, goals: DataFrame, cap: float, steps: int = 60) -> DataFrame:
    """``source, tilt, unit``: rates ``min(cap, exp(tilt * size / unit))`` give
    each source its target words.

    ``counts`` has ``source, size, n``.  Each Newton step is one aggregation of
    ``counts``; a bracket around the root replaces steps that leave it.  Raises
    an error if ``steps`` don't suffice.
    """
    unit = counts.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("unit"))
    state = (goals.join(F.broadcast(unit), goals.source.eqNullSafe(unit.source)).drop(unit.source)
             .withColumn("full", F.col("target") >= cap * F.col("source_size") * (1 - TOLERANCE))
             .withColumns({"tilt": F.when(F.col("full"), FULL).otherwise(F.log(F.col("target") / F.col("source_size"))),
                           "low": F.lit(-1e6), "high": F.lit(1e6), "off": F.lit(1.0)}).drop("full"))
    state = save(state, "tilts")
    for _ in range(steps):
        rows = counts.join(F.broadcast(state.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
        rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(50.0)))
        words = F.col("n") * F.col("size") * F.least(rate, F.lit(cap))
        slope = F.when(rate < cap, words * F.col("size") / F.col("unit")).otherwise(0.0)
        sums = (rows.groupBy("source", "source_size", "target", "unit", "tilt", "low", "high")
                .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
        gap = F.col("words") - F.col("target")
        state = sums.withColumns({"low": F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")),
                                  "high": F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")),
                                  "off": F.abs(gap) / F.greatest("target", F.lit(1.0))})
        newton = F.col("tilt") - gap / F.nullif("slope", F.lit(0.0))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        # Without a bound on one side, double away from zero instead of halving.
        middle = (F.when(F.col("high") == 1e6, 2 * F.greatest("low", F.lit(0.5)))
                  .when(F.col("low") == -1e6, 2 * F.least("high", F.lit(-0.5)))
                  .otherwise((F.col("low") + F.col("high")) / 2))
        state = save(state.withColumn("tilt", F.when((F.col("off") < TOLERANCE) | (F.col("tilt") >= FULL), F.col("tilt"))
                                      .when(inside, newton).otherwise(middle))
                     .select("source", "source_size", "target", "unit", "tilt", "low", "high", "off"), "tilts")
        if state.where((F.col("off") >= TOLERANCE) & (F.abs("tilt") < FULL) & (F.col("high") - F.col("low") > 1e-12)).isEmpty():
            return state
    raise RuntimeError(f"source rates did not converge in {steps} steps")


def copies(docs: DataFrame, size: str, weights: list[int], share: float, cap: int = 2) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` per row of ``docs``.

    ``copies`` (0 to ``cap``) says how often the mix takes the row.  Rates are
    rounded per source from long to short documents, each size making up for
    what the longer ones took too much or too little, so a source misses its
    target by about half its shortest document.  Among rows of one size, a hash
    of ``doc_id`` chooses; reruns choose the same.

    A null source is a source of its own, after all others.  Rows of size 0
    are taken once.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "source", F.col(size).cast("long").alias("size"))
    rows = save(numbered(rows, [F.col("source"), F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")], "row"), "mix-rows")
    counts = save(rows.groupBy("source", "size").agg(F.count("*").alias("n"), F.min("row").alias("first")), "mix-counts")
    goals = save(targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                         weights, share, cap), "mix-targets")
    found = tilts(counts.where("size > 0"), goals, cap).withColumnRenamed("source", "s")
    rate = F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(50.0))))
    wanted = counts.where("size > 0").join(F.broadcast(found), F.col("source").eqNullSafe(F.col("s"))) \
        .select("source", "size", "n", "first", (rate * F.col("n")).alias("rate"))
    # One array per source, an entry per distinct size; texts bound its length.
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<size:long,taken:long>>").alias("done"))

    def step(state, x):
        owed = state["owed"] + x["rate"] * x["size"]
        taken = F.least(F.greatest(F.round(owed / x["size"]), F.lit(0.0)), x["n"] * float(cap)).cast("long")
        return F.struct((owed - taken * x["size"]).alias("owed"),
                        F.concat(state["done"], F.array(F.struct(x["size"].alias("size"), taken.alias("taken")))).alias("done"))

    sizes = F.reverse(F.array_sort(F.collect_list(F.struct("size", "n", "rate"))))
    rounded = (wanted.groupBy("source").agg(sizes.alias("sizes"))
               .select(F.col("source").alias("s"), F.explode(F.aggregate("sizes", start, step)["done"]).alias("t"))
               .select("s", F.col("t.size").alias("z"), F.col("t.taken").alias("taken")))
    plan = save(counts.join(rounded, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")), "left")
                .select(F.col("source").alias("s"), F.col("size").alias("z"), "n", "first", F.coalesce("taken", "n").alias("taken")),
                "mix-plan")
    sized = goals.withColumnRenamed("source", "g")
    rank = F.col("row") - F.col("first")
    each = F.floor(F.col("taken") / F.col("n"))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
            .join(F.broadcast(sized), F.col("source").eqNullSafe(F.col("g")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (each + F.when(rank < F.col("taken") - each * F.col("n"), 1).otherwise(0)).cast("int").alias("copies")))
