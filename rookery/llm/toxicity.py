"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only toxic examples are confirmed; the rest of the corpus is unlabelled and
holds toxic texts too.  The classifier therefore minimises the non-negative
positive-unlabelled risk::

    prior * risk(toxic as toxic)
      + max(0, risk(unlabelled as clean) - prior * risk(toxic as clean))

with ``prior`` the share of toxic texts.  The model is a logistic regression
over which words and word beginnings a text contains, whatever its length.
Only features whose share of texts clearly differs between the two samples
take part, so the rare words of a few long texts can't be learned by heart.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.batches import few_rows_at_once, small
from rookery.operators.pagerank import save

# Upper-case ASCII letters become lower-case; other ASCII characters, digits
# and punctuation among them, separate words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
BEGINNING = 5
FEATURES_AT_ONCE = 200_000


@dataclass(frozen=True)
class Model:
    """Weights by word or word beginning, and the weight of any text."""

    weights: dict[bytes, float]
    bias: float


def features(text: str | None) -> set[bytes]:
    words = set((text or "").encode().translate(_LETTERS).split())
    return words | {w[:BEGINNING] for w in words}


def _counted(batches):
    """How many confirmed texts and how many texts in all hold each feature."""
    confirmed, every = Counter(), Counter()

    def counts():
        found = list(every)
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.binary()), pa.array([confirmed[f] for f in found], pa.int64()),
             pa.array([every[f] for f in found], pa.int64())], ["f", "a", "b"])

    for batch in batches:
        for positive, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = features(text)
            every.update(found)
            if positive:
                confirmed.update(found)
            if len(every) > FEATURES_AT_ONCE:
                yield counts()
                confirmed.clear()
                every.clear()
    yield counts()


def _indexed(batches, index: dict[bytes, int]):
    known = index.keys()
    for batch in batches:
        found = [sorted(map(index.__getitem__, known & features(t))) for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                         ["positive", "draw", "features"])


def _fitted(group: pa.Table, size: int, prior: float) -> pa.Table:
    """Weights of one model; the bias is numbered ``size``."""
    mask = group.column("positive").to_pylist()
    lists = [np.array(x, np.int64) for x in group.column("features").to_pylist()]
    w, bias = fit_nnpu([x for x, y in zip(lists, mask) if y], [x for x, y in zip(lists, mask) if not y], size, prior)
    used = np.append(np.flatnonzero(w), size)
    return pa.table({"feature": pa.array(used, pa.int32()), "weight": np.append(w, bias)[used]})


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], size: int, prior: float,
             steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk under logistic
    loss, by full-batch Adam.  Each text is an array of feature numbers."""
    rows = positive + unlabelled
    lengths = np.array([len(r) for r in rows])
    flat = np.concatenate(rows).astype(np.int64) if lengths.sum() else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    toxic = np.arange(len(rows)) < len(positive)
    n_p, n_u = max(1, len(positive)), max(1, len(unlabelled))
    w = np.zeros(size + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(owner, w[flat], len(rows)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        rest = as_clean[~toxic].sum() / n_u - prior * as_clean[toxic].sum() / n_p
        # d(-log p)/dz = p - 1 as toxic; d(-log(1 - p))/dz = p as clean.
        clean = np.where(toxic, -prior * p / n_p, p / n_u)
        slope = np.where(toxic, prior * (p - 1) / n_p, 0) + clean if rest >= 0 else -clean
        g = np.append(np.bincount(flat, slope[owner], size), slope.sum()) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, max_positive: int = 4000, max_unlabelled: int = 12_000,
          min_texts: int = 5, apart: float = 5.0) -> Model:
    """Fit a model on ``labels (doc_id, toxic)`` and all texts of ``docs``.

    Features are counted over all texts.  Those take part that at least
    ``min_texts`` texts share and whose shares among confirmed toxic texts and
    among all texts lie ``apart`` standard errors or more.  The texts are then
    dealt into groups of about ``max_positive`` confirmed toxic ones and
    ``max_unlabelled`` others; each group fits a model in a task of its own, and
    the result is the mean of all models.  The prior is the toxic share of all
    ``labels``.  Rows with a null label are unlabelled.  Without a toxic example
    every text scores 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    n, toxic = known.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    if not toxic or docs.isEmpty():
        return Model({}, -30.0)
    prior = min(0.95, toxic / n)
    # The ids are far smaller than the texts, so they go to the texts.
    confirmed = known.where("toxic = 1").select("doc_id", F.lit(True).alias("positive")).distinct()
    marked = (docs.select("doc_id", "text").join(F.broadcast(confirmed), "doc_id", "left")
              .select("doc_id", F.coalesce("positive", F.lit(False)).alias("positive"), "text"))
    total, found = marked.agg(F.count("*"), F.count_if("positive")).first()
    n_p, n_u = max(1, found), total
    pooled = (F.col("a") + F.col("b")) / (n_p + n_u)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n_p + 1 / n_u))
    counted = (marked.select("positive", "text").mapInArrow(_counted, "f binary, a long, b long")
               .groupBy("f").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
               .where((F.col("a") + F.col("b") >= min_texts) & (F.abs(F.col("a") / n_p - F.col("b") / n_u) > apart * error))
               .select("f"))
    with few_rows_at_once(docs.sparkSession):
        shared = counted.collect()
    index = {f: i for i, f in enumerate(sorted(bytes(r["f"]) for r in shared))}

    # Confirmed texts are unlabelled ones too.  The kind with fewer groups of its
    # own lends each of them to several models.
    parts = {True: math.ceil(n_p / max_positive), False: math.ceil(n_u / max_unlabelled)}
    models, size = max(parts.values()), len(index)
    with few_rows_at_once(docs.sparkSession):
        rows = save(marked.select("positive", F.xxhash64("doc_id", "text").alias("draw"), "text").mapInArrow(
            partial(_indexed, index=index), "positive boolean, draw long, features array<int>"), "toxic-features")

    def dealt(kind: bool) -> DataFrame:
        first = F.pmod("draw", F.lit(parts[kind])).cast("int")
        return (rows.where("positive") if kind else rows).select(
            F.explode(F.sequence(first, F.lit(models - 1), F.lit(parts[kind]))).alias("model"),
            F.lit(kind).alias("positive"), "features")

    def fitted(group: pa.Table) -> pa.Table:
        return _fitted(group, size, prior)

    weights = (dealt(True).union(dealt(False)).groupBy("model")
               .applyInArrow(fitted, "feature int, weight double")
               .groupBy("feature").agg((F.sum("weight") / models).alias("weight")).toArrow())
    mean = dict(zip(weights.column(0).to_pylist(), weights.column(1).to_pylist()))
    return Model({f: mean[i] for f, i in index.items() if abs(mean.get(i, 0)) > 1e-6}, mean[size])


def score(model: Model):
    """A column function that gives a text's chance of being toxic.  An empty
    or null text has no words and gets the model's base rate."""

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        weights, known = model.weights, model.weights.keys()
        z = np.array([model.bias + sum(map(weights.__getitem__, known & features(t)))
                      for part in small(texts) for t in part.to_pylist()])
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))), pa.float64())

    return chance
