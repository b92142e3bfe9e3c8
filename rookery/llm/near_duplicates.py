"""Near-duplicate groups: MinHash bands, odd sketches, exact confirmation.

1. Each text becomes the set of its hashed word shingles.  MinHash samples of
   the set give band keys, and the same samples folded into a parity bitmap
   (an odd sketch) estimate similarities.  A second bitmap folds the whole set:
   two sets differ in at least as many shingles as these bitmaps do in bits.
2. Texts with equal sets collapse into one representative, so thousands of
   copies cost no more than one.
3. Representatives that share a band key are compared with the most central
   member of their bucket: the one that sits in the fullest buckets, which for
   a family of edited copies is the text they were edited from.
4. Buckets that still hold several groups compare all members with one chosen
   by hash, another in each bucket, so a family of edited copies meets dozens
   of its members at a cost in proportion to its size.
5. Members that are still outside their bucket's main group are compared with
   the rest of the bucket, so a link that bypasses all of these is found too.
6. The bitmaps drop pairs below the threshold; whole shingle sets confirm the
   others.

With the default chance of a miss, a pair exactly at the threshold goes
unseen about once in a hundred thousand times.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.batches import few_rows_at_once, small
from rookery.operators.pagerank import salted, save, spread_hubs

SKETCH_BITS = 512
BAND_ROWS = 7
MISS = 1e-5
TURNS = 1
SET_BITS = 1024
# 4 MB, whatever the corpus.  A fuller sieve lets more texts through, no fewer.
SIEVE_BITS = 1 << 25
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at the threshold shares none with chance MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def sketch_limit(percent: int, samples: int) -> int:
    """Differing sketch bits that a pair at the threshold stays below, five
    standard deviations of sampling and folding noise included."""
    p = percent / 100
    differ = 2 * samples * (1 - p)
    expected = SKETCH_BITS / 2 * (1 - math.exp(-2 * differ / SKETCH_BITS))
    sampling = 2 * math.sqrt(samples * p * (1 - p)) * math.exp(-2 * differ / SKETCH_BITS)
    folding = math.sqrt(SKETCH_BITS / 4 * (1 - math.exp(-4 * differ / SKETCH_BITS)))
    return math.ceil(expected + 5 * math.hypot(sampling, folding))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text with fewer words counts as one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mix(total * _MIX[2] + hashed[i:len(found) - size + 1 + i])
    return np.unique(total)


def _sign(batches, words: int, bands: int):
    """Set size, digest of the set, band keys and both bitmaps of each text."""
    samples = bands * BAND_ROWS
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2**32, samples, dtype=np.uint32) | np.uint32(1)
    seeds = rng.integers(0, 2**63, samples, dtype=np.uint64)
    buffer = np.empty((256, samples), np.uint32)
    for batch in chain.from_iterable(map(small, batches)):
        sizes, digests, keys, sketches = [], [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text, words)
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None)
                keys.append(None)
                sketches.append(None)
                continue
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            lowest = np.full(samples, 2**32 - 1, np.uint32)
            for i in range(0, len(short), 256):
                part = short[i:i + 256, None]
                np.minimum(lowest, np.multiply(part, factors, out=buffer[:len(part)]).min(axis=0), out=lowest)
            each = _mix(lowest.astype(np.uint64) ^ seeds)
            keys.append(_mix(each.reshape(bands, BAND_ROWS).sum(axis=1, dtype=np.uint64)).view(np.int64))
            odd = np.bincount((each >> np.uint64(55)).astype(np.int64), minlength=SKETCH_BITS) & 1
            whole = np.bincount((shingles % np.uint64(SET_BITS)).astype(np.int64), minlength=SET_BITS) & 1
            sketches.append(np.packbits(np.concatenate([odd, whole]).astype(np.uint8)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "keys", "sketch"])


def _sets(batches, words: int, sieve: np.ndarray):
    for batch in chain.from_iterable(map(small, batches)):
        place = batch.column(2).to_numpy()
        passes = pa.array((sieve[place // 64] >> (place % 64).astype(np.uint64) & np.uint64(1)).astype(bool))
        batch = batch.filter(passes)
        sets = [shingle_set(t, words).view(np.int64) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _near(percent: int, samples: int) -> F.Column:
    """Whether the bitmaps of ``a`` and ``b`` allow the pair to reach the threshold."""
    def differing(first: int, bits: int) -> F.Column:
        words = range(first // 64, (first + bits) // 64)
        return reduce(add, (F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in words))

    # 100 * shared >= percent * union, written for the shingles that only one set has.
    allowed = (F.col("size_a") + F.col("size_b")) * (100 - percent) / (100 + percent)
    return (differing(SKETCH_BITS, SET_BITS) <= allowed) & (differing(0, SKETCH_BITS) <= sketch_limit(percent, samples))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``links (a, b)``: the smallest id
    that links reach.  Each round takes the smallest label among neighbours
    and then that label's own label, so long chains shrink by halves."""
    ends = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    both = save(ends.union(ends.select("dst", "src")), "links")
    labels = save(both.groupBy(F.col("src").alias("id")).agg(F.min(F.least("src", "dst")).alias("component")), "labels")
    # The centre of a large family has its links in several partitions.
    both, heavy = spread_hubs(both)
    while True:
        near = (both.join(salted(labels, heavy), ["src", "salt"])
                .select(F.col("dst").alias("id"), "component", F.lit(None).cast("long").alias("was"))
                .union(labels.select("id", "component", F.col("component").alias("was")))
                .groupBy("id").agg(F.min("component").alias("near"), F.max("was").alias("was")))
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        new = save(near.join(jump, "near", "left")
                   .select("id", F.least("near", "far").alias("component"), "was"), "labels")
        if new.where("component < was").isEmpty():
            both.unpersist()
            return new.select("id", "component")
        labels = new.select("id", "component")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Two texts are linked when ``100 * shared >= percent * union`` over their
    distinct shingles of ``words`` words.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks that document.

    A null or empty text has no shingles and stands alone.  Rows repeated under
    one ``doc_id`` share a group and its ``kept``.  A row without ``doc_id``
    joins the group of an equal text but never names it.  An empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", "text")
    bands = bands_for(percent)
    with few_rows_at_once(docs.sparkSession):
        signed = save(docs.mapInArrow(
            partial(_sign, words=words, bands=bands),
            "doc_id long, n_shingles long, digest binary, keys array<long>, sketch array<long>"), "signatures")
    named = signed.where("doc_id is not null and digest is not null")
    first = named.groupBy("digest").agg(F.min("doc_id").alias("id"))
    alone = named.join(first.select(F.col("id").alias("doc_id"), F.col("digest").alias("d")), "doc_id") \
        .where("digest = d").select(F.col("doc_id").alias("id"), "n_shingles", "keys", "sketch").dropDuplicates(["id"])

    rows = save(alone.select("id", F.explode("keys").alias("key")), "bands")
    full = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = save(rows.join(full, "key"), "buckets")
    central = shared.groupBy("id").agg(F.sum("n").alias("score"))
    sketches = save(alone.select("id", F.col("n_shingles").alias("size"), "sketch").join(central, "id"), "sketches")
    centres = (shared.join(central, "id").groupBy("key")
               .agg(F.max(F.struct("score", "id"))["id"].alias("centre")))
    starred = save(shared.join(centres, "key"), "stars")

    near = _near(percent, bands * BAND_ROWS)
    side = lambda x: sketches.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))

    def compared(members: DataFrame) -> DataFrame:
        """Links between the members of buckets and their ``centre``."""
        pairs = (members.where("id != centre")
                 .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
                 .join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b"))
        return _confirmed(docs, save(pairs, "candidates"), words, percent)

    links = compared(starred)
    groups = smallest_reachable(links)
    larger = starred.where("n > 2").select("key", "id")
    for turn in range(TURNS + 1):
        member = larger.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("own"))
        drawn = F.max_by(F.struct("id", "own"), F.xxhash64("key", "id", F.lit(turn)))
        split = (member.groupBy("key").agg(F.min("own").alias("least"), F.max("own").alias("most"), drawn.alias("drawn"))
                 .where("least != most").select("key", F.col("drawn.id").alias("centre"), F.col("drawn.own").alias("main")))
        member = save(member.join(split, "key"), "split")
        if turn == TURNS or member.isEmpty():
            break
        links = links.union(compared(member.where("own != main")))
        groups = smallest_reachable(links)
        larger = member.select("key", "id")

    sizes = member.groupBy("key", "own").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "own"))["own"].alias("main"))
    member = save(member.drop("main").join(main, "key"), "members")
    outside = member.where("own != main").select(F.col("key").alias("k"), F.col("id").alias("a"), F.col("own").alias("own_a"))
    others = member.select("key", F.col("id").alias("b"), F.col("own").alias("own_b"))
    rest = save(outside.join(side("a"), "a")
                .join(others.join(side("b"), "b"), (F.col("k") == F.col("key")) & (F.col("own_a") != F.col("own_b")) & near)
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")
    if not rest.isEmpty():
        groups = smallest_reachable(links.union(_confirmed(docs, rest, words, percent)))

    named_by = (first.join(groups, "id", "left")
                .select("digest", F.coalesce("component", "id").alias("component")))
    return (signed.select("doc_id", "n_shingles", "digest").join(named_by, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _place(number: str) -> F.Column:
    """An id's bit in a sieve.  Ids are hashed, as many may end in the same bits."""
    return F.pmod(F.xxhash64(F.col(number).cast("long")), F.lit(SIEVE_BITS))


def _sieve(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the place of every one of ``ids`` is set."""
    rows = (ids.select(_place("id").alias("place")).groupBy(F.shiftright("place", 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas())
    sieve = np.zeros(SIEVE_BITS // 64, np.int64)
    sieve[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return sieve.view(np.uint64)


def _confirmed(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose whole shingle sets reach the threshold.

    Only texts that a sieve of the pairs' ids lets through are cut into
    shingles; the joins drop the few that pass by chance.  So whole texts are
    never shuffled.
    """
    sieve = _sieve(pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    with few_rows_at_once(docs.sparkSession):
        sets = save(docs.where("doc_id is not null").select("doc_id", "text", _place("doc_id")).mapInArrow(
            partial(_sets, words=words, sieve=sieve), "id long, shingles array<long>"), "shingles")
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return save(pairs.join(side("a"), "a").join(side("b"), "b")
                .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both))
                .select("a", "b"), "confirmed")
