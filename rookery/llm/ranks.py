"""Row numbers without gaps over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.pagerank import save


def numbered(df: DataFrame, order: list, name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... in the order of the columns ``order``.

    Rows are dealt out by range and sorted within each partition, so equal
    leading values spread over many tasks as long as a later column differs.
    The sorted rows are written once, which fixes the partition of each row;
    what precedes a partition is then a prefix sum over one count per
    partition, the only table that is broadcast.
    """
    placed = save(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("__at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned("__at", 33)
    sizes = {r["p"]: r["n"] for r in placed.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect()}
    before, total = [], 0
    for p in sorted(sizes):
        before.append((p, total))
        total += sizes[p]
    starts = df.sparkSession.createDataFrame(before or [(0, 0)], "__part long, __start long")
    return (placed.withColumn("__part", part.cast("long")).join(F.broadcast(starts), "__part")
            .withColumn(name, F.col("__start") + F.col("__at").bitwiseAND((1 << 33) - 1))
            .drop("__part", "__start", "__at"))
