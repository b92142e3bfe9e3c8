"""Hand whole texts to Python in batches of few rows.

Each running task holds a batch twice, in Spark and in Python, and both keep
the memory of their largest batch for later tasks.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_AT_ONCE = 500


@contextmanager
def few_rows_at_once(spark: SparkSession):
    """Whole texts written or collected inside go to Python in batches of
    ROWS_AT_ONCE rows at most."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    rows = int(usual)
    spark.conf.set(setting, str(min(rows, ROWS_AT_ONCE) if rows > 0 else ROWS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def small(rows):
    """Slices of a batch or array, so that few texts are held as Python objects."""
    for start in range(0, len(rows), ROWS_AT_ONCE):
        yield rows.slice(start, ROWS_AT_ONCE)
