"""Conversations as rows ``conv_id, turn, role, text``, one conversation after another.

A conversation becomes one row of a result, as a document does, so one task
reads all its turns.  Conversations stream through that task; it holds one at a
time besides the rows of the current batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BATCH = 200


def _rows(batches: Iterable[pa.RecordBatch]):
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, BATCH).columns))


def map_conversations(turns: DataFrame, describe: Callable, columns: str) -> DataFrame:
    """One row per conversation: its ``conv_id`` and what ``describe`` returns
    for its rows, a tuple of the ``columns``.

    ``turns`` starts with ``conv_id``.  Rows come by ``turn``, nulls first; rows
    of the same turn by their other columns, so that reruns agree.
    """
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns).fields])
    types = to_arrow_schema(schema)

    def work(batches):
        found = ((key, *describe([r[1:] for r in rows])) for key, rows in groupby(_rows(batches), itemgetter(0)))
        while some := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types.types)], schema=types)

    return turns.repartition("conv_id").sortWithinPartitions(*turns.columns).mapInArrow(work, schema)
