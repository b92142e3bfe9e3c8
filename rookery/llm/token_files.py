"""Flat binary token files with 64-bit document offsets.

A folder of token files holds, for each part ``<stem>``:

- ``<stem>.bin``: the token ids of its documents one after another, as
  little-endian unsigned integers of 16 bits, or 32 if the vocabulary needs it;
- ``<stem>.idx``: one 64-bit offset per document, counted in tokens, plus the end;
- ``<stem>.doc``: the 64-bit ``doc_id`` of each document.

Parts follow each other in ascending ``doc_id``.  The manifest table lists the
parts and where each starts in the whole sequence, so a trainer can map any
part into memory and find token ``n`` without reading the others.
"""

from __future__ import annotations

import uuid
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.encoding import encoder, in_blocks
from rookery.operators.pagerank import save

NO_ID = np.iinfo(np.int64).min


def _write(batches, folder: str, tokenizer: str, end_id: int):
    """Write one part.  Each attempt of a task uses its own stem, and only the
    attempt that Spark accepts gets its stem into the manifest."""
    store, root = fs.FileSystem.from_uri(folder)
    code = encoder(tokenizer)
    end = np.array(end_id, code.dtype).tobytes()
    part = TaskContext.get().partitionId()
    stem = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
    out, ids, ends, total = None, [], [0], 0
    for batch in batches:
        if out is None:
            store.create_dir(root)
            out = store.open_output_stream(f"{root}/{stem}.bin")
        for texts in in_blocks(batch.column(1).to_pylist()):
            for tokens in code.encode(texts):
                total += len(tokens) // code.dtype.itemsize + 1
                ends.append(total)
                out.write(tokens + end)
        ids.append(batch.column(0).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
    if out is None:
        return
    out.close()
    for kind, values in (("idx", ends), ("doc", np.concatenate(ids))):
        with store.open_output_stream(f"{root}/{stem}.{kind}") as f:
            f.write(np.asarray(values, "<i8").tobytes())
    yield pa.RecordBatch.from_pydict({"part": [part], "stem": [f"{folder}/{stem}"], "width": [code.dtype.itemsize],
                                      "n_docs": [len(ends) - 1], "n_tokens": [total]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs (doc_id, text)`` to ``folder`` and return the manifest:
    ``part, stem, width, n_docs, n_tokens, start``.

    ``folder`` must be one that all executors reach.  Every document ends with
    ``end_id``; a null text is written as an empty one.  Documents without
    ``doc_id`` come first.  An empty table gives an empty manifest.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = save(ordered.mapInArrow(
        partial(_write, folder=folder.rstrip("/"), tokenizer=tokenizer, end_id=end_id),
        "part long, stem string, width long, n_docs long, n_tokens long"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def _map(path: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped where the store is a mounted folder, else read."""
    store, at = fs.FileSystem.from_uri(path)
    source = pa.memory_map(at) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(at)
    with source:
        return np.frombuffer(source.read_buffer(), dtype)


def _read(batches):
    for batch in batches:
        for part in batch.to_pylist():
            tokens = _map(part["stem"] + ".bin", f"<u{part['width']}")
            offsets, ids = _map(part["stem"] + ".idx", "<i8"), _map(part["stem"] + ".doc", "<i8")
            for i in range(0, len(ids), 10_000):
                cuts = offsets[i:i + 10_001]
                crc = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(cuts, cuts[1:])]
                own = ids[i:i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(cuts[:-1] + part["start"]),
                     pa.array(np.diff(cuts)), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files:
    where its tokens start in the whole sequence, how many they are with the
    end id, and the checksum of the ids as 32-bit integers."""
    parts = max(1, manifest.count())
    return manifest.repartition(parts, "part").mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")
