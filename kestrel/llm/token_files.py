"""Token files: a tokenised corpus as Parquet, in document order, for selective reads.

Each row holds one document's ids as a list column.  The files use dictionary encoding, with
delta encoding where a dictionary grows too large, row groups of a set size and small pages with
a page index.  A reader that wants a few documents or only their lengths skips everything else:
filters on ``doc_id`` reach the page index, and columns are stored apart.

Documents are ordered by id over all files (equal ids by a hash of their text).  ``position`` is
where a document's ids begin within its ``part``; parts follow each other in the order of ids.

Defined cases: null and empty texts hold only the end id; null ids come first; repeated rows stay
repeated documents; an empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tokenizer import encoder
from kestrel.llm.wordhash import text_slices

ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 128 << 10


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``doc_id, text`` with the tokenizer file and write the ids under ``path``.

    ``end_id`` closes every document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                ids, bounds = encoder(tokenizer).encode(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, len(texts)),
                    "part": np.full(len(texts), part, np.int32), "position": position + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))})
                position += len(ids)
                at += len(texts)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text")
     .repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, part int, position long, n_tokens long, ids array<int>")
     .write
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "v2")  # delta encoding after the dictionary
     .option("compression", "zstd")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids of all documents before each."""
    stored = spark.read.parquet(path)
    # One row per part, so a single task orders them.
    before = stored.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return stored.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids")


def id_checksums(documents: DataFrame, ids: str = "ids") -> DataFrame:
    """Replace the list column ``ids`` by ``ids_crc32``, the crc32 of the ids as 32-bit integers."""
    rest = [c for c in documents.columns if c != ids]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            flat = lists.values.to_numpy().astype("<u4", copy=False)
            bounds = lists.offsets.to_numpy().tolist()
            sums = [zlib.crc32(flat[a:b].data) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch({c: batch.column(c) for c in rest} | {"ids_crc32": pa.array(sums, pa.int64())})

    kinds = dict(documents.dtypes)
    return documents.mapInArrow(digest, ", ".join([*(f"`{c}` {kinds[c]}" for c in rest), "ids_crc32 long"]))
