"""Benchmark decontamination: find passages of benchmark items in training documents.

A span is ten consecutive words of an item, or the whole of a shorter item.  Winnowing finds
documents that may hold one: of every six consecutive 5-grams the one with the smallest hash is
a fingerprint, on both sides, so two texts that share ten words always share a fingerprint.
Equal fingerprints are then extended to the spans around them, which must match in full.

Documents are fingerprinted where they are read.  A bitmap of fixed size (4 MB) of the items'
fingerprints drops most of the others on the spot; the joins decide about the rest, so a large
benchmark only makes the bitmap less useful, not the result.

Words are runs of letters, digits and non-ASCII characters, with ``A-Z`` in lower case.

Defined cases: null texts have no words; items without words match nothing; an item without an id
marks words but isn't listed; rows that repeat an item id count as one item; rows that repeat a
document id are judged one by one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.wordhash import ALPHANUMERIC, gram_hashes, hash_words, text_slices
from kestrel.session import scratch_path

SPAN, GRAM = 10, 5
BITMAP_BITS = 25
HITS = "array<struct<print:long,start:int,length:int,span:long>>"
_HIT = pa.list_(pa.struct([("print", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("span", pa.int64())]))


def _fingerprints(words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of all grams for spans of ``length`` words, and which of them winnowing keeps.

    ``ends`` gives for each word where its text ends.
    """
    gram = GRAM if length == SPAN else length
    hashes = gram_hashes(words, gram)
    window = length - gram + 1
    spans = max(0, len(words) - length + 1)
    whole = np.arange(spans) + length <= ends[:spans]
    least = hashes[:spans].copy()
    for i in range(1, window):
        np.minimum(least, hashes[i:i + spans], out=least)
    kept = np.zeros(len(hashes), bool)
    for i in range(window):
        kept[i:i + spans] |= whole & (hashes[i:i + spans] == least)
    return hashes, kept, gram


def _hits(column: pa.Array, lengths: list[int], bitmap: np.ndarray | None) -> tuple[np.ndarray, pa.Array]:
    """Word count of each text, and its fingerprints with the spans around each.

    With a bitmap only fingerprints on it are returned; without one, a text is an item, whose
    spans all have the length that its word count allows.
    """
    words, bounds = hash_words(column, ALPHANUMERIC)
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(column)), counts)
    begins, ends = bounds[:-1][row], bounds[1:][row]
    found = []
    for length in lengths:
        hashes, kept, gram = _fingerprints(words, ends, length)
        if bitmap is None:
            kept &= np.minimum(counts, SPAN)[row[:len(kept)]] == length
        else:
            slot = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
            kept &= (bitmap[slot >> 3] >> (slot & 7) & 1).astype(bool)
        at = np.flatnonzero(kept)
        spans = gram_hashes(words, length)
        for back in range(length - gram + 1):
            start = at - back
            fits = (start >= begins[at]) & (start + length <= ends[at])
            start, near = start[fits], at[fits]
            found.append((row[near], hashes[near].view(np.int64), start - begins[near],
                          np.full(len(near), length), spans[start].view(np.int64)))
    rows, *values = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 5
    order = np.argsort(rows, kind="stable")
    values = [pa.array(x[order].astype(t)) for x, t in zip(values, (np.int64, np.int32, np.int32, np.int64))]
    offsets = np.searchsorted(rows[order], np.arange(len(column) + 1)).astype(np.int32)
    return counts, pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, fields=list(_HIT.value_type)))


def _marked(texts: DataFrame, key: str, lengths: list[int], bitmap: np.ndarray | None) -> DataFrame:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text")):
                counts, hits = _hits(part, lengths, bitmap)
                yield pa.record_batch({"key": batch.column("key").slice(at, len(part)), "n_words": counts, "hits": hits})
                at += len(part)

    rows = texts.select(F.col(key).alias("key"), "text")
    return rows.mapInArrow(mark, f"key {dict(rows.dtypes)['key']}, n_words long, hits {HITS}")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                            least_words: int = 1) -> DataFrame:
    """Judge every document against ``benchmark`` (``item_id, text``).

    Items of fewer than ``least_words`` words (at most ten) are not looked for.

    Returns the id, ``n_words``, ``n_hit`` (words inside a span of some item), ``items`` (ids of
    the items with such spans, as sorted strings), and ``contaminated``.
    """
    spark = docs.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    items = saved(_marked(benchmark, "item_id", list(range(least_words, SPAN + 1)), None)
                  .select(F.col("key").cast("string").alias("item"), F.explode("hits").alias("hit"))
                  .select("item", "hit.*"), "benchmark-spans")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    slot = F.shiftrightunsigned("print", 64 - BITMAP_BITS)
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for bucket in (items.groupBy(F.shiftright(slot, 15).alias("at"))
                   .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits")).toLocalIterator()):
        bitmap[bucket["at"] * 4096:][:4096] = np.frombuffer(bucket.bits, np.uint8)

    marked = saved(_marked(docs, doc_id, lengths, bitmap).withColumn("place", F.monotonically_increasing_id()),
                   "document-prints")
    near = (marked.select("place", F.explode("hits").alias("hit")).select("place", "hit.*")
            .join(items.select("print").distinct(), "print", "left_semi")
            .select("place", "start", "length", "span"))
    matched = saved(near.join(items.select("span", "item").distinct(), "span")
                    .select("place", "start", "length", "item").distinct(), "matches")

    # Words under several spans count once: each span adds what lies beyond the earlier ones.
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("place").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    words = (matched.select("place", "start", "length").distinct()
             .withColumn("new", F.greatest(F.lit(0), end - F.greatest(
                 "start", F.coalesce(F.max(end).over(earlier), F.lit(0)))))
             .groupBy("place").agg(F.sum("new").alias("n_hit")))
    named = matched.groupBy("place").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        marked.select("place", F.col("key").alias(doc_id), "n_words")
        .join(words.join(named, "place"), "place", "left")
        .select(doc_id, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                F.col("n_hit").isNotNull().alias("contaminated")))
