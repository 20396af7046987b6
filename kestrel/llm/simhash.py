"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has a bit set if more than half of its shingles' hashes have it set, so
similar documents differ in few of the 64 bits.  Fingerprints that differ in at most ``distance``
bits are linked, and what links connect forms one group.

Fingerprints are cut into segments.  If two of them differ in few bits, then they agree, or almost
agree, on some segment.  Each distinct fingerprint therefore enters a table under the value of each
segment, and asks there for all values in a small Hamming ball around its own.  Of two values that
differ, only the one without the highest differing bit asks, so no pair is found from both sides.
All that meets in a table is compared in full.  Nothing is left out by this search.

More fingerprints get fewer and longer segments, which keeps the tables' entries short.  An entry
that many distinct fingerprints share is dealt out in tiles of bounded size.  Tasks report how
their links connect fingerprints, not every pair.

Defined cases: a document without words (null, empty or blank text) has fingerprint zero, which is
linked like any other; rows that repeat an id are separate documents under that id; a group whose
rows have no id has none either; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.wordhash import SLICE_BYTES, SPACED, text_buffer
from kestrel.operators.components import connected_components
from kestrel.session import scratch_path

BITS = 64
SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints on one side of a tile.
TILE = 2048
#: Pairs compared at a time.
COMPARED = 1 << 20


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of every run of four words joined by spaces, a bounded part of the text at a time.

    A text of fewer words is one run; without words there is none.
    """
    digest, at, words = xxhash.xxh64_intdigest, 0, []
    seen = False
    while at < len(text):
        end = _SPACE.search(text, min(at + SLICE_BYTES, len(text)))  # never cut a word
        stop = end.start() if end else len(text)
        words += text[at:stop].translate(_LOWER).split()
        at = stop
        if len(words) >= SHINGLE_WORDS:
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.append(0, ends[:-1] + 1)
            bounds = zip(starts.tolist(), ends[SHINGLE_WORDS - 1:].tolist())
            yield np.array([digest(joined[a:b], SEED) for a, b in bounds], np.uint64)
            words, seen = words[1 - SHINGLE_WORDS:], True
    if words and not seen:
        yield np.array([digest(b" ".join(words), SEED)], np.uint64)


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = re.compile(rb"[\x09-\x0D ]")


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's shingles, repeats included."""
    total, ones = 0, np.zeros(BITS, np.int64)
    for hashes in shingle_hashes(text):
        total += len(hashes)
        for at in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id as ``row`` and its text's ``fingerprint`` as a signed 64-bit number."""
    rows = docs.select(F.col(doc_id).alias("row"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            prints = [fingerprint(data[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.record_batch({"row": batch.column("row"),
                                   "fingerprint": np.array(prints, np.uint64).view(np.int64)})

    return rows.mapInArrow(sign, f"row {rows.schema['row'].dataType.simpleString()}, fingerprint long")


def segment_plan(count: int, distance: int) -> list[tuple[int, int, int]]:
    """First bit, length and search radius of each segment for ``count`` fingerprints.

    If ``m`` segments each differed by more than their radius, the whole would differ by more than
    ``distance``: the first ``distance % m + 1`` have radius ``distance // m``, the others one less.
    Segments that would need a negative radius are not searched.
    """
    m = min(max(round(BITS / max(math.log2(max(count, 2)), 1)), 2), distance + 1, BITS)
    edges = [BITS * i // m for i in range(m + 1)]
    radius = [distance // m - (i > distance % m) for i in range(m)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radius) if r >= 0]


def table_keys(prints: np.ndarray, plan: list[tuple[int, int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Where fingerprints are held and where they ask: keys, places in ``prints``, and whether they ask."""
    everyone = np.arange(len(prints))
    for number, (first, length, radius) in enumerate(plan):
        value = (prints >> np.uint64(first)) & np.uint64((1 << length) - 1)
        seed = np.uint64(number + 1) * np.uint64(0x9E3779B97F4A7C15)
        yield value ^ seed, everyone, False
        for size in range(1, radius + 1):
            for flipped in combinations(range(length), size):
                highest = np.uint64(flipped[-1])
                asks = np.flatnonzero((value >> highest) & np.uint64(1) == 0)
                yield (value[asks] ^ np.uint64(sum(1 << i for i in flipped))) ^ seed, asks, True


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest one that the edges ``a - b`` connect it to."""
    root = np.arange(count)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            return root
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]


def _connections(keys: np.ndarray, asks: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    """Compare what meets under one key; rows are sorted by key, those held before those that ask."""
    ends = np.searchsorted(keys, keys, "right")
    held = np.flatnonzero(~asks)
    later = ends[held] - held - 1
    held, later = held[later > 0], later[later > 0]
    nodes, node = np.unique(prints, return_inverse=True)
    root = np.arange(len(nodes))
    total = np.cumsum(later)
    at = 0
    while at < len(held):
        done = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, done + COMPARED, "right")))
        left = np.repeat(held[at:stop], later[at:stop])
        right = left + 1 + np.arange(len(left)) - np.repeat(total[at:stop] - later[at:stop] - done, later[at:stop])
        near = np.bitwise_count(prints[left] ^ prints[right]) <= distance
        a, b = root[node[left[near]]], root[node[right[near]]]
        root = _roots(len(nodes), a, b)[root]
        at = stop
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[tied].view(np.int64), "b": nodes[root[tied]].view(np.int64)})


def linked_fingerprints(prints: DataFrame, count: int, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all of the distinct ``prints`` which links connect."""
    spark = prints.sparkSession
    plan = segment_plan(count, distance)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for keys, place, asks in table_keys(own, plan):
                yield pa.record_batch({"key": keys.view(np.int64), "fingerprint": own[place].view(np.int64),
                                       "asks": pa.array(np.full(len(keys), asks))})

    entries = prints.mapInArrow(enter, "key long, fingerprint long, asks boolean")
    # An entry with more than a tile's fingerprints is dealt to sides; tile (i, j) compares two of them.
    crowded = entries.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > TILE) \
        .select("key", F.ceil(F.col("rows") / TILE).cast("int").alias("sides"))
    sides = F.coalesce("sides", F.lit(1))
    side = F.pmod(F.xxhash64("fingerprint"), sides).cast("int")
    low, high = F.least(side, "other"), F.greatest(side, "other")
    tiles = (entries.join(crowded, "key", "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1)))
             .select("key", "fingerprint", "asks", (high * (high + 1) / 2 + low).cast("int").alias("tile")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            rows = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            key, tile = rows[0], rows[3]
            own = np.flatnonzero((key != key[-1]) | (tile != tile[-1]))
            cut = int(own[-1]) + 1 if len(own) else 0  # the last tile may go on in the next batch
            yield compared([x[:cut] for x in rows])
            rest = [x[cut:] for x in rows]
        if rest is not None:
            yield compared(rest)

    def compared(rows: list[np.ndarray]) -> pa.RecordBatch:
        key, prints, asks, tile = rows
        first = np.append(True, (key[1:] != key[:-1]) | (tile[1:] != tile[:-1]))[:len(key)]
        return _connections(np.cumsum(first), asks, prints.view(np.uint64), distance)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (tiles.repartition(partitions, "key", "tile").sortWithinPartitions("key", "tile", "asks")
            .select("key", "fingerprint", "asks", "tile").mapInArrow(compare, "a long, b long"))


def simhash_groups(docs: DataFrame, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, directly or in steps.

    Returns every row's id, its ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id in its group.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, doc_id, text).write.parquet(path)
    signed = spark.read.parquet(path)
    firsts = signed.groupBy("fingerprint").agg(F.min("row").alias("first"))
    path = scratch_path(spark, "distinct-fingerprints")
    firsts.write.parquet(path)
    firsts = spark.read.parquet(path)
    groups = connected_components(linked_fingerprints(firsts.select("fingerprint"), firsts.count(), distance))
    placed = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    found = placed.join(least, "component").select("fingerprint", "component_id")
    return signed.join(found, "fingerprint").select(
        F.col("row").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
