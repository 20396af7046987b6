"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

A document is the set of its distinct shingles (runs of five words; a shorter document is one
shingle).  Two documents are linked if their sets' Jaccard similarity reaches a threshold, and
documents that links connect form one group.

1. Every document gets a digest of its set, and MinHash samples in bands.  Documents with one
   digest are copies and count as one from here on, so no pairs of copies are ever made.
2. Documents that agree on a band are candidates.  Each is tied to one member of its bucket
   only; what is connected this way forms a cluster that no link can leave.  The bands follow
   from the threshold: a pair right at it agrees on none with a probability of at most 5 in a
   million, and a more similar pair with less.
3. Within a cluster, odd sketches (parity bitmaps of the MinHash samples) are compared: the
   population count of two sketches' XOR estimates the similarity, and documents without a
   likely partner drop out.  The rest are compared on their full sets.  A large cluster is
   dealt out in tiles of bounded size, and a tile reports a spanning forest of its links,
   not all of them.

Defined cases: a document without words (null, empty or blank text) has no set and is linked
with nothing; rows that repeat an id are separate documents under that id; other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.shared_arrays import look_up, store_rows
from kestrel.llm.wordhash import SPACED, combine, gram_hashes, hash_words, mix, text_slices
from kestrel.operators.components import connected_components
from kestrel.session import scratch_path

SHINGLE_WORDS = 5
SAMPLES = 256
#: Highest probability that a pair at the threshold agrees on no band.
MISSED = 5e-6
SKETCH_BITS = 1024
#: Size of a tile's side, in shingles; each document also counts as ``DOCUMENT_COST``.
TILE_SHINGLES, DOCUMENT_COST = 250_000, 256

_SEEDS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_TIMES, _PLUS = _SEEDS[:SAMPLES, None] | np.uint64(1), _SEEDS[SAMPLES:, None]


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands of how many samples find pairs at a threshold; the longest bands that do."""

    def bands(rows: int) -> int:
        agree = min((percent / 100) ** rows, 1 - 1e-9)
        return math.ceil(math.log(MISSED) / math.log1p(-agree))

    if not 5 <= percent <= 100:
        raise ValueError(f"percent must be from 5 to 100, not {percent}")
    rows = 1
    while bands(rows + 1) * (rows + 1) <= SAMPLES:
        rows += 1
    return bands(rows), rows


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without words."""
    for part in text_slices(column):
        words, bounds = hash_words(part, SPACED)
        grams = gram_hashes(words, SHINGLE_WORDS)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(grams[start:end - SHINGLE_WORDS + 1])
            else:
                yield combine(words[start:end, None]) if end > start else words[:0]


def set_digest(shingles: np.ndarray) -> int:
    """A signed 64-bit digest that equal sets share."""
    folded = np.array([[np.bitwise_xor.reduce(mix(shingles))], [shingles.sum()], [len(shingles)]], np.uint64)
    return int(combine(folded).view(np.int64)[0])


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each sample's hash function over a non-empty set."""
    least = np.full(SAMPLES, np.uint64(2**64 - 1))
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (_TIMES * shingles[None, i:i + 4096] + _PLUS).min(axis=1))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of how many samples fall on each bit of a bitmap."""
    place = mix(samples + np.arange(1, SAMPLES + 1, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(place.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch's document to others, from the bits that differ."""
    differ = np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)
    share = np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(share)


def sketch_margin(percent: int) -> float:
    """How far under a threshold an estimate may lie: five standard deviations of a pair right at it.

    Both the samples and the bits they fall on vary; their variances are added.
    """
    apart = 1 - percent / 100
    even = math.exp(-4 * SAMPLES * apart / SKETCH_BITS)  # 1 - 2 * the share of bits that differ
    bits = SKETCH_BITS * (1 - even**2) / 4 / (2 * SAMPLES * even) ** 2
    return 5 * math.sqrt(apart * (1 - apart) / SAMPLES + bits)


def _signer(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    n_bands, band_rows = band_shape(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task gives the bands of copies once
        for batch in batches:
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    bands.append(None)
                    continue
                digests.append(set_digest(shingles))
                if digests[-1] in seen:
                    bands.append(None)
                    continue
                seen.add(digests[-1])
                samples = min_hashes(shingles)[:n_bands * band_rows].reshape(n_bands, band_rows)
                bands.append((combine(samples.T) + np.arange(n_bands, dtype=np.uint64)).view(np.int64))
            yield pa.record_batch({
                "row": batch.column("row"), "key": batch.column("key"), "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return sign


def _forest(digests: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among the documents of one tile."""
    least = percent / 100 - sketch_margin(percent)
    sketches = np.stack([odd_sketch(min_hashes(x)) for x in sets])
    likely = np.zeros(len(sets), bool)
    for i in range(len(sets) - 1):
        near = estimated_similarity(sketches[i], sketches[i + 1:]) >= least
        likely[i] |= near.any()
        likely[i + 1:] |= near
    kept = np.flatnonzero(likely)
    if not len(kept):
        return []
    sizes = np.array([len(sets[i]) for i in kept])
    owner = np.repeat(np.arange(len(kept)), sizes)
    _, shingle, held_by = np.unique(np.concatenate([sets[i] for i in kept]),
                                    return_inverse=True, return_counts=True)
    shared = held_by[shingle] > 1  # the others are in no intersection
    owner, shingle = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
    common = np.zeros((len(kept), len(kept)), np.float32)
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
        part = slice(*np.searchsorted(shingle, [first, first + 4096]))
        holds = np.zeros((len(kept), 4096), np.float32)
        holds[owner[part], shingle[part] - first] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    forest, unseen = [], np.ones(len(kept), bool)
    for root in range(len(kept)):
        if not unseen[root]:
            continue
        unseen[root], reached = False, [root]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & unseen)
            unseen[new] = False
            forest += [(int(digests[kept[at]]), int(digests[kept[j]])) for j in new.tolist()]
            reached += new.tolist()
    return forest


def near_duplicate_groups(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent similar.

    Returns, for every row, its id, ``n_shingles``, ``component_id`` (the smallest id in its
    group) and ``kept`` (true for the row with that id).
    """
    spark = docs.sparkSession
    # Ids may be missing or repeat, so a document is found again by its id and text.
    rows = docs.select(F.col(doc_id).alias("row"), F.col(text).alias("text")) \
        .withColumn("key", F.xxhash64("row", "text"))
    id_type = rows.schema["row"].dataType.simpleString()
    path = scratch_path(spark, "signatures")
    rows.mapInArrow(_signer(percent), f"row {id_type}, key long, n_shingles long, digest long, bands array<long>") \
        .write.parquet(path)
    signed = spark.read.parquet(path)

    # Candidate clusters: each set is tied to the smallest one in each of its buckets.
    clusters = connected_components(_bucket_ties(signed))

    links = _confirmed_links(rows, clusters, signed, percent)
    groups = connected_components(links)

    sets = signed.groupBy("digest").agg(F.min("row").alias("first")).where("digest IS NOT NULL") \
        .join(groups.withColumnRenamed("node", "digest"), "digest", "left") \
        .select("digest", "first", F.coalesce("component", "digest").alias("component"))
    firsts = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    found = sets.join(firsts, "component").select("digest", "component_id")
    return signed.select("row", "n_shingles", "digest").join(found, "digest", "left").select(
        F.col("row").alias(doc_id), "n_shingles",
        F.coalesce("component_id", "row").alias("component_id"),
        F.coalesce(F.col("row") == F.coalesce("component_id", "row"), F.lit(False)).alias("kept"))


def _bucket_ties(signed: DataFrame) -> DataFrame:
    """Digests ``(a, b)`` that agree on a band, where ``b`` is the smallest that has it.

    Hardly any band is in two sets.  Those that are get stored, and the others are left out where
    the bands are read, so that bands are shuffled once.
    """
    banded = signed.where("bands IS NOT NULL").select("digest", "bands")
    buckets = banded.select("digest", F.explode("bands").alias("band")).groupBy("band") \
        .agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least < most")
    folder, bits = store_rows(buckets, "band", "least", "most")

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands")
            digest = np.repeat(batch.column("digest").to_numpy(), bands.value_lengths().to_numpy())
            least, most = look_up(folder, bits, bands.flatten().to_numpy().view(np.uint64), "band", "least", "most")
            tied = (least < most) & (digest != least)
            yield pa.record_batch({"a": digest[tied], "b": least[tied]})

    return banded.mapInArrow(tie, "a long, b long").distinct()


def _confirmed_links(rows: DataFrame, clusters: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between digests of one cluster, enough to connect all that are linked."""
    # One key stands for each set.  Its place in the tiling is stored as an array sorted by key,
    # so the texts can be picked out where they are read.
    members = signed.where("digest IS NOT NULL").groupBy("digest") \
        .agg(F.min(F.struct("key", "n_shingles")).alias("one")) \
        .join(clusters.withColumnRenamed("node", "digest"), "digest") \
        .select("digest", "component", "one.key", "one.n_shingles")
    sides = members.groupBy("component").agg(
        F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_COST) / TILE_SHINGLES).alias("sides"))
    placed = members.join(sides, "component").select("key", "digest", "component", "sides")
    folder, bits = store_rows(placed, "key", "digest", "component", "sides")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # rows that agree in id and text have one key; a task sends one of them
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            digest, component, sides = look_up(folder, bits, keys, "key", "digest", "component", "sides")
            hit = np.flatnonzero(sides)
            hit = hit[np.unique(digest[hit], return_index=True)[1]]
            hit = hit[np.array([x not in sent for x in digest[hit].tolist()], bool)]
            sent.update(digest[hit].tolist())
            for i in range(0, len(hit), 512):
                some = hit[i:i + 512]
                sets = list(shingle_sets(batch.column("text").take(pa.array(some))))
                yield pa.record_batch({
                    "digest": digest[some], "component": component[some], "sides": sides[some],
                    "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> Iterator[pa.RecordBatch]:
            if len(held) > 1:
                digests = np.array(list(held))
                forest = _forest(digests, [np.frombuffer(x, np.uint64) for x in held.values()], percent)
                if forest:
                    a, b = zip(*forest)
                    yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

        held: dict[int, bytes] = {}
        tile = None
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("component", "tile", "digest", "shingles"))
            for component, number, digest, shingles in zip(*columns):
                if (component, number) != tile:
                    yield from finish()
                    held, tile = {}, (component, number)
                held[digest] = shingles
        yield from finish()

    # A cluster's documents are dealt to its sides; tile (i, j) compares side i with side j.
    side = F.pmod(F.xxhash64("digest"), "sides")
    low, high = F.least("side", "other"), F.greatest("side", "other")
    tiles = (
        rows.select("text", "key")
        .mapInArrow(pick, "digest long, component long, sides long, shingles binary")
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
        .select("component", "digest", "shingles", (high * (high + 1) / 2 + low).cast("long").alias("tile")))
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (tiles.repartitionById(count, F.pmod(F.xxhash64("component") + F.col("tile"), F.lit(count)).cast("int"))
            .sortWithinPartitions("component", "tile")
            .mapInArrow(compare, "a long, b long"))
