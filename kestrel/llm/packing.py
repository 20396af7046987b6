"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces, the first of which may be shorter.
Packing then only needs to know how many pieces there are of each length: best-fit decreasing
runs over that histogram, whose size is bounded by the sequence length whatever the size of the
corpus.  It yields slots, each a range of ranks within one length.  Pieces are numbered within
their length and take the slot that holds their number.

Defined cases: null and empty texts hold only the end id and are packed as such; rows that repeat
an id are packed as separate documents; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tokenizer import encoder
from kestrel.llm.wordhash import text_slices
from kestrel.session import scratch_path

SLOT = "length long, first long, last long, each long, sequence long, place long"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Returns slots ``(length, first, last, each, sequence, place)``: the pieces of that length
    numbered ``first`` to ``last`` go to sequences from ``sequence`` on, ``each`` of them to a
    sequence, side by side from ``place``.
    """
    slots = []
    open_room: list[int] = []  # the rooms left in some sequence, in order
    with_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)
    sequences = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if not with_room[room]:
                insort(open_room, room)
            with_room[room].append((first, many))

    for length in sorted(counts, reverse=True):
        done, count = 0, counts[length]
        while done < count:
            at = bisect_left(open_room, length)
            if at < len(open_room):
                room = open_room[at]
                first, many = with_room[room].pop()
                if not with_room[room]:
                    open_room.pop(at)
            else:
                room, first = capacity, sequences
                many = -(-(count - done) // (capacity // length))
                sequences += many
            # The tightest sequence is filled up before the next one is begun.
            each = room // length
            full = min(many, (count - done) // each)
            if full:
                slots.append((length, done, done + full * each - 1, each, first, capacity - room))
                leave(room - each * length, first, full)
                done += full * each
            rest = count - done
            if full < many and rest:
                slots.append((length, done, count - 1, rest, first + full, capacity - room))
                leave(room - rest * length, first + full, 1)
                full, done = full + 1, count
            leave(room, first + full, many - full)
    return slots


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` and a number for each piece within its
    ``length`` and ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                ids, bounds = encoder(tokenizer).encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                rows = []
                for doc, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    cuts = [begin, *range(begin + ((end - begin - 1) % capacity) + 1, end + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((at + doc, piece, a - begin, b - a, zlib.crc32(ids[a:b].data), numbers[b - a]))
                        numbers[b - a] += 1
                row, *values = map(list, zip(*rows))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(values[0], pa.int32()),
                    "start": values[1], "length": values[2], "ids_crc32": values[3],
                    "part": np.full(len(row), part, np.int32), "number": values[4]})
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long, "
             "part int, number long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Assign every piece of every document a ``sequence_id`` and an ``offset`` in it.

    The pieces of a sequence lie side by side from offset 0.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    cut_documents(docs, tokenizer, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)

    # Rank within length: the number within the task plus the pieces of earlier tasks.
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("length").orderBy("part")
    before = by_task.select("length", "part", (F.sum("count").over(earlier) - F.col("count")).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("number"))

    counts = {r.length: r["count"] for r in by_task.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    slots = spark.createDataFrame(plan_slots(counts, capacity), SLOT)
    taken = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(slots), (ranked.length == slots.length) & F.col("rank").between(
            F.col("first"), F.col("last")))
        .select("doc_id", "piece", "start", ranked.length, "ids_crc32",
                (F.col("sequence") + F.floor(taken / F.col("each"))).alias("sequence_id"),
                (F.col("place") + taken % F.col("each") * ranked.length).alias("offset")))
