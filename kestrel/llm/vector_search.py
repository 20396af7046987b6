"""Exact top-k search: tiled matrix products, partial selection per tile, tree merging.

Queries and candidates are dealt to the two sides of a grid.  Each tile multiplies one block of
queries with one block of candidates and keeps every query's best ``k``; further rounds merge
the lists of up to 64 tiles at a time.  Tiles have a bounded size, so more vectors mean more
tiles, never larger tasks.

Vectors are integers; products are exact.  Inner products must fit in 64 bits.

Defined cases: null vectors and vectors with null or non-finite components take no part; a
shorter vector counts as padded with zeros; equal scores go to the smaller id; rows that share
a query's id are not among its results, but candidates that share an id are all listed; query
rows that agree in id and vector count once, and of query rows that share an id but not the
vector, the one with the smallest vector asks; with no candidates there are no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK, COLUMNS = 1024, 32768, 4096
MERGED = 64


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null unless all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def padded_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, padded with zeros."""
    lengths = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ``ids`` ascend, so ties go to earlier places."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        return np.append(above, np.flatnonzero(scores == least)[:k - len(above)])
    return np.arange(len(scores))


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both inputs have ``id`` (long) and ``vector`` (array of long).  Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``.
    """
    queries, candidates = (x.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL")
                           for x in (queries, candidates))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    rows, columns = (max(1, -(-x.count() // size))
                     for x, size in ((queries, QUERY_BLOCK), (candidates, CANDIDATE_BLOCK)))

    def dealt(vectors: DataFrame, own: int, others: int) -> DataFrame:
        """Each vector once for every block of the other side."""
        return (vectors.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own)))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    left = dealt(queries, rows, columns).select(
        (F.col("own") * columns + F.col("other")).alias("tile"), "id", "vector", F.lit(True).alias("asks"))
    right = dealt(candidates, columns, rows).select(
        (F.col("other") * columns + F.col("own")).alias("tile"), "id", "vector", F.lit(False).alias("asks"))

    def multiply(tile: pa.Table) -> pa.Table:
        asked, held = tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"]))
        found: list[tuple[np.ndarray, ...]] = []
        if asked.num_rows and held.num_rows:
            held = held.sort_by("id")
            width = max(max(x["vector"].combine_chunks().value_lengths().to_pylist()) for x in (asked, held))
            q, c = (padded_matrix(x["vector"].combine_chunks(), width) for x in (asked, held))
            ids, own = held["id"].to_numpy(), asked["id"].to_numpy()
            largest = int(np.abs(q).max(initial=0)) * int(np.abs(c).max(initial=0)) * max(width, 1)
            if largest < 2**53:  # doubles hold such sums exactly and multiply much faster
                q, c = q.astype(np.float64), c.astype(np.float64)
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
            for at in range(0, len(ids), COLUMNS):
                scores, part = (q @ c[at:at + COLUMNS].T).astype(np.int64), ids[at:at + COLUMNS]
                for i, query in enumerate(own):
                    other = part != query
                    near = _best(scores[i][other], part[other], k)
                    s = np.append(best[i][0], scores[i][other][near])
                    v = np.append(best[i][1], part[other][near])
                    order = np.lexsort((v, -s))[:k]
                    best[i] = s[order], v[order]
            node = asked["tile"][0].as_py() % columns
            found = [(np.full(len(s), query), np.full(len(s), node), v, s) for query, (s, v) in zip(own, best)]
        joined = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("query_id", "node", "id", "score"), (x.astype(np.int64) for x in joined))))

    lists = (left.unionByName(right).groupBy("tile")
             .applyInArrow(multiply, "query_id long, node long, id long, score long"))
    while True:
        columns = -(-columns // MERGED)
        order = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "id")
        lists = (lists.withColumn("node", F.floor(F.col("node") / MERGED))
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        if columns == 1:
            return lists.select("query_id", "rank", "id", "score")
        lists = lists.drop("rank")
