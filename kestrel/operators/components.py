"""Connected components of very large graphs, by contraction towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction, repeats and
    self-loops don't matter, and edges with a null end are ignored.  Returns ``node`` and
    ``component`` for every node on an edge.

    Each round links every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until each component is a star.  That takes a number of
    rounds that grows with the logarithm of the node count, not with path lengths.  A round
    only takes minima per node and joins them back, so a node with very many edges is combined
    before the shuffle and split in the join.  Rounds are cut apart by tables in the
    checkpoint folder.
    """
    spark = edges.sparkSession

    def saved(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "components")
        frame.write.parquet(path)
        frame = spark.read.parquet(path)
        return frame, tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def linked(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link each node's larger (or smaller) neighbours to its smallest neighbour."""
        seen = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = seen.groupBy("a").agg(F.min("b").alias("least"))
        least = least.withColumn("least", F.least("a", "least"))
        # Dealt out anew, the minima reach the join by a shuffle of its own.  Only then can adaptive
        # execution split the edges of a node that has very many.
        moved = seen.join(least.hint("rebalance"), "a")
        if larger:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .unionByName(least.select("a", F.col("least").alias("b"))))
        return moved.where(F.col("a") != F.col("b")).distinct()

    # Every edge runs from its larger to its smaller end.
    ends, state = saved(edges.where("a IS NOT NULL AND b IS NOT NULL")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    stars = ends.where("a <> b")
    while True:
        stars, after = saved(linked(linked(stars, larger=True), larger=False))
        if after == state:
            break
        state = after
    return (ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            .join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
