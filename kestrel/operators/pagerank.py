"""Tolerance-driven PageRank that propagates rank changes, not ranks.

Every vertex starts with ``rank = delta = reset`` (0.15).  In each step a vertex
whose delta exceeds ``tol`` sends ``delta / out_degree`` along each out-edge; a
receiver's new delta is ``(1 - reset) * sum(received)`` and is added to its rank;
everyone else's delta becomes 0.  The loop stops when nothing is sent.  Edge
attributes are ignored; parallel edges and self-loops count.

Execution plan, chosen so that each step touches only the active vertices:

* parallel edges are collapsed once into ``(src, dst, n)``; the edge table is
  hash-partitioned by ``(src, salt)`` and checkpointed once to the reliable
  checkpoint folder, so steps re-read it without re-parsing or reshuffling it.
  A source gets one ``salt`` bucket for every 100,000 distinct targets, so no
  task holds a third of the graph;
* per step, the active deltas (one row per vertex) are joined to that table,
  messages are summed per receiver with a map-side combine, and the step's
  deltas are written as a table in the shared checkpoint folder, which cuts
  the lineage and survives lost executors;
* ranks are ``reset`` plus the sum of every delta a vertex received, computed
  once at the end from the written steps, which are then deleted.
"""

from __future__ import annotations

import logging
import math
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.session import remove_folder, scratch_path

log = logging.getLogger(__name__)


STEP_SCHEMA = "id bigint, delta double, out_degree bigint, salts int"
# Distinct targets of a source per salt bucket.
BUCKET_TARGETS = 100_000


@contextmanager
def adaptive_paused(spark: SparkSession):
    """Run a block with adaptive query execution off, then restore the setting."""
    key = "spark.sql.adaptive.enabled"
    saved = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if saved is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, saved)


class PageRankDidNotConverge(RuntimeError):
    """Raised instead of returning partial ranks when ``max_steps`` is reached."""


def _prepared_edges(edges: DataFrame, partitions: int,
                    bucket_targets: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Weighted, salted edges partitioned by ``(src, salt)``, and the sender table.

    Each edge also carries its target's out-degree and salt count, so the deltas
    a step produces already know how to fan out in the next step.
    """
    pairs = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    senders = (pairs.groupBy(F.col("src").alias("id"))
               .agg(F.sum("n").alias("out_degree"),
                    F.ceil(F.count(F.lit(1)) / F.lit(bucket_targets)).cast("int").alias("salts"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    target_info = senders.select(F.col("id").alias("_tid"), F.col("out_degree").alias("dst_out"),
                                 F.col("salts").alias("dst_salts"))
    with_target = pairs.join(target_info, F.col("dst") == F.col("_tid"), "left").drop("_tid")
    layout = (with_target.join(senders.select(F.col("id").alias("src"), "salts"), "src")
              .withColumn("salt", F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int"))
              .select("src", "salt", "dst", "n", "dst_out", "dst_salts")
              .repartition(partitions, "src", "salt"))
    # A reliable checkpoint keeps the hash partitioning, so a step that cannot
    # broadcast its deltas shuffles only the deltas, never the edges.  Adaptive
    # execution would report the checkpoint's partitioning as unknown, so it is
    # paused while the checkpoint is taken.
    with adaptive_paused(edges.sparkSession):
        salted = layout.checkpoint(eager=True)
    return salted, senders, pairs


def delta_pagerank(spark: SparkSession, vertices: DataFrame, edges: DataFrame,
                   tol: float = 0.001, reset: float = 0.15, max_steps: int = 500,
                   partitions: int | None = None,
                   bucket_targets: int = BUCKET_TARGETS) -> DataFrame:
    """Raw ranks ``(id, rank)`` for every vertex in ``vertices`` (column ``id``).

    ``edges`` has ``src`` and ``dst``; endpoints missing from ``vertices`` should
    be added by the caller.  Each step is one Spark job: its deltas are written
    as a table under the checkpoint folder (cutting the lineage), and an
    observation on that write counts the vertices still active, so the stop
    test needs no extra pass.  Raises :class:`PageRankDidNotConverge` after
    ``max_steps`` steps.
    """
    work = scratch_path(spark, "pagerank")
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted, senders, pairs = _prepared_edges(edges.select("src", "dst"), parts, bucket_targets)
    damping = 1.0 - reset
    active = (senders.where(F.lit(reset) > F.lit(tol))
              .select("id", F.lit(reset).alias("delta"), "out_degree", "salts"))
    step_paths: list[str] = []
    while True:
        if len(step_paths) >= max_steps:
            raise PageRankDidNotConverge(f"still sending after {max_steps} steps")
        share = active.select("id", (F.col("delta") / F.col("out_degree")).alias("share"),
                              F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
        on = (share["id"] == salted["src"]) & (share["salt"] == salted["salt"])
        messages = share.join(salted, on)
        received = messages.groupBy(F.col("dst").alias("id")).agg(
            (F.lit(damping) * F.sum(F.col("share") * F.col("n"))).alias("delta"),
            F.max("dst_out").alias("out_degree"), F.max("dst_salts").alias("salts"))
        still_active = (F.col("delta") > F.lit(tol)) & F.col("out_degree").isNotNull()
        progress = Observation(f"pagerank-step-{len(step_paths)}")
        observed = received.observe(
            progress, F.count(F.lit(1)).alias("received"),
            F.count_if(still_active).alias("active"))
        path = f"{work}/step={len(step_paths):05d}"
        observed.write.mode("overwrite").parquet(path)
        counts = progress.get
        if counts["received"] == 0:
            break
        step_paths.append(path)
        if counts["active"] == 0:
            break
        active = (spark.read.schema(STEP_SCHEMA).parquet(path)
                  .where(still_active))
    log.info("pagerank converged after %d steps", len(step_paths))
    ids = vertices.select("id")
    if step_paths:
        gained = (spark.read.schema("id bigint, delta double").parquet(*step_paths)
                  .groupBy("id").agg(F.sum("delta").alias("gained")))
        ranks = ids.join(gained, "id", "left").select(
            "id", (F.lit(reset) + F.coalesce("gained", F.lit(0.0))).alias("rank"))
    else:
        ranks = ids.select("id", F.lit(reset).alias("rank"))
    ranks.write.parquet(f"{work}/ranks")
    for cached in (senders, pairs):
        cached.unpersist()
    for path in step_paths:
        remove_folder(spark, path)
    return spark.read.schema(ranks.schema).parquet(f"{work}/ranks")


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Rescale so that the ranks sum to the number of vertices.

    The two totals are one aggregate row brought to the driver and applied as
    literals, so no join is needed.
    """
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    if not totals["n"] or not totals["s"] or math.isclose(totals["s"], 0.0):
        return ranks
    factor = totals["n"] / totals["s"]
    return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("rank"))
