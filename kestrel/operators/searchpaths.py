"""Frequent search paths: queries that many sessions contain in the same order.

Paths grow by one query at a time.  A path can only be frequent if it is without its first and
without its last query, so the next paths to count are put together from two frequent ones.  For
each session a path keeps only the place where it is first complete; what comes later in the
session can continue it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.sessions import session_starts, timed_searches
from kestrel.session import scratch_path


def _stored(frame: DataFrame) -> DataFrame:
    path = scratch_path(frame.sparkSession, "search-paths")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def session_steps(clean: DataFrame) -> tuple[DataFrame, int]:
    """The queries of every session with their place ``at``, and the number of sessions.

    Empty queries are left out, and a query that directly follows itself counts once.  Neighbours
    are compared within half hours of the clock and then between them, as sessions may be long.
    """
    lines = timed_searches(clean)
    starts = _stored(session_starts(lines.groupBy("user_id", "block").agg(
        F.min("time").alias("first"), F.min("second").alias("begin"), F.max("second").alias("end"))))
    named = lines.where("query <> ''").select("user_id", "block", F.struct("second", "line_id").alias("at"), "query")
    session = ["user_id", "session_start"]
    ends = named.groupBy("user_id", "block").agg(F.max_by("query", "at").alias("last")).join(starts, ["user_id", "block"])
    ends = ends.withColumn("previous", F.lag("last").over(Window.partitionBy(*session).orderBy("block"))).drop("last")
    before = F.lag("query").over(Window.partitionBy("user_id", "block").orderBy("at"))
    steps = (named.withColumn("before", before).join(ends, ["user_id", "block"])
             .where(~F.col("query").eqNullSafe(F.coalesce("before", "previous")))
             .select(F.struct(*session).alias("session"), "at", "query"))
    return _stored(steps), starts.select(*session).distinct().count()


def frequent_paths(clean: DataFrame, least: int = 2, one_in: int = 2000, shortest: int = 3) -> DataFrame:
    """Paths of at least ``shortest`` queries in ``least`` sessions and one in ``one_in`` of all.

    Other queries may lie between those of a path, and there is no limit to its length.
    """
    steps, total = session_steps(clean)
    needed = max(least, -(-total // one_in))
    enough = F.col("sessions") >= needed
    ends = steps.groupBy("session", "query").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    common = ends.groupBy("query").agg(F.count(F.lit(1)).alias("sessions")).where(enough).select("query")
    ends = _stored(ends.join(common, "query", "left_semi"))
    found = ends.select("session", F.array("query").alias("path"), F.col("first").alias("at"))
    # Pairs are counted from the first and last place of each query, however often a session repeats them.
    candidates = (ends.select("session", F.array("query").alias("path"), "first")
                  .join(ends.select("session", "query", "last"), "session").where("first < last")
                  .groupBy("path", "query").agg(F.count(F.lit(1)).alias("sessions")).where(enough).select("path", "query"))
    length, results = 1, []
    while True:
        longer = (found.join(candidates, "path").join(steps.withColumnRenamed("at", "next"), ["session", "query"])
                  .where("next > at").groupBy("session", F.concat("path", F.array("query")).alias("path"))
                  .agg(F.min("next").alias("at")))
        found, length = _stored(longer), length + 1
        paths = _stored(found.groupBy("path").agg(F.count(F.lit(1)).alias("sessions")).where(enough))
        if length >= shortest:
            results.append(paths)
        if paths.isEmpty():
            break
        ahead = paths.select(F.slice("path", 1, length - 1).alias("shared"), F.element_at("path", -1).alias("query"))
        candidates = (paths.select("path", F.slice("path", 2, length - 1).alias("shared")).join(ahead, "shared")
                      .select("path", "query"))
    rows = results[0] if results else paths
    for more in results[1:]:
        rows = rows.unionByName(more)
    return rows.select(F.array_join("path", "\t").alias("path"), F.size("path").alias("length"), "sessions")
