"""What users search for in one go: sessions, and the query that follows a query.

Both depend on the time between a user's neighbouring lines, up to a limit of 30 minutes.  Lines are
therefore grouped by user and half hour of the clock: lines of one half hour are always close
enough, and a line's successor within the limit lies in the same half hour or the next.  No task
holds more than one half hour of a user's lines, however many lines that user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.searchlog import access_time_ntz, normalized_query

#: The longest pause within a session, in seconds.
PAUSE = 1800


def _seconds(time: str) -> Column:
    """Seconds since 1970 of a zone-less time, whatever the session's time zone."""
    return (F.unix_date(F.to_date(time)).cast("bigint") * 86400
            + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))


def timed_searches(clean: DataFrame) -> DataFrame:
    """Lines with a valid time: user, time, cleaned query, and the half hour they fall in."""
    return (clean.select("line_id", "user_id", access_time_ntz("access_time").alias("time"),
                         normalized_query("query").alias("query"))
            .where(F.col("time").isNotNull())
            .withColumn("second", _seconds("time"))
            .withColumn("block", F.floor(F.col("second") / PAUSE)))


def session_starts(blocks: DataFrame) -> DataFrame:
    """When the session of each half hour began, from its ``first`` time and its ``begin`` and ``end`` seconds."""
    in_order = Window.partitionBy("user_id").orderBy("block")
    opens = F.coalesce(F.col("begin") - F.lag("end").over(in_order) > PAUSE, F.lit(True))
    return (blocks.withColumn("opened", F.when(opens, F.col("first")))
            .select("user_id", "block", F.last("opened", ignorenulls=True).over(in_order).alias("session_start")))


def search_sessions(clean: DataFrame) -> DataFrame:
    """Each user's sessions with their first and last time, searches and distinct queries."""
    queries = timed_searches(clean).groupBy("user_id", "block", "query").agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.min("second").alias("begin"), F.max("second").alias("end"), F.count(F.lit(1)).alias("searches"))
    blocks = queries.groupBy("user_id", "block").agg(
        F.min("first").alias("first"), F.min("begin").alias("begin"), F.max("end").alias("end"))
    return (queries.join(session_starts(blocks), ["user_id", "block"])
            .groupBy("user_id", "session_start", "query")
            .agg(F.max("last").alias("last"), F.sum("searches").alias("searches"))
            .groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("searches").alias("searches"),
                 F.count_if(F.col("query") != "").alias("queries")))


def next_queries(clean: DataFrame, k: int = 10) -> DataFrame:
    """For every query the ``k`` other queries that most often come right after it."""
    lines = timed_searches(clean).where(F.col("query") != "").select(
        "user_id", "block", "second", "line_id", "query")
    # The first line of a half hour also closes the half hour before.
    closing = (lines.groupBy("user_id", "block").agg(F.min(F.struct("second", "line_id", "query")).alias("line"))
               .select("user_id", (F.col("block") - 1).alias("block"), "line.*", F.lit(True).alias("closing")))
    in_order = Window.partitionBy("user_id", "block").orderBy("second", "line_id")
    steps = (lines.withColumn("closing", F.lit(False)).unionByName(closing)
             .select("query", "closing", F.lead("query").over(in_order).alias("next_query"),
                     (F.lead("second").over(in_order) - F.col("second")).alias("pause"))
             .where(~F.col("closing") & (F.col("query") != F.col("next_query")) & (F.col("pause") <= PAUSE)))
    times = steps.groupBy("query", "next_query").agg(F.count(F.lit(1)).alias("times"))
    best = Window.partitionBy("query").orderBy(F.desc("times"), "next_query")
    return (times.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("query", "position", "next_query", "times"))
