"""Click sessions of a live stream, in event time.

A session ends when its user clicks nothing for 30 minutes.  Messages may come late: one can open
a session in the past, or close the gap between two.  What a batch brings is therefore merged with
the sessions that can still change; those that no later message can reach leave the state.

A message is too late if its event time lies more than two hours before the latest one among the
messages that arrived before it.  That depends on arrival times only, not on where batches end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.sinks.stream_sinks import partitioned_batches, read_batches
from kestrel.streaming.clicks import countable_clicks
from kestrel.streaming.common import AppliedMessages, RecentBatches, start

#: The longest pause within a session and the longest delay of a message, in milliseconds.
PAUSE, DELAY = 30 * 60_000, 120 * 60_000
SESSIONS = "uid string, begin bigint, end bigint, events bigint, clicks bigint"


def timely(clicks: DataFrame, latest: int | None, delay: int = DELAY) -> DataFrame:
    """Leave out messages whose ``event_ms`` is too far behind those that arrived before.

    ``latest`` is the latest event time of earlier batches.  The latest one before each arrival is
    taken over whole seconds first and within a second after that, so no task sorts all messages.
    """
    arrivals = clicks.groupBy("arrival_ts").agg(F.max("event_ms").alias("event_ms")) \
        .withColumn("second", F.date_trunc("second", "arrival_ts"))
    before = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)  # one row per second
    seconds = arrivals.groupBy("second").agg(F.max("event_ms").alias("most")) \
        .select("second", F.max("most").over(before).alias("earlier"))
    within = Window.partitionBy("second").orderBy("arrival_ts").rowsBetween(Window.unboundedPreceding, -1)
    limits = (arrivals.withColumn("own", F.max("event_ms").over(within)).join(seconds, "second")
              .select("arrival_ts", F.greatest("own", "earlier", F.lit(latest).cast("bigint")).alias("limit")))
    return (clicks.join(limits, "arrival_ts")
            .where(F.coalesce(F.col("event_ms") >= F.col("limit") - delay, F.lit(True))).drop("limit"))


def session_pieces(clicks: DataFrame) -> DataFrame:
    """A user's clicks of one half hour of the clock, which always belong together."""
    return clicks.groupBy("uid", F.floor(F.col("event_ms") / PAUSE)).agg(
        F.min("event_ms").alias("begin"), F.max("event_ms").alias("end"),
        F.count(F.lit(1)).alias("events"), F.sum(F.col("clicks").cast("bigint")).alias("clicks")) \
        .select("uid", "begin", "end", "events", "clicks")


def joined(pieces: DataFrame) -> DataFrame:
    """Join a user's pieces and sessions wherever the pause between them is short enough."""
    order = Window.partitionBy("uid").orderBy("begin", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("begin") - before > PAUSE, F.lit(True))
    return (pieces.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(order))
            .groupBy("uid", "number").agg(F.min("begin").alias("begin"), F.max("end").alias("end"),
                                          F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
            .drop("number"))


def start_click_sessions(feed: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep sessions under ``root``; read them with :func:`click_sessions`.

    Batches must come in order of arrival: what a lagging broker partition brings later counts as
    having arrived after everything read before it.
    """
    applied, write_ended = AppliedMessages(checkpoint), partitioned_batches(f"{root}/ended")
    open_, latest = RecentBatches(f"{root}/open"), RecentBatches(f"{root}/latest")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks = (countable_clicks(applied.new(batch, batch_id)).where("event_time IS NOT NULL")
                  .withColumn("event_ms", F.unix_millis("event_time")).persist())
        seen = None
        if batch_id > 0:
            seen = spark.read.parquet(latest.folder(batch_id - 1)).first()[0]
        pieces = session_pieces(timely(clicks, seen))
        if batch_id > 0:
            pieces = pieces.unionByName(spark.read.schema(SESSIONS).parquet(open_.folder(batch_id - 1)))
        seen = max((x for x in (seen, clicks.agg(F.max("event_ms")).first()[0]) if x is not None), default=None)
        sessions = joined(pieces).persist()
        ended = F.coalesce(F.col("end") + PAUSE < F.lit(seen).cast("bigint") - DELAY, F.lit(False))
        write_ended(sessions.where(ended), batch_id)
        open_.write(sessions.where(~ended), batch_id)
        latest.write(spark.range(1).select(F.lit(seen).cast("bigint").alias("latest")), batch_id)
        sessions.unpersist()
        clicks.unpersist()

    return start(feed.writeStream.foreachBatch(apply), checkpoint, trigger)


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All sessions so far, those that may still change included."""
    ended = read_batches(spark, f"{root}/ended", SESSIONS + ", batch int").drop("batch")
    last = read_batches(spark, f"{root}/open", SESSIONS + ", batch int")
    newest = read_batches(spark, f"{root}/latest", "latest bigint, batch int").agg(F.max("batch")).first()[0]
    return ended.unionByName(last.where(F.col("batch") == newest).drop("batch")).select(
        "uid", F.timestamp_millis("begin").alias("session_start"), F.timestamp_millis("end").alias("session_end"),
        "events", "clicks")
