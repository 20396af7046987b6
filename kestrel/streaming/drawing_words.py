"""Which words draw clicks: live text messages matched with the clicks of the next 30 seconds.

Nothing is matched pair by pair.  The clicks that follow a message are the running total of all
clicks 30 seconds after it, less the running total when it arrived, so a message costs two look-ups
however many clicks follow.  A message waits until the clicks have moved on by 30 seconds; its words
are then added to the totals, and clicks that no waiting or later message can need are given up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import split_keep_inner
from kestrel.sinks.stream_sinks import partitioned_batches, read_batches
from kestrel.streaming.clicks import countable_clicks
from kestrel.streaming.common import AppliedMessages, RecentBatches, start

#: How long after a message its clicks may come, in microseconds, and the length of a second.
REACH, SECOND = 30_000_000, 1_000_000
WAITING = "word string, at bigint, messages bigint"
CLICKS = "at bigint, clicks bigint"
TOTALS = "word string, messages bigint, clicks bigint"


def words_by_arrival(texts: DataFrame) -> DataFrame:
    """Messages per word and arrival time; a message counts once for each of its words."""
    words = F.explode(F.array_distinct(split_keep_inner("msg_value", " ")))
    return (texts.select(F.unix_micros("arrival_ts").alias("at"), words.alias("word")).where("word <> ''")
            .groupBy("word", "at").agg(F.count(F.lit(1)).alias("messages")))


def clicks_by_arrival(messages: DataFrame) -> DataFrame:
    return (countable_clicks(messages).groupBy(F.unix_micros("arrival_ts").alias("at"))
            .agg(F.sum(F.col("clicks").cast("bigint")).alias("clicks")).where("clicks <> 0"))


def clicks_after(times: DataFrame, clicks: DataFrame, reach: int = REACH) -> DataFrame:
    """For each time ``at``, the clicks later than it by at most ``reach``, as ``following``.

    Running totals are taken over whole seconds first and within a second after that, so no task
    sorts all clicks.
    """
    asked = times.select("at").distinct().select("at", F.explode(F.array(
        F.struct(F.col("at").alias("moment"), F.lit(-1).alias("sign")),
        F.struct((F.col("at") + reach).alias("moment"), F.lit(1).alias("sign")))).alias("ask")) \
        .select("at", "ask.moment", "ask.sign", F.lit(0).cast("bigint").alias("clicks"))
    given = clicks.select(F.lit(None).cast("bigint").alias("at"), F.col("at").alias("moment"),
                          F.lit(0).alias("sign"), "clicks")
    rows = asked.unionByName(given).withColumn("second", F.floor(F.col("moment") / SECOND))
    earlier = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)  # one row per second
    seconds = rows.groupBy("second").agg(F.sum("clicks").alias("own")).select(
        "second", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("second").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("so_far", F.sum("clicks").over(within)).where("sign <> 0").join(seconds, "second")
            .groupBy("at").agg(F.sum(F.col("sign") * (F.col("before") + F.col("so_far"))).alias("following")))


def with_clicks(waiting: DataFrame, clicks: DataFrame) -> DataFrame:
    """Messages and following clicks per word."""
    return (waiting.join(clicks_after(waiting, clicks), "at").groupBy("word")
            .agg(F.sum("messages").alias("messages"),
                 F.sum(F.col("messages") * F.col("following")).alias("clicks")))


def start_words_before_clicks(texts: DataFrame, clicks: DataFrame, root: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Match two feeds and keep the results under ``root``; read them with :func:`words_before_clicks`.

    Each feed must come in order of arrival.  Either may lag behind the other by any time: what it
    still needs of the other is kept.
    """
    new_texts, new_clicks = AppliedMessages(f"{checkpoint}/texts"), AppliedMessages(f"{checkpoint}/clicks")
    waiting, recent = RecentBatches(f"{root}/waiting"), RecentBatches(f"{root}/clicks")
    progress, write_matched = RecentBatches(f"{root}/progress"), partitioned_batches(f"{root}/matched")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        is_text = F.col("is_text")
        words = words_by_arrival(new_texts.new(batch.where(is_text), batch_id))
        sums = clicks_by_arrival(new_clicks.new(batch.where(~is_text), batch_id))
        reached = batch.agg(F.max(F.when(is_text, F.unix_micros("arrival_ts"))).alias("texts"),
                            F.max(F.when(~is_text, F.unix_micros("arrival_ts"))).alias("clicks"))
        if batch_id > 0:
            words = words.unionByName(spark.read.schema(WAITING).parquet(waiting.folder(batch_id - 1)))
            sums = sums.unionByName(spark.read.schema(CLICKS).parquet(recent.folder(batch_id - 1)))
            reached = reached.unionByName(spark.read.parquet(progress.folder(batch_id - 1))) \
                .agg(F.max("texts").alias("texts"), F.max("clicks").alias("clicks"))
        progress.write(reached, batch_id)
        now = spark.read.parquet(progress.folder(batch_id)).first()
        words, sums = words.persist(), sums.persist()
        # A click that arrives at the very end of the 30 seconds still counts.
        done = F.coalesce(F.col("at") + REACH < F.lit(now.clicks).cast("bigint"), F.lit(False))
        write_matched(with_clicks(words.where(done), sums), batch_id)
        waiting.write(words.where(~done), batch_id)
        # Later texts arrive no earlier than the last one, and those that wait are within reach of the last click.
        if now.texts is not None and now.clicks is not None:
            needed = sums.where(F.col("at") > min(now.texts, now.clicks - REACH))
        else:
            needed = sums
        recent.write(needed, batch_id)
        for frame in (words, sums, batch):
            frame.unpersist()

    both = texts.withColumn("is_text", F.lit(True)).unionByName(clicks.withColumn("is_text", F.lit(False)))
    return start(both.writeStream.foreachBatch(apply), checkpoint, trigger)


def words_before_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Per word its messages and the clicks after them so far, messages that still wait included."""
    newest = read_batches(spark, f"{root}/progress", "texts bigint, clicks bigint, batch int").agg(F.max("batch")).first()[0]

    def last(name: str, schema: str) -> DataFrame:
        rows = read_batches(spark, f"{root}/{name}", schema + ", batch int")
        return rows.where(F.col("batch") == newest).drop("batch")

    matched = read_batches(spark, f"{root}/matched", TOTALS + ", batch int").drop("batch")
    return (matched.unionByName(with_clicks(last("waiting", WAITING), last("clicks", CLICKS)))
            .groupBy("word").agg(F.sum("messages").alias("messages"), F.sum("clicks").alias("clicks")))
