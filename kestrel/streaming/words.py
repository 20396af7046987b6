"""Streaming word counts over a text-message feed.

Words follow the batch rule (:mod:`kestrel.operators.words`); each message is
counted once however often the broker delivers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import split_keep_inner
from kestrel.sinks import stream_sinks as K
from kestrel.streaming.common import AppliedMessages, once_per_message, start

WINDOW = "30 seconds"
SLIDE = "5 seconds"
# Arrival-time lateness after which a window is final and its state dropped.  It must exceed the
# longest lag of one broker partition behind the others.
WINDOW_WATERMARK = "6 hours"


def message_words(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return messages.select(*keep, F.explode(split_keep_inner("msg_value", " ")).alias("word"))


def word_counts(messages: DataFrame) -> DataFrame:
    return message_words(messages).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def pane_word_counts(feed: DataFrame, slide: str = SLIDE,
                     watermark: str = WINDOW_WATERMARK) -> DataFrame:
    """Counts per ``[start, start + slide)`` pane of arrival time and word.

    Sliding windows are sums of consecutive panes (see :func:`final_window_counts`),
    so the stream keeps one count per pane and word instead of one per window,
    and each word is counted once rather than once per overlapping window.
    """
    words = message_words(once_per_message(feed, watermark), keep=("arrival_ts",))
    counts = words.groupBy(F.window("arrival_ts", slide).alias("p"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("p.start").alias("pane_start"), "word", "count")


def start_running_word_count(feed: DataFrame, state_dir: str, checkpoint: str,
                             trigger: dict | None = None,
                             snapshots: K.BatchWriter | None = None) -> StreamingQuery:
    """Keep running totals in ``state_dir``; read them with :func:`running_totals`.

    ``snapshots`` is also given every word's total after each batch.
    """
    applied, totals = AppliedMessages(checkpoint), running_totals(state_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = totals.add(word_counts(applied.new(batch, batch_id)), batch_id)
        if snapshots:
            snapshots(state, batch_id)

    return start(feed.writeStream.foreachBatch(apply), checkpoint, trigger)


def running_totals(state_dir: str) -> K.RunningTotals:
    return K.RunningTotals(state_dir, "word", "count")


def start_word_count_snapshots(feed: DataFrame, snapshot_root: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Write the full state as ``(word,count)`` lines into one folder per batch."""
    line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")"))
    return start_running_word_count(feed, f"{checkpoint.rstrip('/')}/running_totals", checkpoint, trigger,
                                    K.text_snapshots(snapshot_root, line))


def start_sliding_word_count(feed: DataFrame, updates_root: str, checkpoint: str,
                             trigger: dict | None = None, slide: str = SLIDE) -> StreamingQuery:
    """Emit changed pane counts per batch (update mode) into per-batch folders.

    The watermark lets Spark drop a pane's state once it is final, so state
    stays bounded however long the stream runs; :func:`final_window_counts`
    turns the updates into one row per sliding window and word at any time.
    """
    writer = (pane_word_counts(feed, slide).writeStream.outputMode("update")
              .foreachBatch(K.partitioned_batches(updates_root)))
    return start(writer, checkpoint, trigger)


def _seconds(interval: str) -> int:
    number, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(number) * scale[unit]


def final_window_counts(updates: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Sliding-window counts from update-mode pane output.

    Each pane keeps its last emitted count; a window ``[start, start + window)``
    with ``start`` a multiple of ``slide`` is the sum of the panes it covers.
    """
    width, step = _seconds(window), _seconds(slide)
    if width % step:
        raise ValueError("the window must be a whole number of slides")
    panes = updates.groupBy("pane_start", "word").agg(F.max_by("count", "batch").alias("count"))
    shifts = F.explode(F.sequence(F.lit(0), F.lit(width // step - 1))).alias("k")
    spread = panes.select("word", "count", "pane_start", shifts).select(
        "word", "count",
        (F.col("pane_start") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                  (F.col("k") * step).cast("decimal(18,6)")))
        .alias("window_start"))
    counts = spread.groupBy("window_start", "word").agg(F.sum("count").alias("count"))
    return counts.select("window_start",
                         (F.col("window_start") + F.make_dt_interval(
                             F.lit(0), F.lit(0), F.lit(0), F.lit(width).cast("decimal(18,6)")))
                         .alias("window_end"), "word", "count")
