"""Click messages from a broker: decoding, deduplication, quarantine and encoding.

A click message is a JSON object ``{"uid", "osType", "clickCount", "eventTime"}``
delivered at least once: a redelivered copy has the same ``(topic,
kafka_partition, kafka_offset)``.  Decoding reads every field as text first
(numbers as written) and types it afterwards, so a quoted ``"7"`` and a bare
``7`` both count, while junk becomes null instead of failing the job.  Missing
fields take the event class's defaults: ``uid`` is ``""`` and ``osType`` is
``"Android"``; a JSON null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.jsonfn import field_value, is_object, json_fields, only_value, quote_numbers
from kestrel.functions.text import strict_int, strict_long

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")
DEFAULT_UID = ""
DEFAULT_OS = "Android"
# Variant type names of JSON integers.
INTEGER_VARIANTS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_json_object(msg: Column | str = "msg_value") -> Column:
    """True when the text is one JSON object and nothing else."""
    return json_fields(msg).isNotNull()


def click_columns(msg: Column | str = "msg_value") -> dict[str, Column]:
    """Typed click fields of an object message, with the class defaults applied."""
    return _click_values(json_fields(msg))


def _click_values(fields: Column) -> dict[str, Column]:
    return {
        "uid": field_value(fields, "uid", DEFAULT_UID),
        "os_type": field_value(fields, "osType", DEFAULT_OS),
        "click_count": strict_int(field_value(fields, "clickCount")),
        "event_time_ms": strict_long(field_value(fields, "eventTime")),
    }


def with_click_columns(messages: DataFrame, msg: str = "msg_value") -> DataFrame:
    """Add ``is_object`` and the columns of :func:`click_columns` to messages.

    Exploded columns are computed once for each message.  Spark would copy plain ones into the
    filters and expressions that use them, and parse the message again in each of them.
    """
    parsed = messages.select("*", F.explode(F.array(json_fields(msg))).alias("_fields"))
    values = [c.alias(name) for name, c in _click_values(F.col("_fields")).items()]
    return parsed.select("*", F.inline(F.array(F.struct(F.col("_fields").isNotNull().alias("is_object"), *values)))) \
        .drop("_fields")


def event_timestamp(epoch_ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.when(epoch_ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(epoch_ms))


def decode_clicks(feed: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
                  msg: str = "msg_value") -> DataFrame:
    """One typed row per object message; other messages give no row."""
    return with_click_columns(feed, msg).where("is_object").select(
        *keep, "uid", "os_type", "click_count", "event_time_ms")


def dedup_messages(feed: DataFrame) -> DataFrame:
    """One row per message id; copies are identical, so any one may stay."""
    return feed.dropDuplicates(list(MESSAGE_ID))


def ingest_clicks(feed: DataFrame) -> DataFrame:
    """Deduplicated messages with their typed fields; ``ok`` is false where decoding fails."""
    return with_click_columns(dedup_messages(feed)).select(
        *MESSAGE_ID, "arrival_ts", "msg_value", F.col("is_object").alias("ok"), "uid", "os_type", "click_count",
        event_timestamp(F.col("event_time_ms")).alias("event_time"))


def decode_extension(feed: DataFrame) -> DataFrame:
    """The nested ``ext`` object: ``screen`` text and ``ab`` as a list of integers.

    List elements are typed from the parsed value, so only JSON integers count;
    other elements (quoted numbers, decimals, objects) become null.
    """
    unique = dedup_messages(feed)
    ext_text = F.get_json_object("msg_value", "$.ext")
    p = F.from_json("msg_value", "ext struct<screen string>")
    ab = F.try_variant_get(F.try_parse_json(F.col("msg_value")), "$.ext.ab", "array<variant>")
    as_int = F.transform(ab, lambda e: F.when(F.schema_of_variant(e).isin(*INTEGER_VARIANTS),
                                              F.try_variant_get(e, "$", "int")))
    with_ext = unique.where(is_json_object("msg_value") & is_json_object(ext_text))
    return with_ext.select("kafka_partition", "kafka_offset",
                           p["ext"]["screen"].alias("screen"), as_int.alias("ab"))


def message_fields(feed: DataFrame) -> DataFrame:
    """One row per top-level field of each distinct object message.

    Values are text: strings unquoted, numbers and booleans as written, nested
    objects and arrays as compact JSON, JSON null as null.
    """
    unique = dedup_messages(feed).where(is_json_object("msg_value"))
    # Quoted numbers come back as written; nested values are taken without the quotes.
    plain = F.from_json("msg_value", "map<string,string>")
    written = F.from_json(quote_numbers("msg_value"), "map<string,string>")
    entries = F.map_zip_with(plain, written, lambda _, p, w: F.when(
        p.startswith("{") | p.startswith("["), p).otherwise(w))
    return unique.select("kafka_partition", "kafka_offset",
                         F.explode(entries).alias("field", "value"))


def array_elements(docs: DataFrame, doc: str = "doc",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Click records from JSON array documents, decoded element by element.

    A document that is not valid JSON yields nothing.  Each element yields a row
    when it is an object with a string ``uid`` and an integer ``clickCount``;
    ``element_index`` counts every element, skipped ones included.
    """
    # Elements stay variants: a string that happens to hold JSON text is no object.
    elements = docs.select(*keep, F.posexplode(F.try_variant_get(only_value(doc), "$", "array<variant>"))
                           .alias("element_index", "element"))
    v = F.col("element")
    uid_type = F.schema_of_variant(F.try_variant_get(v, "$.uid", "variant"))
    count_type = F.schema_of_variant(F.try_variant_get(v, "$.clickCount", "variant"))
    ok = (is_object(v) & (uid_type == "STRING")
          & count_type.isin(*INTEGER_VARIANTS))
    return elements.where(ok).select(
        *keep, F.col("element_index").cast("int").alias("element_index"),
        F.try_variant_get(v, "$.uid", "string").alias("uid"),
        F.try_variant_get(v, "$.clickCount", "int").alias("click_count"))


#: Size of a delay sketch: its ranks are off by less than 0.002 with near certainty.
SKETCH_SIZE = 2000


def delay_sketches(events: DataFrame) -> DataFrame:
    """Delivery delays per UTC hour of arrival and operating system, as mergeable sketches.

    ``events`` are ingested clicks; those without an event time have no delay.  Returns ``hour``,
    ``os_type`` in lower case and ``delays``, a sketch of a few kilobytes however many messages.
    """
    delay = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / 1000).cast("bigint")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / 3600) * 3600)
    return events.where("event_time IS NOT NULL").groupBy(hour.alias("hour"), F.lower("os_type").alias("os_type")) \
        .agg(F.kll_sketch_agg_bigint(delay, F.lit(SKETCH_SIZE)).alias("delays"))


def delay_quantiles(sketches: DataFrame, *by: str) -> DataFrame:
    """Messages, median and 99th percentile of the delay, merged over all but the columns ``by``."""
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_bigint("delays", F.lit(SKETCH_SIZE)).alias("delays"))
    return merged.select(
        *by, F.kll_sketch_get_n_bigint("delays").alias("messages"),
        F.kll_sketch_get_quantile_bigint("delays", F.lit(0.5)).alias("median_ms"),
        F.kll_sketch_get_quantile_bigint("delays", F.lit(0.99)).alias("p99_ms"))


def click_event_table(feed: DataFrame) -> DataFrame:
    """Events fit for publishing: distinct object messages with a uid and a count."""
    return with_click_columns(dedup_messages(feed)).where(
        "is_object AND uid IS NOT NULL AND click_count IS NOT NULL").select(
        "kafka_partition", "kafka_offset", "uid", "os_type", "click_count", "event_time_ms")


def encode_click_messages(events: DataFrame) -> DataFrame:
    """Keyless JSON messages ``{"uid","osType","clickCount","eventTime"}``.

    ``eventTime`` is the epoch milliseconds as a JSON string, or null when
    unknown; nulls are written out, not omitted.
    """
    body = F.struct(F.col("uid").alias("uid"), F.col("os_type").alias("osType"),
                    F.col("click_count").alias("clickCount"),
                    F.col("event_time_ms").cast("string").alias("eventTime"))
    return events.select("kafka_partition", "kafka_offset",
                         F.lit(None).cast("string").alias("msg_key"),
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"))


def clicks_by_os(feed: DataFrame) -> DataFrame:
    """Events and clicks per operating system, names compared case-insensitively.

    Counts distinct object messages with a non-null uid; a missing ``osType``
    counts as the default, a missing or bad count as 0.
    """
    events = with_click_columns(dedup_messages(feed)).where("is_object AND uid IS NOT NULL")
    return (events.groupBy(F.lower("os_type").alias("os_type"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.coalesce("click_count", F.lit(0)).cast("bigint")).alias("clicks")))
