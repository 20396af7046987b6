import os

import pytest

from pyspark.sql import functions as F

from kestrel.operators import clicks as C


def test_array_elements_skip_bad_ones(spark):
    docs = spark.createDataFrame([
        (1, '[{"uid":"a","clickCount":1},{"uid":"b","clickCount":"x"},5,null,{"uid":"c","clickCount":3}]'),
        (2, "[bad"),
    ], "d int, doc string")
    rows = sorted(tuple(r) for r in C.array_elements(docs, keep=("d",)).collect())
    assert rows == [(1, 0, "a", 1), (1, 4, "c", 3)]


def test_encoding_keeps_nulls_and_order(spark):
    events = spark.createDataFrame([(0, 1, "u", "iOS", 3, None), (0, 2, "v", "Android", 0, 1772438399127)],
                                   "kafka_partition int, kafka_offset long, uid string, os_type string, "
                                   "click_count int, event_time_ms long")
    msgs = [r.msg_value for r in C.encode_click_messages(events).orderBy("kafka_offset").collect()]
    assert msgs == ['{"uid":"u","osType":"iOS","clickCount":3,"eventTime":null}',
                    '{"uid":"v","osType":"Android","clickCount":0,"eventTime":"1772438399127"}']


# Made-up messages that are not exactly one JSON object.
NOT_ONE_OBJECT = ['{"uid":"a"} x', '{"uid":"a"}{"uid":"b"}', "{'uid':'a'}", '{"uid":"a"},{"uid":"b"}', "[]", '"{}"', "", None]


def test_only_whole_objects_decode(spark):
    rows = [(0, i, m) for i, m in enumerate([*NOT_ONE_OBJECT, ' {"uid" : "ok"}\n', "{}"])]
    feed = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, msg_value string")
    assert sorted(r.uid for r in C.decode_clicks(feed).collect()) == ["", "ok"]


def test_fields_keep_numbers_as_written(spark):
    feed = spark.createDataFrame(
        [("t", 0, 0, '{"a":1.50,"b":1E3,"c":"1.50","d":{"x":2},"e":null,"f":true,"g":-0.0}')],
        "topic string, kafka_partition int, kafka_offset long, msg_value string")
    assert {r.field: r.value for r in C.message_fields(feed).collect()} == {
        "a": "1.50", "b": "1E3", "c": "1.50", "d": '{"x":2}', "e": None, "f": "true", "g": "-0.0"}


def test_array_elements_that_only_look_like_objects(spark):
    record = '{"uid":"a","clickCount":1}'
    quoted = record.replace('"', '\\"')
    docs = spark.createDataFrame([(1, f'["{quoted}", {record}]'), (2, f"[{record}] x"), (3, record)], "d int, doc string")
    assert [tuple(r) for r in C.array_elements(docs, keep=("d",)).collect()] == [(1, 1, "a", 1)]


def test_event_times_out_of_range_are_null(spark):
    times = spark.createDataFrame([(9223372036854775807,), (0,), (-9223372036854775808,)], "ms long")
    got = times.select(C.event_timestamp(F.col("ms")).cast("long").alias("s")).collect()
    assert [r.s for r in got] == [None, 0, None]


def test_what_counts_as_one_object(spark):
    # Made-up messages: repeated names, numbers as written, and texts that are not one JSON object.
    good = {
        '{"uid":"a","uid":"b","clickCount":1,"clickCount":"3"}': ("b", 3), ' {"uid": null} \n': (None, None),
        '{"clickCount":1.0,"uid":"1 : -2"}': ("1 : -2", None), "{}": ("", None), '{"x":{"uid":[1,{"a":-2e5}]}}': ("", None)}
    bad = ['{"uid":"a"} x', '{"uid":"a"}{}', '{"uid":"a"},{}', "[{}]", '"a"', "5", "null", "", None, "{'uid':'a'}",
           '{"clickCount":01}', "{5:1}", '{"a":1, 5 : 2}', '{"a":NaN}', '{"a":1.}', '{"a":-}', '{"uid":"a"']
    feed = spark.createDataFrame([(0, i, m) for i, m in enumerate([*good, *bad])],
                                 "kafka_partition int, kafka_offset long, msg_value string")
    got = {r.kafka_offset: (r.uid, r.click_count) for r in C.decode_clicks(feed).collect()}
    assert got == dict(enumerate(good.values()))


def test_published_messages_are_parsed_once(spark):
    feed = spark.range(1).selectExpr("'t' AS topic", "0 AS kafka_partition", "id AS kafka_offset",
                                     "concat('{\"clickCount\":', id, '}') AS msg_value")
    events = C.click_event_table(feed)
    assert events._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
