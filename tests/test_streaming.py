import datetime as dt
import os

from kestrel.operators.clicks import click_columns

DRAIN = {"availableNow": True}
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def test_click_columns_defaults(spark):
    df = spark.createDataFrame([('{"osType":"iOS","clickCount":"3"}',), ('{"uid":null,"clickCount":1.5}',)],
                               "msg_value string")
    rows = df.select(*[c.alias(k) for k, c in click_columns("msg_value").items()]).collect()
    assert (rows[0].uid, rows[0].os_type, rows[0].click_count) == ("", "iOS", 3)
    assert (rows[1].uid, rows[1].os_type, rows[1].click_count) == (None, "Android", None)
