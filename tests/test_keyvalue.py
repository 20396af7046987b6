import os

import pytest

from kestrel.operators import keyvalue as KV
from kestrel.plans import keyvalue as P
from tests.sql_compare import assert_matches_sql

CASES = [
    (P.scale_values, P.SCALED_VALUES_SQL, False),
    (P.filter_multiples, P.MULTIPLES_OF_THREE_SQL, False),
    (P.count_rows, P.ROW_COUNT_SQL, False),
    (P.sum_values, P.VALUE_TOTAL_SQL, False),
    (P.take_first, P.FIRST_FIVE_VALUES_SQL, True),
    (P.select_columns, P.SWAPPED_PAIRS_SQL, False),
    (P.group_values, P.LEFT_VALUE_LISTS_SQL, False),
    (P.sum_by_key, P.LEFT_KEY_TOTALS_SQL, False),
    (P.distinct_rows, P.RIGHT_DISTINCT_PAIRS_SQL, False),
    (P.union_all, P.BOTH_SIDES_SQL, False),
    (P.inner_join, P.KEY_JOIN_SQL, False),
    (P.sort_by_key, P.LEFT_SORTED_PAIRS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_kv_jobs_match_sql(spark, data_root, scale, job, sql, ordered):
    table_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, table_dir), table_dir, sql, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sort_by_key_positions(spark, data_root, scale):
    table_dir = os.path.join(data_root, scale)
    rows = P.sort_by_key(spark, table_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.k, -1 if r.v is None else r.v) for r in rows]
    assert keys == sorted(keys)


def test_keys_compare_exactly_and_nulls_count_as_values(spark):
    # Keys that differ in case or by a space are different; a null value is a row without a number.
    left = spark.createDataFrame([("A", 5), ("a", 2), (" A", None), ("A", None), ("A", 5)], "k string, v int")
    right = spark.createDataFrame([("A", None), ("a", 8), ("a", 8)], "k string, v int")
    assert {r.k: r.total for r in KV.sum_by_key(left).collect()} == {"A": 10, "a": 2, " A": None}
    assert {r.k: r.vs for r in KV.group_values(left).collect()} == {"A": [5, 5], "a": [2], " A": []}
    assert KV.distinct_pairs(left).count() == 4
    assert KV.union_all(left, right).count() == 8
    joined = sorted(map(str, map(tuple, KV.inner_join(left, right).collect())))
    assert joined == ["('A', 5, None)", "('A', 5, None)", "('A', None, None)", "('a', 2, 8)", "('a', 2, 8)"]


def test_descending_sort_numbers_across_partitions(spark):
    # Made-up pairs spread over many partitions, with repeated keys and null values.
    rows = [(f"k{i % 37:02d}", None if i % 11 == 0 else i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(13)
    got = KV.sort_by_key(df, ascending=False).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 501))
    want = sorted(rows, key=lambda r: (-int(r[0][1:]), -1 if r[1] is None else r[1]))
    assert [(r.k, r.v) for r in got] == want
