"""Key/value jobs over ``kv_pairs`` (``side``, ``k``, ``v``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import keyvalue as KV
from kestrel.sources.tables import read_table


def _pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "kv_pairs")


def _side(spark: SparkSession, sf_dir: str, side: str) -> DataFrame:
    return _pairs(spark, sf_dir).where(F.col("side") == side).select("k", "v")


def scale_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair with its value times 2 as a 64-bit integer."""
    return KV.scale_values(_pairs(spark, sf_dir), factor=2)


def filter_multiples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs whose value is a multiple of 3 (null values dropped)."""
    return KV.filter_multiples(_pairs(spark, sf_dir).select("side", "k", "v"), n=3)


def count_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of pairs, repeats and null values included."""
    return KV.count_rows(_pairs(spark, sf_dir))


def sum_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """64-bit sum of all values; null when there are none."""
    return KV.sum_values(_pairs(spark, sf_dir))


def take_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five smallest values in ascending order, numbered from 1."""
    return KV.take_first(_pairs(spark, sf_dir), n=5)


def select_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair with value and key swapped."""
    return KV.swap_columns(_pairs(spark, sf_dir))


def group_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left-side values per key as one ascending list, duplicates kept."""
    return KV.group_values(_side(spark, sf_dir, "left"))


def sum_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """64-bit sum of the left-side values per key."""
    return KV.sum_by_key(_side(spark, sf_dir, "left"))


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct right-side pairs, compared as whole pairs."""
    return KV.distinct_pairs(_side(spark, sf_dir, "right"))


def sort_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left-side pairs in key order (then value, nulls first), numbered from 1."""
    return KV.sort_by_key(_side(spark, sf_dir, "left"), ascending=True)


def union_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both sides concatenated, duplicates kept."""
    return KV.union_all(_side(spark, sf_dir, "left"), _side(spark, sf_dir, "right"))


def inner_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every left/right pair of rows with equal keys."""
    return KV.inner_join(_side(spark, sf_dir, "left"), _side(spark, sf_dir, "right"))


SCALED_VALUES_SQL = "SELECT k, CAST(v AS BIGINT) * 2 AS scaled FROM kv_pairs"
MULTIPLES_OF_THREE_SQL = "SELECT side, k, v FROM kv_pairs WHERE v % 3 = 0"
ROW_COUNT_SQL = "SELECT count(*) AS rows FROM kv_pairs"
VALUE_TOTAL_SQL = "SELECT CAST(sum(v) AS BIGINT) AS total FROM kv_pairs"
FIRST_FIVE_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS position, v
FROM (SELECT v FROM kv_pairs WHERE v IS NOT NULL ORDER BY v LIMIT 5) t
"""
SWAPPED_PAIRS_SQL = "SELECT v, k FROM kv_pairs"
LEFT_VALUE_LISTS_SQL = """
SELECT k, coalesce(list_sort(list(v) FILTER (WHERE v IS NOT NULL)), []::INTEGER[]) AS vs
FROM kv_pairs WHERE side = 'left' GROUP BY k
"""
LEFT_KEY_TOTALS_SQL = """
SELECT k, CAST(sum(v) AS BIGINT) AS total FROM kv_pairs WHERE side = 'left' GROUP BY k
"""
RIGHT_DISTINCT_PAIRS_SQL = "SELECT DISTINCT k, v FROM kv_pairs WHERE side = 'right'"
LEFT_SORTED_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY k, v NULLS FIRST) AS position, k, v
FROM kv_pairs WHERE side = 'left'
"""
BOTH_SIDES_SQL = "SELECT k, v FROM kv_pairs WHERE side IN ('left', 'right')"
KEY_JOIN_SQL = """
SELECT l.k, l.v AS left_v, r.v AS right_v
FROM kv_pairs l JOIN kv_pairs r ON l.k = r.k
WHERE l.side = 'left' AND r.side = 'right'
"""
