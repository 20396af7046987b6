"""Operations on bags of key/value pairs ``(k string, v int)``.

Keys compare exactly (case and spaces matter); repeated rows are kept unless an
operation says otherwise.  Sums widen to 64 bits so they never wrap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import number_sorted, top_k


def scale_values(df: DataFrame, factor: int = 2, value: str = "v") -> DataFrame:
    """``k`` with ``scaled = v * factor`` as a 64-bit integer; null stays null."""
    return df.select("k", (F.col(value).cast("bigint") * F.lit(factor)).alias("scaled"))


def filter_multiples(df: DataFrame, n: int = 3, value: str = "v") -> DataFrame:
    """Rows whose value is a multiple of ``n`` (0 included, null dropped)."""
    return df.where(F.pmod(F.col(value), F.lit(n)) == 0)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def sum_values(df: DataFrame, value: str = "v") -> DataFrame:
    """64-bit sum of the non-null values; null when there are none."""
    return df.agg(F.sum(F.col(value).cast("bigint")).alias("total"))


def take_first(df: DataFrame, n: int = 5, value: str = "v") -> DataFrame:
    """The ``n`` smallest non-null values in ascending order, numbered from 1."""
    values = df.select(value).where(F.col(value).isNotNull())
    return top_k(values, n, [F.asc(value)], [value])


def swap_columns(df: DataFrame) -> DataFrame:
    """Value first, key second."""
    return df.select("v", "k")


def group_values(df: DataFrame) -> DataFrame:
    """All non-null values of each key as one ascending list, duplicates kept.

    Values are first counted per ``(k, v)`` with a map-side combine, so the shuffle
    and the per-key buffer hold distinct values with their counts rather than
    every row of a hot key; the list is expanded only in the final projection.
    """
    counted = (df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")))
    grouped = counted.groupBy("k").agg(
        F.sort_array(F.collect_list(F.when(F.col("v").isNotNull(), F.struct("v", "n"))))
        .alias("vn"))
    expanded = F.flatten(F.transform("vn", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return grouped.select("k", F.coalesce(expanded, F.array().cast("array<int>")).alias("vs"))


def sum_by_key(df: DataFrame) -> DataFrame:
    """64-bit sum per key (partial sums before the shuffle); null when all null."""
    return df.groupBy("k").agg(F.sum(F.col("v").cast("bigint")).alias("total"))


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Distinct ``(k, v)`` pairs; nulls compare equal."""
    return df.select("k", "v").distinct()


def sort_by_key(df: DataFrame, ascending: bool = True) -> DataFrame:
    """Global order by key (then value, nulls first) with a 1-based position."""
    key: Column = F.asc("k") if ascending else F.desc("k")
    return number_sorted(df.select("k", "v"), [key, F.asc_nulls_first("v")])


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.select("k", "v").unionByName(right.select("k", "v"))


def inner_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of left and right rows with equal keys."""
    return left.select("k", F.col("v").alias("left_v")).join(right.select("k", F.col("v").alias("right_v")), "k")
