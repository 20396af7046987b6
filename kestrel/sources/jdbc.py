"""Parallel reads of a key range from a relational database.

The range ``lo < key < hi`` (both bounds excluded) is cut into contiguous integer
ranges, one per partition, written as ``WHERE`` predicates that the database
evaluates.  The ranges cover every integer of the range exactly once, so no key
is lost at a partition boundary and the result never depends on the partition
count.  Only the first column is fetched (Spark prunes the select list).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def id_range_predicates(column: str, lo: int, hi: int, partitions: int) -> list[str]:
    """Predicates for ``lo < column < hi``, split into at most ``partitions`` ranges."""
    first, last = lo + 1, hi - 1
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if last < first:
        return [f"{column} > {lo} AND {column} < {hi}"]
    size = last - first + 1
    parts = min(partitions, size)
    step, extra = divmod(size, parts)
    predicates, start = [], first
    for i in range(parts):
        end = start + step + (1 if i < extra else 0) - 1
        predicates.append(f"{column} >= {start} AND {column} <= {end}")
        start = end + 1
    return predicates


def checked_int(c: Column, what: str = "id") -> Column:
    """A 64-bit column as 32-bit, failing the job on a value that does not fit."""
    fits = c.between(F.lit(INT_MIN), F.lit(INT_MAX))
    return F.when(c.isNull() | fits, c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} out of 32-bit range: "), c.cast("string"))).cast("int"))


def read_id_range(spark: SparkSession, url: str, table: str, column: str = "id", lo: int = 0,
                  hi: int = 100, partitions: int = 3,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``table`` with ``lo < column < hi``, read in ``partitions`` parallel ranges.

    Returns the table's first column as a 32-bit integer named after it.
    """
    predicates = id_range_predicates(column, lo, hi, partitions)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    first = df.columns[0]
    return df.select(checked_int(F.col(first), first).alias(first))


def apply_id_range(df: DataFrame, column: str = "id", lo: int = 0, hi: int = 100,
                   partitions: int = 3) -> DataFrame:
    """The same range split applied to a DataFrame: the union of the per-range reads."""
    parts = [df.where(p) for p in id_range_predicates(column, lo, hi, partitions)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    first = df.columns[0]
    return out.select(checked_int(F.col(first), first).alias(first))
