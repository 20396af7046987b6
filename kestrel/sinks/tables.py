"""Whole-table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a table folder; ``overwrite`` makes re-runs idempotent."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_split(df: DataFrame, path: str, flag: str = "ok") -> None:
    """Write accepted and rejected rows in one pass, one folder for each value of ``flag``."""
    write_table(df, path, partition_by=[flag])


def read_split(spark: SparkSession, path: str, accepted: bool, schema: str, flag: str = "ok") -> DataFrame:
    """One side of a table written by :func:`write_split`; only its folder is read."""
    return (spark.read.schema(f"{schema}, {flag} boolean").parquet(path)
            .where(F.col(flag) if accepted else ~F.col(flag)).drop(flag))
