"""Tab-separated page and link files: ``id TAB title`` and ``src TAB dst``.

Lines split with the keep-inner-empties rule; ids are trimmed of spaces and must
be 64-bit integers (sign and digits only).  Lines that do not fit are skipped and
flagged so callers can count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import field_count, nth_field, strict_long


def parse_pages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(id, title, ok)`` per line; ``ok`` is false for skipped lines.

    Fields are cut without a per-field count; ``ok`` checks the count once and
    the values of rows that are not ``ok`` are meaningless.
    """
    pid = strict_long(F.trim(nth_field(line_col, "\t", 0, checked=False)))
    ok = (field_count(line_col, "\t") >= 2) & pid.isNotNull()
    return lines.select(pid.alias("id"), nth_field(line_col, "\t", 1, checked=False).alias("title"),
                        F.coalesce(ok, F.lit(False)).alias("ok"))


def parse_links(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(src, dst, ok)`` per line; both ids must parse."""
    src = strict_long(F.trim(nth_field(line_col, "\t", 0, checked=False)))
    dst = strict_long(F.trim(nth_field(line_col, "\t", 1, checked=False)))
    ok = (field_count(line_col, "\t") >= 2) & src.isNotNull() & dst.isNotNull()
    return lines.select(src.alias("src"), dst.alias("dst"),
                        F.coalesce(ok, F.lit(False)).alias("ok"))


def page_titles(pages: DataFrame) -> DataFrame:
    """One title per page id: the smallest when an id is listed twice."""
    return (pages.where("ok").groupBy("id").agg(F.min("title").alias("title")))


def link_vertices(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Page ids and link endpoints; endpoints without a page get title ``''``."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("id"),
                        F.lit(None).cast("string").alias("title"))
    grouped = titles.unionByName(ends).groupBy("id").agg(F.min("title").alias("title"))
    return grouped.select("id", F.coalesce("title", F.lit("")).alias("title"))
