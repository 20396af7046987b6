"""Tokens and word counts over lines of text.

Lines split on the single space character with :func:`split_keep_inner`: leading
and inner empty pieces are the word ``""``, trailing ones are dropped, an empty
line gives ``""`` and a line of spaces gives nothing.  Case, tabs and punctuation
stay inside words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import split_keep_inner


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
             delimiter: str = " ") -> DataFrame:
    """One row per token with its 0-based ``token_index`` within the line."""
    return lines.select(*keep, F.posexplode(split_keep_inner(line_col, delimiter))
                        .alias("token_index", "token")).select(
        *keep, F.col("token_index").cast("int").alias("token_index"), "token")


def words(lines: DataFrame, line_col: str = "line", delimiter: str = " ") -> DataFrame:
    """One row per word occurrence."""
    return lines.select(F.explode(split_keep_inner(line_col, delimiter)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line", delimiter: str = " ") -> DataFrame:
    """Occurrences per distinct word; partial counts are combined before the shuffle."""
    return words(lines, line_col, delimiter).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that are frequent in it and rare in the other files.

    A word's score is its count times ``ln((files + 1) / (files with the word + 1))``, to six
    decimals; ties go to the smaller word.  The empty word takes no part.
    """
    counts = (lines.select("file_path", F.explode(split_keep_inner("line", " ")).alias("word"))
              .where(F.col("word") != "")
              .groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    files = lines.agg(F.count_distinct("file_path")).scalar()
    score = F.round(F.col("count") * F.log((files + 1) / (F.col("files") + 1)), 6)
    best = Window.partitionBy("file_path").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score)
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("file_path", "position", "word", "count", "score"))
