"""Full-text search over lines: an index that can be searched again and again, mostly without reading it.

The index lists, for each word, the lines that hold it, in blocks of neighbouring lines.  A small
table beside it keeps the best weight that a word reaches in each block.  A search adds these up to
see how well the lines of a block could match at most, and reads only the blocks that can hold one
of the best lines.

A line's score is the BM25 sum over the words of the query: rare words count for more, repeats for
less and less, and long lines for less than short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Lines per block, and the constants of the score: how soon repeats stop to count, and how much length does.
BLOCK, REPEATS, LENGTH = 64, 1.2, 0.75


def text_words(text: str) -> Column:
    """Runs of letters, marks and digits of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def line_words(lines: DataFrame) -> DataFrame:
    """The words of each line, one a row, with the line's ``length`` in words.

    The inner array is exploded into one row, which splits each line once.  Its length is taken
    before the words become rows: afterwards the line would be split again for each of them.
    """
    split = lines.select("file_path", "line_no", F.explode(F.array(text_words("line"))).alias("found"))
    return (split.select("file_path", "line_no", F.size("found").alias("length"), "found")
            .select("file_path", "line_no", "length", F.explode("found").alias("word")))


def write_index(lines: DataFrame, root: str) -> None:
    """Index ``(file_path, line_no, line)`` under ``root``: ``words``, ``blocks`` and ``size``."""
    spark = lines.sparkSession
    lines.agg(F.count(F.lit(1)).alias("lines"),
              F.avg(F.coalesce(F.size(text_words("line")), F.lit(0))).alias("mean")).write.parquet(f"{root}/size")
    mean = spark.read.parquet(f"{root}/size").first().mean
    times = F.col("times")
    # A line is grouped by itself, so repeated words are counted before anything is shuffled.
    words = (line_words(lines)
             .groupBy("file_path", "line_no", "length", "word").agg(F.count(F.lit(1)).alias("times"))
             .select("word", F.xxhash64("file_path", F.floor(F.col("line_no") / BLOCK)).alias("block"), "file_path", "line_no",
                     (times * (REPEATS + 1) / (times + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(mean))))
                     .alias("weight")))
    words.repartitionByRange("word", "block").sortWithinPartitions("word", "block").write.parquet(f"{root}/words")
    (spark.read.parquet(f"{root}/words").groupBy("word", "block")
     .agg(F.count(F.lit(1)).alias("lines"), F.max("weight").alias("most"))
     .repartitionByRange("word", "block").sortWithinPartitions("word", "block").write.parquet(f"{root}/blocks"))


def possible_blocks(spark: SparkSession, root: str, queries: list[str]) -> DataFrame:
    """Blocks with a word of a query: the ``words`` with their rarity, and the highest score ``most`` possible."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string") \
        .select("query", F.explode(F.array_distinct(text_words("query"))).alias("word"))
    names = [r.word for r in asked.select("word").distinct().collect()]
    blocks = spark.read.parquet(f"{root}/blocks").where(F.col("word").isin(names))  # skips most of the file
    total = spark.read.parquet(f"{root}/size").first().lines
    n = F.sum("lines")
    rarity = blocks.groupBy("word").agg(F.log(1 + (F.lit(total) - n + 0.5) / (n + 0.5)).alias("rarity"))
    return (blocks.join(F.broadcast(asked.join(rarity, "word")), "word")  # one row per word of a query
            .groupBy("query", "block").agg(F.sum(F.col("rarity") * F.col("most")).alias("most"),
                                           F.collect_list(F.struct("word", "rarity")).alias("words")))


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "file_path", "line_no")
    return scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def _scores(spark: SparkSession, root: str, blocks: DataFrame, names: list[str]) -> DataFrame:
    wanted = blocks.select("query", "block", F.explode("words").alias("w")).select("query", "block", "w.*")
    return (spark.read.parquet(f"{root}/words").where(F.col("word").isin(names)).join(wanted, ["word", "block"])
            .groupBy("query", "file_path", "line_no")
            .agg(F.round(F.sum(F.col("rarity") * F.col("weight")), 6).alias("score")))


def search(spark: SparkSession, root: str, queries: list[str], k: int = 10) -> tuple[DataFrame, DataFrame]:
    """The ``k`` best lines of each query, and the blocks that had to be read for them.

    Ties go to the smaller path and line.  The ``k`` most promising blocks hold at least ``k``
    matching lines; no block that can't reach the last of these is read.
    """
    possible = possible_blocks(spark, root, queries).persist()
    names = [r.word for r in possible.select(F.explode("words.word").alias("word")).distinct().collect()]
    promising = Window.partitionBy("query").orderBy(F.desc("most"), "block")
    first = possible.withColumn("place", F.row_number().over(promising)).where(F.col("place") <= k)
    reached = (_best(_scores(spark, root, first, names), k).where(F.col("position") == k)
               .select("query", F.col("score").alias("reached")).collect())  # one row per query
    bars = spark.createDataFrame([tuple(r) for r in reached], "query string, reached double")
    # Scores are rounded, so a block just below may still tie.
    needed = possible.join(F.broadcast(bars), "query", "left").where("reached IS NULL OR most >= reached - 0.000001")
    best = _best(_scores(spark, root, needed, names), k)
    return best.select("query", "position", "file_path", "line_no", "score"), needed.select("query", "block")
