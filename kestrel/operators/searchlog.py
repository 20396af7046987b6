"""Search-engine query log: parsing, cleaning and per-user statistics.

A good log line holds six tab-separated fields: access time (``yyyyMMddHHmmss``),
user id, query, result rank, click order and clicked URL.  Fields are split with
the keep-inner-empties rule of :func:`split_keep_inner`, so a line with an empty URL
has five fields and is rejected while a trailing tab still gives six.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import field_count, nth_field, strict_int, stripped
from kestrel.operators.ordering import top_k
from kestrel.session import scratch_path

SEARCH_FIELDS = ("access_time", "user_id", "query", "result_rank", "click_order", "url")
FIELD_COUNT = len(SEARCH_FIELDS)
# Field positions (0-based) of the clicked result's rank and the click order.
RANK_FIELD, CLICK_FIELD = 3, 4


def is_well_formed_line(line: Column | str = "line") -> Column:
    """Exactly six fields once trailing empty fields are dropped.

    Counted without building an array, so the test stays cheap when the
    optimizer copies it into several places (filters get no
    common-subexpression elimination).
    """
    return field_count(line, "\t") == F.lit(FIELD_COUNT)


def line_field(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a well-formed line, taken between tabs.

    Callers test :func:`is_well_formed_line` first, so the field always exists.
    """
    return nth_field(line, "\t", index, checked=False)


def typed_line_columns(line: Column | str = "line") -> list[Column]:
    """Named, typed columns of a well-formed line; text fields stay as written."""
    return [
        line_field(line, 0).alias("access_time"),
        line_field(line, 1).alias("user_id"),
        line_field(line, 2).alias("query"),
        strict_int(line_field(line, RANK_FIELD)).alias("result_rank"),
        strict_int(line_field(line, CLICK_FIELD)).alias("click_order"),
        line_field(line, 5).alias("url"),
    ]


def clean_search_log(log: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Well-formed lines only, one row per line, with named and typed fields.

    Rank and click order that are not plain integers become null; such lines are
    kept.  Columns listed in ``keep`` (the line id) are carried through.
    """
    return (log.where(is_well_formed_line(line_col))
            .select(*keep, *typed_line_columns(line_col)))


def is_match(line: Column | str, rank: int = 1, click: int = 2) -> Column:
    """Well-formed with the given rank and click order (a null never matches)."""
    m = (is_well_formed_line(line) & (strict_int(line_field(line, RANK_FIELD)) == rank)
         & (strict_int(line_field(line, CLICK_FIELD)) == click))
    return F.coalesce(m, F.lit(False))


def rank_click_filter(clean: DataFrame, rank: int = 1, click: int = 2) -> DataFrame:
    """Lines whose clicked result had rank ``rank`` and was click number ``click``."""
    return clean.where((F.col("result_rank") == rank) & (F.col("click_order") == click))


def search_log_summary(log: DataFrame, line_col: str = "line", rank: int = 1,
                       click: int = 2) -> DataFrame:
    """Total, well-formed and matching line counts in one pass over the log."""
    return log.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(is_well_formed_line(line_col)).alias("well_formed"),
        F.count_if(is_match(line_col, rank, click)).alias("matching"),
    )


def search_log_report(log: DataFrame, line_col: str = "line", k: int = 10, rank: int = 1,
                      click: int = 2) -> tuple[DataFrame, DataFrame]:
    """Line counts and the ``k`` users with most searches, from one scan of the log.

    Lines are grouped by user id (null for lines that are not well-formed) with
    their line and match counts, combined map-side before the shuffle.  That
    per-user table is written to the scratch folder: the summary sums it and the
    top-k reads it again, so the log itself is read once.
    """
    spark, path = log.sparkSession, scratch_path(log.sparkSession, "lines-per-user")
    (log.groupBy(F.when(is_well_formed_line(line_col), line_field(line_col, 1))
                 .alias("user_id"))
     .agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_match(line_col, rank, click)).alias("matching"))
     .write.parquet(path))
    per_key = spark.read.parquet(path)
    summary = per_key.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("lines"))), F.lit(0))
        .cast("bigint").alias("well_formed"),
        F.coalesce(F.sum("matching"), F.lit(0)).cast("bigint").alias("matching"))
    per_user = (per_key.where(F.col("user_id").isNotNull())
                .select("user_id", F.col("lines").alias("searches")))
    return summary, top_search_users(per_user, k)


def searches_per_user(clean: DataFrame) -> DataFrame:
    """Number of well-formed lines per exact user id (partial, then final count)."""
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("searches"))


def top_search_users(per_user: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most searches; ties to the smaller user id."""
    return top_k(per_user, k, [F.desc("searches"), F.asc("user_id")],
                 ["user_id", "searches"])


def normalized_query(query: Column | str = "query") -> Column:
    """Trim, drop one enclosing pair of square brackets, trim again."""
    q = stripped(query)
    bracketed = q.startswith("[") & q.endswith("]") & (F.length(q) >= F.lit(2))
    unwrapped = F.when(bracketed, F.substring(q, F.lit(2), F.length(q) - F.lit(2))).otherwise(q)
    return stripped(unwrapped)


def top_search_queries(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty queries; ties to the smaller query."""
    normalized = clean.select(normalized_query("query").alias("q")).where(F.col("q") != "")
    counts = normalized.groupBy("q").agg(F.count(F.lit(1)).alias("searches"))
    ranked = top_k(counts, k, [F.desc("searches"), F.asc("q")], ["q", "searches"])
    return ranked.select("position", F.col("q").alias("query"), "searches")


def access_time_ntz(text: Column | str = "access_time") -> Column:
    """``yyyyMMddHHmmss`` text as a zone-less timestamp; null when not a valid time."""
    t = F.col(text) if isinstance(text, str) else text
    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                  part(9, 2), part(11, 2), part(13, 2))
    # Seconds are tested too: the constructor reads 60 as the next minute.
    return F.when(t.rlike(r"^[0-9]{12}[0-5][0-9]\z"), ts)


def daily_activity(clean: DataFrame) -> DataFrame:
    """Searches and exact distinct users per calendar day of the access time."""
    dated = (clean.select(F.to_date(access_time_ntz("access_time")).alias("day"), "user_id")
             .where(F.col("day").isNotNull()))
    return dated.groupBy("day").agg(F.count(F.lit(1)).alias("searches"),
                                    F.countDistinct("user_id").alias("users"))


def rising_queries(clean: DataFrame, k: int = 10) -> DataFrame:
    """For each day the ``k`` queries whose number of users rose most since the day before.

    The figures of a day and of the day before meet in one aggregation, so no join is needed.
    """
    used = clean.select(F.to_date(access_time_ntz("access_time")).alias("day"),
                        normalized_query("query").alias("query"), "user_id").where("day IS NOT NULL AND query <> ''")
    users = used.distinct().groupBy("day", "query").agg(F.count(F.lit(1)).alias("users"))
    first = used.agg(F.min("day")).first()[0]
    both = users.select(F.explode(F.array(
        F.struct("day", F.col("users").alias("today"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("today"),
                 F.col("users").alias("before")))).alias("d"), "query")
    rises = (both.groupBy("d.day", "query").agg(F.sum("d.today").alias("users"), F.sum("d.before").alias("before"))
             .select("day", "query", "users", (F.col("users") - F.col("before")).alias("rise"))
             .where((F.col("rise") >= 1) & (F.col("day") > F.lit(first).cast("date"))))
    most = Window.partitionBy("day").orderBy(F.desc("rise"), "query")
    return (rises.withColumn("position", F.row_number().over(most).cast("int")).where(F.col("position") <= k)
            .select("day", "position", "query", "users", "rise"))


def searcher_retention(clean: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many searched again each number of days later.

    Users are first reduced to one row per day, so a user with very many searches weighs no more
    than one with a few.
    """
    days = (clean.select("user_id", F.to_date(access_time_ntz("access_time")).alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    counts = (days.join(first, "user_id")
              .groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("users")))
    new = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("new_users"))
    return counts.join(new, "first_day").select("first_day", "days_after", "users", "new_users")


def approx_daily_searchers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per day estimated with a HyperLogLog++ sketch.

    Each task keeps a fixed-size register array per day instead of the set of
    ids, so memory does not grow with the number of users.  ``rsd`` is the
    target relative standard deviation.
    """
    dated = (clean.select(F.to_date(access_time_ntz("access_time")).alias("day"), "user_id")
             .where(F.col("day").isNotNull()))
    return dated.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("distinct_users"))


def ingest_search_log(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its typed fields; ``ok`` is false for lines that are not well-formed.

    Only rejected lines keep their text.
    """
    ok = F.coalesce(is_well_formed_line(line_col), F.lit(False))
    return (log.select("line_id", *typed_line_columns(line_col), ok.alias("ok"),
                       F.when(~ok, F.col(line_col)).alias("line"))
            .withColumn("access_time", access_time_ntz("access_time")))


def clicks_by_rank(clean: DataFrame) -> DataFrame:
    """Per result rank: clicked lines, and how many were the user's first click."""
    ranked = clean.where(F.col("result_rank").isNotNull())
    return ranked.groupBy("result_rank").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("click_order") == 1).alias("first_clicks"))
