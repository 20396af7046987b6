import os

import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import split_keep_inner, strict_int
from kestrel.operators import searchlog as S
from kestrel.operators import sessions
from kestrel.plans import search as P
from tests.sql_compare import assert_matches_sql

CASES = [
    (P.search_log_clean, P.CLEAN_SEARCH_LINES_SQL, False),
    (P.search_rank_click_filter, P.RANK_ONE_SECOND_CLICK_SQL, False),
    (P.search_log_summary, P.SEARCH_LINE_COUNTS_SQL, False),
    (P.searches_per_user, P.SEARCHES_PER_USER_SQL, False),
    (P.search_log_statistics, P.TOP_SEARCH_USERS_SQL, True),
    (P.top_search_queries, P.TOP_SEARCH_QUERIES_SQL, True),
    (P.search_daily_activity, P.DAILY_SEARCH_ACTIVITY_SQL, False),
    (P.searcher_retention, P.RETAINED_SEARCHERS_SQL, False),
    (P.search_clicks_by_rank, P.CLICKS_BY_RANK_SQL, False),
    (P.search_log_ingest, P.INGESTED_SEARCH_LINES_SQL, False),
    (P.search_sessions, P.SEARCH_SESSIONS_SQL, False),
    (P.query_suggestions, P.QUERY_SUGGESTIONS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_jobs_match_sql(spark, data_root, scale, job, sql, ordered):
    table_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, table_dir), table_dir, sql, ordered=ordered)


def test_split_rule(spark):
    rows = [("a  b",), (" a",), ("a b  ",), ("",), ("   ",), ("a\tb",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(split_keep_inner("s", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["a\tb"], None]


def test_strict_int(spark):
    rows = [("1",), ("+2",), ("-3",), (" 1",), ("1.0",), ("2 ",), ("x",), ("",), ("99999999999",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(strict_int("s")).collect()]
    assert got == [1, 2, -3, None, None, None, None, None, None]


def test_log_line_shapes(spark):
    # Made-up log lines covering the field-count rules.
    lines = [
        (1, "20260302000627\tu1\t[q]\t1\t2\thttp://a"),   # good, matches
        (2, "20260302000627\tu1\tq\t1\t2\t"),             # empty URL: five fields
        (3, "20260302000627\tu1\tq\t1\t2\thttp://a\t"),   # trailing tab: still six
        (4, "20260302000627\tu1\tq\t1\t2\thttp://a\tx"),  # seven fields
        (5, "20260302000627\tu2\tq\t 1\t2\thttp://a"),    # rank with a space
        (6, ""),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    summary = S.search_log_summary(df).first()
    assert (summary.total_lines, summary.well_formed, summary.matching) == (6, 3, 2)
    clean = S.clean_search_log(df).orderBy("line_id").collect()
    assert [r.line_id for r in clean] == [1, 3, 5]
    assert clean[2].result_rank is None


def test_access_time_parsing(spark):
    df = spark.createDataFrame([("20260302000627",), ("20261302000627",), ("2026030200062",),
                                ("20260302235960",), ("20260302235959\n",)], "t string")
    got = [r[0] for r in df.select(S.access_time_ntz("t")).collect()]
    assert str(got[0]) == "2026-03-02 00:06:27" and got[1:] == [None] * 4


def test_approx_searchers_within_five_percent(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.01")
    est = {r.day: r.distinct_users for r in P.approx_distinct_searchers_daily(spark, table_dir).collect()}
    exact = {r.day: r.users for r in P.search_daily_activity(spark, table_dir).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_ingest_quarantines_and_is_idempotent(spark, data_root, tmp_dir):
    table_dir = os.path.join(data_root, "odd")
    first = P.search_log_ingest(spark, table_dir, output=tmp_dir)
    n_good = first.count()
    again = P.search_log_ingest(spark, table_dir, output=tmp_dir)
    assert again.count() == n_good
    bad = spark.read.parquet(f"{tmp_dir}/search_log").where("not ok")
    total = spark.read.parquet(os.path.join(table_dir, "search_log.parquet")).count()
    assert n_good + bad.count() == total
    assert dict(again.dtypes)["access_time"] == "timestamp_ntz"
    assert bad.where("line IS NULL").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_counts_equal_the_summary(spark, data_root, scale):
    log = spark.read.parquet(os.path.join(data_root, scale, "search_log.parquet"))
    summary, top = S.search_log_report(log, k=10)
    assert tuple(summary.first()) == tuple(S.search_log_summary(log).first())
    assert top.count() <= 10


def test_pauses_of_half_an_hour(spark):
    # Made-up lines around the limit of 30 minutes, one pause across midnight.
    times = [("20260302234500", "a"), ("20260303001500", "[b]"), ("20260303001500", "a"), ("20260303004501", "b"),
             ("20260303004502", ""), ("20260303011502", " b "), ("20260303011502", "c")]
    log = spark.createDataFrame([(i, f"{t}\tu\t{q}\t1\t1\thttp://x") for i, (t, q) in enumerate(times)],
                                "line_id long, line string")
    clean = S.clean_search_log(log)
    got = sorted((str(r.session_start)[11:], str(r.session_end)[11:], r.searches, r.queries)
                 for r in sessions.search_sessions(clean).collect())
    assert got == [("00:45:01", "01:15:02", 4, 2), ("23:45:00", "00:15:00", 3, 2)]
    steps = {(r.query, r.position, r.next_query, r.times) for r in sessions.next_queries(clean).collect()}
    assert steps == {("a", 1, "b", 1), ("b", 1, "a", 1), ("b", 2, "c", 1)}
