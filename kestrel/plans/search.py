"""Search-log jobs over the ``search_log`` table (``line_id``, raw ``line``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import searchlog as S
from kestrel.operators import recommend, sessions
from kestrel.operators.searchpaths import frequent_paths
from kestrel.sinks.tables import read_split, write_split
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

log = logging.getLogger(__name__)


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "search_log")


def search_log_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Well-formed lines with named fields; rank and click order as integers."""
    return S.clean_search_log(_log(spark, sf_dir))


def search_rank_click_filter(spark: SparkSession, sf_dir: str, rank: int = 1,
                             click: int = 2) -> DataFrame:
    """Well-formed lines whose clicked result had rank 1 and was the second click."""
    return S.rank_click_filter(S.clean_search_log(_log(spark, sf_dir)), rank, click)


def search_log_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total, well-formed and matching line counts in one scan."""
    return S.search_log_summary(_log(spark, sf_dir))


def searches_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Well-formed lines per exact user id."""
    return S.searches_per_user(S.clean_search_log(_log(spark, sf_dir)))


def top_search_queries(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent normalised queries."""
    return S.top_search_queries(S.clean_search_log(_log(spark, sf_dir)), k)


def search_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Searches and distinct users per day."""
    return S.daily_activity(S.clean_search_log(_log(spark, sf_dir)))


def approx_distinct_searchers_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct users per day from a HyperLogLog++ sketch (1% target error)."""
    return S.approx_daily_searchers(S.clean_search_log(_log(spark, sf_dir)), rsd=0.01)


def search_log_statistics(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Report the line counts, then return the ``k`` users with most searches.

    Both come from one scan of the log (see :func:`searchlog.search_log_report`).
    """
    summary, top = S.search_log_report(_log(spark, sf_dir), k=k)
    totals = summary.first()
    log.info("search log: %s lines, %s well-formed, %s with rank 1 and click 2",
             totals["total_lines"], totals["well_formed"], totals["matching"])
    return top


def search_log_ingest(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Write typed rows and a quarantine of malformed lines; return the typed table.

    Both are written in one pass, as the folders ``ok=true`` and ``ok=false`` of
    ``search_log``, and replaced as a whole, so re-running over the same input
    gives the same tables.
    """
    path = f"{output or scratch_path(spark, 'search_log_ingest')}/search_log"
    rows = S.ingest_search_log(_log(spark, sf_dir))
    write_split(rows, path)
    kept = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name not in ("ok", "line"))
    return read_split(spark, path, True, kept)


def site_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten sites for each searcher to visit, learned from all clicked results.

    How many held-out visits the same method would have recommended is logged first.
    """
    visits = recommend.visited_sites(S.clean_search_log(_log(spark, sf_dir)))
    tested = recommend.held_out_hits(visits).first()
    log.info("site recommendations: %s of %s held-out visits hit", tested["hits"], tested["held_out"])
    return recommend.recommend_sites(visits)


def trending_queries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each day the ten queries that gained the most searching users since the day before."""
    return S.rising_queries(S.clean_search_log(_log(spark, sf_dir)))


# Tab fields of a line: leading and inner empties kept, trailing ones dropped.
TAB_FIELDS_SQL = ("CASE WHEN line = '' THEN [''] "
                  "WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] "
                  "ELSE string_split(rtrim(line, chr(9)), chr(9)) END")


def _int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


CLEAN_SEARCH_LINES_SQL = f"""
WITH s AS (SELECT line_id, {TAB_FIELDS_SQL} AS f FROM search_log)
SELECT line_id, f[1] AS access_time, f[2] AS user_id, f[3] AS query,
       {_int_sql('f[4]')} AS result_rank, {_int_sql('f[5]')} AS click_order, f[6] AS url
FROM s WHERE len(f) = 6
"""

RANK_ONE_SECOND_CLICK_SQL = f"""
SELECT * FROM ({CLEAN_SEARCH_LINES_SQL}) c WHERE result_rank = 1 AND click_order = 2
"""

SEARCH_LINE_COUNTS_SQL = f"""
WITH s AS (SELECT {TAB_FIELDS_SQL} AS f FROM search_log)
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE len(f) = 6) AS well_formed,
       count(*) FILTER (WHERE len(f) = 6 AND {_int_sql('f[4]')} = 1 AND {_int_sql('f[5]')} = 2)
         AS matching
FROM s
"""

SEARCHES_PER_USER_SQL = f"""
SELECT user_id, count(*) AS searches FROM ({CLEAN_SEARCH_LINES_SQL}) c GROUP BY user_id
"""

TOP_SEARCH_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY searches DESC, user_id) AS INTEGER) AS position,
       user_id, searches
FROM ({SEARCHES_PER_USER_SQL}) u
ORDER BY searches DESC, user_id LIMIT 10
"""

TOP_SEARCH_QUERIES_SQL = f"""
WITH q AS (
  SELECT trim(CASE WHEN trim(query) LIKE '[%]' AND length(trim(query)) >= 2
                   THEN substr(trim(query), 2, length(trim(query)) - 2)
                   ELSE trim(query) END) AS q
  FROM ({CLEAN_SEARCH_LINES_SQL}) c),
counts AS (SELECT q, count(*) AS searches FROM q WHERE q <> '' GROUP BY q)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, q) AS INTEGER) AS position,
       q AS query, searches
FROM counts ORDER BY searches DESC, q LIMIT 10
"""

DAILY_SEARCH_ACTIVITY_SQL = f"""
WITH d AS (
  SELECT CAST(try_strptime(access_time, '%Y%m%d%H%M%S') AS DATE) AS day, user_id
  FROM ({CLEAN_SEARCH_LINES_SQL}) c
  WHERE regexp_full_match(access_time, '[0-9]{{14}}'))
SELECT day, count(*) AS searches, count(DISTINCT user_id) AS users
FROM d WHERE day IS NOT NULL GROUP BY day
"""


def search_clicks_by_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clicked lines per result rank and how many were first clicks."""
    return S.clicks_by_rank(S.clean_search_log(_log(spark, sf_dir)))


CLICKS_BY_RANK_SQL = f"""
SELECT result_rank, count(*) AS clicks, count(*) FILTER (WHERE click_order = 1) AS first_clicks
FROM ({CLEAN_SEARCH_LINES_SQL}) c WHERE result_rank IS NOT NULL GROUP BY result_rank
"""

INGESTED_SEARCH_LINES_SQL = f"""
SELECT line_id,
       CASE WHEN regexp_full_match(access_time, '[0-9]{{14}}')
            THEN try_strptime(access_time, '%Y%m%d%H%M%S') END AS access_time,
       user_id, query, result_rank, click_order, url
FROM ({CLEAN_SEARCH_LINES_SQL}) c
"""


def searcher_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many of the users first seen on a day came back on each later day."""
    return S.searcher_retention(S.clean_search_log(_log(spark, sf_dir)))


RETAINED_SEARCHERS_SQL = f"""
WITH d AS (
  SELECT DISTINCT user_id, CAST(try_strptime(access_time, '%Y%m%d%H%M%S') AS DATE) AS day
  FROM ({CLEAN_SEARCH_LINES_SQL}) c
  WHERE regexp_full_match(access_time, '[0-9]{{14}}')),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d WHERE day IS NOT NULL),
n AS (SELECT first_day, count(DISTINCT user_id) AS new_users FROM f GROUP BY first_day)
SELECT f.first_day, CAST(day - f.first_day AS INTEGER) AS days_after, count(*) AS users, n.new_users
FROM f JOIN n ON f.first_day = n.first_day GROUP BY ALL
"""


def search_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's searches in sessions that end after 30 minutes without one."""
    return sessions.search_sessions(S.clean_search_log(_log(spark, sf_dir)))


def query_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every query the ten that users most often search for next."""
    return sessions.next_queries(S.clean_search_log(_log(spark, sf_dir)))


def search_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three or more queries that many sessions contain in the same order."""
    return frequent_paths(S.clean_search_log(_log(spark, sf_dir)))


TIMED_SEARCHES_SQL = f"""
SELECT * FROM (
  SELECT line_id, user_id, try_strptime(access_time, '%Y%m%d%H%M%S') AS time,
         trim(CASE WHEN trim(query) LIKE '[%]' AND length(trim(query)) >= 2
                   THEN substr(trim(query), 2, length(trim(query)) - 2)
                   ELSE trim(query) END) AS query
  FROM ({CLEAN_SEARCH_LINES_SQL}) c WHERE regexp_full_match(access_time, '[0-9]{{14}}')) t
WHERE time IS NOT NULL
"""

SEARCH_SESSIONS_SQL = f"""
WITH o AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time, line_id)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM ({TIMED_SEARCHES_SQL}) l),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY time, line_id) AS session FROM o)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS searches,
       count(DISTINCT query) FILTER (WHERE query <> '') AS queries
FROM n GROUP BY user_id, session
"""

QUERY_SUGGESTIONS_SQL = f"""
WITH s AS (
  SELECT query, lead(query) OVER w AS next_query, lead(time) OVER w - time AS pause
  FROM ({TIMED_SEARCHES_SQL}) l WHERE query <> ''
  WINDOW w AS (PARTITION BY user_id ORDER BY time, line_id)),
c AS (SELECT query, next_query, count(*) AS times FROM s
      WHERE query <> next_query AND pause <= INTERVAL 30 MINUTE GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY times DESC, next_query) AS position FROM c)
SELECT query, CAST(position AS INTEGER) AS position, next_query, times FROM r WHERE position <= 10
"""

TRENDING_QUERIES_SQL = f"""
WITH l AS ({CLEAN_SEARCH_LINES_SQL}),
q AS (SELECT DISTINCT CAST(try_strptime(access_time, '%Y%m%d%H%M%S') AS DATE) AS day, trim(query) AS q, user_id
      FROM l WHERE regexp_full_match(access_time, '[0-9]{{14}}')),
c AS (SELECT day, user_id,
             trim(CASE WHEN length(q) >= 2 AND starts_with(q, '[') AND ends_with(q, ']') THEN q[2:-2] ELSE q END) AS query
      FROM q WHERE day IS NOT NULL),
u AS (SELECT day, query, count(DISTINCT user_id) AS users FROM c WHERE query <> '' GROUP BY ALL),
r AS (SELECT u.day, u.query, u.users, u.users - coalesce(b.users, 0) AS rise
      FROM u LEFT JOIN u b ON u.query = b.query AND b.day = u.day - 1 WHERE u.day > (SELECT min(day) FROM u))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, query) AS INTEGER) AS position, query, users, rise
FROM r WHERE rise >= 1 QUALIFY row_number() OVER (PARTITION BY day ORDER BY rise DESC, query) <= 10
"""
