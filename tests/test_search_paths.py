"""Frequent search paths against plain counting of every path."""

import datetime as dt
import os
import random

import pytest

from kestrel.operators.searchpaths import frequent_paths
from kestrel.plans import search
from tests.sql_compare import duck_connection


def _plain_paths(rows, least, one_in):
    """Rows are ``(user, time, line, query)``."""
    sessions, before = [], None
    for user, time, _, query in sorted(rows):
        if before is None or before[0] != user or time - before[1] > dt.timedelta(minutes=30):
            sessions.append([])
        before = (user, time)
        if query and (not sessions[-1] or sessions[-1][-1] != query):
            sessions[-1].append(query)
    needed, found = max(least, len(sessions) / one_in), {}

    def grow(path, places):
        following = {}
        for number, place in places:
            for query in set(sessions[number][place:]):
                following.setdefault(query, []).append((number, sessions[number].index(query, place) + 1))
        for query, own in following.items():
            if len(own) >= needed:
                if len(path) >= 2:
                    found["\t".join([*path, query])] = (len(path) + 1, len(own))
                grow([*path, query], own)

    grow([], [(i, 0) for i in range(len(sessions))])
    return found


def test_paths_of_made_up_sessions(spark):
    # Made-up searches: repeats, empty queries, and pauses of exactly half an hour.
    rng, rows = random.Random(12), []
    for user in "abcdefgh":
        time = dt.datetime(2026, 3, 2)
        for _ in range(40):
            time += dt.timedelta(minutes=rng.choice([0, 1, 20, 30, 31, 31]))
            rows.append((user, time, len(rows), rng.choice(["x", "x", "y", "z", "v w", ""])))
    lines = spark.createDataFrame([(i, u, t.strftime("%Y%m%d%H%M%S"), q) for u, t, i, q in rows],
                                  "line_id long, user_id string, access_time string, query string")
    for least, one_in in ((4, 2000), (2, 12)):
        want = _plain_paths(rows, least, one_in)
        got = {r.path: (r.length, r.sessions) for r in frequent_paths(lines, least, one_in).collect()}
        assert got == want and want
    assert frequent_paths(lines.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_paths_of_the_log(spark, data_root, scale):
    table_dir = os.path.join(data_root, scale)
    rows = duck_connection(table_dir).sql(
        f"SELECT user_id, time, line_id, query FROM ({search.TIMED_SEARCHES_SQL}) l").fetchall()
    got = search.search_paths(spark, table_dir).collect()
    assert {r.path: (r.length, r.sessions) for r in got} == _plain_paths(rows, 2, 2000) and len(got) == len({r.path for r in got})
