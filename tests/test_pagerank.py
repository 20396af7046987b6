import os

import pytest

from kestrel.operators.pagerank import delta_pagerank
from kestrel.plans import pagerank as P
from tests.sql_compare import assert_matches_sql

CASES = [
    (P.page_ranks, P.RAW_PAGE_RANKS_SQL, False),
    (P.pagerank_normalized, P.NORMALIZED_PAGE_RANKS_SQL, False),
    (P.pagerank_top_pages, P.TOP_PAGES_SQL, True),
    (P.follower_pagerank, P.FOLLOWER_RANKS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_pagerank_jobs_match_sql(spark, data_root, scale, job, sql, ordered):
    table_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, table_dir), table_dir, sql, ordered=ordered)


def test_small_graph(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(1, 5)], "id long")
    ranks = {r.id: round(r.rank, 6) for r in delta_pagerank(spark, vertices, edges).collect()}
    assert ranks == {1: 0.354774, 2: 0.782216, 3: 0.482256, 4: 0.354774}


def test_salted_sources_give_same_ranks(spark):
    # A made-up star: vertex 0 links to 300 targets, which link back.
    rows = [(0, i) for i in range(1, 301)] + [(i, 0) for i in range(1, 301)] + [(5, 6), (6, 5)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(0, 301)], "id long")
    plain = {r.id: r.rank for r in delta_pagerank(spark, vertices, edges).collect()}
    salted = {r.id: r.rank for r in delta_pagerank(spark, vertices, edges, bucket_targets=10).collect()}
    assert plain.keys() == salted.keys()
    assert all(abs(plain[i] - salted[i]) < 1e-12 for i in plain)
