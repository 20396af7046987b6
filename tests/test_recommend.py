"""Site recommendations from shared visits."""

import os
import random
from kestrel.plans import search
from tests.sql_compare import assert_matches_sql


def _visits(spark, sites):
    return spark.createDataFrame([(u, s) for u, own in sites.items() for s in own], "user_id string, site string")


def test_trending_queries(spark, data_root):
    for scale in ("sf0.001", "odd"):
        table_dir = os.path.join(data_root, scale)
        assert_matches_sql(search.trending_queries(spark, table_dir), table_dir, search.TRENDING_QUERIES_SQL)
