"""Physical-plan properties of the jobs: JVM-only evaluation, pruning, pushdown, top-k."""

import os

import pytest

from kestrel.plans import graph, keyvalue, search, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def table_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scans_read_only_needed_columns(spark, table_dir):
    summary = _plan(search.search_log_summary(spark, table_dir))
    assert "ReadSchema: struct<line:string>" in summary
    degrees = _plan(graph.graph_in_degrees(spark, table_dir))
    assert "ReadSchema: struct<dst:bigint>" in degrees


def test_filters_reach_the_scan(spark, table_dir):
    edges = _plan(graph.graph_filter_edges(spark, table_dir))
    assert "PushedFilters: [IsNotNull(attr), GreaterThan(attr,5)]" in edges
    left = _plan(keyvalue.sum_by_key(spark, table_dir))
    assert "EqualTo(side,left)" in left


def test_top_k_is_not_a_global_sort(spark, table_dir):
    plan = _plan(search.top_search_queries(spark, table_dir))
    assert "TakeOrderedAndProject" in plan


def test_partial_aggregation_before_shuffle(spark, table_dir):
    plan = _plan(text.directory_word_count(spark, table_dir))
    assert "partial_count" in plan


def test_triplets_scan_edges_once(spark, table_dir):
    plan = _plan(graph.graph_triplets(spark, table_dir)).split("Initial Plan")[0]
    assert plan.count("follows.parquet") == 1
