import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.components import connected_components
from kestrel.plans import graph as P
from tests.sql_compare import assert_matches_sql

CASES = [
    (P.graph_build, P.GRAPH_VERTICES_SQL),
    (P.graph_filter_vertices, P.VERTICES_OVER_THIRTY_SQL),
    (P.graph_filter_edges, P.HEAVY_EDGES_SQL),
    (P.graph_triplets, P.EDGE_TRIPLETS_SQL),
    (P.graph_filter_triplets, P.HEAVY_EDGE_TRIPLETS_SQL),
    (P.graph_out_degrees, P.OUT_DEGREES_SQL),
    (P.graph_in_degrees, P.IN_DEGREES_SQL),
    (P.graph_degrees, P.TOTAL_DEGREES_SQL),
    (P.graph_max_degrees, P.MAX_DEGREES_SQL),
    (P.graph_map_vertices, P.AGED_VERTICES_SQL),
    (P.graph_map_edges, P.TRIPLED_EDGES_SQL),
    (P.graph_subgraph, P.SUBGRAPH_EDGES_SQL),
    (P.graph_balanced_vertices, P.BALANCED_VERTICES_SQL),
    (P.graph_aggregate_messages, P.MESSAGE_TOTALS_SQL),
    (P.follower_graph_report, P.FOLLOWER_REPORT_SQL),
    (P.follower_sentences, P.FOLLOWER_SENTENCES_SQL),
    (P.mutual_follows, P.MUTUAL_FOLLOWS_SQL),
    (P.follow_suggestions, P.FOLLOW_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_jobs_match_sql(spark, data_root, scale, job, sql):
    table_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, table_dir), table_dir, sql)


@pytest.fixture()
def tangled(spark):
    # Made-up members, one listed twice; edges with a repeat, a self-loop and an unknown end.
    members = spark.createDataFrame([(10, "Mo", 30), (10, "Al", 64), (20, None, 29), (30, "Zoe", 64)],
                                    "id long, name string, age int")
    edges = spark.createDataFrame([(10, 20, 1), (10, 20, 1), (20, 20, 5), (30, 20, 2), (99, 10, 9), (20, 30, 4)],
                                  "src long, dst long, attr int")
    return G.build_vertices(members, edges), G.unique_members(members), edges


def test_repeats_loops_and_unknown_ends(tangled):
    vertices, members, edges = tangled
    prof = {r.id: r for r in G.follower_profile(vertices, members, edges).collect()}
    assert {i: (r.in_degree, r.out_degree) for i, r in prof.items()} == {
        10: (1, 2), 20: (4, 2), 30: (1, 1), 99: (0, 1)}
    assert prof[20].oldest_follower_id == 10  # as old as 30, and the smaller id
    assert prof[20].mean_follower_age == (64 + 64 + 29 + 64) / 4
    assert (prof[10].oldest_follower_id, prof[10].mean_follower_age) == (None, None)  # its follower is unknown
    assert [r.id for r in G.balanced_vertices(vertices, edges).collect()] == [30]
    maxima = {r.kind: (r.id, r.degree) for r in G.max_degrees(edges).collect()}
    assert maxima == {"out": (10, 2), "in": (20, 4), "total": (20, 6)}
    kept, kept_edges = G.subgraph(members, edges, F.col("age") >= 29)
    assert sorted(r.id for r in kept.collect()) == [10, 20, 30] and kept_edges.count() == 5
    sentences = {r.id: r for r in G.follower_sentences(G.follower_profile(vertices, members, edges)).collect()}
    assert sentences[20].oldest_sentence == "Al is the oldest follower of null."
    assert sentences[20].mean_sentence == "The average age of null's followers is 55.25."
    assert sentences[99].oldest_sentence == "null does not have any followers."


def test_subgraph_stores_its_vertices(spark, data_root, tmp_dir):
    table_dir = os.path.join(data_root, "odd")
    P.graph_subgraph(spark, table_dir, output=tmp_dir)
    kept = spark.read.parquet(f"{tmp_dir}/vertices")
    assert kept.columns == ["id", "name", "age"] and kept.agg(F.min("age")).first()[0] == 30


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(500, 900)]
    ring = [(3, 2), (2, 1), (1, 3), (3, 3)]
    edges = spark.createDataFrame([*chain, *star, *ring, (None, 4), (42, 42)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 900)]} | {1: 1, 2: 1, 3: 1, 42: 42}
    assert got == want
    assert connected_components(edges.limit(0)).count() == 0


def test_shortest_decimal(spark):
    df = spark.createDataFrame([(35.0,), (1 / 3,), (56.25,), (None,)], "x double")
    got = [r[0] for r in df.select(G.shortest_decimal(F.col("x"))).collect()]
    assert got == ["35.0", "0.3333333333333333", "56.25", None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_follower_components_equal_a_search(spark, data_root, scale):
    table_dir = os.path.join(data_root, scale)
    near = {r.id: set() for r in spark.read.parquet(f"{table_dir}/members.parquet").collect()}
    for r in spark.read.parquet(f"{table_dir}/follows.parquet").collect():
        near.setdefault(r.src, set()).add(r.dst)
        near.setdefault(r.dst, set()).add(r.src)
    want, left = {}, set(near)
    while left:
        group, open_ends = set(), {min(left)}
        while open_ends:
            group |= open_ends
            open_ends = set().union(*(near[i] for i in open_ends)) - group
        want |= {i: (min(group), len(group)) for i in group}
        left -= group
    got = P.follower_components(spark, table_dir).collect()
    assert {r.id: (r.component, r.size) for r in got} == want and len(got) == len(want)
