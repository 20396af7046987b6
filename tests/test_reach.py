"""Triangles and distances against plain versions."""

import os
import random
from itertools import combinations

import pytest

from kestrel.operators.reach import cores, corners, distances, mutual_groups, neighbour_pairs, triangles
from kestrel.plans import graph, pagerank
from tests.sql_compare import assert_matches_sql


def test_triangles_of_a_star_and_a_clique(spark):
    # Made-up graph: vertex 0 touches 300 others, of which 1 to 8 also touch each other.
    edges = [(0, i) for i in range(1, 301)] + [(b, a) for a, b in combinations(range(1, 9), 2)] + [(5, 5), (0, 1), (1, 0)]
    frame = spark.createDataFrame(edges, "src long, dst long")
    found = {r.id: (r.neighbours, r.triangles)
             for r in triangles(spark.createDataFrame([(0,), (999,)], "id long"), frame).collect()}
    assert found[0] == (300, 28) and found[999] == (0, 0) and found[1] == (8, 28) and found[300] == (1, 0)
    # The star's hub would make 44,850 pairs.
    assert corners(neighbour_pairs(frame)).count() == 84


def test_cores_equal_peeling(spark):
    rng = random.Random(3)
    # Made-up graph: a dense part, a sparse part, a hub with many leaves, a path and a loop.
    edges = [(rng.randrange(12), rng.randrange(12)) for _ in range(60)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    edges += [(100, i) for i in range(101, 160)] + [(i, i + 1) for i in range(200, 215)] + [(300, 300)]
    near = {x: set() for e in edges for x in e}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want, left = dict.fromkeys(near, 0), set(near)
    for k in range(1, 60):
        while weak := {x for x in left if len(near[x] & left) < k}:
            left -= weak
        want |= dict.fromkeys(left, k)
    found = cores(spark.createDataFrame([(x,) for x in near], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    assert dict(map(tuple, found.collect())) == want and max(want.values()) > 4


def test_distances_equal_plain_search(spark):
    rng = random.Random(2)
    links = {(rng.randrange(60), rng.randrange(60)) for _ in range(90)} | {(i, i + 1) for i in range(100, 112)}
    starts = [3, 100, 777]
    want = set()
    for start in starts:
        seen, front, steps = {start}, {start}, 0
        while front:
            want |= {(start, x, steps) for x in front}
            front, steps = {b for a, b in links if a in front} - seen, steps + 1
            seen |= front
    frame = spark.createDataFrame([*links, *links], "src long, dst long")
    got = distances(spark, frame, starts).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert distances(spark, frame, []).count() == 0


def test_mutual_groups_equal_plain_reach(spark):
    rng = random.Random(7)
    # Made-up links: random ones, two rings joined one way, a long chain, a loop and repeats.
    links = [(rng.randrange(50), rng.randrange(50)) for _ in range(70)] + [(300, 300)]
    links += [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(90 + i, 90 + (i + 1) % 5) for i in range(5)] + [(103, 92)]
    links += [(i, i + 1) for i in range(200, 220)] + links[:20]
    ids = {x for link in links for x in link} | {999}
    reach = {}
    for start in ids:
        seen = front = {start}
        while front:
            front = {b for a, b in links if a in front} - seen
            seen = seen | front
        reach[start] = seen
    want = {x: [y for y in reach[x] if x in reach[y]] for x in ids}
    found = mutual_groups(spark.createDataFrame([(x,) for x in ids], "id long"),
                          spark.createDataFrame(links, "src long, dst long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, min(own), len(own)) for x, own in want.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_root, scale):
    table_dir = os.path.join(data_root, scale)
    assert_matches_sql(graph.follower_triangles(spark, table_dir), table_dir, graph.FOLLOWER_TRIANGLES_SQL)
    assert_matches_sql(graph.follower_cores(spark, table_dir), table_dir, graph.FOLLOWER_CORES_SQL)
    assert_matches_sql(pagerank.page_distances(spark, table_dir), table_dir, pagerank.PAGE_DISTANCES_SQL)
    assert_matches_sql(pagerank.page_cycles(spark, table_dir), table_dir, pagerank.PAGE_CYCLES_SQL)
