"""Follower-graph jobs over ``members(id, name, age)`` and ``follows(src, dst, attr)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.components import connected_components
from kestrel.operators.reach import cores, triangles
from kestrel.session import scratch_path
from kestrel.sinks.tables import write_table
from kestrel.sources.tables import read_table


def _edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "follows").select("src", "dst", "attr")


def _members(spark: SparkSession, sf_dir: str) -> DataFrame:
    return G.unique_members(read_table(spark, sf_dir, "members"))


def _graph(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    edges = _edges(spark, sf_dir)
    members = read_table(spark, sf_dir, "members").select("id", "name", "age")
    return G.build_vertices(members, edges), edges


def graph_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vertex set: members deduplicated plus endpoints missing from members."""
    vertices, _ = _graph(spark, sf_dir)
    return vertices


def graph_filter_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vertices older than 30."""
    return _members(spark, sf_dir).where(F.col("age") > 30).select("id", "name", "age")


def graph_filter_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Edges whose attribute exceeds 5."""
    return _edges(spark, sf_dir).where(F.col("attr") > 5)


def graph_triplets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each edge with both endpoints' name and age."""
    members, edges = _members(spark, sf_dir), _edges(spark, sf_dir)
    return G.triplets(members, edges)


def graph_filter_triplets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Triplets of edges with attribute above 5; the edge filter runs before the joins."""
    members, edges = _members(spark, sf_dir), _edges(spark, sf_dir)
    return G.triplets(members, edges.where(F.col("attr") > 5))


def follower_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vertex with its group's smallest id and size; follow edges connect in either direction."""
    vertices, edges = _graph(spark, sf_dir)
    found = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    grouped = (vertices.select("id").join(found.withColumnRenamed("node", "id"), "id", "left")
               .select("id", F.coalesce("component", "id").alias("component")))
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return grouped.join(sizes, "component").select("id", "component", "size")


def graph_out_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Edges leaving each vertex that has any."""
    return G.out_degrees(_edges(spark, sf_dir))


def graph_in_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Edges entering each vertex that has any."""
    return G.in_degrees(_edges(spark, sf_dir))


def graph_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Edges touching each vertex, in plus out."""
    return G.degrees(_edges(spark, sf_dir))


def graph_max_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vertex with the largest in-, out- and total degree."""
    return G.max_degrees(_edges(spark, sf_dir))


def graph_map_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vertex with its age plus one."""
    vertices, _ = _graph(spark, sf_dir)
    return vertices.select("id", "name", (F.col("age") + 1).alias("age"))


def graph_map_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every edge with its attribute times three."""
    return _edges(spark, sf_dir).select("src", "dst", (F.col("attr") * 3).alias("attr"))


def graph_subgraph_parts(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vertices aged 30 or over, and the edges between two such vertices."""
    members, edges = _members(spark, sf_dir), _edges(spark, sf_dir)
    kept, kept_edges = G.subgraph(members, edges, F.col("age") >= 30)
    return kept.select("id", "name", "age"), kept_edges


def graph_subgraph(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Edges of the subgraph; its vertices are written to ``vertices`` under ``output``."""
    vertices, edges = graph_subgraph_parts(spark, sf_dir)
    write_table(vertices, f"{output or scratch_path(spark, 'graph_subgraph')}/vertices")
    return edges


def graph_balanced_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated ones included."""
    vertices, edges = _graph(spark, sf_dir)
    return G.balanced_vertices(vertices, edges)


def graph_aggregate_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per receiving vertex, the number of incoming edges and their weight sum."""
    return G.aggregate_messages(_edges(spark, sf_dir))


def follower_graph_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vertex with degrees, oldest follower and mean follower age."""
    vertices, edges = _graph(spark, sf_dir)
    return G.follower_profile(vertices, _members(spark, sf_dir), edges).drop("oldest_any_name")


def follower_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sentences per vertex on its oldest follower and mean follower age."""
    vertices, edges = _graph(spark, sf_dir)
    return G.follower_sentences(G.follower_profile(vertices, _members(spark, sf_dir), edges))


def follower_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How tightly knit each vertex's surroundings are: its neighbours and the triangles it is in."""
    vertices, edges = _graph(spark, sf_dir)
    return triangles(vertices, edges)


# The vertex set in SQL: deduplicated members plus endpoints missing from members.
GRAPH_VERTICES_SQL = """
WITH m AS (
  SELECT id, name, age,
         row_number() OVER (PARTITION BY id ORDER BY name NULLS FIRST, age NULLS FIRST) AS rn
  FROM members),
ends AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
SELECT id, name, CAST(age AS INTEGER) AS age, true AS in_members FROM m WHERE rn = 1
UNION ALL
SELECT id, NULL, NULL, false FROM ends WHERE id NOT IN (SELECT id FROM members)
"""

VERTICES_OVER_THIRTY_SQL = f"SELECT id, name, age FROM ({GRAPH_VERTICES_SQL}) v WHERE age > 30"
HEAVY_EDGES_SQL = "SELECT src, dst, attr FROM follows WHERE attr > 5"
EDGE_TRIPLETS_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL})
SELECT e.src, e.dst, e.attr, s.name AS src_name, s.age AS src_age,
       d.name AS dst_name, d.age AS dst_age
FROM follows e JOIN v s ON e.src = s.id JOIN v d ON e.dst = d.id
"""
HEAVY_EDGE_TRIPLETS_SQL = f"SELECT * FROM ({EDGE_TRIPLETS_SQL}) t WHERE attr > 5"
OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM follows GROUP BY src"
IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM follows GROUP BY dst"
TOTAL_DEGREES_SQL = """
SELECT id, count(*) AS degree
FROM (SELECT src AS id FROM follows UNION ALL SELECT dst FROM follows) GROUP BY id
"""
MAX_DEGREES_SQL = f"""
WITH d AS (
  SELECT 'out' AS kind, id, out_degree AS degree FROM ({OUT_DEGREES_SQL})
  UNION ALL SELECT 'in', id, in_degree FROM ({IN_DEGREES_SQL})
  UNION ALL SELECT 'total', id, degree FROM ({TOTAL_DEGREES_SQL}))
SELECT kind, id, degree FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY degree DESC, id) AS rn FROM d)
WHERE rn = 1
"""
AGED_VERTICES_SQL = f"SELECT id, name, age + 1 AS age FROM ({GRAPH_VERTICES_SQL}) v"
TRIPLED_EDGES_SQL = "SELECT src, dst, attr * 3 AS attr FROM follows"
SUBGRAPH_EDGES_SQL = f"""
WITH k AS (SELECT id FROM ({GRAPH_VERTICES_SQL}) v WHERE age >= 30)
SELECT src, dst, attr FROM follows
WHERE src IN (SELECT id FROM k) AND dst IN (SELECT id FROM k)
"""
MESSAGE_TOTALS_SQL = """
SELECT dst AS id, count(*) AS messages, CAST(sum(attr) AS BIGINT) AS weight
FROM follows GROUP BY dst
"""
FOLLOWER_REPORT_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
ind AS (SELECT dst AS id, count(*) AS n FROM follows GROUP BY dst),
outd AS (SELECT src AS id, count(*) AS n FROM follows GROUP BY src),
f AS (SELECT e.dst AS id, e.src AS fid, v.name AS fname, v.age AS fage
      FROM follows e JOIN v ON e.src = v.id),
oldest AS (
  SELECT id, fid, fname, fage FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fage DESC, fid) AS rn
    FROM f WHERE fage IS NOT NULL) WHERE rn = 1),
mean AS (SELECT id, avg(fage) AS m FROM f GROUP BY id)
SELECT v.id, v.name, v.age, coalesce(ind.n, 0) AS in_degree, coalesce(outd.n, 0) AS out_degree,
       oldest.fid AS oldest_follower_id, oldest.fname AS oldest_follower_name,
       oldest.fage AS oldest_follower_age, mean.m AS mean_follower_age
FROM v LEFT JOIN ind ON v.id = ind.id LEFT JOIN outd ON v.id = outd.id
LEFT JOIN oldest ON v.id = oldest.id LEFT JOIN mean ON v.id = mean.id
"""
BALANCED_VERTICES_SQL = f"""
SELECT id, name, in_degree, out_degree FROM ({FOLLOWER_REPORT_SQL}) r
WHERE in_degree = out_degree
"""
FOLLOWER_SENTENCES_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
f AS (SELECT e.dst AS id, e.src AS fid, v.name AS fname, v.age AS fage
      FROM follows e JOIN v ON e.src = v.id),
oldest AS (
  SELECT id, fname FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fage DESC NULLS LAST, fid) AS rn
    FROM f) WHERE rn = 1),
mean AS (SELECT id, avg(fage) AS m FROM f GROUP BY id)
SELECT v.id,
  CASE WHEN oldest.id IS NULL THEN coalesce(v.name, 'null') || ' does not have any followers.'
       ELSE coalesce(oldest.fname, 'null') || ' is the oldest follower of '
            || coalesce(v.name, 'null') || '.' END AS oldest_sentence,
  CASE WHEN oldest.id IS NULL THEN coalesce(v.name, 'null') || ' does not have any followers.'
       ELSE 'The average age of ' || coalesce(v.name, 'null') || '''s followers is '
            || coalesce(CAST(mean.m AS VARCHAR), 'null') || '.' END AS mean_sentence
FROM v LEFT JOIN oldest ON v.id = oldest.id LEFT JOIN mean ON v.id = mean.id
"""


def mutual_follows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Members who follow each other, one row per pair."""
    return G.mutual_follows(_edges(spark, sf_dir))


MUTUAL_FOLLOWS_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst)
SELECT f.src AS a, f.dst AS b FROM p f JOIN p r ON f.src = r.dst AND f.dst = r.src
WHERE f.src < f.dst
"""


def follow_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten accounts for each id to follow, by how many of those it follows follow them."""
    return G.follow_suggestions(_edges(spark, sf_dir))


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src AS id, b.dst AS suggested_id, count(*) AS via
      FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY via DESC, suggested_id) AS position
      FROM c ANTI JOIN e ON c.id = e.src AND c.suggested_id = e.dst)
SELECT id, CAST(position AS INTEGER) AS position, suggested_id, via FROM r WHERE position <= 10
"""

FOLLOWER_TRIANGLES_SQL = """
WITH v AS (SELECT id FROM members UNION SELECT src FROM follows UNION SELECT dst FROM follows),
n AS (SELECT src AS a, dst AS b FROM follows WHERE src <> dst UNION SELECT dst, src FROM follows WHERE src <> dst),
t AS (SELECT x.a AS id, count(*) // 2 AS triangles
      FROM n x JOIN n y ON x.b = y.a JOIN n z ON z.a = y.b AND z.b = x.a GROUP BY x.a),
d AS (SELECT a AS id, count(*) AS neighbours FROM n GROUP BY a)
SELECT v.id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles
FROM v LEFT JOIN d USING (id) LEFT JOIN t USING (id)
"""


def follower_cores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How deep every vertex sits in the dense core of the graph."""
    vertices, edges = _graph(spark, sf_dir)
    return cores(vertices.select("id"), edges)


# A vertex is in the k-core if it is left when those with fewer than k neighbours are taken away, again
# and again.  Each step takes the largest k for which k neighbours still stand at k or more.
FOLLOWER_CORES_SQL = """
WITH RECURSIVE
v AS (SELECT id FROM members UNION SELECT src FROM follows UNION SELECT dst FROM follows),
n AS MATERIALIZED (SELECT src AS a, dst AS b FROM follows WHERE src <> dst
                   UNION SELECT dst, src FROM follows WHERE src <> dst),
s(step, id, core) AS (
  SELECT 0, a, count(*) FROM n GROUP BY a
  UNION ALL
  SELECT step + 1, id, max(least(core, place)) FROM (
    SELECT step, n.a AS id, core, row_number() OVER (PARTITION BY n.a ORDER BY core DESC) AS place
    FROM s JOIN n ON n.b = s.id WHERE step < 60) GROUP BY step, id)
SELECT v.id, CAST(coalesce(min(core), 0) AS INTEGER) AS core FROM v LEFT JOIN s USING (id) GROUP BY v.id
"""
