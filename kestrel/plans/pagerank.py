"""PageRank jobs over the page/link text tables and over the follower graph."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.pagerank import delta_pagerank, normalize_ranks
from kestrel.operators.ordering import top_k
from kestrel.operators.reach import distances, mutual_groups
from kestrel.sources import wiki as W
from kestrel.sources.tables import read_table

log = logging.getLogger(__name__)


def _link_graph(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = W.parse_pages(read_table(spark, sf_dir, "wiki_titles"))
    links = W.parse_links(read_table(spark, sf_dir, "wiki_links"))
    good_links = links.where("ok").select("src", "dst")
    vertices = W.link_vertices(W.page_titles(pages), good_links)
    return vertices, good_links


def page_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw tolerance-driven ranks of every page and link endpoint."""
    vertices, links = _link_graph(spark, sf_dir)
    return delta_pagerank(spark, vertices, links)


def pagerank_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranks rescaled to sum to the number of vertices."""
    return normalize_ranks(page_ranks(spark, sf_dir))


def pagerank_top_pages(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Parse both files, count skipped lines, rank, and return the ten best pages.

    Titles are attached after the top-k, so only ``k`` rows are joined.
    """
    pages = W.parse_pages(read_table(spark, sf_dir, "wiki_titles"))
    links = W.parse_links(read_table(spark, sf_dir, "wiki_links")).persist(StorageLevel.MEMORY_AND_DISK)
    skipped_pages = pages.where(~F.col("ok")).count()
    skipped_links = links.where(~F.col("ok")).count()
    log.info("skipped %d page lines and %d link lines", skipped_pages, skipped_links)
    good_links = links.where("ok").select("src", "dst")
    vertices = W.link_vertices(W.page_titles(pages), good_links)
    ranks = delta_pagerank(spark, vertices, good_links)
    links.unpersist()
    best = top_k(ranks, k, [F.desc("rank"), F.asc("id")], ["id", "rank"])
    titles = W.page_titles(pages).join(F.broadcast(best.select("id")), "id")
    return best.join(titles, "id", "left").select(
        "position", "id", F.coalesce("title", F.lit("")).alias("title"), "rank").orderBy("position")


def page_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many links lead from each of the ten best-ranked pages to every page within reach."""
    starts = [r.id for r in pagerank_top_pages(spark, sf_dir).collect()]
    links = W.parse_links(read_table(spark, sf_dir, "wiki_links")).where("ok")
    return distances(spark, links, starts)


def page_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of pages within which links lead from any page to any other and back."""
    vertices, links = _link_graph(spark, sf_dir)
    return mutual_groups(vertices, links)


def follower_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw ranks over follow edges for every member and endpoint."""
    edges = read_table(spark, sf_dir, "follows").select("src", "dst")
    members = read_table(spark, sf_dir, "members").select("id", "name", "age")
    vertices = G.build_vertices(members, read_table(spark, sf_dir, "follows"))
    return delta_pagerank(spark, vertices.select("id"), edges)


# Page and link parsing in SQL: tab fields, trailing empties dropped, trimmed integer ids.
_FIELDS = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim(line, chr(9)), chr(9)) END")
_LONG = "CASE WHEN regexp_full_match(trim({e}), '[+-]?[0-9]+') THEN TRY_CAST(trim({e}) AS BIGINT) END"

LINK_GRAPH_SQL = f"""
pf AS (SELECT {_FIELDS} AS f FROM wiki_titles),
pages AS (SELECT {_LONG.format(e='f[1]')} AS id, f[2] AS title FROM pf WHERE len(f) >= 2),
lf AS (SELECT {_FIELDS} AS f FROM wiki_links),
links AS (SELECT {_LONG.format(e='f[1]')} AS src, {_LONG.format(e='f[2]')} AS dst
          FROM lf WHERE len(f) >= 2),
good AS (SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT id FROM pages WHERE id IS NOT NULL UNION SELECT src FROM good UNION SELECT dst FROM good)
"""

# Delta propagation as a recursive query over the link graph.
RAW_PAGE_RANKS_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_SQL},
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM good),
d(step, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT step + 1, dst, 0.85 * sum(delta * w)
  FROM d JOIN w ON id = src WHERE delta > 0.001 GROUP BY step, dst)
SELECT id, sum(delta) AS rank FROM d GROUP BY id
"""

NORMALIZED_PAGE_RANKS_SQL = f"""
WITH r AS ({RAW_PAGE_RANKS_SQL})
SELECT id, rank * (SELECT count(*) FROM r) / (SELECT sum(rank) FROM r) AS rank FROM r
"""

TOP_PAGES_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_SQL},
titles AS (SELECT id, min(title) AS title FROM pages WHERE id IS NOT NULL GROUP BY id),
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM good),
d(step, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT step + 1, dst, 0.85 * sum(delta * w)
  FROM d JOIN w ON id = src WHERE delta > 0.001 GROUP BY step, dst),
r AS (SELECT id, sum(delta) AS rank FROM d GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY rank DESC, r.id) AS INTEGER) AS position,
       r.id, coalesce(t.title, '') AS title, rank
FROM r LEFT JOIN titles t ON r.id = t.id
ORDER BY rank DESC, r.id LIMIT 10
"""

FOLLOWER_RANKS_SQL = """
WITH RECURSIVE
v AS (SELECT id FROM members UNION SELECT src FROM follows UNION SELECT dst FROM follows),
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM follows),
d(step, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT step + 1, dst, 0.85 * sum(delta * w)
  FROM d JOIN w ON id = src WHERE delta > 0.001 GROUP BY step, dst)
SELECT id, sum(delta) AS rank FROM d GROUP BY id
"""

# Breadth-first search from each start page as a recursive query; UNION drops what was there before.
PAGE_DISTANCES_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_SQL},
s AS MATERIALIZED (SELECT id FROM ({TOP_PAGES_SQL})),
g AS MATERIALIZED (SELECT DISTINCT src, dst FROM good),
b(start_id, id, distance) AS (
  SELECT id, id, 0 FROM s
  UNION
  SELECT b.start_id, g.dst, b.distance + 1 FROM b JOIN g ON b.id = g.src WHERE b.distance < 25)
SELECT start_id, id, CAST(min(distance) AS INTEGER) AS distance FROM b GROUP BY ALL
"""

PAGE_CYCLES_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_SQL},
g AS MATERIALIZED (SELECT DISTINCT src, dst FROM good),
r(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, g.dst FROM r JOIN g ON r.b = g.src),
c AS (SELECT x.a AS id, min(x.b) AS component, count(*) AS size
      FROM r x JOIN r y ON x.a = y.b AND x.b = y.a GROUP BY x.a)
SELECT id, component, size FROM c
"""
