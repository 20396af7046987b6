"""Word-count jobs over ``conf_lines`` (``file_path``, ``line_no``, ``line``).

The table catalogues the lines of an input tree; each job selects files the way a
directory, glob or compressed-file read would and counts words over them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.textsearch import search, write_index
from kestrel.operators.words import file_keywords as keywords
from kestrel.operators.words import tokenize, word_count
from kestrel.plans.search import TOP_SEARCH_QUERIES_SQL, top_search_queries
from kestrel.session import scratch_path
from kestrel.sinks.tables import write_table
from kestrel.sources.tables import read_table
from kestrel.sources.textfiles import directory_files, glob_files, suffix_files

log = logging.getLogger(__name__)

CONF_DIR = "/input/conf"
SHELL_GLOB = "/input/conf/*.sh"
COMPRESSED_DIR = "/input/compressed_file"
COMPRESSED_SUFFIXES = (".gz", ".tar")


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "conf_lines")


def tokenize_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per space-separated token with its position in the line."""
    return tokenize(_lines(spark, sf_dir), "line", keep=("file_path", "line_no"))


def glob_word_count(spark: SparkSession, sf_dir: str, pattern: str = SHELL_GLOB) -> DataFrame:
    """Word counts over the files matching ``/input/conf/*.sh``."""
    lines = _lines(spark, sf_dir)
    return word_count(lines.where(glob_files("file_path", pattern)))


def compressed_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts over gzip files (decoded) and tar archives (raw text)."""
    lines = _lines(spark, sf_dir)
    return word_count(lines.where(suffix_files("file_path", COMPRESSED_DIR, COMPRESSED_SUFFIXES)))


def directory_word_count(spark: SparkSession, sf_dir: str, folder: str = CONF_DIR,
                         output: str | None = None) -> DataFrame:
    """Word counts over the visible files directly inside ``/input/conf``.

    The same counts over the shell scripts and over the compressed files are written to
    ``shell_scripts`` and ``compressed_files`` under ``output``.
    """
    root = output or scratch_path(spark, "directory_word_count")
    write_table(glob_word_count(spark, sf_dir), f"{root}/shell_scripts")
    write_table(compressed_word_count(spark, sf_dir), f"{root}/compressed_files")
    return word_count(_lines(spark, sf_dir).where(directory_files("file_path", folder)))


_WORDS_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM conf_lines WHERE {where})
SELECT w AS word, count(*) AS count FROM (SELECT unnest(ws) AS w FROM t) GROUP BY w
"""

CONF_DIRECTORY_WORDS_SQL = _WORDS_SQL.format(where=(
    "file_path LIKE '/input/conf/%' AND position('/' IN substr(file_path, 13)) = 0 "
    "AND NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[._]')"))
SHELL_SCRIPT_WORDS_SQL = _WORDS_SQL.format(where=(
    "regexp_full_match(file_path, '/input/conf/[^/]*\\.sh') "
    "AND NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[._]')"))
COMPRESSED_FILE_WORDS_SQL = _WORDS_SQL.format(where=(
    "file_path LIKE '/input/compressed_file/%' AND position('/' IN substr(file_path, 24)) = 0 "
    "AND (file_path LIKE '%.gz' OR file_path LIKE '%.tar')"))
LINE_TOKENS_SQL = """
WITH t AS (
  SELECT file_path, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM conf_lines)
SELECT file_path, line_no, CAST(i - 1 AS INTEGER) AS token_index, ws[i] AS token
FROM t, range(1, len(ws) + 1) r(i)
"""


def file_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten words that best tell each file from the others."""
    return keywords(_lines(spark, sf_dir))


FILE_KEYWORDS_SQL = """
WITH w AS (SELECT file_path, unnest(string_split(line, ' ')) AS word FROM conf_lines),
c AS (SELECT file_path, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
s AS (SELECT *, round(count * ln(((SELECT count(DISTINCT file_path) FROM conf_lines) + 1)
                                 / (count(*) OVER (PARTITION BY word) + 1)), 6) AS score FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS position FROM s)
SELECT file_path, CAST(position AS INTEGER) AS position, word, count, score FROM r WHERE position <= 10
"""


def text_search(spark: SparkSession, sf_dir: str, k: int = 10, index: str | None = None) -> DataFrame:
    """The lines that best match each of the ten most frequent search queries.

    The index is written to ``index`` and can be searched again from there.
    """
    root = index or scratch_path(spark, "text_index")
    write_index(_lines(spark, sf_dir), root)
    queries = [r.query for r in top_search_queries(spark, sf_dir).collect()]
    best, blocks = search(spark, root, queries, k)
    log.info("read %d blocks of lines", blocks.count())
    return best


TEXT_SEARCH_SQL = f"""
WITH q AS (SELECT query, unnest(list_distinct(list_transform(
             regexp_extract_all(query, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda x: lower(x)))) AS word FROM ({TOP_SEARCH_QUERIES_SQL})),
l AS (SELECT file_path, line_no, list_transform(
        regexp_extract_all(line, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda x: lower(x)) AS words FROM conf_lines),
t AS (SELECT count(*) AS lines, avg(coalesce(len(words), 0)) AS mean FROM l),
w AS (SELECT file_path, line_no, len(words) AS length, unnest(words) AS word FROM l),
c AS (SELECT *, count(*) AS f FROM w GROUP BY ALL),
d AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM c),
s AS (SELECT query, file_path, line_no,
             round(sum(ln(1 + (lines - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
      FROM d JOIN q USING (word), t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, file_path, line_no) AS position FROM s)
SELECT query, CAST(position AS INTEGER) AS position, file_path, line_no, score FROM r WHERE position <= 10
"""
