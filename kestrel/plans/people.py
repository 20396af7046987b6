"""People jobs over ``person_json`` and ``person_csv`` (``line_id``, raw ``line``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import people as PP
from kestrel.session import scratch_path
from kestrel.sinks.tables import write_table
from kestrel.sources.tables import read_table

log = logging.getLogger(__name__)


def _people(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PP.scan_people_json(read_table(spark, sf_dir, "person_json"), schema=PP.PEOPLE_SCHEMA)[0]


def people_json_scan(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """People with an inferred schema, address flattened; malformed lines are written aside.

    They go to the folder ``malformed_people`` under ``output``.
    """
    people, malformed = PP.scan_people_json(read_table(spark, sf_dir, "person_json"))
    write_table(malformed, f"{output or scratch_path(spark, 'people_json_scan')}/malformed_people")
    return people


def coerced_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each person with the text age read as a number plus one."""
    return PP.age_plus_one(_people(spark, sf_dir))


def coerced_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People whose text age, read as a number, is greater than 21."""
    return PP.older_than(_people(spark, sf_dir), 21).select(
        "line_id", "name", "age", "city", "state")


def count_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People per exact age text."""
    return PP.count_by_age(_people(spark, sf_dir))


def people_json_analysis(spark: SparkSession, sf_dir: str, output: str | None = None,
                         table: str = "people_names") -> DataFrame:
    """Load people, store what the demo queries give, save names as a JSON table and return it.

    Under ``output``: ``people``, ``malformed_people``, ``age_plus_one``, ``older_than_21``,
    ``people_per_age`` and the files of the table.  Each replaces an earlier one.
    """
    root = output or scratch_path(spark, "people_json_analysis")
    people, malformed = PP.scan_people_json(read_table(spark, sf_dir, "person_json"))
    write_table(malformed, f"{root}/malformed_people")
    # The lines are parsed once; the other results are computed from the stored people.
    write_table(people, f"{root}/people")
    people = spark.read.schema(people.schema).parquet(f"{root}/people")
    write_table(PP.age_plus_one(people), f"{root}/age_plus_one")
    write_table(PP.older_than(people, 21), f"{root}/older_than_21")
    write_table(PP.count_by_age(people), f"{root}/people_per_age")
    path = f"{root}/people_names"
    (people.select("line_id", "name").write.mode("overwrite").format("json")
     .option("path", path).saveAsTable(table))
    return spark.read.schema("line_id bigint, name string").json(path)


def teenagers_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed people from comma lines, registered as a view, aged 13 to 21, labelled."""
    typed, rejected = PP.parse_people_csv(read_table(spark, sf_dir, "person_csv"))
    log.info("rejected person lines: %d", rejected.count())
    return PP.teenagers(spark, typed)


# A line is a person when it is one JSON object; blank lines are skipped.
_OBJECT_LINES = """
SELECT line_id, line FROM person_json
WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

PEOPLE_SQL = f"""
SELECT line_id,
       json_extract_string(line, '$.name') AS name,
       json_extract_string(line, '$.age') AS age,
       json_extract_string(line, '$.address.city') AS city,
       json_extract_string(line, '$.address.state') AS state,
       json_extract_string(line, '$.address.zip') AS zip
FROM ({_OBJECT_LINES}) p
"""

_DECIMAL = ("CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            "THEN TRY_CAST(trim(age) AS DOUBLE) END")

AGE_PLUS_ONE_SQL = f"SELECT line_id, name, {_DECIMAL} + 1 AS age_plus_one FROM ({PEOPLE_SQL}) p"
OLDER_THAN_21_SQL = f"SELECT line_id, name, age, city, state FROM ({PEOPLE_SQL}) p WHERE {_DECIMAL} > 21"
PEOPLE_PER_AGE_SQL = f"SELECT age, count(*) AS count FROM ({PEOPLE_SQL}) p GROUP BY age"
PEOPLE_NAMES_SQL = f"SELECT line_id, name FROM ({PEOPLE_SQL}) p"
LABELLED_TEENAGERS_SQL = """
WITH f AS (
  SELECT line_id,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM person_csv),
t AS (
  SELECT line_id, f[1] AS name,
         CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS age
  FROM f WHERE len(f) >= 2)
SELECT line_id, name, age, 'Name: ' || name AS label, MAP {'name': name} AS name_map
FROM t WHERE age BETWEEN 13 AND 21
"""
