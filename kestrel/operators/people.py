"""People records: JSON Lines with an inferred schema and comma-delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.jsonfn import json_fields, quote_numbers
from kestrel.functions.text import field_count, lenient_double, nth_field, strict_int, stripped
from kestrel.sources.jsonsrc import field_or_null, infer_json_schema, strings_at_leaves

PEOPLE_COLUMNS = ("line_id", "name", "age", "city", "state", "zip")


# The fields that people are known to have, for jobs that need no others.
PEOPLE_SCHEMA = (
    T.StructType().add("name", "string").add("age", "string")
    .add("address", T.StructType().add("city", "string").add("state", "string").add("zip", "string")))


def scan_people_json(lines: DataFrame, line_col: str = "line",
                     schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode JSON Lines into ``(people, malformed)``.

    Without a ``schema``, the structure (which fields, which nesting) is inferred from the data.
    Every primitive leaf is read as text, so a quoted ``"20"`` and a bare ``20`` both
    give ``"20"``.  Blank lines are dropped; lines that are not one JSON object go
    to ``malformed`` with their text.
    """
    text_schema = strings_at_leaves(schema or infer_json_schema(lines, line_col))
    nonblank = lines.where(F.trim(F.col(line_col)) != "")
    ok = json_fields(line_col).isNotNull()
    good = nonblank.where(ok).select("line_id", F.from_json(quote_numbers(line_col), text_schema).alias("_p"))
    bad = nonblank.where(~ok)
    flat = good.select(
        "line_id",
        field_or_null(good, "_p.name").alias("name"),
        field_or_null(good, "_p.age").alias("age"),
        field_or_null(good, "_p.address.city").alias("city"),
        field_or_null(good, "_p.address.state").alias("state"),
        field_or_null(good, "_p.address.zip").alias("zip"))
    return flat, bad


def age_plus_one(people: DataFrame) -> DataFrame:
    """Text age read as a decimal number plus one; junk gives null, never an error."""
    return people.select("line_id", "name", (lenient_double("age") + F.lit(1.0)).alias("age_plus_one"))


def older_than(people: DataFrame, years: float = 21) -> DataFrame:
    return people.where(lenient_double("age") > F.lit(float(years)))


def count_by_age(people: DataFrame) -> DataFrame:
    """People per exact age text; null ages form one group."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def parse_people_csv(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``name,age`` lines to typed ``(line_id, name, age)`` plus rejected lines.

    The name is kept as written; the age is trimmed and must be a 32-bit integer.
    Fields after the second are ignored.
    """
    line = F.col(line_col)
    age = strict_int(stripped(nth_field(line, ",", 1, checked=False)))
    ok = (field_count(line, ",") >= 2) & age.isNotNull()
    typed = lines.where(ok).select("line_id", nth_field(line, ",", 0, checked=False).alias("name"), age.alias("age"))
    rejected = lines.where(~F.coalesce(ok, F.lit(False))).select("line_id", line.alias("line"))
    return typed, rejected


TEENAGERS_SQL = """
SELECT line_id, name, age, concat('Name: ', name) AS label, map('name', name) AS name_map
FROM people WHERE age >= 13 AND age <= 21
"""


def teenagers(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """Register ``people`` as a view and select ages 13 to 21 with display labels."""
    people.createOrReplaceTempView(view)
    return spark.sql(TEENAGERS_SQL.replace("FROM people", f"FROM {view}"))
