import os

import pytest

from kestrel.operators import people as PP
from kestrel.plans import people as P
from tests.sql_compare import assert_matches_sql

CASES = [
    (P.people_json_scan, P.PEOPLE_SQL),
    (P.coerced_add, P.AGE_PLUS_ONE_SQL),
    (P.coerced_filter, P.OLDER_THAN_21_SQL),
    (P.count_by_age, P.PEOPLE_PER_AGE_SQL),
    (P.people_json_analysis, P.PEOPLE_NAMES_SQL),
    (P.teenagers_sql, P.LABELLED_TEENAGERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_people_jobs_match_sql(spark, data_root, scale, job, sql):
    table_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, table_dir), table_dir, sql)


def test_json_edge_cases(spark):
    # Made-up lines: numbers in several spellings, and texts that are not exactly one object.
    lines = spark.createDataFrame([
        (1, '{"name":"Ola","age":41.50,"address":{"state":"Q","zip":"007"}}'),
        (2, ' {"age":"1E2"} '),
        (3, '{"name":"has 3, or \\"4\\"","age":""}'),
        (4, '{"name":"cut off","age":'),
        (5, " "),
        (6, '["name"]'),
        (7, '{"name":"a"} x'),
        (8, '{"name":"a"}{"name":"b"}'),
        (9, "{'name':'a'}"),
    ], "line_id long, line string")
    people, bad = PP.scan_people_json(lines)
    rows = {r.line_id: r for r in people.collect()}
    assert {i: (r.name, r.age) for i, r in rows.items()} == {
        1: ("Ola", "41.50"), 2: (None, "1E2"), 3: ('has 3, or "4"', "")}
    assert (rows[1].city, rows[1].state, rows[1].zip) == (None, "Q", "007")
    assert sorted(r.line_id for r in bad.collect()) == [4, 6, 7, 8, 9]
    assert {r.line_id: r.age_plus_one for r in PP.age_plus_one(people).collect()} == {1: 42.5, 2: 101.0, 3: None}


def test_analysis_stores_every_result(spark, data_root, tmp_dir):
    table_dir = os.path.join(data_root, "odd")
    names = P.people_json_analysis(spark, table_dir, output=tmp_dir, table="people_names_test")
    stored = {n: spark.read.parquet(f"{tmp_dir}/{n}").count()
              for n in ("people", "malformed_people", "age_plus_one", "older_than_21")}
    lines = spark.read.parquet(os.path.join(table_dir, "person_json.parquet")).where("trim(line) <> ''").count()
    assert stored["people"] == stored["age_plus_one"] == names.count() > stored["older_than_21"] > 0
    assert stored["people"] + stored["malformed_people"] == lines
    assert spark.read.parquet(f"{tmp_dir}/people_per_age").groupBy().sum("count").first()[0] == stored["people"]


def test_csv_rules(spark):
    # Made-up lines: the age may have white space around it and must be whole; a third field is ignored.
    lines = spark.createDataFrame([(1, " Bo ,\t13"), (2, " Bo , 13 "), (3, ",21"), (4, "Cy,22,x"), (5, "Di"),
                                   (6, "Ed,1e1"), (7, "")], "line_id long, line string")
    typed, rejected = PP.parse_people_csv(lines)
    assert sorted(tuple(r) for r in typed.collect()) == [(1, " Bo ", 13), (2, " Bo ", 13), (3, "", 21), (4, "Cy", 22)]
    assert sorted(r.line_id for r in rejected.collect()) == [5, 6, 7]
    teen = PP.teenagers(spark, typed).orderBy("line_id").collect()
    assert [(r.label, r.name_map) for r in teen] == [("Name:  Bo ", {"name": " Bo "})] * 2 + [("Name: ", {"name": ""})]
