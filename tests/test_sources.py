import os

from pyspark.sql import functions as F

from kestrel.operators.graph import attach_to_vertices, in_degrees
from kestrel.sources.jsonsrc import CORRUPT, infer_json_schema, read_json_lines, strings_at_leaves


def test_json_lines_file(spark, tmp_dir):
    # Made-up stock records: nested sizes, a field only some have, and a line cut off in the middle.
    path = os.path.join(tmp_dir, "stock.json")
    with open(path, "w") as f:
        f.write('{"item":"lamp","size":{"w":3,"h":9}}\n{"item":"rug","size":{"w":4},"note":"\\n"}\n{"item":\n')
    df = read_json_lines(spark, path).cache()
    assert set(df.columns) == {"item", "note", "size", CORRUPT}
    assert {r.item: r.size.h for r in df.where(F.col(CORRUPT).isNull()).collect()} == {"lamp": 9, "rug": None}


def test_schema_inference_reads_whole_messages(spark):
    # Made-up messages: one spans two lines, one is no object, one follows its object with text.
    rows = spark.createDataFrame([('{"a":\n1,"b":{"c":"x"}}',), ('{"a":"7"}',), ("[1]",), ('{"z":1} x',), (None,)],
                                 "msg string")
    schema = strings_at_leaves(infer_json_schema(rows, "msg"))
    assert schema.simpleString() == "struct<a:string,b:struct<c:string>>"
    assert infer_json_schema(rows.limit(0), "msg").fields == []


def test_attach_with_defaults(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    edges = spark.createDataFrame([(2, 1, 1), (3, 1, 1), (1, 2, 1)], "src long, dst long, attr int")
    got = attach_to_vertices(vertices, in_degrees(edges), defaults={"in_degree": 0})
    assert sorted((r.id, r.in_degree) for r in got.collect()) == [(1, 2), (2, 1), (3, 0)]
