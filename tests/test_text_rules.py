import random

from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.functions.text import field_count, lenient_double, nth_field, split_keep_inner, strict_int
from kestrel.operators.people import parse_people_csv
from kestrel.operators.searchlog import normalized_query


def java_split(text: str, delimiter: str) -> list[str]:
    """Plain-Python model of the split rule: keep leading and inner empties, drop trailing."""
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="a \t,", max_size=8), min_size=50, max_size=120),
       st.sampled_from([" ", "\t", ","]))
def test_split_helpers_follow_the_model(spark, texts, delimiter):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    cols = [split_keep_inner("t", delimiter).alias("parts"), field_count("t", delimiter).alias("n")]
    cols += [nth_field("t", delimiter, k).alias(f"f{k}") for k in range(4)]
    for row in df.select("i", *cols).collect():
        want = java_split(texts[row.i], delimiter)
        assert row.parts == want
        assert row.n == len(want)
        assert [row[f"f{k}"] for k in range(4)] == [want[k] if k < len(want) else None for k in range(4)]


def test_lenient_double(spark):
    rng = random.Random(7)
    samples = ["20", " 30 ", "20.5", "x", "", ".5", "1e3", "-2", "+4.", "1.2.3", None]
    rng.shuffle(samples)
    got = dict(spark.createDataFrame([(s,) for s in samples], "s string")
               .select("s", lenient_double("s").alias("d")).collect())
    assert got["20"] == 20.0 and got[" 30 "] == 30.0 and got["20.5"] == 20.5
    assert got["x"] is None and got[""] is None and got[None] is None and got["1.2.3"] is None
    assert got[".5"] == 0.5 and got["+4."] == 4.0 and got["-2"] == -2.0


def test_strict_int_takes_digits_only(spark):
    samples = ["1", "+1", "-0", "1\r", "1\n", " 1", "1.0", "", "2147483648", None]
    rows = spark.createDataFrame([(s,) for s in samples], "s string").select(strict_int("s").alias("n")).collect()
    assert [r.n for r in rows] == [1, 1, 0] + [None] * 7


def test_all_white_space_around_values_is_ignored(spark):
    # Made-up ages and queries with tabs, carriage returns and full-width spaces.
    ages = spark.createDataFrame([("\t20",), ("20\r",), ("　 20.5\n",), ("2 0",)], "age string")
    assert [r[0] for r in ages.select(lenient_double("age")).collect()] == [20.0, 20.0, 20.5, None]
    queries = spark.createDataFrame([("　[ a b　]\r",)], "query string")
    assert queries.select(normalized_query("query")).first()[0] == "a b"
    people, _ = parse_people_csv(spark.createDataFrame([(1, "Ann,\t20\r")], "line_id long, line string"))
    assert people.first().age == 20
