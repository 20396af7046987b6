"""Search over indexed lines against scoring every line."""

import math
import os
import random
import re

import pytest

from kestrel.operators.textsearch import possible_blocks, search, write_index
from kestrel.plans import text
from tests.sql_compare import assert_matches_sql


def _plain(lines, query, k):
    words = {(p, n): re.findall(r"\w+", (line or "").lower()) for p, n, line in lines}
    mean, scores = sum(map(len, words.values())) / len(words), {}
    for word in set(re.findall(r"\w+", query.lower())):
        holding = [x for x in words if word in words[x]]
        rarity = math.log(1 + (len(words) - len(holding) + 0.5) / (len(holding) + 0.5))
        for x in holding:
            f = words[x].count(word)
            scores[x] = scores.get(x, 0) + rarity * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(words[x]) / mean))
    best = sorted((-round(s, 6), *x) for x, s in scores.items())[:k]
    return [(p, n, -s) for s, p, n in best]


def test_search_equals_scoring_every_line(spark, tmp_dir):
    # Made-up lines: a few words are frequent, most are rare; one file is much better than the others.
    rng = random.Random(5)
    names = [f"w{i}" for i in range(300)]
    lines = [(f"/f{i % 8}", i // 8, " ".join(names[min(299, int(rng.paretovariate(0.5)))] for _ in range(rng.randrange(1, 25))))
             for i in range(6000)]
    lines += [("/best", i, "W1 w2, w2! w40") for i in range(12)] + [("/odd", 1, None), ("/odd", 2, ""), ("/odd", 3, "--")]
    write_index(spark.createDataFrame(lines, "file_path string, line_no int, line string"), f"{tmp_dir}/index")
    queries = ["w2 w40", "w1 W1", "w7 w90 w1", "w250", "absent", "?", "w2 w40"]
    best, blocks = search(spark, f"{tmp_dir}/index", queries)
    rows = {}
    for r in sorted(best.collect()):
        rows.setdefault(r.query, []).append((r.file_path, r.line_no, r.score))
    for query in set(queries):
        want = _plain(lines, query, 10)
        assert [r[:2] for r in rows.get(query, [])] == [w[:2] for w in want], query
        assert all(abs(r[2] - w[2]) < 2e-6 for r, w in zip(rows.get(query, []), want))
    possible = possible_blocks(spark, f"{tmp_dir}/index", ["w2 w40"]).count()
    assert blocks.where("query = 'w2 w40'").count() < possible / 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, scale):
    table_dir = os.path.join(data_root, scale)
    assert_matches_sql(text.text_search(spark, table_dir), table_dir, text.TEXT_SEARCH_SQL)


def test_lines_are_split_once(spark):
    from kestrel.operators.textsearch import line_words

    lines = spark.createDataFrame([("f", 1, "a b a"), ("f", 2, "")], "file_path string, line_no int, line string")
    words = line_words(lines)
    assert sorted(map(tuple, words.collect())) == [("f", 1, 3, "a"), ("f", 1, 3, "a"), ("f", 1, 3, "b")]
    assert words._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1
