import gzip
import os

import pytest

from kestrel.operators.words import tokenize, word_count
from kestrel.plans import text as P
from kestrel.sources.textfiles import glob_to_regex, read_lines
from tests.sql_compare import assert_matches_sql

CASES = [
    (P.directory_word_count, P.CONF_DIRECTORY_WORDS_SQL),
    (P.glob_word_count, P.SHELL_SCRIPT_WORDS_SQL),
    (P.compressed_word_count, P.COMPRESSED_FILE_WORDS_SQL),
    (P.tokenize_lines, P.LINE_TOKENS_SQL),
    (P.file_keywords, P.FILE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_word_jobs_match_sql(spark, data_root, scale, job, sql):
    table_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, table_dir), table_dir, sql)


def test_tokens_keep_inner_empties(spark):
    df = spark.createDataFrame([(1, "a  b"), (2, " a"), (3, "a b  "), (4, ""), (5, "   ")],
                               "n int, line string")
    got = sorted((r.n, r.token_index, r.token) for r in tokenize(df, keep=("n",)).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (2, 1, "a"),
                   (3, 0, "a"), (3, 1, "b"), (4, 0, "")]


def test_glob_translation():
    import re
    rx = re.compile(glob_to_regex("/input/conf/*.sh"))
    assert rx.match("/input/conf/a.sh")
    assert not rx.match("/input/conf/archive/a.sh")
    assert not rx.match("/input/conf/a.sh.swp")


def test_reading_real_files(spark, tmp_dir):
    # Made-up files: a plain folder, a hidden file, a subfolder and a gzip file.
    os.makedirs(os.path.join(tmp_dir, "conf", "archive"))
    with open(os.path.join(tmp_dir, "conf", "a.sh"), "w") as f:
        f.write("export A=1\nexport B=2\n")
    with open(os.path.join(tmp_dir, "conf", ".hidden.sh"), "w") as f:
        f.write("secret words\n")
    with open(os.path.join(tmp_dir, "conf", "archive", "b.sh"), "w") as f:
        f.write("old\n")
    with gzip.open(os.path.join(tmp_dir, "c.txt.gz"), "wt") as f:
        f.write("zipped zipped\n")
    direct = {r.word: r["count"] for r in word_count(read_lines(spark, os.path.join(tmp_dir, "conf"))).collect()}
    assert direct == {"export": 2, "A=1": 1, "B=2": 1}
    zipped = {r.word: r["count"] for r in word_count(read_lines(spark, os.path.join(tmp_dir, "*.gz"))).collect()}
    assert zipped == {"zipped": 2}
