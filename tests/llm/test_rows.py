"""URL rules, vector search, chat formatting and the whole pipeline."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm.chat_format import conversation_digests, format_conversations, read_loss_text, read_turns
from kestrel.llm.queries import URL_RULES
from kestrel.llm.url_filter import UrlRules, judge_urls
from kestrel.llm.vector_search import scaled, top_k


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(9)
    hosts = ["com", "a.com", "b.a.com", "c.b.a.com", "é.org", "org", "x"]
    rules = {h + "/" + "".join(rng.choices("ab/é", k=rng.randrange(7))): rng.choice(["allow", "block"])
             for h in rng.choices(hosts, k=120)} | {"a.com": "block"}
    rules |= {"long.net/" + "p" * n: "block" for n in range(400)}
    urls = [f"http://{rng.choice(['', 'B.', 'xa.'])}{rng.choice(hosts)}{rng.choice(['', '/', '?q', '/#'])}"
            f"{'/' * rng.randrange(2)}{''.join(rng.choices('ab/é', k=rng.randrange(9)))}" for _ in range(500)]
    urls += ["http://long.net/" + "p" * 50, "http://long.net", "http://", "", None]
    index = UrlRules.build(spark.createDataFrame([*rules.items()] * 2, "rule string, verdict string"))
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), index).collect()
    assert len(rows) == len(urls)
    for r in rows:
        fitting = [x for x in rules if "/" in x and r.path.startswith(x[x.index("/"):])
                   and f".{r.host}".endswith("." + x[:x.index("/")])]
        best = max(fitting, key=lambda x: (len(x), x.index("/")), default=None)
        assert (r.rule, r.verdict) == (best, rules.get(best, "allow")), r
    assert judge_urls(spark.createDataFrame([], "page_id int, url string"), index).count() == 0
    # The 400 path lengths of one host don't burden the others.
    assert len(index.candidates(["b.a.com", "long.net"], ["/" + "a" * 500, "/pp"])[0]) < 30


def test_url_rules(spark):
    cases = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/?q=/es/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://myexample.com/en/#://": ("myexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/a//b": ("b.net", "/es/a//b", "net/es/", "block"),
        "http://b.net/ES/": ("b.net", "/ES/", None, "allow"),
        "http://b.com": ("b.com", "", None, "allow"),
        "http://b.com?x=/": ("b.com", "", None, "allow"),
        "b.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, u, "clash") for u in cases], "page string, url string, verdict string")
    rules = UrlRules.build(spark.createDataFrame([*URL_RULES, (None, "block")], "rule string, verdict string"))
    got = {r.page: tuple(r)[1:] for r in judge_urls(pages, rules, keep=("page",)).collect()}
    assert got == cases
    none = UrlRules.build(spark.createDataFrame([], "rule string, verdict string"))
    assert {r.verdict for r in judge_urls(pages, none, keep=("page",), default="block").collect()} == {"block"}


def test_digest_collisions_are_told_apart(spark, monkeypatch):
    # With a hash that has two values, only the stored strings can tell rules apart.
    monkeypatch.setattr("kestrel.llm.url_filter.digest", lambda text: len(text) % 2)
    rules = UrlRules.build(spark.createDataFrame(
        [(f"site{i}.org/", "block") for i in range(0, 40, 2)], "rule string, verdict string"))
    found, blocks = rules.find([f"site{i}.org" for i in range(40)], ["/"] * 40)
    assert blocks == [i % 2 == 0 for i in range(40)]


@pytest.mark.parametrize("scale", [4, 2**28])
def test_top_k_equals_full_sort(spark, scale, monkeypatch):
    # Made-up vectors with many equal ones; the larger scale needs exact integer products.
    for name, size in (("QUERY_BLOCK", 7), ("CANDIDATE_BLOCK", 11), ("COLUMNS", 5), ("MERGED", 2)):
        monkeypatch.setattr(f"kestrel.llm.vector_search.{name}", size)
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.integers(-2, 3, 4) / 3] for i in range(120)}
    odd = [(900, None), (901, [None, 1.0]), (902, [float("nan")]), (903, [float("inf")]), (904, []), (905, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<double>")
    held = rows.select("id", scaled(F.col("v"), scale).alias("vector"))
    whole = {i: [int(np.floor(scale * x)) for x in v] + [0] * (4 - len(v))
             for i, v in [*vectors.items(), *odd[4:]]}
    want = []
    for q in range(0, 120, 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:6])]
    assert sorted(map(tuple, top_k(held.where("id % 5 = 0 AND id < 120"), held, 6).collect())) == want
    assert top_k(held, held.limit(0), 3).count() == 0


def test_repeated_queries_and_candidates(spark):
    # Made-up vectors; ids 0 and 3 repeat as whole rows, id 4 with two vectors.
    rows = [(0, [1]), (0, [1]), (1, [9]), (2, [8]), (3, [7]), (3, [7]), (4, [2]), (4, [-1])]
    held = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {}
    for r in sorted(top_k(held.where("id IN (0, 4)"), held, 3).collect()):
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert found == {0: [(1, 9), (2, 8), (3, 7)], 4: [(0, -1), (0, -1), (3, -7)]}


def test_chat_round_trip(spark):
    # Made-up turns whose texts hold the template's own marks, escaped marks and halves of marks.
    turns = {
        1: [("user", "<|end|><|role|>assistant<|text|>x"), ("assistant", "a<"), ("assistant", "|b<\\|<\\\\|"), ("user", "")],
        2: [("assistant", "same"), ("assistant", "same")],
        3: [("<|next|>", "\n"), ("", "naïve 🙂")],
    }
    rows = [(c, n, role, text, "x") for c, t in turns.items() for n, (role, text) in enumerate(t)]
    rows.append((4, None, None, None, None))
    turns[4] = [("", "")]
    formatted = format_conversations(spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string, formatted string"))
    back = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in back.collect()} == turns
    for r in back.collect():
        assert r.loss == "".join(text for role, text in turns[r.conv_id] if role == "assistant")
    for r in conversation_digests(formatted).collect():
        text = "".join(f"{role}\n{text}\n" for role, text in turns[r.conv_id])
        assert (r.n_turns, r.turns_sha256) == (len(turns[r.conv_id]), hashlib.sha256(text.encode()).hexdigest())
    assert formatted.where("conv_id = 2").first().formatted == "<|role|>assistant<|text|>same<|next|>same<|end|>"
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pipeline_stages(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").withColumn("score", F.lit("clash")).cache()
    nameless = spark.createDataFrame([(None, "the words of a text without an id", None, None, None, "clash")] * 2, docs.schema)
    docs = docs.unionByName(nameless)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, table_dir).cache()
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count() + 1
        assert stage(spark, docs.limit(0), table_dir).count() == 0
        docs = kept
    assert docs.where("doc_id IS NULL").count() == 1
    assert docs.select("doc_id").distinct().count() == docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, table_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_drops_documents_that_share_four_fifths(spark):
    # Made-up texts of 50 shingles; each changed word replaces five: 45 of 55 are shared, then 40 of 60.
    base = [f"w{i}" for i in range(54)]
    texts = [base, [*base[:20], "new", *base[21:]], [*base[:10], "other", *base[11:40], "word", *base[41:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_pipeline_keeps_one_of_rows_with_the_same_id_and_text(spark):
    same = "made up words that two rows share"
    rows = [(1, same, "b"), (1, same, "a"), (1, "another text under that id", "c"), (2, None, "d"), (None, None, "e")]
    for order in (rows, rows[::-1]):
        kept = corpus_pipeline.drop_near_duplicates(
            spark, spark.createDataFrame(order, "doc_id long, text string, source string").repartition(3), "")
        assert sorted(r.source for r in kept.collect()) == ["a", "c", "d", "e"]


def test_pipeline_moves_only_listed_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_passages):
        plan = stage(spark, docs, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pipeline_leaves_unlisted_documents_in_place_however_long_the_list(spark):
    same = "made up words that two documents share"
    rows = [(1, same), (2, same), (3, "another made up text"), (None, None), (3, "its id again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).localCheckpoint()
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        others = kept._jdf.queryExecution().sparkPlan().children().head().toString()
        assert "Join" not in others and "Exchange" not in others
        assert sorted(kept.collect(), key=str) == sorted([r for r in docs.collect() if r.doc_id != 2], key=str)
    finally:
        spark.conf.set(threshold, before)


def test_pipeline_keeps_documents_that_hold_a_short_item(spark, tmp_dir):
    # Made-up items of one, nine and ten words.
    items = ["river", "a b c d e f g h i", "k l m n o p q r s t"]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(i, f"by the {x} again") for i, x in enumerate(items)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, tmp_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_pipeline_drops_texts_in_unknown_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.expr("IF(doc_id % 4 = 0, NULL, lang)").alias("lang"))
    # Made-up documents in Polish and Finnish, and one of random consonants.
    foreign = spark.createDataFrame([
        (-1, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw", None),
        (-2, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", None),
        (-3, "xkcd qwrtp zzkv bnmpl hjkl trwq pqzx mvnb", None)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(foreign), "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect())
