"""Language model, language identification, near duplicates and decontamination."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from kestrel.llm.decontamination import find_benchmark_passages
from kestrel.llm.language import LanguageIdentifier
from kestrel.llm.language_model import LanguageModel
from kestrel.llm.near_duplicates import (
    SAMPLES, _bucket_ties, _signer, band_shape, estimated_similarity, min_hashes, near_duplicate_groups, odd_sketch,
    sketch_margin)
from kestrel.llm.queries import text_likelihoods
from kestrel.llm.shared_arrays import file_system, look_up, write_shard
from kestrel.llm.wordhash import SPACED, hash_words
from tests.llm.conftest import ODD_TEXTS, words

ALNUM = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_remote_stores_are_copied_shard_by_shard(tmp_dir, monkeypatch):
    # A file system that is reached by another scheme, as object stores are.
    assert file_system(f"file:{tmp_dir}")[1] == tmp_dir
    monkeypatch.setattr("kestrel.llm.shared_arrays.file_system", lambda folder: (pafs.LocalFileSystem(), tmp_dir))
    monkeypatch.setattr("tempfile.tempdir", f"{tmp_dir}/machine")
    keys = np.array([3, 2**63 + 5], np.uint64)
    for shard in (0, 1):
        write_shard("s3a://bucket/store", shard, {"key": keys[shard:shard + 1], "value": np.array([7 + shard])})
    found, = look_up("s3a://bucket/store", 1, np.array([2**63 + 5, 2**63 + 6], np.uint64), "key", "value")
    assert found.tolist() == [8, 0] and sorted(os.listdir(f"{tmp_dir}/machine/kestrel-arrays/store")) == ["key-1.npy", "value-1.npy"]


def test_words_are_split_and_folded(monkeypatch):
    monkeypatch.setattr("kestrel.llm.wordhash.SLICE_BYTES", 7)  # so that words lie across slices
    hashes, bounds = hash_words(pa.array(ODD_TEXTS[:9] + ODD_TEXTS[12:]), SPACED)
    texts = [words(t) for t in ODD_TEXTS[:9] + ODD_TEXTS[12:]]
    assert (bounds[1:] - bounds[:-1]).tolist() == [len(t) for t in texts]
    flat = [w for t in texts for w in t]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def _kneser_ney(texts, order):
    """Plain dictionaries of the same model: token probabilities given the tokens before."""
    grams = {n: Counter() for n in range(1, order + 1)}
    for text in texts:
        tokens = ["<s>"] * (order - 1) + words(text) + ["</s>"]
        grams[order].update(tuple(tokens[i:i + order]) for i in range(len(tokens) - order + 1))
    for n in range(order - 1, 0, -1):
        for gram, count in grams[n + 1].items():
            grams[n][gram[1:]] += count if gram[1] == "<s>" else 1
    contexts = {n: defaultdict(Counter) for n in grams}
    for n in grams:
        for gram, count in grams[n].items():
            contexts[n][gram[:-1]][gram[-1]] = count

    def probability(context, token, model):
        p = 1 / (model.vocabulary + 1)
        for n in range(1, order + 1):
            seen = contexts[n].get(context[len(context) - n + 1:] if n > 1 else ())
            if seen:
                taken = (0, *model.discounts[n])
                left = sum(taken[min(c, 3)] for c in seen.values())
                c = seen[token]
                p = (c - taken[min(c, 3)] + left * p) / sum(seen.values())
        return p

    return probability


@pytest.mark.parametrize("order", [2, 3])
def test_model_equals_plain_counting(odd_docs, order):
    train = odd_docs.where("doc_id IS NULL OR doc_id <> 12")
    model = LanguageModel.train(train, order)
    texts = [r.text for r in train.collect()]
    count = Counter(t for text in texts for t in [*words(text), "</s>"])
    assert (model.train_tokens, model.vocabulary) == (sum(count.values()), len(count))
    probability = _kneser_ney(texts, order)
    for r in model.score(odd_docs, keep=("text",)).collect():
        tokens = ("<s>",) * (order - 1) + (*words(r.text), "</s>")
        want = sum(math.log10(probability(tokens[i - order + 1:i], tokens[i], model))
                   for i in range(order - 1, len(tokens)))
        assert r.score == pytest.approx(want, rel=1e-9)
        own = tokens[order - 1:]
        assert (r.n_tokens, r.n_known) == (len(own), sum(count[t] > 0 for t in own))
        base = sum(math.log10((count[t] + 0.5) / (model.train_tokens + 0.5 * (len(count) + 1))) for t in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    # All words of the vocabulary and an unknown one share the probability after any context.
    context = ("the", "cat")[-(order - 1):]
    assert sum(probability(context, t, model) for t in [*count, "unseen"]) == pytest.approx(1, abs=1e-9)


def test_likelihood_depends_on_two_words_of_context(spark, tmp_dir):
    # Made-up texts: only the colour, two words back, tells which number follows.
    texts = ["red box one", "blue box two"] * 40 + ["red box two", "blue box one"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    score = {texts[r.doc_id]: r.score for r in text_likelihoods(spark, tmp_dir).collect()}
    assert min(score["red box one"], score["blue box two"]) > max(score["red box two"], score["blue box one"]) + 0.5


def test_untrained_model_scores_everything_alike(odd_docs):
    scored = LanguageModel.train(odd_docs.limit(0)).score(odd_docs).collect()
    assert len(scored) == odd_docs.count() and all(r.score == 0 and r.n_known == 0 for r in scored)


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words built from different syllables.
    rng = random.Random(3)
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["ção", "ñe", "lh", "ou"]}
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(syllables))
        text = " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(12))
        rows.append((i, text, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageIdentifier.train(docs.where("doc_id % 3 > 0"))
    found = model.predict(docs.where("doc_id % 3 = 0"), keep=("doc_id", "lang")).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def _plain_languages(rows, texts):
    """Log odds of each text in each language, with plain dictionaries."""
    def letters(text):
        return "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()

    def grams(word, n):
        return [word[i:i + n] for i in range(len(word) - n + 1)]

    languages = sorted({lang for _, lang in rows})
    times = [{lang: Counter() for lang in languages} for _ in range(5)]
    for text, lang in rows:
        for word in letters(text):
            times[0][lang][word] += 1
            for n in range(1, 5):
                times[n][lang].update(grams(word, n))
    kinds = [set().union(*t.values()) for t in times]

    def weight(n, key, lang):
        return math.log((times[n][lang][key] + 0.5) / (times[n][lang].total() + 0.5 * len(kinds[n])))

    def score(word, lang):
        if word in kinds[0]:
            return weight(0, word, lang)
        for n in range(4, 0, -1):
            if held := [g for g in grams(word, n) if g in kinds[n]]:
                return sum(weight(n, g, lang) for g in held) / len(held)
        return 0

    return [{lang: sum(score(w, lang) for w in letters(text)) for lang in languages} for text in texts]


@pytest.mark.parametrize("piece", [7, 1 << 18])
def test_language_scores_equal_plain_ones(spark, monkeypatch, piece):
    # Made-up rows: words seen once, words that share only parts with known ones, unknown letters.
    monkeypatch.setattr("kestrel.llm.language.PIECE", piece)
    rows = [("alpha beta, gamma", "xx"), ("gammas & deltas beta", "yy"), ("юг и север", "ru"), ("Beta2beta", "xx")]
    texts = ["alpha", "юг", "alphabet deltoid bet", "beta gamma северный", "zzz", "GAMMAS alpha юга " * 9, "日本"]
    model = LanguageIdentifier.train(spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r, want in zip(sorted(model.predict(docs).collect()), _plain_languages(rows, texts)):
        best = max(sorted(want), key=want.get)
        assert r.score == pytest.approx(1 / sum(math.exp(x - want[best]) for x in want.values()), rel=1e-9)
        assert r.lang_pred == best or want[r.lang_pred] == pytest.approx(want[best])


def test_texts_without_letters_are_undetermined(odd_docs):
    model = LanguageIdentifier.train(odd_docs.withColumn("lang", F.lit("xx")))
    found = {r.doc_id: (r.lang_pred, r.score) for r in model.predict(odd_docs).collect()}
    assert all(found[i] == ("und", 0) for i in range(4)) and all(found[i][0] == "xx" for i in range(4, 14))
    untaught = LanguageIdentifier.train(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in untaught.predict(odd_docs).collect()} == {"und"}


def _linked_groups(texts, percent):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return [len(s) for s in sets], root


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(spark, percent, monkeypatch):
    # Made-up texts: groups of edited copies around the threshold, many exact copies, odd texts.
    monkeypatch.setattr("kestrel.llm.near_duplicates.TILE_SHINGLES", 8000)  # so that clusters have many tiles
    rng = random.Random(percent)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(9)}"
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    sizes, roots = _linked_groups(texts, percent)
    got = {r.doc_id: r for r in near_duplicate_groups(docs, percent).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].component_id for i in range(len(texts))] == roots
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


@pytest.mark.parametrize("shared", [None, 7])
def test_near_copies_that_share_an_id_or_have_none(spark, shared):
    # Made-up texts: in each group, copies with the same or no id beside two with ids of their own.
    rows, want = [], {}
    for group in range(5):
        base = [f"g{group}w{i}" for i in range(120)]
        edited = [" ".join([*base[:i], "edit", *base[i + 1:]]) for i in (30, 90)]
        rows += [(shared, " ".join(base)), (100 + group, " ".join(base)), (200 + group, edited[0]), (shared, edited[1])]
        want |= dict.fromkeys((100 + group, 200 + group), shared or 100 + group)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_duplicate_groups(docs).where("doc_id >= 100").collect()
    assert {r.doc_id: r.component_id for r in found} == want


@pytest.mark.parametrize("percent", [5, 50, 70, 80, 85, 99, 100])
def test_bands_find_pairs_at_the_threshold(percent):
    bands, rows = band_shape(percent)
    assert bands * rows <= SAMPLES and (1 - (percent / 100) ** rows) ** bands <= 5e-6


@pytest.mark.parametrize("percent", [50, 70, 85])
def test_sketches_keep_pairs_at_the_threshold(percent):
    rng = np.random.default_rng(percent)
    estimates = []
    for _ in range(400):
        shared, apart = 4 * percent, 2 * (100 - percent)
        both = rng.integers(0, 2**63, shared + 2 * apart).astype(np.uint64)
        a, b = (odd_sketch(min_hashes(x)) for x in (both[:-apart], np.append(both[:shared], both[-apart:])))
        estimates.append(estimated_similarity(a, b[None])[0])
    margin = sketch_margin(percent)
    assert abs(np.mean(estimates) - percent / 100) < 0.01 and margin > 5 * np.std(estimates)
    assert min(estimates) > percent / 100 - margin


def test_copies_enter_the_tables_once_per_task(spark):
    docs = spark.createDataFrame([(i, f"a b c d e f {i % 11}") for i in range(2000)], "row long, text string") \
        .withColumn("key", F.col("row")).coalesce(2)
    signed = docs.select("row", "text", "key").mapInArrow(
        _signer(85), "row long, key long, n_shingles long, digest long, bands array<long>")
    assert signed.where("bands IS NOT NULL").count() <= 22


def test_near_duplicates_shuffle_bands_once(spark):
    signed = spark.createDataFrame([(5, [1, -2]), (3, [7, -2]), (4, [7, 8]), (9, [10]), (3, None)], "digest long, bands array<long>")
    ties = _bucket_ties(signed)
    assert sorted(map(tuple, ties.collect())) == [(4, 3), (5, 3)]
    assert "Join" not in ties._jdf.queryExecution().toString()


def test_near_duplicates_of_no_rows(odd_docs):
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_benchmark_passages_equal_plain_search(spark):
    # Made-up items, some shorter than a span, and documents that quote parts of them.
    rng = random.Random(11)
    items = [[f"b{rng.randrange(300)}" for _ in range(n)] for n in (30, 30, 14, 10, 9, 5, 1)]
    items.append(items[0][:20])
    benchmark = [(i, " ".join(x)) for i, x in enumerate(items)] + [(77, None), (78, "?!"), (None, " ".join(items[3]))]
    texts = [*ODD_TEXTS]
    for _ in range(120):
        item = rng.choice(items)
        at, n = rng.randrange(len(item)), rng.choice([3, 9, 10, 12, 30])
        around = [f"d{rng.randrange(50)}" for _ in range(20)]
        texts.append("; ".join([*around[:10], *item[at:at + n], *around[10:], *item[:rng.choice([0, 11])]]).upper())
    spans = defaultdict(set)
    for item_id, text in benchmark:
        w = words(text, ALNUM)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            spans[tuple(w[i:i + 10])].add(item_id)
    found = {r.doc_id: r for r in find_benchmark_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(benchmark, "item_id long, text string")).collect()}
    for doc_id, text in enumerate(texts):
        w, hit, held = words(text, ALNUM), set(), set()
        for span, ids in spans.items():
            for i in range(len(w) - len(span) + 1):
                if tuple(w[i:i + len(span)]) == span:
                    hit.update(range(i, i + len(span)))
                    held |= {str(x) for x in ids if x is not None}
        r = found[doc_id]
        assert (r.n_words, r.n_hit, r.items, r.contaminated) == (len(w), len(hit), sorted(held), bool(hit))


def test_no_benchmark_no_passages(spark, odd_docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(odd_docs, empty).where("contaminated OR n_hit > 0").count() == 0
    assert find_benchmark_passages(odd_docs.limit(0), empty).count() == 0
