"""Fill-in-the-middle texts, fingerprint groups and whitened vectors against plain versions."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kestrel.llm.eigen import leading_eigenpairs
from kestrel.llm.fill_in_middle import fill_in_middle, restored
from kestrel.llm.queries import middles_moved, similar_fingerprints, whitened_vectors
from kestrel.llm.simhash import linked_fingerprints, segment_plan, simhash_groups
from kestrel.llm.whitening import Whitening
from kestrel.operators.components import connected_components
from tests.llm.conftest import ODD_TEXTS, words


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _moved(doc_id, text):
    """A row of the fill-in-the-middle job, in plain Python."""
    text, n = text or "", len(text or "")
    h = [int(_sha(f"1:{'' if doc_id is None else doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, _sha(text), _sha(text)
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    form, out = ("spm", s + p + m) if h[3] % 100 < 20 else ("psm", p + s + m)
    return doc_id, n, form, a, b - a, _sha(out), _sha(text)


def test_middles_moved_equals_plain_cutting(spark, tmp_dir):
    # Made-up texts with marks, halves of marks, characters outside the basic plane and line ends.
    texts = [*ODD_TEXTS, "a <M> b", "<<S", "P><S", "$1 \\ $2\r\n", "🙂" * 3000, "é́\n\r x"] * 3
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    got = [tuple(r) for r in middles_moved(spark, tmp_dir).collect()]
    assert sorted(got, key=repr) == sorted((_moved(*r) for r in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_words_stay_whole(spark, odd_docs):
    docs = odd_docs.withColumn("output", F.lit("clash"))
    moved = fill_in_middle(docs, keep=("doc_id", "text"), unit=r"\s*+\S++", percent=100, marks=("<a$1>", "\\b", "(c)"))
    back = moved.withColumn("back", restored(F.col("output"), F.col("form"), ("<a$1>", "\\b", "(c)"))).collect()
    assert len(back) == docs.count()
    for r in back:
        assert r.back == (r.text or "") and r.n == len((r.text or "").split())
        cut = re.split(r"<a\$1>|\\b|\(c\)", r.output)
        assert sorted(w for part in cut for w in part.split()) == sorted((r.text or "").split())
    assert fill_in_middle(docs.limit(0)).count() == 0


def _fingerprint(text):
    w = words(text)
    shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, distance):
    """The smallest place that each fingerprint is linked to, by comparing all pairs."""
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_fingerprint_groups_equal_all_pairs(spark, tmp_dir, monkeypatch):
    # Made-up texts: edited and exact copies of long texts, odd texts.
    monkeypatch.setattr("kestrel.llm.simhash.SLICE_BYTES", 500)  # so that texts lie across slices
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(10):
        base = [f"W{rng.randrange(900)}" for _ in range(rng.choice([5, 200, 600]))]
        for _ in range(rng.choice([1, 4, 15])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(9)}"
            texts.append("\t ".join(copy))
    texts += [texts[-1]] * 30
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5) \
        .write.parquet(f"{tmp_dir}/documents.parquet")
    prints = [_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(spark, tmp_dir).collect()}
    roots = _groups(prints, 4)
    assert got == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots))}
    assert len(set(roots)) < len(set(prints)) < len(texts)


@pytest.mark.parametrize("distance,count", [(0, 9), (3, 9), (4, 9), (4, 1 << 17), (4, 1 << 21), (4, 1 << 30), (7, 1 << 21)])
def test_no_link_is_lost_for_any_segments(spark, monkeypatch, distance, count):
    # Made-up fingerprints around a few centres, up to two bits over the distance apart; crowded tables.
    monkeypatch.setattr("kestrel.llm.simhash.TILE", 16)
    monkeypatch.setattr("kestrel.llm.simhash.COMPARED", 50)
    rng = random.Random(distance)
    prints = {0}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, distance + 2))))
    prints = sorted(prints)
    frame = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    found = connected_components(linked_fingerprints(frame, count, distance)).collect()
    label = {r.node % 2**64: r.component % 2**64 for r in found}
    groups, roots = {}, _groups(prints, distance)
    for p, root in zip(prints, roots):
        groups.setdefault(root, set()).add(label.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)
    assert sum(length for _, length, _ in segment_plan(count, distance)) <= 64


def test_fingerprints_of_odd_rows(spark, odd_docs):
    found = simhash_groups(odd_docs.withColumn("fingerprint", F.lit("clash"))).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.doc_id in (0, 1, 2)} == {0}
    assert simhash_groups(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [[5, 5, 5, 1, 1, 0], [3], [0, 0], [1 + 1e-9 * i for i in range(20)], range(40)])
def test_eigenpairs(spread):
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.standard_normal((len(spread), len(spread))))[0]
    matrix = turned @ np.diag(spread) @ turned.T
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 16)
    assert np.allclose(values, sorted(spread)[::-1][:16], rtol=0, atol=1e-13 * max(1, *spread))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * max(1, *spread))


def test_whitened_vectors_equal_dense_solution(spark, tmp_dir):
    # Made-up vectors of 20 dimensions with copies, null parts and numbers that aren't finite.
    rng = np.random.default_rng(4)
    held = (rng.standard_normal((300, 20)) * np.linspace(3, 0.2, 20) + 1).astype(np.float32)
    held[250:] = held[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(held)]
    rows += [(900, None, None), (901, [1.0, None], None), (902, [float("nan")] * 20, None), (5, held[5].tolist(), "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string") \
        .write.parquet(f"{tmp_dir}/embeddings.parquet")
    x = np.floor(64 * held.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:16], vectors.T[::-1][:16]
    white = (x - sums / n) @ vectors.T / np.sqrt(values)
    got = whitened_vectors(spark, tmp_dir).collect()
    assert len(got) == 301 * 16
    signs = {r.component: np.sign(r.whitened * white[7, r.component - 1]) for r in got if r.vec_id == 7}
    for r in got:
        assert r.n == n and r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r.vec_id], sums))
        assert r.whitened * signs[r.component] == pytest.approx(white[r.vec_id, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(fit.T, bias=True)), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_of_vectors_that_hardly_vary(spark):
    frame = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, None)], "vec_id long, vector array<long>")
    one = Whitening.fit(frame)
    assert [tuple(r) for r in one.apply(frame).collect()] == [(1, 0, []), (2, 0, [])]
    assert Whitening.fit(frame.limit(0)).apply(frame.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i * 10**9] * (1 + i % 3 // 2)) for i in (0, 1, 3, 4)], "vec_id long, vector array<long>")
    model = Whitening.fit(line)
    assert model.projection.shape == (1, 1) and model.explained.tolist() == [1]
    assert {r.vec_id: int(r.deviation) for r in model.apply(line).collect()} == {
        i: (4 * i * 10**9 - 8 * 10**9) ** 2 for i in (0, 1, 3, 4)}
