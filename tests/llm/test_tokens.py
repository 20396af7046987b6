"""Token counts, token files and packing against the tokenizer library itself."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.packing import pack_documents, plan_slots
from kestrel.llm.token_count import TokenCounter, count_tokens
from kestrel.llm.token_files import id_checksums, read_token_files, write_token_files
from kestrel.llm.tokenizer import TextEncoder
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def library(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _random_texts():
    rng = random.Random(5)
    alphabet = "ab sStTrReE'lLdDvVmM  \n\t12.!-éß日🙂\0\x1f\x85\u00a0\u3000"
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]


def test_encoder_and_counter_equal_the_library(tokenizer_file, library):
    texts = ODD_TEXTS + _random_texts()
    want = [library(t) for t in texts]
    ids, bounds = TextEncoder(tokenizer_file).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want
    assert TokenCounter(tokenizer_file).count(pa.array(texts)).tolist() == [len(x) for x in want]


def test_words_with_endings_are_made_of_known_parts(tokenizer_file, library, monkeypatch):
    encoder, asked = TextEncoder(tokenizer_file), []
    encoder.encode(pa.array(["a naïve cat sat", "w x, y. z;"]))
    monkeypatch.setattr("kestrel.llm.tokenizer._encoded", lambda _, texts: asked.extend(texts) or [])
    text = "a cat, naïve. sat; cat."
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == library(text) and not asked


def test_a_text_without_spaces_is_encoded_once(tokenizer_file, library):
    encoder = TextEncoder(tokenizer_file)
    ids, _ = encoder.encode(pa.array(["日本語"]))
    assert ids.tolist() == library("日本語") and list(encoder.words) == [("日本語",)]


def test_encoder_forgets_rare_words_only_to_learn_them_again(tokenizer_file, library, monkeypatch):
    monkeypatch.setattr("kestrel.llm.tokenizer.REMEMBERED", 60)
    encoder = TextEncoder(tokenizer_file)
    texts = ODD_TEXTS + _random_texts()[:400]
    for at in range(0, len(texts), 20):
        ids, bounds = encoder.encode(pa.array(texts[at:at + 20] + texts[:9]))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
            library(t) for t in texts[at:at + 20] + texts[:9]]
        assert len(encoder.words) < 400


def test_counter_starts_afresh_and_cuts_long_texts(tokenizer_file, library, monkeypatch):
    monkeypatch.setattr("kestrel.llm.token_count.MOST_STATES", 50)
    monkeypatch.setattr("kestrel.llm.token_count.SCANNED", 100)
    texts = ["some words that repeat, don't they?  " * 40, "tail"]
    assert TokenCounter(tokenizer_file).count(pa.array(texts)).tolist() == [len(library(t)) for t in texts]


def test_counts_per_document(odd_docs, tokenizer_file, library):
    got = count_tokens(odd_docs.drop("n_tokens"), tokenizer_file, keep=("doc_id", "text")).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(library(r.text)))


def test_token_files_round_trip(spark, odd_docs, tokenizer_file, library, tmp_dir):
    write_token_files(odd_docs, f"{tmp_dir}/files", tokenizer_file, end_id=0)
    stored = read_token_files(spark, f"{tmp_dir}/files").orderBy("start").collect()
    texts = dict(enumerate(ODD_TEXTS)) | {None: "no id but some words"}
    assert [r.doc_id for r in stored] == sorted([None, 5, *range(len(ODD_TEXTS))], key=lambda i: -1 if i is None else i)
    at = 0
    for r in stored:
        assert r.start == at and r.ids == library(texts[r.doc_id]) + [0] and r.n_tokens == len(r.ids)
        at += len(r.ids)
    sums = id_checksums(read_token_files(spark, f"{tmp_dir}/files")).where("doc_id = 4").first()
    assert sums.ids_crc32 == zlib.crc32(np.array(library("one") + [0], "<u4").tobytes())


def test_token_files_read_only_what_is_asked(spark, odd_docs, tokenizer_file, tmp_dir):
    write_token_files(odd_docs, f"{tmp_dir}/files", tokenizer_file)
    lengths = spark.read.parquet(f"{tmp_dir}/files").where("doc_id = 3").select("n_tokens")
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,n_tokens:bigint>" in plan and "EqualTo(doc_id,3)" in plan


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 32), max_size=200))
def test_planned_slots_fill_sequences_without_gaps(lengths):
    sequences = defaultdict(list)
    counts = Counter(lengths)
    placed = Counter()
    for length, first, last, each, sequence, place in plan_slots(counts, 32):
        assert first == placed[length]
        for i in range(last - first + 1):
            sequences[sequence + i // each].append((place + i % each * length, length))
        placed[length] += last - first + 1
    assert placed == counts
    for pieces in sequences.values():
        end = 0
        for place, length in sorted(pieces):
            assert place == end
            end += length
        assert end <= 32
    # Best-fit decreasing needs at most 11/9 of the optimum and one more.
    assert len(sequences) <= 11 / 9 * -(-sum(lengths) // 16) + 1


def test_packed_pieces_hold_every_document(odd_docs, tokenizer_file, library):
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_file, capacity=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(ODD_TEXTS):
        ids, at = np.array(library(text) + [0], "<u4"), 0
        for n, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and (r.length == 256 or n == 0)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256


def test_empty_tables(spark, odd_docs, tokenizer_file, tmp_dir):
    none = odd_docs.limit(0)
    assert pack_documents(none, tokenizer_file).count() == 0
    assert count_tokens(none, tokenizer_file).count() == 0
    write_token_files(none, os.path.join(tmp_dir, "none"), tokenizer_file)
    assert read_token_files(spark, os.path.join(tmp_dir, "none")).agg(F.sum("n_tokens")).first()[0] is None
