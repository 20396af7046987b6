"""Ready-made corpus-preparation jobs of ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import find_benchmark_passages
from kestrel.llm.fill_in_middle import fill_in_middle, restored
from kestrel.llm.language import LanguageIdentifier
from kestrel.llm.language_model import LanguageModel
from kestrel.llm.near_duplicates import near_duplicate_groups
from kestrel.llm.packing import pack_documents
from kestrel.llm.simhash import simhash_groups
from kestrel.llm.token_count import count_tokens
from kestrel.llm.token_files import id_checksums, read_token_files, write_token_files
from kestrel.llm.url_filter import UrlRules, judge_urls
from kestrel.llm.vector_search import scaled, top_k
from kestrel.llm.whitening import Whitening
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

#: Hosts and path beginnings with the verdict for the urls they fit.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def held_out(parts: int, part: int):
    """Whether a document belongs to the part of the corpus that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    rules = UrlRules.build(spark.createDataFrame(URL_RULES, "rule string, verdict string"))
    return judge_urls(read_table(spark, sf_dir, "pages"), rules)


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a trigram model of four fifths of the corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out(5, 1).alias("held_out"))
    model = LanguageModel.train(docs.where(~F.col("held_out")))
    return model.score(docs, keep=("doc_id", "held_out"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    model = LanguageIdentifier.train(docs.where(~F.col("held_out")))
    texts = docs.select("doc_id", "held_out", "text")
    return model.predict(texts, keep=("doc_id", "held_out")).drop("familiar")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding"), 256).alias("vector"))
    found = top_k(vectors.where("id % 50 = 0"), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), percent=85)


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_path())
    return id_checksums(read_token_files(spark, path))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    found = find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path(), capacity=2048)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    counted = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def middles_moved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of it and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, sf_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", F.col("prefix").alias("prefix_chars"), F.col("middle").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def similar_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return simhash_groups(read_table(spark, sf_dir, "documents"), distance=4)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components, one row per component."""
    whole = F.transform(scaled(F.col("embedding"), 64), lambda x: x + 1_000_000)
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", whole.alias("vector"))
    model = Whitening.fit(vectors, components=16)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    white = model.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return white.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
