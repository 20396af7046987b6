"""From raw documents to packed training sequences.

Four stages, each working on what the one before it kept:

1. documents whose language cannot be told are left out,
2. one document of each group of near duplicates stays,
3. documents with passages of a benchmark are left out,
4. the rest is tokenised and packed into training sequences.

The first three return the columns of the documents they get, extra ones included.  A document
is told apart by its id and text, so null and repeated ids do no harm: of rows that agree in both,
one stays, always the same.  Empty inputs give empty outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import SPAN, find_benchmark_passages
from kestrel.llm.language import UNDETERMINED, LanguageIdentifier
from kestrel.llm.near_duplicates import near_duplicate_groups
from kestrel.llm.packing import pack_documents
from kestrel.llm.queries import tokenizer_path
from kestrel.llm.shared_arrays import look_up, store_rows
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

#: Least share of the probability that a document's language must have.
LEAST_SCORE = 0.4
#: Least part of a document that must be known from its language.  Held-out labelled documents
#: reach 0.7 and more, also with a dozen to learn from; texts in other languages stay under 0.35.
LEAST_FAMILIAR = 0.4
#: Documents that share at least this many per cent of their shingles are near duplicates.
LEAST_SHARED = 80


def _identity() -> Column:
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without text in any language that the labelled ones teach.

    Without labelled documents there is nothing to judge by, and all stay.
    """
    model = LanguageIdentifier.train(docs)
    if not model.languages:
        return docs
    judged = docs.select(F.struct("*").alias("doc"), model.judged(F.col("text")).alias("judged"))
    known = (F.col("judged.score") >= LEAST_SCORE) & (F.col("judged.familiar") >= LEAST_FAMILIAR)
    return judged.where((F.col("judged.lang_pred") != UNDETERMINED) & known).select("doc.*")


def _stored(listed: DataFrame) -> DataFrame:
    """A list of documents as a table, whose size Spark knows when it plans a join with it."""
    path = scratch_path(listed.sparkSession, "listed-documents")
    listed.write.parquet(path)
    return listed.sparkSession.read.parquet(path)


def _split(docs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that are not on a list, and the ``identity`` and ``doc`` of those that are.

    Documents are looked up where they are read, so the texts of the first stay there however long
    the list is.  The look-up goes by hashes: a join with the list must confirm the second.
    """
    folder, bits = store_rows(listed.select(F.xxhash64("identity").alias("key")).distinct()
                              .withColumn("listed", F.lit(1).cast("long")), "key", "listed")

    @F.arrow_udf("boolean")
    def is_listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            found, = look_up(folder, bits, keys.to_numpy().view(np.uint64), "key", "listed")
            yield pa.array(found > 0)

    rows = docs.select(_identity().alias("identity"), F.struct("*").alias("doc"))
    # Otherwise the filters would look each document up once more.
    marked = rows.withColumn("listed", is_listed.asNondeterministic()(F.xxhash64("identity")))
    return marked.where("NOT listed").select("doc.*"), marked.where("listed").select("identity", "doc")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that agree in id and text, the one that comes first as JSON stays.
    """
    groups = near_duplicate_groups(docs.select(_identity().alias("identity"), "text"), LEAST_SHARED, doc_id="identity")
    # Most documents are alone and needn't be looked up: only the others are listed.
    listed = _stored(groups.groupBy("identity").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
                     .where("NOT kept OR rows > 1").select("identity", "kept"))
    others, found = _split(docs, listed)
    found = found.join(listed, "identity", "left")
    single = others.unionByName(found.where("kept IS NULL").select("doc.*"))
    if listed.where("kept").isEmpty():
        return single
    repeated = found.where("kept").groupBy("identity").agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    return single.unionByName(repeated.select("doc.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item.

    Shorter items are no reason to: their few words also occur in texts that don't quote them.
    """
    found = find_benchmark_passages(docs.select(_identity().alias("identity"), "text"),
                                    read_table(spark, sf_dir, "benchmark"), doc_id="identity", least_words=SPAN)
    leaked = _stored(found.where("contaminated").select("identity").distinct())
    others, listed = _split(docs, leaked)
    return others.unionByName(listed.join(leaked, "identity", "left_anti").select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path(), capacity=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
