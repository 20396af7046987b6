"""Interpolated modified Kneser-Ney n-gram model: counted in Spark, memory-mapped for scoring.

Words are runs of non-space characters with ``A-Z`` in lower case; each text ends with an end
token, and a start token (never predicted) precedes it.  Training takes three shuffles:

1. Words are counted and numbered, frequent ones first, so that n-grams are short to send.
2. Tasks count the n-grams of their own texts and send each, packed with others, to the shard of
   its last two words.  There it is final, and so are all shorter n-grams that end in these words.
3. Figures on contexts and single words go to the shards where scoring looks for them.

The model is stored as sorted hash arrays.  Nothing is pruned, and no part of it passes through
the driver except totals per order.  The number of shards follows from the size of the texts, so
a task's share doesn't grow with them.

Defined cases: null and empty texts hold only the end token; repeated rows count repeatedly;
without training text every token is equally likely; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.gram_tables import gram_keys, look_up_figures, pack, unpack, write_table
from kestrel.llm.shared_arrays import look_up, shard_edges, write_shard
from kestrel.llm.wordhash import SPACED, hash_words, text_slices
from kestrel.session import scratch_path

#: The start token has a number only, the end token a hash like every word.
START, END = np.uint64(1), np.uint64(2)
#: A task sends its counts on when it holds this many n-grams.
PENDING = 6_000_000
#: Tokens scored at a time.
SCORED = 500_000
#: Bytes of text that a shard stands for.
SHARD_BYTES = 32 << 20
BLOCK = "shard int, kind string, size int, columns array<binary>"


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of all rows, end tokens included, and the bounds of each row."""
    words, bounds = hash_words(column, SPACED)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def tokens_before(numbers: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends in each token, one row per place; start tokens fill up short ones."""
    place = np.arange(len(numbers)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = np.full((order, len(numbers)), START)
    for k in range(order):
        grams[order - 1 - k, place >= k] = numbers[np.flatnonzero(place >= k) - k]
    return grams


def gram_order(grams: np.ndarray) -> np.ndarray:
    """Places of the n-grams sorted by their last word, then by the one before it, and so on.

    As many words as fit, and the low bits of the next one, are sorted as one number, which is much
    faster than word by word.  Only n-grams that agree in it but not in full are sorted by all words.
    """
    width = int(grams.max(initial=1)).bit_length()
    key, left = np.zeros(grams.shape[1], np.uint64), 64
    for words in grams[::-1]:
        if left <= 0:
            break
        used = min(width, left)
        left -= used
        key |= (words & np.uint64((1 << used) - 1)) << np.uint64(left)
    order = np.argsort(key)
    if width * len(grams) > 64:
        key, sorted_ = key[order], grams[:, order]
        clash = np.flatnonzero((key[1:] == key[:-1]) & (sorted_[:, 1:] != sorted_[:, :-1]).any(axis=0))
        if len(clash):
            rows = np.flatnonzero(np.isin(key, key[clash]))
            order[rows] = order[rows][np.lexsort((*sorted_[:, rows], key[rows]))]
    return order


def sums_of_sorted(grams: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of sorted ``grams`` with sums of their figures."""
    if not grams.shape[1]:
        return grams, figures
    changed = grams[0, 1:] != grams[0, :-1]
    for words in grams[1:]:
        changed |= words[1:] != words[:-1]
    first = np.flatnonzero(np.append(True, changed))
    return grams[:, first], np.add.reduceat(figures, first, axis=1)


def distinct_grams(grams: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``grams``, ordered by their last words, with sums of their figures."""
    order = gram_order(grams)
    return sums_of_sorted(grams[:, order], figures[:, order])


def _blocks(kind: str, grams: np.ndarray, figures: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Add up equal n-grams and pack them into one row per shard."""
    grams, figures = distinct_grams(grams, figures)
    shards, _ = gram_keys(grams, bits)
    order = np.argsort(shards.astype(np.min_scalar_type(1 << bits)), kind="stable")
    edges = np.searchsorted(shards[order], np.arange((1 << bits) + 1))
    for shard in np.flatnonzero(np.diff(edges)).tolist():
        part = order[edges[shard]:edges[shard + 1]]
        last = np.diff(grams[-1, part], prepend=np.uint64(0))  # sorted, so the steps are small
        columns = [last, *grams[:-1, part], *figures[:, part]]
        yield pa.record_batch({
            "shard": pa.array([shard], pa.int32()), "kind": [kind], "size": pa.array([len(part)], pa.int32()),
            "columns": pa.array([[pack(x) for x in columns]], pa.list_(pa.binary()))})


def _unpacked(row: dict, words: int) -> tuple[np.ndarray, np.ndarray]:
    last, *columns = (unpack(x, row["size"]) for x in row["columns"])
    return np.stack([*columns[:words - 1], np.cumsum(last, dtype=np.uint64)]), np.stack(columns[words - 1:])


def _total(kind: str, counts: np.ndarray) -> pa.RecordBatch:
    """How many n-grams there are, their sum, and how many have the counts 1 to 4."""
    figures = np.array([len(counts), counts.sum(), *((counts == k).sum() for k in (1, 2, 3, 4))], np.uint64)
    return pa.record_batch({
        "shard": pa.array([0], pa.int32()), "kind": [f"total-{kind}"], "size": pa.array([6], pa.int32()),
        "columns": pa.array([[pack(figures)]], pa.list_(pa.binary()))})


def _totals(blocks: DataFrame) -> dict[str, np.ndarray]:
    """Sums of the totals; a few figures per shard and order are all that reaches the driver."""
    totals: dict[str, np.ndarray] = {}
    for row in blocks.select("kind", "columns").collect():
        totals[row.kind] = totals.get(row.kind, 0) + unpack(row.columns[0], 6).astype(np.int64)
    return totals


def number_words(texts: DataFrame, folder: str, bits: int) -> tuple[int, int]:
    """Store each word's count and number; returns how many words there are, distinct and in all.

    Numbers start from 2.  Each shard numbers its words by falling count and leaves out the numbers
    of the others, so frequent words get small numbers without sorting all of them.
    """

    def merged(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate(hashes), return_inverse=True)
        return keys, np.bincount(place, np.concatenate(counts), len(keys)).astype(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def send() -> Iterator[pa.RecordBatch]:
            keys, times = merged(hashes, counts)
            edges = shard_edges(keys, bits)
            for shard in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[shard], edges[shard + 1])
                columns = [pack(np.diff(keys[part], prepend=np.uint64(0))), pack(times[part])]
                yield pa.record_batch({
                    "shard": pa.array([shard], pa.int32()), "kind": ["word"],
                    "size": pa.array([edges[shard + 1] - edges[shard]], pa.int32()),
                    "columns": pa.array([columns], pa.list_(pa.binary()))})

        for batch in batches:
            for column in text_slices(batch.column(0)):
                keys, times = np.unique(tokens_of(column)[0], return_counts=True)
                hashes.append(keys)
                counts.append(times)
                if sum(map(len, hashes)) >= PENDING:
                    keys, times = merged(hashes, counts)
                    hashes[:], counts[:] = [keys], [times]
                    if len(keys) >= PENDING // 2:
                        yield from send()
                        hashes.clear()
                        counts.clear()
        if hashes:
            yield from send()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            shard = rows[0]["shard"]
            columns = [[unpack(x, row["size"]) for x in row["columns"]] for row in rows]
            keys, counts = merged([np.cumsum(x[0], dtype=np.uint64) for x in columns], [x[1] for x in columns])
            numbers = np.empty(len(keys), np.uint64)
            numbers[np.argsort(counts)[::-1]] = np.arange(len(keys), dtype=np.uint64)
            write_shard(folder, shard, {"word": keys, "word-count": _small(counts),
                                        "word-number": _small((numbers << np.uint64(bits)) + np.uint64(shard + 2))})
            yield _total("word", counts)

    counted = texts.mapInArrow(count, BLOCK).repartitionById(1 << bits, F.col("shard")).mapInArrow(number, BLOCK)
    distinct, total, *_ = _totals(counted).get("total-word", np.zeros(6, np.int64)).tolist()
    return distinct, total


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max()) if counts.size else 0))


@dataclass
class LanguageModel:
    """A trained model; ``discounts[n]`` are what order ``n`` takes off counts 1, 2 and more."""

    store: str
    bits: int
    order: int
    train_tokens: int
    vocabulary: int
    discounts: dict[int, tuple[float, float, float]]
    unigrams: tuple[int, int, int, int]

    @classmethod
    def train(cls, docs: DataFrame, order: int = 3, text: str = "text") -> LanguageModel:
        """Count a model of the given order (2 or more) over all rows of ``docs``."""
        spark, texts = docs.sparkSession, docs.select(text)
        size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
        bits, folder = (size // SHARD_BYTES).bit_length(), scratch_path(spark, "language-model")
        vocabulary, train_tokens = number_words(texts, folder, bits)
        store = folder

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[np.ndarray] = []

            def send() -> Iterator[pa.RecordBatch]:
                grams = np.concatenate(held, axis=1)
                held.clear()
                yield from _blocks(f"gram{order}", grams, np.ones((1, grams.shape[1]), np.uint64), bits)

            for batch in batches:
                for column in text_slices(batch.column(0)):
                    tokens, bounds = tokens_of(column)
                    numbers, = look_up(store, bits, tokens, "word", "word-number")
                    held.append(tokens_before(numbers.astype(np.uint64), bounds, order))
                    if sum(x.shape[1] for x in held) >= PENDING:
                        yield from send()
            if held:
                yield from send()

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Finish one shard's n-grams of two words and more."""
            rows = [row for batch in batches for row in batch.to_pylist()]
            if not rows:
                return
            shard = rows[0]["shard"]
            parts = [_unpacked(rows.pop(), order) for _ in range(len(rows))]
            grams, figures = distinct_grams(*(np.concatenate(x, axis=1) for x in zip(*parts)))
            parts.clear()
            for n in range(order, 0, -1):
                if n == 1:
                    yield from _blocks("gram1", grams, figures, bits)
                    return
                write_table(folder, shard, f"gram{n}", gram_keys(grams, bits)[1], figures)
                yield _total(f"gram{n}", figures[0])
                c = figures[0]
                yield from _blocks(f"context{n}", grams[:-1], np.stack([c, c == 1, c == 2, c > 2]).astype(np.uint64), bits)
                # A lower order counts distinct left neighbours; at a text's start there are none.
                lower = np.where(grams[1] == START, c, np.uint64(1))
                grams, figures = sums_of_sorted(grams[1:], lower[None])

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Store one shard's contexts and single words; pass totals on."""
            parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            shard = 0
            for batch in batches:
                for row in batch.to_pylist():
                    if row["kind"].startswith("total"):
                        yield pa.RecordBatch.from_pylist([row], schema=batch.schema)
                        continue
                    shard, kind = row["shard"], row["kind"]
                    words = int(kind[7:]) - 1 if kind.startswith("context") else 1
                    parts.setdefault(kind, []).append(_unpacked(row, words))
            for kind in list(parts):
                grams, figures = distinct_grams(*(np.concatenate(x, axis=1) for x in zip(*parts.pop(kind))))
                write_table(folder, shard, kind, gram_keys(grams, bits)[1], figures)
                if kind == "gram1":
                    yield _total(kind, figures[0])

        blocks = texts.mapInArrow(count, BLOCK)
        for step in (gather, place):
            blocks = blocks.repartitionById(1 << bits, F.col("shard")).mapInArrow(step, BLOCK)
        totals = _totals(blocks)
        none = np.zeros(6, np.int64)
        discounts = {}
        for n in range(1, order + 1):
            n1, n2, n3, n4 = totals.get(f"total-gram{n}", none)[2:].tolist()
            y = n1 / (n1 + 2 * n2) if n1 else 0.5
            # The usual estimates, kept between 0 and the count where few n-grams make them erratic.
            discounts[n] = tuple(
                min(max(k - (k + 1) * y * b / a, 0.05 * k), 0.95 * k) if a else 0.5 * k
                for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        distinct, total, n1, n2, *_ = totals.get("total-gram1", none).tolist()
        return cls(folder, bits, order, train_tokens, vocabulary, discounts,
                   (total, n1, n2, distinct - n1 - n2))

    def _figures(self, name: str, grams: np.ndarray, columns: int) -> np.ndarray:
        if len(grams) > 1:
            return look_up_figures(self.store, self.bits, name, grams, columns)
        words, place = np.unique(grams[0], return_inverse=True)  # single words repeat a lot
        return look_up_figures(self.store, self.bits, name, words[None], columns)[:, place]

    def _log_probability(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each n-gram's last word after the others."""
        p = np.full(grams.shape[1], 1 / (self.vocabulary + 1))  # any word, also one never seen
        for n in range(1, self.order + 1):
            words = grams[self.order - n:]
            if n == 1:
                total, *seen = (np.full(len(p), x) for x in self.unigrams)
            else:
                total, *seen = self._figures(f"context{n}", words[:-1], 4)
            known = np.flatnonzero(total)  # without its context, no n-gram can be there
            count, = self._figures(f"gram{n}", words[:, known], 1)
            taken = np.array([0, *self.discounts[n]])
            left = sum(d * x[known] for d, x in zip(taken[1:], seen))
            p[known] = (count - taken[np.minimum(count, 3)] + left * p[known]) / total[known]
        return np.log10(p)

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
        """Score every text.

        Returns the ``keep`` columns with ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies),
        ``score`` (log10 probability under the model) and ``perplexity``.
        """

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for column in text_slices(batch.column("text")):
                    tokens, bounds = tokens_of(column)
                    count, number = look_up(self.store, self.bits, tokens, "word", "word-count", "word-number")
                    base = np.log10((count + 0.5) / (self.train_tokens + 0.5 * (self.vocabulary + 1)))
                    grams = tokens_before(number.astype(np.uint64), bounds, self.order)
                    model = np.concatenate([self._log_probability(grams[:, i:i + SCORED])
                                            for i in range(0, len(tokens), SCORED)])
                    n = np.diff(bounds)
                    known, base, model = (np.add.reduceat(x, bounds[:-1], dtype=float) for x in (count > 0, base, model))
                    yield pa.record_batch({
                        "row": batch.column("row").slice(at, len(n)), "n_tokens": n,
                        "n_known": known.astype(np.int64), "train_tokens": np.full(len(n), self.train_tokens),
                        "base_score": base, "score": model, "perplexity": 10 ** np.minimum(-model / n, 300)})
                    at += len(n)

        rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
        return rows.mapInArrow(
            score, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, n_known long, "
                   "train_tokens long, base_score double, score double, perplexity double"
        ).select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
