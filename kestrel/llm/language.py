"""Language identification by known words, with character n-grams for the others.

A word (a run of letters, in lower case) that the training texts hold scores by its relative
frequency in each language.  An unseen word falls back to its 4-grams; if none of them is
known either, to its 3-grams, 2-grams and single letters.  A text's language is the one with
the highest sum over all its words.

Some learned language always comes first, also for a text in none of them.  How familiar the
text is tells these apart: the share of its words that the language's training texts hold,
where a word unseen in any language counts by its share of 4-grams that they hold.

The model is fitted on a bounded sample: about ``per_language`` documents of each language.
Its tables therefore have a bounded size and travel to the workers with the task.

Defined cases: null texts and texts without a letter get ``und`` and score 0; with no labelled
text to learn from, every text gets ``und``; rows without a label teach nothing; ties go to
the alphabetically first language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.wordhash import mix, segment_hashes, text_slices

UNDETERMINED = "und"
LONGEST = 4
#: Characters handled at a time; a longer text is scored in pieces.
PIECE = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of the texts in lower case, apart by zeros, and the row of each."""
    codes, rows, held = [], [], 0
    for row, text in enumerate(column.to_pylist()):
        text = (text or "").lower()
        at = 0
        while at < len(text):
            start, at = at, at + PIECE
            while at < len(text) and text[at].isalpha():  # never cut a word
                at += 1
            code = np.frombuffer((text[start:at] + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
            codes.append(code)
            rows.append(np.full(len(code), row))
            held += len(code)
            if held >= PIECE:
                yield np.concatenate(codes), np.concatenate(rows)
                codes, rows, held = [], [], 0
    if codes:
        yield np.concatenate(codes), np.concatenate(rows)


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start, length and key of every word, and the keys of the n-grams from each place on."""
    letter = _letters()[codes]
    edge = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    spread = mix(codes.astype(np.uint64) + np.uint64(1))
    keys = segment_hashes(spread, starts, ends)
    grams, gram = [], np.zeros(len(codes), np.uint64)
    for n in range(LONGEST):
        gram = gram.copy()
        gram[:len(codes) - n] = gram[:len(codes) - n] * _STEP + spread[n:]
        grams.append(mix(gram + np.uint64(n + 1)))
    return starts, ends - starts, keys, grams


def _within(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``start, start + 1, ...`` for each start, and which start each belongs to."""
    owner = np.repeat(np.arange(len(starts)), counts)
    return starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts), owner


@dataclass
class LanguageIdentifier:
    """``keys`` are sorted hashes of words and n-grams, ``weights`` their log frequencies.

    ``held`` tells which languages' training texts hold a key.
    """

    languages: list[str]
    keys: np.ndarray
    weights: np.ndarray
    held: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, per_language: int = 500, text: str = "text", lang: str = "lang",
              sample_by: str = "doc_id") -> LanguageIdentifier:
        """Learn from a sample of labelled texts, drawn by a hash of the column ``sample_by``."""
        labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
        if not sizes:
            return cls([], np.zeros(0, np.uint64), np.zeros((0, 0)), np.zeros((0, 0), bool))
        share = F.create_map(*[F.lit(x) for name, n in sizes.items()
                               for x in (name, min(1.0, per_language / n))])
        sample = labelled.where(F.pmod(F.xxhash64(sample_by), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = np.array(batch.column("lang").to_pylist())
                for name in np.unique(names):
                    rows = batch.column("text").take(pa.array(np.flatnonzero(names == name)))
                    for codes, _ in _pieces(rows):
                        starts, lengths, words, grams = _words(codes)
                        for n in range(LONGEST + 1):
                            keys = words
                            if n:
                                place, _ = _within(starts, np.maximum(lengths - n + 1, 0))
                                keys = grams[n - 1][place]
                            keys, times = np.unique(keys, return_counts=True)
                            yield pa.record_batch({
                                "lang": pa.array([str(name)] * len(keys), pa.string()),
                                "n": pa.array([n] * len(keys), pa.int32()),
                                "key": keys.view(np.int64), "times": times})

        languages = sorted(sizes)
        seen = (
            sample.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .mapInArrow(count, "lang string, n int, key long, times long")
            .groupBy("n", "key").agg(*(F.sum(F.when(F.col("lang") == name, F.col("times")).otherwise(0)).alias(f"in_{i}")
                                       for i, name in enumerate(languages))).toPandas())
        times = seen[[f"in_{i}" for i in range(len(languages))]].to_numpy(float)
        weights = np.zeros_like(times)
        for n in range(LONGEST + 1):
            own = (seen["n"] == n).to_numpy()
            weights[own] = np.log((times[own] + 0.5) / (times[own].sum(axis=0) + 0.5 * max(1, own.sum())))
        keys = seen["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return cls(languages, keys[order], weights[order], times[order] > 0)

    def _known(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return place, self.keys[place] == keys

    def _word_scores(self, starts, lengths, words, grams) -> tuple[np.ndarray, np.ndarray]:
        """Log frequency of each word in each language, by the longest kind of evidence there is.

        Also returns how familiar each word is in each language, from 0 to 1.
        """
        scores, familiar = np.zeros((2, len(words), len(self.languages)))
        place, known = self._known(words)
        scores[known] = self.weights[place[known]]
        familiar[known] = self.held[place[known]]
        left = np.flatnonzero(~known)
        for n in range(LONGEST, 0, -1):
            at, owner = _within(starts[left], np.maximum(lengths[left] - n + 1, 0))
            place, known = self._known(grams[n - 1][at])
            found = np.bincount(owner[known], minlength=len(left))
            for i in range(len(self.languages)):
                scores[left, i] = (np.bincount(owner[known], self.weights[place[known], i], len(left))
                                   / np.maximum(found, 1))
                if n == LONGEST:
                    familiar[left, i] = (np.bincount(owner[known], self.held[place[known], i], len(left))
                                         / np.maximum(lengths[left] - n + 1, 1))
            left = left[found == 0]
        return scores, familiar

    def totals(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Summed scores and familiarity of each text's words per language, and how many it has."""
        totals, familiar = np.zeros((2, len(column), len(self.languages)))
        count = np.zeros(len(column), np.int64)
        for codes, rows in _pieces(column):
            starts, lengths, words, grams = _words(codes)
            if not len(words):
                continue
            _, first, again = np.unique(words, return_index=True, return_inverse=True)
            scores, shares = self._word_scores(starts[first], lengths[first], words[first], grams)
            owner = rows[starts]
            count += np.bincount(owner, minlength=len(column))
            for i in range(len(self.languages)):
                totals[:, i] += np.bincount(owner, scores[again, i], len(column))
                familiar[:, i] += np.bincount(owner, shares[again, i], len(column))
        return totals, familiar, count

    def judged(self, text: Column) -> Column:
        """A text's ``lang_pred``, ``score`` and ``familiar``, as a struct.

        ``score`` is the predicted language's share of the probability among the learned ones,
        ``familiar`` how much of the text is known from that language; both are from 0 to 1.
        Only the text travels to the Python workers, not the other columns of its row.
        """
        names = np.array([*self.languages, UNDETERMINED], object)

        def judge(part: pa.Array) -> pa.Array:
            best = np.full(len(part), len(self.languages))
            score, familiar = np.zeros((2, len(part)))
            if len(self.keys):
                totals, known, words = self.totals(part)
                some = words > 0
                best[some] = totals[some].argmax(axis=1)
                odds = np.exp(totals[some] - totals[some].max(axis=1, keepdims=True))
                score[some] = 1 / odds.sum(axis=1)
                familiar[some] = known[some, best[some]] / words[some]
            return pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(score), pa.array(familiar)],
                names=["lang_pred", "score", "familiar"])

        @F.arrow_udf("lang_pred string, score double, familiar double")
        def judge_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays([judge(texts.slice(0, 0)), *map(judge, text_slices(texts))])

        # Filters on the result would otherwise judge each text once more.
        return judge_batches.asNondeterministic()(text)

    def predict(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
        """The ``keep`` columns of all rows, with ``lang_pred``, ``score`` and ``familiar``."""
        rows = docs.select(F.struct(*keep).alias("row"), self.judged(F.col(text)).alias("judged"))
        return rows.select("row.*", "judged.*")
