"""Token ids of whole Arrow columns of text, through a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import compress, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Distinct words a worker remembers before it forgets all but the most frequent ones.
REMEMBERED = 200_000
#: Words encoded in one call.
JOINED = 256
#: A space inside a run of white space; texts with one are cut only at spaces that stand alone.
_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")
_CUT = re.compile(r"(?<!\s) (?=\S)")
#: The letters a word begins with, if one of ASCII's other characters ends them: a token ends there, too.
#: Not so an apostrophe, which some tokenizers keep with the word.
_HEAD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+(?=[\t-&(-@\[-`{-~])")


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def _runs(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the given runs, one run after another, and the bounds of each run among them."""
    ends = np.append(0, np.cumsum(lengths))
    return np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths), ends


def _lines(space: str, gap: str, words: list[str]) -> list[str]:
    """The words after a space each, many to a line."""
    return [space + (gap + space).join(words[at:at + JOINED]) for at in range(0, len(words), JOINED)]


def _encoded(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never merges across the start of a space that leads into a word, so a text
    may be cut there without changing its ids.  Texts that hold one of the tokenizer's special
    strings are encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Unless they are normalized, words of ASCII letters are pieces already written as the model wants them.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.leads = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that begin with a space
        self.leads[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.words, self.ids, self.bounds = _Numbered(), np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the words that came up most often, up to a third of what may be remembered."""
        kept = np.zeros(len(self.uses), bool)
        kept[np.argsort(-self.uses, kind="stable")[:REMEMBERED // 3]] = True
        lengths = np.diff(self.bounds)
        self.words = _Numbered(zip(compress(self.words, kept.tolist()), count()))
        self.ids = self.ids[np.repeat(kept, lengths)]
        self.bounds = np.append(0, np.cumsum(lengths[kept]))
        self.uses = self.uses[kept] // 2  # so that words of earlier texts give way in time

    def _learn(self) -> None:
        """Find the ids of the words asked for since the last call."""
        # A key is a word after a space, or in a tuple a text or part of a word that follows none.
        known = len(self.bounds) - 1
        parts, counts, made = [], [], []
        for number, key in enumerate(list(islice(self.words, known, None)), known):
            if isinstance(key, tuple) or key.isalpha() or not (head := _HEAD.match(key)):
                parts.append(number)
                counts.append(1)
            else:  # such as a word and its comma
                parts += self.words[head[0]], self.words[key[head.end():],]
                counts.append(2)
                made.append(number - known)
        new = list(islice(self.words, known, None))
        parts.extend(range(known + len(counts), known + len(new)))
        counts.extend([1] * (len(new) - len(counts)))
        alone, plain, letters = [], [], []
        as_they_are = self.tokenizer.normalizer is None
        for i in np.delete(np.arange(len(new)), made).tolist():
            key = new[i]
            if isinstance(key, tuple) or key.split() != [key]:
                alone.append(i)
            elif as_they_are and key.isascii() and key.isalpha():
                letters.append(i)
            else:
                plain.append(i)
        ids = _encoded(self.tokenizer, [new[i][0] if isinstance(new[i], tuple) else " " + new[i] for i in alone])
        # The other words go in long lines; in these only a word's first token begins with a space.
        line_ids = np.concatenate([
            np.zeros(0, np.uint32),
            *_encoded(self.tokenizer, _lines(" ", "", [new[i] for i in plain])),
            *_encoded(self.letters, _lines("\u0120", " ", [new[i] for i in letters]))])
        plain = np.array(plain + letters, np.int64)
        # Put the ids in the order of the keys.
        lengths = np.append(np.diff(self.bounds), np.zeros(len(new), np.int64))
        lengths[known + np.array(alone, np.int64)] = [len(x) for x in ids]
        lengths[known + plain] = np.diff(np.append(np.flatnonzero(self.leads[line_ids]), len(line_ids)))
        order = np.concatenate([np.arange(known), known + plain, known + np.array(alone, np.int64)])
        starts = np.zeros(len(lengths), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        at, ends = _runs(starts[parts], lengths[parts])
        self.ids = np.concatenate([self.ids, np.concatenate([self.ids, line_ids, *ids])[at]])
        self.bounds = np.append(self.bounds, self.bounds[-1] + ends[np.cumsum(counts)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the bounds of each text's ids among them; null is empty."""
        if len(self.words) > REMEMBERED:
            self._forget()
        column = column.fill_null("")
        odd, odd_words = [], []
        for row, text in enumerate(column.to_numpy(zero_copy_only=False)):
            if any(x in text for x in self.special):
                odd.append(row)
                odd_words.append([(text,)])
            elif _RUN.search(text):
                first, *rest = _CUT.split(text)
                odd.append(row)
                odd_words.append([(first,), *rest])
        # Arrow cuts the other texts and finds their distinct words.
        if odd:
            is_odd = np.zeros(len(column), bool)
            is_odd[odd] = True
            column = pc.if_else(pa.array(is_odd), "", column)
        cut = pc.split_pattern(column, " ")
        firsts = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        found = cut.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        word = found.indices.to_numpy().astype(np.int64)
        first_words = [distinct[i] for i in word[firsts].tolist()]
        asked = np.bincount(np.delete(word, firsts), minlength=len(distinct)) > 0
        numbers = np.zeros(len(distinct), np.int64)
        numbers[asked] = [self.words[x] for x in compress(distinct, asked.tolist())]
        word = numbers[word]
        word[firsts] = [self.words[x,] for x in first_words]
        counts = np.diff(np.append(firsts, len(word)))
        if odd:
            more = [len(x) for x in odd_words]
            word = np.insert(word, np.repeat(firsts[odd], more), [self.words[x] for words in odd_words for x in words])
            counts[odd] += more
        if len(self.words) >= len(self.bounds):
            self._learn()
        uses = np.bincount(word, minlength=len(self.words))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        at, ends = _runs(self.bounds[word], self.bounds[word + 1] - self.bounds[word])
        return self.ids[at], ends[np.append(0, np.cumsum(counts, dtype=np.int64))]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; the file must be readable on every executor."""
    return TextEncoder(path)
