"""Token counts without tokenising: a byte-level BPE tokenizer compiled to finite-state transducers.

Two deterministic machines give exactly the counts of the tokenizer itself.

*Splitting.*  The tokenizer first splits a text into words, numbers, punctuation and white space.
That rule is a machine with eight states over classes of characters.  A text is cut into chunks;
each chunk becomes a map from every state it may start in to the state it ends in, and a parallel
prefix scan composes these maps.  Then all chunks know their starting state at once.

*Counting.*  Within a piece, the last token of every prefix is unique: it is the one vocabulary
entry that ends there and may follow the last token before it.  A state is what later bytes can
still depend on: the places where an unfinished entry may begin, with the last token and the token
count there.  Each transition carries the change of the count.  States are compiled when a text
first leads to them, and equal ones are shared, so their number grows far slower than the texts.

Defined cases: null and empty texts have no tokens; special strings inside a text count as the
tokenizer takes them, one token each; rows stay as they are, repeated or not.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from kestrel.llm.wordhash import mix, segment_hashes, text_slices

#: States compiled and pieces remembered before a worker starts afresh.
MOST_STATES, REMEMBERED = 250_000, 400_000
CHUNK = 64
#: Characters scanned at a time; longer texts are cut at a space between two words.
SCANNED = 1 << 20
_SAFE_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")

# Symbols of the splitting machine.  White space counts by what follows it, and an apostrophe by
# the length of the contraction it would begin ('s, 't, 'm, 'd; 're, 've, 'll).
LETTER, DIGIT, OTHER, SHORT, LONG, SPACE, BLANK, INNER, RESET, SAME = range(10)
# States: between pieces; in letters, digits, other characters, white space; after a space that
# leads into a piece; one or two letters before the end of a contraction.
CLOSED, LETTERS, DIGITS, OTHERS, BLANKS, LED, ONE, TWO = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, for each symbol and state."""
    after, begins = np.zeros((10, 8), np.uint8), np.ones((10, 8), bool)
    for symbol, own in ((LETTER, LETTERS), (DIGIT, DIGITS), (OTHER, OTHERS), (INNER, BLANKS)):
        after[symbol] = own
        begins[symbol, own] = False
        begins[symbol, LED] = symbol == INNER
    for symbol, own in ((SHORT, ONE), (LONG, TWO)):  # within other characters, just one of them
        after[symbol] = own
        after[symbol, [OTHERS, LED]] = OTHERS
        begins[symbol, [OTHERS, LED]] = False
    after[LETTER, TWO], after[LETTER, ONE] = ONE, CLOSED
    begins[LETTER, [ONE, TWO]] = False
    after[SPACE], after[BLANK], after[RESET], after[SAME] = LED, CLOSED, CLOSED, np.arange(8)
    begins[[RESET, SAME]] = False
    return after, begins


AFTER, BEGINS = _splitter()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, digit, other, or white space (SPACE for all of it)."""
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", SPACE)):
        for run in regex.finditer(pattern, text):
            first = ord(run[0][0])
            out[first:ord(run[0][-1]) + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


def _symbols(codes: np.ndarray, resets: np.ndarray) -> np.ndarray:
    kinds = _classes()[codes]
    kinds[resets] = RESET
    follows = np.append(kinds[1:], RESET)
    blank = kinds == SPACE
    out = np.where(blank, np.where((follows == SPACE) | (follows == RESET), INNER,
                                   np.where(codes == 32, SPACE, BLANK)), kinds).astype(np.uint8)
    for at in np.flatnonzero(codes == 39).tolist():
        text = "".join(map(chr, codes[at + 1:at + 3]))
        out[at] = SHORT if text[:1] in ("s", "t", "m", "d") else LONG if text in ("re", "ve", "ll") else OTHER
    return out


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Where pieces begin, by a prefix scan over the chunks' state maps."""
    chunks = np.full(-(-len(symbols) // CHUNK) * CHUNK, SAME, np.uint8)
    chunks[:len(symbols)] = symbols
    chunks = np.ascontiguousarray(chunks.reshape(-1, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks.shape[1], 1))
    for column in chunks:
        maps = AFTER[column[:, None], maps]
    reach = 1
    while reach < len(maps):  # each map comes to cover twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.append(np.uint8(CLOSED), maps[:-1, CLOSED])
    begins = np.empty(chunks.shape, bool)
    for i, column in enumerate(chunks):
        begins[i] = BEGINS[column, state]
        state = AFTER[column, state]
    return np.flatnonzero(begins.T.ravel()[:len(symbols)])


class TokenCounter:
    """The compiled tokenizer of one ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        splits = settings["pre_tokenizer"]
        if (settings["model"]["type"] != "BPE" or settings["normalizer"] or splits["type"] != "ByteLevel"
                or splits["add_prefix_space"] or not splits["use_regex"]):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = [t["content"] for t in settings["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.model = tokenizer.model
        # The model writes each byte as a character of its own.
        as_bytes = {c: b for b, c in self._byte_characters().items()}
        self.children: list[dict[int, int]] = [{}]
        self.entry: list[str | None] = [None]
        for token in settings["model"]["vocab"]:
            node = 0
            for c in token if all(c in as_bytes for c in token) else "":
                node = self.children[node].setdefault(as_bytes[c], len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.entry.append(None)
            self.entry[node] = token if node else None
        self.may_follow: dict[tuple[str | None, str], bool] = {}
        self._forget()

    @staticmethod
    def _byte_characters() -> dict[int, str]:
        """The printable character that stands for each byte, asked from the library."""
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        out = {b: split.pre_tokenize_str(chr(b))[0][0] for b in range(128)}
        for code in [*range(0x80, 0x800), *range(0x800, 0x10000, 0x40), *range(0x10000, 0x110000, 0x1000)]:
            if not 0xD800 <= code < 0xE000:
                out |= zip(chr(code).encode(), split.pre_tokenize_str(chr(code))[0][0])
        return out

    def _forget(self) -> None:
        self.numbers = {((0, None, 0),): 0}  # each state: (entry begun, last token before it, count)
        self.states = list(self.numbers)
        self.steps: dict[int, tuple[int, int]] = {}
        self.known: dict[int, int] = {}

    def _follows(self, last: str | None, token: str) -> bool:
        """Whether the tokenizer keeps ``token`` apart right after the token ``last``."""
        pair = last, token
        if pair not in self.may_follow:
            if len(self.may_follow) > 4 * MOST_STATES:
                self.may_follow.clear()
            found = [t.value for t in self.model.tokenize((last or "") + token)]
            self.may_follow[pair] = found == ([last, token] if last else [token])
        return self.may_follow[pair]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and change of the token count."""
        begun, last, count = [], None, 0
        for node, before, tokens in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.entry[node]
            if last is None and token is not None and self._follows(before, token):
                last, count = token, tokens + 1
            if self.children[node]:
                begun.append((node, before, tokens))
        new = (*((node, before, tokens - count) for node, before, tokens in begun), (0, last, 0))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        self.steps[state << 8 | byte] = number, count
        return number, count

    def count_piece(self, piece: bytes) -> int:
        state = total = 0
        for byte in piece:
            step = self.steps.get(state << 8 | byte) or self._compile(state, byte)
            state, total = step[0], total + step[1]
        return total

    def _parts(self, text: str) -> Iterator[str]:
        while len(text) > SCANNED and (cut := _SAFE_CUT.search(text, SCANNED)):
            yield text[:cut.start()]
            text = text[cut.start():]
        yield text

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        totals = np.zeros(len(column), np.int64)
        parts, owners, held = [], [], 0
        for row, text in enumerate(column.to_pylist()):
            plain = self.special.split(text or "") if self.special else [text or ""]
            totals[row] += len(plain) - 1
            for part in (x for y in plain for x in self._parts(y) if x):
                parts.append(part)
                owners.append(row)
                held += len(part)
                if held >= SCANNED:
                    totals += self._count_parts(parts, owners, len(column))
                    parts, owners, held = [], [], 0
        return totals + self._count_parts(parts, owners, len(column)) if parts else totals

    def _count_parts(self, parts: list[str], owners: list[int], rows: int) -> np.ndarray:
        text = "\0".join(parts) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        resets = np.cumsum([len(x) + 1 for x in parts]) - 1
        starts = piece_starts(_symbols(codes, resets))
        ends = np.append(starts[1:], len(codes) - 1)
        part = np.searchsorted(resets, starts)
        ends = np.minimum(ends, resets[part])
        keys, first, again = np.unique(segment_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), starts, ends),
                                       return_index=True, return_inverse=True)
        if len(self.states) > MOST_STATES or len(self.known) > REMEMBERED:
            self._forget()
        counts = []
        for key, start, end in zip(keys.tolist(), starts[first].tolist(), ends[first].tolist()):
            if (count := self.known.get(key)) is None:
                count = self.known[key] = self.count_piece(text[start:end].encode())
            counts.append(count)
        return np.bincount(np.array(owners)[part], np.array(counts)[again], rows).astype(np.int64)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The worker's compiled tokenizer; the file must be readable on every executor."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [counter(tokenizer).count(part) for part in text_slices(batch.column("text"))]
            yield pa.record_batch({
                "row": batch.column("row"), "n_bytes": batch.column("n_bytes"),
                "n_tokens": np.concatenate([np.zeros(0, np.int64), *tokens])})

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(
        count, f"row {rows.schema['row'].dataType.simpleString()}, n_bytes long, n_tokens long"
    ).select("row.*", "n_bytes", "n_tokens")
