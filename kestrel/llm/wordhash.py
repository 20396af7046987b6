"""Vectorised word and n-gram hashes over Arrow string columns.

The text operators compare words by 64-bit hashes.  Splitting and hashing run over the
column's UTF-8 buffer in numpy, a bounded slice at a time, so neither the number of rows
in a batch nor the length of one text decides how much memory a task takes.

Which bytes belong to words is a table of 256 codes: zero marks a separator, ``A-Z`` share
the codes of ``a-z``, so words are compared in lower case.  All separators are ASCII, hence
bytes and characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rough_order(keys: np.ndarray) -> np.ndarray:
    """Places of 64-bit keys in the order of their leading bits.

    The place takes the trailing bits, so plain numbers are sorted; that is about ten times as
    fast as finding the exact order.
    """
    places = np.arange(len(keys), dtype=np.uint64)
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    return (np.sort((keys & ~mask) | places) & mask).astype(np.int64)


def word_codes(is_separator) -> np.ndarray:
    """Codes of the 256 byte values for words split at the bytes ``is_separator`` accepts."""
    folded = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
    codes = mix((folded + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)
    codes[[b for b in range(256) if is_separator(b)]] = 0
    return codes


#: Words are runs of anything but space and the control characters tab to carriage return.
SPACED = word_codes(lambda b: b == 32 or 9 <= b <= 13)
#: Words are runs of digits, letters and non-ASCII characters; punctuation separates.
ALPHANUMERIC = word_codes(lambda b: b < 128 and not chr(b).isalnum())


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse modulo 2**64, to the powers 0 to n - 1."""
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = (np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, x, np.uint64))])
                      for x in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))))
    return _UP[:n], _DOWN[:n]


_UP = _DOWN = np.ones(1, np.uint64)


def segment_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``codes[start:end]``, from one pass over all codes."""
    up, down = _powers(len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def hash_words(column: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each row's words among them.

    Row ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data, offsets = text_buffer(column)
    if not len(column):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    found, at = [], [np.zeros(0, np.int64)]
    lo, end = int(offsets[0]), int(offsets[-1])
    while lo < end:
        hi = min(lo + SLICE_BYTES, end)
        while hi < end and codes[data[hi]]:  # never cut a word
            rest = np.flatnonzero(codes[data[hi:hi + SLICE_BYTES]] == 0)
            hi = hi + int(rest[0]) if len(rest) else min(hi + SLICE_BYTES, end)
        code = codes[data[lo:hi]]
        inside = code != 0
        first = np.ones(hi - lo + 1, bool)  # places where a word cannot go on from the left
        first[1:-1] = ~inside[:-1]
        first[offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo] = True
        last = first[1:].copy()
        last[:-1] |= ~inside[1:]
        starts, ends = np.flatnonzero(inside & first[:-1]), np.flatnonzero(inside & last) + 1
        found.append(segment_hashes(code, starts, ends))
        at.append(starts + lo)
        lo = hi
    bounds = np.searchsorted(np.concatenate(at), offsets)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), bounds


def text_slices(column: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a string column into runs of rows with about ``size`` bytes of text each."""
    offsets = text_buffer(column)[1]
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield column.slice(at, end - at)
        at = end


def combine(words: np.ndarray) -> np.ndarray:
    """One hash per column of a stack of word hashes; a single word keeps its own."""
    gram = words[0]
    if len(words) > 1:
        for word in words[1:]:
            gram = gram * _GRAM + word
        gram = mix(gram)
    return gram


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on, over one or many rows' words.

    The last ``n - 1`` places have none.  Callers that pass many rows drop grams that
    reach over a row's end.
    """
    count = max(0, len(words) - n + 1)
    gram = np.zeros(count, np.uint64)
    for i in range(n):
        gram = gram * _GRAM + words[i:i + count]
    return mix(gram + np.uint64(n))
