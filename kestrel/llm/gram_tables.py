"""Compact tables of n-gram figures: sorted hash arrays that workers map and search in bulk.

A table keeps its n-grams' hashes in order.  Their leading bits are not stored: an array of starts
tells where each value of them begins, and 32 further bits are kept beside every entry.  With four
to eight entries to a start, an n-gram that isn't there is taken for another one about once in a
billion look-ups, however large the table is.

An n-gram's figures are few and mostly small, so equal sets of figures are stored once, frequent
ones first, and an entry names its set by one byte.  The few entries with rare sets are listed apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kestrel.llm.shared_arrays import shard_array, write_shard
from kestrel.llm.wordhash import combine, mix, rough_order

RARE = 255


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers; bytes of equal weight side by side compress best."""
    planes = np.ascontiguousarray(np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that :func:`pack` compressed."""
    planes = pa.decompress(data, decompressed_size=8 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, size).T).view(np.uint64).ravel()


def gram_keys(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's shard, which its last two words decide, and its hash within the shard."""
    home = mix(combine(grams[-2:]) + np.uint64(1))
    shards = home >> np.uint64(64 - bits) if bits else np.zeros(grams.shape[1], np.uint64)
    return shards.astype(np.int64), mix(combine(grams) + np.uint64(2))


def write_table(folder: str, shard: int, name: str, keys: np.ndarray, figures: np.ndarray) -> None:
    """Store one shard of a table: a hash and a column of figures for every n-gram."""
    order = np.argsort(keys)
    keys, figures = keys[order], figures[:, order]
    bits = (len(keys) >> 3).bit_length()
    starts = np.searchsorted(keys >> np.uint64(64 - bits) if bits else keys * np.uint64(0), np.arange((1 << bits) + 1))
    _, first, kind, times = np.unique(combine(figures), return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(times)[::-1]
    rank = np.empty(len(common), np.int64)
    rank[common] = np.arange(len(common))
    code = rank[kind]
    rare = np.flatnonzero(code >= RARE)
    write_shard(folder, shard, {
        f"{name}-starts": starts.astype(np.uint32 if len(keys) < 1 << 32 else np.uint64),
        f"{name}-rest": ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32),
        f"{name}-code": np.minimum(code, RARE).astype(np.uint8),
        f"{name}-rare": np.stack([rare, code[rare]]), f"{name}-figures": figures[:, first[common]]})


def look_up_figures(store: str, bits: int, name: str, grams: np.ndarray, columns: int) -> np.ndarray:
    """The figures of each n-gram, ``columns`` of them; zeros if the table doesn't hold it."""
    shards, keys = gram_keys(grams, bits)
    # Nearly sorted keys read the mapped pages one after the other.
    order = rough_order((shards.astype(np.uint64) << np.uint64(64 - bits)) | (keys >> np.uint64(bits)) if bits else keys)
    edges = np.searchsorted(shards[order], np.arange((1 << bits) + 1))
    out = np.zeros((columns, len(keys)), np.int64)
    for shard in np.flatnonzero(np.diff(edges)).tolist():
        starts, rest, codes, rare, figures = (
            shard_array(store, f"{name}-{x}", shard) for x in ("starts", "rest", "code", "rare", "figures"))
        if starts is None:
            continue
        part = order[edges[shard]:edges[shard + 1]]
        key, leading = keys[part], (len(starts) - 1).bit_length() - 1
        at = (key >> np.uint64(64 - leading)).astype(np.int64) if leading else np.zeros(len(key), np.int64)
        at, end = starts[at].astype(np.int64), starts[at + 1].astype(np.int64)
        wanted = ((key << np.uint64(leading)) >> np.uint64(32)).astype(np.uint32)
        for step in (1 << i for i in reversed(range(int((end - at).max()).bit_length()))):
            after = at + step
            at += step * ((after <= end) & (rest.take(after - 1, mode="clip") < wanted))
        found = np.flatnonzero((at < end) & (rest.take(at, mode="clip") == wanted))
        code = codes[at[found]].astype(np.int64)
        apart = np.flatnonzero(code == RARE)
        code[apart] = rare[1, np.searchsorted(rare[0], at[found[apart]])]
        out[:, part[found]] = figures[:, code]
    return out
