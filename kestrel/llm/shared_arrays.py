"""Sorted 64-bit hash arrays in shared storage, written by tasks and memory-mapped by tasks.

A store is a folder of ``.npy`` files.  Keys are split over a power-of-two number of shards by
their top bits, so shard after shard they form one sorted array; other arrays of a shard run
beside its keys.  Each task writes a shard under a name of its own and renames it when it is
complete, so repeated and speculative attempts cannot leave a broken file.

Workers map the files they look into; pages are loaded by the operating system and shared by
all workers of a machine.  A folder under a ``file:`` path is mapped in place.  From any other
store, a machine copies a shard to its temporary folder when a worker first looks into it.
"""

from __future__ import annotations

import io
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.wordhash import rough_order
from kestrel.session import is_local_fs, local_path, scratch_path


def shard_bits(spark: SparkSession) -> int:
    """Bits of the shard number, so that there are about as many shards as shuffle partitions."""
    return max(0, int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def shard_edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each shard begins among sorted ``keys``, with the end as the last entry."""
    if not bits:
        return np.array([0, len(keys)])
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the folder's path in it."""
    if is_local_fs(folder):
        return pafs.LocalFileSystem(), local_path(folder)
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def write_shard(folder: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    """Store the arrays of one shard; called by the task that holds its rows."""
    fs, root = file_system(folder)
    fs.create_dir(root, recursive=True)
    for name, array in arrays.items():
        data = io.BytesIO()
        np.save(data, array, allow_pickle=False)
        attempt = f"{root}/.{name}-{shard}-{uuid.uuid4().hex}"
        with fs.open_output_stream(attempt) as out:
            out.write(data.getbuffer())
        fs.move(attempt, f"{root}/{name}-{shard}.npy")


def store_rows(rows: DataFrame, key: str, *values: str) -> tuple[str, int]:
    """Store whole-number columns by a 64-bit key that no two rows share, for :func:`look_up`.

    Tables that are looked up where they lie needn't be shuffled to be joined with these rows.
    Returns the store and the bits of its shard numbers.
    """
    spark = rows.sparkSession
    bits, folder = shard_bits(spark), scratch_path(spark, "arrays")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            write_shard(folder, table["shard"][0].as_py(), {key: keys[order]} | {
                name: table[name].to_numpy()[order] for name in values})
            yield pa.record_batch({"stored": pa.array([len(keys)], pa.int64())})

    shard = F.shiftrightunsigned(key, 64 - bits).cast("int") if bits else F.lit(0)
    (rows.select(key, *values, shard.alias("shard")).repartitionById(1 << bits, F.col("shard"))
     .mapInArrow(store, "stored long").agg(F.sum("stored")).first())
    return folder, bits


@lru_cache(maxsize=4096)
def shard_array(store: str, name: str, shard: int) -> np.ndarray | None:
    """One mapped array; None if no key falls into its shard."""
    path = f"{name}-{shard}.npy"
    if is_local_fs(store):
        path = f"{local_path(store)}/{path}"
    else:
        path = _local_copy(store, path)
    try:
        return np.asarray(np.load(path, mmap_mode="r", allow_pickle=False))
    except FileNotFoundError:
        return None


def _local_copy(store: str, name: str) -> str:
    """Copy a file of a remote store to this machine, unless a worker has done so before."""
    folder = os.path.join(tempfile.gettempdir(), "kestrel-arrays", store.rstrip("/").rsplit("/", 1)[1])
    path = os.path.join(folder, name)
    fs, root = file_system(store)
    if not os.path.exists(path) and fs.get_file_info(f"{root}/{name}").type == pafs.FileType.File:
        os.makedirs(folder, exist_ok=True)
        attempt = f"{path}.{uuid.uuid4().hex}"
        with fs.open_input_stream(f"{root}/{name}") as held, open(attempt, "wb") as out:
            shutil.copyfileobj(held, out, 1 << 20)
        os.replace(attempt, path)
    return path


def look_up(store: str, bits: int, keys: np.ndarray, key_name: str, *value_names: str) -> list[np.ndarray]:
    """For each of ``keys``, its entry in each value array of the store; zero if it has none.

    The keys are searched in nearly sorted order, which reads each mapped page once.
    """
    order = rough_order(keys)
    wanted = keys[order]
    edges = shard_edges(wanted, bits)
    out = [np.zeros(len(keys), np.int64) for _ in value_names]
    for shard in np.flatnonzero(np.diff(edges)).tolist():
        held = shard_array(store, key_name, shard)
        if held is None or not len(held):
            continue
        part = slice(edges[shard], edges[shard + 1])
        place = np.minimum(np.searchsorted(held, wanted[part]), len(held) - 1)
        hit = held[place] == wanted[part]
        for values, name in zip(out, value_names):
            values[order[part][hit]] = shard_array(store, name, shard)[place[hit]]
    return out
