"""URL filter: allow and block rules for hosts and paths, probed in a sorted digest array.

A rule is a host followed by the start of a path, such as ``example.com/en/``.  It fits the
host and all its subdomains if the url's path starts with the rule's path; the longest fitting
rule decides, and of equally long ones that with the longer host.  Rules are kept as sorted 64-bit xxhash digests next to their full strings.
Workers memory-map both, find digests by binary search, many urls at once, and compare the
stored string, so a digest collision never gives a verdict.  Only path lengths that rules of the
url's own host and its parent domains have are tried.

Defined cases: a null url or one without ``://`` has an empty host and path, which no rule
fits; a url that no rule fits gets the default verdict; a rule listed with both verdicts
blocks; null rules are ignored; with no rules every url gets the default.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.shared_arrays import look_up, shard_array, shard_bits, write_shard
from kestrel.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case (``A-Z`` only) and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def digest(text: str) -> int:
    """The 64-bit key of a rule."""
    return xxhash.xxh64_intdigest(text)


class UrlRules:
    """A published rule index; build it with :meth:`build`."""

    def __init__(self, store: str, bits: int):
        self.store, self.bits = store, bits

    @classmethod
    def build(cls, rules: DataFrame) -> UrlRules:
        """Index rules given as ``rule`` (host and path) and ``verdict`` (allow or block).

        A second index holds the path lengths that the rules of each host have.
        """
        spark = rules.sparkSession
        folder, bits = scratch_path(spark, "url-rules"), shard_bits(spark)

        def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.array([digest(x) for x in batch.column("name").to_pylist()], np.uint64)
                yield pa.record_batch({
                    "name": batch.column("name"), "value": batch.column("value"), "key": keys.view(np.int64),
                    "shard": (keys >> np.uint64(64 - bits) if bits else keys * np.uint64(0)).astype(np.int32)})

        def rule_arrays(rows: pa.Table, keys: np.ndarray) -> dict[str, np.ndarray]:
            order = np.argsort(keys)
            texts = [rows["name"][i].as_py().encode() for i in order.tolist()]
            return {"key": keys[order],
                    # Equal keys are found at the first of them; the entry counts how many follow.
                    "place": np.arange(1, len(keys) + 1),
                    "start": np.cumsum([0, *map(len, texts)]),
                    "text": np.frombuffer(b"".join(texts), np.uint8),
                    "blocks": rows["value"].to_numpy()[order].astype(np.uint8)}

        def host_arrays(rows: pa.Table, keys: np.ndarray) -> dict[str, np.ndarray]:
            lengths = rows["value"].to_numpy()
            order = np.lexsort((lengths, keys))
            # Hosts with equal keys share their lengths; the rules' own strings tell them apart.
            hosts, first = np.unique(keys[order], return_index=True)
            return {"host": hosts, "first": first + 1, "end": np.append(first[1:], len(keys)), "length": lengths[order]}

        def publish(named: DataFrame, arrays: Callable[[pa.Table, np.ndarray], dict[str, np.ndarray]]) -> None:
            def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                held = [batch for batch in batches if batch.num_rows]
                if held:
                    rows = pa.Table.from_batches(held)
                    write_shard(folder, rows["shard"][0].as_py(), arrays(rows, rows["key"].to_numpy().view(np.uint64)))
                yield from ()

            (named.mapInArrow(keyed, "name string, value int, key long, shard int")
             .repartitionById(1 << bits, F.col("shard"))
             .mapInArrow(store, "shard int").write.format("noop").mode("overwrite").save())

        rules = rules.where("rule IS NOT NULL")
        publish(rules.groupBy(F.col("rule").alias("name"))
                .agg(F.max((F.col("verdict") == "block").cast("int")).alias("value")).fillna(0), rule_arrays)
        host = F.substring_index("rule", "/", 1)
        publish(rules.select(host.alias("name"), (F.char_length("rule") - F.char_length(host)).alias("value"))
                .where("value > 0").distinct(), host_arrays)
        return cls(folder, bits)

    def candidates(self, hosts: Sequence[str], paths: Sequence[str]) -> tuple[list[str], list[int]]:
        """Rules that may exist for each url, with the url's number; longer hosts come first."""
        suffixes = {}
        for host in set(hosts) - {""}:
            labels = host.split(".")
            suffixes[host] = [".".join(labels[k:]) for k in range(len(labels))]
        names = list({x for own in suffixes.values() for x in own})
        keys = np.array([digest(x) for x in names], np.uint64)
        first, end = look_up(self.store, self.bits, keys, "host", "first", "end")
        lengths = {}
        for j in np.flatnonzero(first).tolist():
            shard = int(keys[j]) >> (64 - self.bits) if self.bits else 0
            lengths[names[j]] = shard_array(self.store, "length", shard)[first[j] - 1:end[j]].tolist()
        tried, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            for suffix in suffixes.get(host, ()):
                for n in lengths.get(suffix, ()):
                    if n > len(path):
                        break
                    tried.append(suffix + path[:n])
                    owner.append(i)
        return tried, owner

    def find(self, hosts: Sequence[str], paths: Sequence[str]) -> tuple[list[str | None], list[bool]]:
        """The deciding rule of each url, or None, and whether it blocks."""
        tried, owner = self.candidates(hosts, paths)
        keys = np.array([digest(x) for x in tried], np.uint64)
        place, = look_up(self.store, self.bits, keys, "key", "place")
        rules: list[str | None] = [None] * len(hosts)
        blocks = [False] * len(hosts)
        for j in np.flatnonzero(place).tolist():
            i, text = owner[j], tried[j]
            if rules[i] is None or len(text) > len(rules[i]):
                verdict = self._confirm(int(keys[j]), int(place[j]) - 1, text)
                if verdict is not None:
                    rules[i], blocks[i] = text, verdict
        return rules, blocks

    def _confirm(self, key: int, place: int, text: str) -> bool | None:
        """Whether the stored rule ``text`` blocks; None if only its digest is stored."""
        shard = key >> (64 - self.bits) if self.bits else 0
        keys, starts, texts, blocks = (
            shard_array(self.store, name, shard) for name in ("key", "start", "text", "blocks"))
        while place < len(keys) and int(keys[place]) == key:
            if texts[starts[place]:starts[place + 1]].tobytes() == text.encode():
                return bool(blocks[place])
            place += 1
        return None


def judge_urls(pages: DataFrame, rules: UrlRules, keep: Sequence[str] = ("page_id",),
               url: str = "url", default: str = "allow") -> DataFrame:
    """Give every row its url's ``host``, ``path``, deciding ``rule`` and ``verdict``.

    The columns named in ``keep`` are passed through; all others are left out.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, blocks = rules.find(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            verdict = [default if r is None else "block" if b else "allow" for r, b in zip(found, blocks)]
            yield pa.record_batch({
                "row": batch.column("row"), "host": batch.column("host"), "path": batch.column("path"),
                "rule": pa.array(found, pa.string()), "verdict": pa.array(verdict, pa.string())})

    host, path = split_url(F.col(url))
    rows = pages.select(F.struct(*keep).alias("row"), host.alias("host"), path.alias("path"))
    kept = rows.schema["row"].dataType.simpleString()
    return (rows.mapInArrow(judge, f"row {kept}, host string, path string, rule string, verdict string")
            .select("row.*", "host", "path", "rule", "verdict"))
