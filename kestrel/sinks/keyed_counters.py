"""Per-batch sums added to counters in an external key/value store, once per batch.

Each executor partition opens one client and applies its rows.  A client must
apply ``(key, delta, batch_id)`` atomically and only when ``batch_id`` is newer
than the last batch applied to that key, so a micro-batch replayed after a
failure (same id, same rows) changes nothing.  Sums of 0 still create the key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row

from kestrel.streaming.common import BatchWriter


class CounterClient(Protocol):
    def apply(self, key: str, delta: int, batch_id: int) -> None: ...

    def close(self) -> None: ...


# Atomic apply-once for Redis: KEYS[1] holds the counters, KEYS[2] the last
# applied batch id per key; ARGV is key, delta, batch id.
APPLY_ONCE_LUA = """
local last = redis.call('HGET', KEYS[2], ARGV[1])
if (not last) or tonumber(last) < tonumber(ARGV[3]) then
  redis.call('HINCRBY', KEYS[1], ARGV[1], ARGV[2])
  redis.call('HSET', KEYS[2], ARGV[1], ARGV[3])
end
return 0
"""


class RedisCounterClient:
    """Counters in a Redis hash, applied once per batch (needs the ``redis`` package)."""

    def __init__(self, counters: str, db: int, host: str = "localhost", port: int = 6379,
                 timeout_s: float = 30.0):
        import redis  # imported on the executor, only when this client is used

        self._conn = redis.Redis(host=host, port=port, db=db, socket_timeout=timeout_s)
        self._apply = self._conn.register_script(APPLY_ONCE_LUA)
        self._keys = [counters, f"{counters}::applied_batch"]

    def apply(self, key: str, delta: int, batch_id: int) -> None:
        self._apply(keys=self._keys, args=[key, int(delta), int(batch_id)])

    def close(self) -> None:
        self._conn.close()


def counter_client_writer(client_factory: Callable[[], CounterClient], key: str = "uid",
                          value: str = "clicks") -> BatchWriter:
    """A ``foreachBatch`` function pushing ``(key, value)`` rows through one client per partition."""
    def write(df: DataFrame, batch_id: int) -> None:
        def push(rows: Iterable[Row]) -> None:
            client = client_factory()
            try:
                for row in rows:
                    client.apply(row[key], row[value], batch_id)
            finally:
                client.close()

        df.select(key, value).foreachPartition(push)
    return write
