import fcntl
import json
import os

from kestrel.sinks.keyed_counters import counter_client_writer


class FileCounterClient:
    """A stand-in store made up for the test: one JSON file, locked per apply.

    It follows the apply-once protocol of the real client, and being a file it is
    shared by all Python worker processes.
    """

    def __init__(self, path: str):
        self.path = path

    def apply(self, key, delta, batch_id):
        with open(self.path, "a+") as f:
            fcntl.flock(f, fcntl.LOCK_EX)
            f.seek(0)
            text = f.read()
            state = json.loads(text) if text else {"counters": {}, "applied": {}}
            if state["applied"].get(key, -1) < batch_id:
                state["counters"][key] = state["counters"].get(key, 0) + delta
                state["applied"][key] = batch_id
            f.seek(0)
            f.truncate()
            f.write(json.dumps(state))
            fcntl.flock(f, fcntl.LOCK_UN)

    def close(self):
        pass


def test_batches_apply_once(spark, tmp_dir):
    path = os.path.join(tmp_dir, "store.json")
    write = counter_client_writer(lambda: FileCounterClient(path))
    batch0 = spark.createDataFrame([("u1", 7), ("u2", 0)], "uid string, clicks bigint").repartition(2)
    batch1 = spark.createDataFrame([("u1", 2)], "uid string, clicks bigint")
    write(batch0, 0)
    write(batch1, 1)
    write(batch1, 1)  # replay of the same batch after a failure
    with open(path) as f:
        state = json.load(f)
    assert state["counters"] == {"u1": 9, "u2": 0}
