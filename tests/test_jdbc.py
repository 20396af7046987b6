import os

import pytest
from pyspark.sql import functions as F

from kestrel.sources.jdbc import apply_id_range, id_range_predicates


def test_ranges_cover_every_id():
    for parts in (1, 2, 3, 7, 200):
        preds = id_range_predicates("id", 0, 100, parts)
        covered = []
        for p in preds:
            lo = int(p.split(">=")[1].split("AND")[0])
            hi = int(p.split("<=")[1])
            covered.extend(range(lo, hi + 1))
        assert covered == list(range(1, 100))


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_split_read_matches_strict_range(spark, data_root, parts):
    accounts = spark.read.parquet(os.path.join(data_root, "sf0.01", "accounts.parquet"))
    got = sorted(r.id for r in apply_id_range(accounts, "id", 0, 100, parts).collect())
    want = sorted(r.id for r in accounts.where((F.col("id") > 0) & (F.col("id") < 100)).collect())
    assert got == want


def test_out_of_range_id_fails(spark):
    df = spark.createDataFrame([(2 ** 40,)], "id long")
    with pytest.raises(Exception):
        apply_id_range(df, "id", 0, 2 ** 41, 2).collect()
