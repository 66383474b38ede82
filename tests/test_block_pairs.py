"""Studies of all pairs of series store every row once."""

from __future__ import annotations

import datetime as dt
import glob

import pandas as pd

from comove.operators.blocks import map_block_pairs
from comove.sources.storage import checkpoint_root


def _names(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([(a, b) for a in first["series"].unique() for b in second["series"].unique()], columns=["a", "b"])


def test_every_pair_meets_and_rows_are_stored_once(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    names = [f"s{i}" for i in range(12)]
    rows = spark.createDataFrame([(s, d, 1.0) for s in names for d in days], "series string, date date, value double")
    root = checkpoint_root(spark).removeprefix("file:")
    earlier = set(glob.glob(f"{root}/comove/blocks-*"))
    for ordered in (True, False):
        met = [(r.a, r.b) for r in map_block_pairs(rows, 5, ordered, _names, "a string, b string").collect()]
        if ordered:
            assert sorted(met) == sorted((a, b) for a in names for b in names)
        else:
            assert {frozenset(pair) for pair in met} == {frozenset((a, b)) for a in names for b in names}
    stored = set(glob.glob(f"{root}/comove/blocks-*")) - earlier
    assert [spark.read.parquet(path).count() for path in sorted(stored)] == [60, 60]
