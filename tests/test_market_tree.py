"""The tree of strongest links, compared with a plain search over all pairs of made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from comove.operators.comovement import strongest_links


def _plain_tree(wide: pd.DataFrame, min_common: int) -> dict[tuple[str, str], tuple[int, float]]:
    pairs = []
    for i, a in enumerate(names := sorted(wide.columns)):
        for b in names[i + 1 :]:
            both = wide[[a, b]].dropna()
            if len(both) >= min_common and both[a].nunique() > 1 and both[b].nunique() > 1:
                pairs.append((-np.corrcoef(both[a], both[b])[0, 1], a, b, len(both)))
    group, tree = {name: {name} for name in wide}, {}
    for corr, a, b, n in sorted(pairs):
        if group[a] is not group[b]:
            tree[a, b] = (n, -corr)
            group[a] |= group[b]
            for name in group[b]:
                group[name] = group[a]
    return tree


@pytest.mark.parametrize("block_size", [4, 128])
def test_links_equal_a_plain_search(spark, block_size):
    rng = np.random.default_rng(block_size)
    market = rng.normal(size=(80, 3))
    values = {f"s{i:02}": market[:, i % 3] * rng.uniform(0, 2) + rng.normal(size=80) for i in range(20)}
    values["flat"] = np.full(80, 0.1)
    # Two series that trade in other weeks than the rest form a group of their own.
    alone = np.where(np.arange(160) >= 80, rng.normal(size=160), np.nan)
    wide = pd.DataFrame({s: np.append(v, np.full(80, np.nan)) for s, v in values.items()} | {"u": alone, "v": alone + rng.normal(size=160)})
    wide.loc[:20, "s03"] = np.nan
    rows = wide.set_axis([dt.date(2020, 1, 6) + dt.timedelta(weeks=i) for i in range(160)]).stack()
    frame = spark.createDataFrame([(s, d, float(v)) for (d, s), v in rows.items()], "series string, date date, value double")
    found = {(r.series_a, r.series_b): (r.n, r.corr) for r in strongest_links(frame, 23, 52, block_size).collect()}
    expected = _plain_tree(wide, 52)
    assert len(expected) == 20 and found.keys() == expected.keys()
    assert all(found[k] == (n, pytest.approx(corr)) for k, (n, corr) in expected.items())
    assert strongest_links(frame.limit(0), 0).collect() == []
