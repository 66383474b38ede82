"""Correlations between every pair of series, as blocked matrix products.

Pearson correlation on pairwise-common dates needs, per pair, the count and
the sums of x, y, x^2, y^2 and xy over the dates where both have a value.
With a values matrix X (dates x series, zero where missing) and its mask M,
these are the matrix products M'M, X'M, (X^2)'M and X'X.

Series are hashed into blocks, which are stored once.  A task reads all dates of two
blocks, bounded by the calendar, and emits only the best partners of every series in
the other block.  Output thus grows with series times blocks, not with pairs of series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.blocks import map_block_pairs
from comove.sources.storage import ensure_checkpoint_dir

PARTNER_SCHEMA = "series string, partner string, n long, corr double"
LINK_SCHEMA = "series_a string, series_b string, n long, corr double"


def value_matrix(part: pd.DataFrame, dates: pd.Index, value: str = "value") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, zero-filled values and 0/1 mask of one block over ``dates``.

    Values are counted from each series' least one.  That changes no correlation, keeps
    digits that products of large values would lose, and makes a constant series zero.
    """
    wide = part.pivot_table(index="date", columns="series", values=value, aggfunc="first", dropna=False).reindex(dates)
    wide = wide - wide.min()
    names = np.array([str(c) for c in wide.columns], dtype=object)
    values = wide.to_numpy(dtype=float)
    mask = ~np.isnan(values)
    return names, np.where(mask, values, 0.0), mask.astype(float)


def correlations(xa: np.ndarray, ma: np.ndarray, xb: np.ndarray, mb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common dates and correlation of every column pair; NaN where a deviation is zero."""
    n = ma.T @ mb
    with np.errstate(divide="ignore", invalid="ignore"):
        sx, sy, xx, yy = xa.T @ mb, ma.T @ xb, (xa * xa).T @ mb, ma.T @ (xb * xb)
        var_x, var_y = xx - sx * sx / n, yy - sy * sy / n
        corr = (xa.T @ xb - sx * sy / n) / np.sqrt(var_x * var_y)
        # What is left of a series that is constant on the common dates is rounding noise.
        noise = n * np.finfo(float).eps
        varies = (var_x > noise * xx) & (var_y > noise * yy) & (n >= 2)
    return n, np.where(varies, corr, np.nan)


def _best_columns(names: np.ndarray, partners: np.ndarray, n: np.ndarray, corr: np.ndarray, k: int,
                  min_common: int) -> pd.DataFrame:
    """The ``k`` best partners (columns, sorted by name) of every row."""
    usable = (n >= min_common) & np.isfinite(corr) & (names[:, None] != partners[None, :])
    ranked = np.argsort(np.where(usable, -corr, np.inf), axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(names)), ranked.shape[1])
    col = ranked.ravel()
    row, col = row[usable[row, col]], col[usable[row, col]]
    return pd.DataFrame(
        {"series": names[row], "partner": partners[col], "n": n[row, col].astype(np.int64), "corr": corr[row, col]}
    )


def _block_pair_partners(k: int, min_common: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        dates = pd.Index(np.union1d(left["date"].unique(), right["date"].unique()))
        la, xa, ma = value_matrix(left, dates)
        lb, xb, mb = value_matrix(right, dates)
        n, corr = correlations(xa, ma, xb, mb)
        found = [_best_columns(la, lb, n, corr, k, min_common)]
        if left is not right:
            found.append(_best_columns(lb, la, n.T, corr.T, k, min_common))
        return pd.concat(found, ignore_index=True)

    return run


def _present(values: DataFrame) -> DataFrame:
    return values.where(F.col("value").isNotNull()).select("series", "date", "value")


def _block_count(values: DataFrame, n_series: int, block_size: int) -> int:
    cores = values.sparkSession.sparkContext.defaultParallelism
    # Few series still make enough block pairs for all cores.
    return max(-(-max(n_series, 1) // block_size), min(n_series, int((2 * cores) ** 0.5)), 1)


def top_partners(values: DataFrame, n_series: int, k: int = 5, min_common: int = 250,
                 block_size: int = 256) -> DataFrame:
    """For each series, the ``k`` partners of highest correlation (ties: smaller name).

    ``values`` has series, date and value (NULL values are ignored).
    ``n_series`` is an estimate of the number of series (an upper bound from a
    cheap source is fine); it only sets the number of blocks.  A pair counts with
    at least ``min_common`` common dates and some variation on both sides.
    """
    candidates = map_block_pairs(
        _present(values), _block_count(values, n_series, block_size), False,
        _block_pair_partners(k, min_common), PARTNER_SCHEMA,
    )
    w = Window.partitionBy("series").orderBy(F.col("corr").desc(), F.col("partner").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("series", "rank", "partner", "n", "corr")


# --- the tree of strongest links ---------------------------------------------------------

def spanning_links(a: np.ndarray, b: np.ndarray, corr: np.ndarray) -> list[int]:
    """Places of the pairs that link what earlier pairs do not, from the highest correlation down."""
    group: dict[str, str] = {}

    def find(name: str) -> str:
        while (above := group.setdefault(name, name)) != name:
            group[name] = group[above]
            name = above
        return name

    found = []
    for i in sorted(range(len(a)), key=lambda i: (-corr[i], a[i], b[i])):
        x, y = find(a[i]), find(b[i])
        if x != y:
            group[x] = y
            found.append(i)
    return found


def _block_pair_links(min_common: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        pdf = left if left is right else pd.concat([left, right], ignore_index=True)
        # All series of both blocks together, so that links within them rule out weaker ones across.
        names, x, mask = value_matrix(pdf, pd.Index(pdf["date"].unique()))
        n, corr = correlations(x, mask, x, mask)
        first, second = np.nonzero(np.triu((n >= min_common) & np.isfinite(corr), 1))
        pairs = pd.DataFrame(
            {
                "series_a": names[first], "series_b": names[second],
                "n": n[first, second].astype(np.int64), "corr": corr[first, second],
            }
        )
        return pairs.iloc[spanning_links(*(pairs[c].to_numpy() for c in ("series_a", "series_b", "corr")))]

    return run


def _merged_groups(pointers: DataFrame) -> DataFrame:
    """Follow every group's pointer to the end of its chain; ends point to themselves."""
    while True:
        ahead = pointers.select(F.col("group").alias("_from"), F.col("target").alias("_next"))
        pointers = pointers.join(ahead, F.col("target") == F.col("_from")).select(
            "group", F.col("_next").alias("target"), (F.col("_next") != F.col("target")).alias("moved")
        ).checkpoint()
        if not pointers.where("moved").take(1):
            return pointers.select("group", "target")
        pointers = pointers.drop("moved")


def strongest_links(values: DataFrame, n_series: int, min_common: int = 52, block_size: int = 256) -> DataFrame:
    """The highest correlations that connect all series without loops: a maximum spanning forest.

    ``values`` and ``n_series`` are as for :func:`top_partners`.  Of equal correlations the
    smaller pair of names goes first.  Returns ``series_a`` < ``series_b``, ``n`` and ``corr``.

    A link that closes a loop of stronger ones among a few series does so among all, so each
    task keeps only the spanning links of its two blocks.  Among these, every group of linked
    series then takes its strongest link to another group, and the groups merge, until none
    is left (Boruvka's method); the number of groups at least halves each time.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    links = map_block_pairs(
        _present(values), _block_count(values, n_series, block_size), False, _block_pair_links(min_common), LINK_SCHEMA
    )
    # Two series of one block meet in many tasks.
    links = links.groupBy("series_a", "series_b").agg(F.first("n").alias("n"), F.max("corr").alias("corr"))
    left = links.select("*", F.col("series_a").alias("x"), F.col("series_b").alias("y")).checkpoint()
    chosen = spark.createDataFrame([], LINK_SCHEMA)
    while left.take(1):
        ends = F.explode(F.array(F.struct(F.col("x").alias("group"), F.col("y").alias("target")),
                                 F.struct(F.col("y").alias("group"), F.col("x").alias("target"))))
        rank = F.struct((-F.col("corr")).alias("order"), "series_a", "series_b", "n", "corr", "end.target")
        best = left.withColumn("end", ends).groupBy("end.group").agg(F.min(rank).alias("link")).checkpoint()
        chosen = chosen.union(best.select("link.series_a", "link.series_b", "link.n", "link.corr").distinct())
        # Two groups that chose each other would point in a circle: the smaller name becomes the end.
        pointers = best.select("group", F.col("link.target").alias("target"))
        back = pointers.select(F.col("group").alias("_other"), F.col("target").alias("_back"))
        is_end = (F.col("_back") == F.col("group")) & (F.col("group") < F.col("target"))
        pointers = pointers.join(back, F.col("target") == F.col("_other")).select(
            "group", F.when(is_end, F.col("group")).otherwise(F.col("target")).alias("target")
        )
        merged = _merged_groups(pointers)
        for side in ("x", "y"):
            moved = merged.select(F.col("group").alias(side), F.col("target").alias("_new"))
            left = left.join(moved, side).drop(side).withColumnRenamed("_new", side)
        left = left.where("x != y").checkpoint()
    return chosen
