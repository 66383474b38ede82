"""Descriptive statistics: summaries, correlations, histograms, quantiles, rolling measures.

Nearly all of these are built-in Spark aggregates or window aggregates.  Pearson
correlation is written as ``covar_samp / (sd_x * sd_y)`` with ``try_divide`` so
that a constant input gives NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.shipping import ship_package, spread_groups
from comove.operators.comovement import correlations, value_matrix
from comove.schemas import MEASURES


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate Pearson correlation; NULL for fewer than two rows or a constant input."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))


def _pearson_over(x: str, y: str, w: Window) -> Column:
    sd = F.stddev_samp(x).over(w) * F.stddev_samp(y).over(w)
    varies = (F.min(x).over(w) < F.max(x).over(w)) & (F.min(y).over(w) < F.max(y).over(w))
    return F.when(varies, F.try_divide(F.covar_samp(x, y).over(w), sd))


def _per_measure(bars: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...],
                 statistics: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per key and measure; bars are aggregated as they are and only the results are unpivoted."""
    wide = bars.groupBy(*keys).agg(
        *[F.struct(*[f(F.col(m)).alias(name) for name, f in statistics.items()]).alias(m) for m in measures]
    )
    rows = [F.struct(F.lit(m).alias("measure"), *[F.col(m)[name].alias(name) for name in statistics]) for m in measures]
    return wide.select(*keys, F.inline(F.array(*rows)))


def describe(bars: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per key and measure."""
    return _per_measure(
        bars, keys, measures, {"count": F.count, "mean": F.mean, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    )


def summary_stats(bars: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Mean, sample deviation, range and population skewness per key and measure."""
    return _per_measure(
        bars,
        keys,
        measures,
        {
            "n": lambda _: F.count(F.lit(1)),
            "mean": F.mean,
            "stddev": F.stddev_samp,
            "min": F.min,
            "max": F.max,
            "skewness": F.skewness,
        },
    )


def _block_correlations(group: str, value: str):
    """Correlations of every series of one block with every series of another, in both orders."""

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[pdf["_left"]], pdf[~pdf["_left"]] if key[1] != key[2] else pdf]
        dates = pd.Index(pdf["date"].unique())
        (a, xa, ma), (b, xb, mb) = (value_matrix(side, dates, value) for side in sides)
        n, corr = correlations(xa, ma, xb, mb)
        i, j = np.indices(n.shape).reshape(2, -1)
        rows = pd.DataFrame({group: key[0], "series_a": a[i], "series_b": b[j], "n": n[i, j].astype(np.int64), "corr": corr[i, j]})
        rows.loc[rows["series_a"] == rows["series_b"], "corr"] = 1.0
        if key[1] != key[2]:
            rows = pd.concat([rows, rows.rename(columns={"series_a": "series_b", "series_b": "series_a"})])
        rows["corr"] = rows["corr"].astype(object).where(rows["corr"].notna(), None)
        return rows

    return run


def correlation_matrix(values: DataFrame, group: str = "panel", value: str = "close", block_size: int = 128) -> DataFrame:
    """Full symmetric Pearson matrix of member values per group.

    ``values`` has columns group, series, date and ``value``.  Each group's members are hashed
    into blocks of about ``block_size`` series.  A task multiplies the dates x series matrices
    of two blocks, so no row is produced per member pair and date, and a large
    group is spread over many tasks.  The diagonal is 1 with ``n`` the number of dates; a
    pair is NULL with fewer than two common dates or where a member is constant on them.
    """
    ship_package()
    rows = values.select(group, "series", "date", F.col(value).cast("double").alias(value))
    blocks = rows.groupBy(group, "series").count().groupBy(group).agg(F.ceil(F.count("*") / block_size).cast("int").alias("_blocks"))
    block = F.expr("CAST(pmod(xxhash64(series), _blocks) AS INT)")
    routed = (
        rows.join(blocks, group)
        .select("*", block.alias("_block"), F.explode(F.expr("sequence(0, _blocks - 1)")).alias("_other"))
        .select(
            group, "series", "date", value, (F.col("_block") <= F.col("_other")).alias("_left"),
            F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"),
        )
    )
    schema = f"{group} string, series_a string, series_b string, n long, corr double"
    keys = (group, "_low", "_high")
    return spread_groups(routed, keys).groupBy(*keys).applyInPandas(_block_correlations(group, value), schema)


def pair_correlation(pairs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per key over rows where both are present; ``n`` counts these."""
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = (F.when(both, F.col(c)) for c in ("x", "y"))
    return pairs.groupBy(*keys).agg(F.count(x).alias("n"), pearson(x, y).alias("corr"))


def lead_lag_pairs(returns: DataFrame, max_lag: int = 5) -> DataFrame:
    """Target return on aligned date ``i`` beside each driver's on date ``i - k``.

    Positions come from a row number over the panel member's aligned dates,
    which all members of a panel share.  ``y`` is NULL where the target has no such
    date, so that every lag is there.  Columns: panel, driver, lag, x, y.
    """
    w = Window.partitionBy("panel", "series").orderBy("date")
    ranked = returns.withColumn("_i", F.row_number().over(w))
    target = ranked.where("is_target").select("panel", "_i", F.col("ret").alias("y"))
    drivers = ranked.where(~F.col("is_target")).select(
        "panel",
        F.col("series").alias("driver"),
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"),
        "_i",
        F.col("ret").alias("x"),
    )
    shifted = drivers.withColumn("_i", F.col("_i") + F.col("lag"))
    return shifted.join(target, ["panel", "_i"], "left").select("panel", "driver", F.col("lag").cast("int"), "x", "y")


def rolling_correlation(pairs: DataFrame, keys: tuple[str, ...], window: int = 30) -> DataFrame:
    """Trailing correlation of ``x`` and ``y`` over ``window`` rows in date order.

    NULL while fewer than ``window`` rows exist, when any value in the window is
    NULL, or when either deviation in the window is 0.
    """
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - window, 0)
    full = (
        (F.count(F.lit(1)).over(w) == window)
        & (F.count("x").over(w) == window)
        & (F.count("y").over(w) == window)
    )
    return pairs.select(*keys, "date", F.when(full, _pearson_over("x", "y", w)).alias("corr"))


def rolling_std(
    rows: DataFrame,
    keys: tuple[str, ...],
    measures: tuple[str, ...] = MEASURES,
    window: int = 700,
    suffix: str = "_vol",
) -> DataFrame:
    """Trailing sample standard deviation of each measure over ``window`` rows.

    NULL while fewer than ``window`` rows exist up to the current one.  Every key
    is cut into blocks of ``window`` rows.  A window is the end of one block and the
    start of the next, whose squared deviations are merged.  The cost is linear in
    the rows, and a large value affects only the windows that hold it.
    """
    order = Window.partitionBy(*keys).orderBy("date")
    placed = rows.select(*keys, "date", *measures, (F.row_number().over(order) - 1).alias("_pos"))
    placed = placed.withColumn("_block", F.floor(F.col("_pos") / window))
    block = Window.partitionBy(*keys, "_block")
    head = block.orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    # From the end of the block backwards, so that each row adds to the frame of the one before.
    tail = block.orderBy(F.desc("_pos")).rowsBetween(Window.unboundedPreceding, 0)
    sums = placed.select(
        *keys,
        "date",
        "_pos",
        *[f(m).over(w).alias(f"_{part}_{name}_{m}") for m in measures for part, w in (("head", head), ("tail", tail))
          for name, f in (("mean", F.avg), ("var", F.var_pop))],
    )
    in_head = F.col("_pos") % window + 1
    in_tail = window - in_head
    out = []
    for m in measures:
        before = lambda name: F.coalesce(F.lag(f"_tail_{name}_{m}", window - 1).over(order), F.lit(0.0))
        mean = F.col(f"_head_mean_{m}")
        apart = mean - before("mean")
        # Means of equal values can differ in their last digits.
        apart = F.when(F.abs(apart) > 1e-14 * F.abs(mean), apart).otherwise(0.0)
        squares = in_head * F.col(f"_head_var_{m}") + in_tail * before("var") + apart * apart * in_head * in_tail / window
        std = F.sqrt(F.when(in_tail == 0, window * F.col(f"_head_var_{m}")).otherwise(squares) / (window - 1))
        out.append(F.when(F.col("_pos") >= window - 1, std).alias(f"{m}{suffix}"))
    return sums.select(*keys, "date", *out)


def histogram(values: DataFrame, keys: tuple[str, ...], bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``value`` per key, empty bins included.

    Bin ``k`` covers ``[lo + (k-1)w, lo + kw)`` and the maximum falls in the last
    bin.  A constant key gives one bin whose edges both equal the value.
    """
    present = values.where(F.col("value").isNotNull())
    bounds = present.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.floor(F.try_divide(F.col("value") - F.col("lo"), width)).cast("int") + 1
    binned = present.join(bounds, list(keys)).select(
        *keys,
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    n_bins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    grid = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))

    def edge(k: Column) -> Column:
        return F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + k * width)

    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int"),
        edge(F.col("bin") - 1).alias("bin_lo"),
        edge(F.col("bin")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def quantiles(values: DataFrame, keys: tuple[str, ...], probs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key with rank error at most ``n / accuracy``.

    ``percentile_approx`` merges per-partition sketches, so a long key never has
    to be sorted in one task.
    """
    present = values.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", list(probs.values()), accuracy)
    agg = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def measure_panel(aligned_bars: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """All members' raw and scaled values side by side per panel, date and measure.

    ``aligned_bars`` has both, the scaled ones as ``scaled_<measure>``.  ``raw`` and ``scaled`` map each member series to its value.  A map holds
    one panel's members, so it is bounded by the panel size.
    """
    stacked = aligned_bars.select(
        "panel",
        "series",
        "date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw"), F.col(f"scaled_{m}").alias("scaled"))
                    for m in measures
                ]
            )
        ).alias("m"),
    )
    return stacked.groupBy("panel", "date", F.col("m.measure").alias("measure")).agg(
        F.map_from_entries(F.collect_list(F.struct("series", F.col("m.raw")))).alias("raw"),
        F.map_from_entries(F.collect_list(F.struct("series", F.col("m.scaled")))).alias("scaled"),
    )
