"""Analysis panels: membership, date alignment and returns.

A panel is a small set of series studied together: one target (a local index)
and several drivers (global indices).  Membership is a small table, but a
popular driver may sit in many panels, so member rows are joined to bars with a
size-checked broadcast and every window is partitioned by ``(panel, series)``.
A partition then holds one series' aligned dates, bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.operators.currency import catalog_series
from comove.operators.joins import broadcast_if_small
from comove.schemas import MEASURES


def panel_members(panels: DataFrame, catalog: DataFrame, bars: DataFrame) -> DataFrame:
    """The remaining members of every usable panel.

    Members are the distinct tickers of a panel mapped to series through the
    catalog; tickers without a catalog row or without bars are left out.  A
    panel keeps its rows only when its target remains and at least one driver
    does.  Columns: panel, series, ticker, role, is_target, n_series.
    """
    members = panels.select("panel", "ticker", "role").distinct()
    names = catalog_series(catalog).select("ticker", "series")
    members = members.join(names, "ticker")
    members = members.join(bars.select("series").distinct(), "series", "left_semi")
    w = Window.partitionBy("panel")
    is_target = F.col("role") == "target"
    members = members.select(
        "panel",
        "series",
        "ticker",
        "role",
        is_target.alias("is_target"),
        F.sum(is_target.cast("int")).over(w).alias("_targets"),
        F.sum((~is_target).cast("int")).over(w).alias("_drivers"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_series"),
    )
    return members.where((F.col("_targets") == 1) & (F.col("_drivers") >= 1)).drop("_targets", "_drivers")


def _complete_bars(bars: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull()
    return bars.where(cond)


def member_bars(members: DataFrame, bars: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Complete bars of every panel member, with ``panel`` and ``is_target``.

    ``bound`` is a table at least as large as the membership (the raw panels
    table) used to prove that the membership can be broadcast.
    """
    slim = members.select("panel", "series", "is_target", "n_series")
    return _complete_bars(bars).join(broadcast_if_small(slim, bound=bound), "series")


def align_series(members: DataFrame, bars: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Dates on which every remaining member of a panel has a complete bar."""
    rows = member_bars(members, bars, bound)
    counts = rows.groupBy("panel", "date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("n_series").alias("n_series"),
    )
    return counts.where(F.col("_n") == F.col("n_series")).select("panel", "date", "n_series")


def aligned_member_bars(members: DataFrame, bars: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Member bars restricted to their panel's aligned dates.

    Alignment is a window count over ``(panel, date)`` rather than an aggregate
    joined back, which saves one shuffle of the member bars.
    """
    rows = member_bars(members, bars, bound)
    w = Window.partitionBy("panel", "date")
    counted = rows.withColumn("_n", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_n") == F.col("n_series")).drop("_n")


def returns_from_closes(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Close-to-close returns in date order within ``keys``.

    The first return of each key is 0; a zero previous close gives NULL.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    with_prev = rows.withColumn("_prev", F.lag("close").over(w))
    prev = F.col("_prev")
    ret = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.col("close") - prev, prev))
    return with_prev.withColumn("ret", ret).drop("_prev")


def daily_returns(members: DataFrame, bars: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Returns of each panel member over the panel's aligned dates.

    ``prev`` is the close on the panel's previous aligned date, so returns bridge
    dates that alignment dropped.
    """
    rows = aligned_member_bars(members, bars, bound).select("panel", "series", "is_target", "date", "close")
    return returns_from_closes(rows, ("panel", "series")).select(
        "panel", "series", "is_target", "date", "ret"
    )


def series_returns(bars: DataFrame) -> DataFrame:
    """Returns of every series on its own daily calendar, no alignment.

    ``ret = close / prev - 1`` with ``prev`` the previous calendar day's close;
    0 on the first date; NULL when ``prev`` is 0 or either close is NULL.
    """
    w = Window.partitionBy("series").orderBy("date")
    staged = bars.select(
        "series",
        "date",
        "close",
        F.lag("close").over(w).alias("_prev"),
        F.row_number().over(w).alias("_pos"),
    )
    ret = F.when(F.col("_pos") == 1, F.lit(0.0)).otherwise(F.try_divide(F.col("close"), F.col("_prev")) - 1)
    return staged.select("series", "date", ret.alias("ret"))


def prepare_model_returns(returns: DataFrame, scale: float = 300.0) -> DataFrame:
    """Drop each panel's first (synthetic zero) return and multiply by ``scale``."""
    w = Window.partitionBy("panel", "series").orderBy("date")
    ranked = returns.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") > 1).select(
        "panel", "series", "date", (F.col("ret") * scale).alias("r")
    )


def target_driver_pairs(returns: DataFrame, value: str = "ret") -> DataFrame:
    """Each driver's returns, or other ``value``, beside its panel target's on the same date.

    Columns: panel, series (the driver), target, date, x (of the driver), y (of the target).
    """
    target = returns.where("is_target").select(
        "panel", F.col("series").alias("target"), "date", F.col(value).alias("y")
    )
    drivers = returns.where(~F.col("is_target")).select(
        "panel", "series", "date", F.col(value).alias("x")
    )
    return drivers.join(target, ["panel", "date"])
