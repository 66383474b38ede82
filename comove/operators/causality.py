"""Granger causality tests between panel targets and drivers.

For each ordered pair (cause, effect) and lag ``p`` the test compares two least
squares fits of the effect's returns: on a constant and its own ``p`` lags
(restricted) and with the cause's ``p`` lags added (unrestricted), after
Granger (1969).  The statistic ``n (SSR_r - SSR_u) / SSR_u`` is chi-square with
``p`` degrees of freedom.

Spark shuffles the aligned returns of every pair into one group (bounded by
the calendar length) and the regressions for all lags run there with numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.least_squares import full_rank, lagged, residual_squares, rounding
from comove.functions.numeric import chi2_sf
from comove.functions.shipping import ship_package, spread_groups
from comove.operators.blocks import map_block_pairs

GRANGER_SCHEMA = "panel string, cause string, effect string, lag int, n long, chi2 double, p_value double"
PREDICTOR_SCHEMA = "target string, driver string, n long, chi2 double, p_value double"
INFLUENCE_SCHEMA = "panel string, series string, source string, n long, share double"


def granger_tests(x: np.ndarray, y: np.ndarray, max_lag: int) -> list[tuple[int, int, float | None, float | None]]:
    """``(lag, n, chi2, p_value)`` for lags 1..max_lag: does ``x`` help predict ``y``?

    For lag ``p`` the rows are ``t = p..T-1`` of ``[1, y_{t-1..t-p}, x_{t-1..t-p}, y_t]``.
    All lags share the rows from the largest lag on, which one QR decomposition turns
    into a small triangle; every lag adds its own first rows to that.  NULL statistics
    when ``n <= 2p + 1``, a design is rank-deficient, the unrestricted SSR is
    0, or an input holds a missing value.
    """
    t_len = len(y)
    lags = max(1, min(max_lag, t_len - 1))
    if np.isnan(x).any() or np.isnan(y).any() or t_len < 2:
        return [(p, max(t_len - p, 0), None, None) for p in range(1, max_lag + 1)]
    z = np.column_stack([np.ones(t_len), np.nan_to_num(lagged(y, lags)), np.nan_to_num(lagged(x, lags)), y])
    shared, noise = np.linalg.qr(z[lags:], mode="r"), rounding(z)
    out = []
    for p in range(1, max_lag + 1):
        n = t_len - p
        if p > lags or n <= 2 * p + 1:
            out.append((p, max(n, 0), None, None))
            continue
        own, other = np.arange(1, 1 + p), np.arange(1 + lags, 1 + lags + p)
        rows = np.vstack([shared, z[p:lags]])
        ssr_r = residual_squares(rows[:, [0, *own, -1]], noise)
        ssr_u = residual_squares(rows[:, [0, *own, *other, -1]], noise)
        if ssr_r is None or not ssr_u:
            out.append((p, n, None, None))
            continue
        chi2 = max(0.0, n * (ssr_r - ssr_u) / ssr_u)
        out.append((p, n, float(chi2), chi2_sf(chi2, p)))
    return out


def _granger_group(max_lag: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = pdf["x"].to_numpy(dtype=float, na_value=np.nan)
        y = pdf["y"].to_numpy(dtype=float, na_value=np.nan)
        rows = granger_tests(x, y, max_lag)
        head = pdf.iloc[0]
        return pd.DataFrame(
            {
                "panel": head["panel"],
                "cause": head["cause"],
                "effect": head["effect"],
                "lag": [r[0] for r in rows],
                "n": [r[1] for r in rows],
                "chi2": [r[2] for r in rows],
                "p_value": [r[3] for r in rows],
            }
        )

    return run


def directed_pairs(pairs: DataFrame) -> DataFrame:
    """Both directions of each (driver, target) pair as (cause, effect, x, y) rows.

    ``pairs`` has panel, series (driver), target, date, x (driver) and y (target).
    """
    forward = pairs.select(
        "panel", F.col("series").alias("cause"), F.col("target").alias("effect"), "date", "x", "y"
    )
    backward = pairs.select(
        "panel",
        F.col("target").alias("cause"),
        F.col("series").alias("effect"),
        "date",
        F.col("y").alias("x"),
        F.col("x").alias("y"),
    )
    return forward.unionByName(backward)


def granger_causality(pairs: DataFrame, max_lag: int = 25) -> DataFrame:
    """Granger tests at lags 1..max_lag for every (panel, cause, effect) group."""
    ship_package()
    keys = ("panel", "cause", "effect")
    return spread_groups(directed_pairs(pairs), keys).groupBy(*keys).applyInPandas(
        _granger_group(max_lag), GRANGER_SCHEMA
    )


def granger_significance(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Mark each test significant when its p-value is below ``alpha``."""
    return tests.select(
        "panel",
        "cause",
        "effect",
        "lag",
        "p_value",
        F.when(F.col("p_value").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("p_value") < alpha)
        .alias("significant"),
    )


def granger_panel_screen(significance: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per panel and direction: smallest p-value, its lag, first and count of significant lags."""
    valid = significance.where(F.col("p_value").isNotNull())
    keys = ["panel", "cause", "effect"]
    summary = valid.groupBy(*keys).agg(
        F.min(F.struct("p_value", "lag")).alias("_best"),
        F.min(F.when(F.col("p_value") < alpha, F.col("lag"))).alias("first_significant_lag"),
        F.sum(F.when(F.col("p_value") < alpha, 1).otherwise(0)).cast("int").alias("n_significant"),
    )
    all_keys = significance.select(*keys).distinct()
    out = all_keys.join(summary, keys, "left")
    return out.select(
        *keys,
        F.col("_best.p_value").alias("min_p"),
        F.col("_best.lag").cast("int").alias("best_lag"),
        F.col("first_significant_lag").cast("int"),
        F.coalesce(F.col("n_significant"), F.lit(0)).cast("int").alias("n_significant"),
    )


# --- choice of drivers ---------------------------------------------------------------

def predictive_power(x_lags: np.ndarray, y: np.ndarray, y_lags: np.ndarray) -> tuple[int, float, float] | None:
    """``(n, chi2, p_value)`` of the test that the past of x helps predict y, over complete rows.

    None when a design is rank-deficient or nothing is left to explain.
    """
    lags = x_lags.shape[1]
    rows = np.column_stack([np.ones(len(y)), y_lags, x_lags, y])
    rows = rows[~np.isnan(rows).any(axis=1)]
    factor, noise = np.linalg.qr(rows, mode="r"), rounding(rows)
    ssr_u = residual_squares(factor, noise)
    ssr_r = residual_squares(factor[:, [*range(1 + lags), -1]], noise)
    if not ssr_u or ssr_r is None:
        return None
    chi2 = len(rows) * (ssr_r - ssr_u) / ssr_u
    return len(rows), float(chi2), chi2_sf(chi2, lags)


def _best_predictors_group(lags: int, k: int, min_rows: int, alpha: float):
    def run(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
        pdf = pd.concat([first[first["is_target"]], second[~second["is_target"]]], ignore_index=True)
        if pdf["is_target"].nunique() < 2:
            return pd.DataFrame(columns=["target", "driver", "n", "chi2", "p_value"])
        # Calendar days as rows, so that a lag is a number of days even where a series has gaps.
        days = (pd.to_datetime(pdf["date"]) - pd.Timestamp(0)).dt.days.to_numpy()
        start, length = days.min(), days.max() - days.min() + 1
        targets, drivers = {}, {}
        for (is_target, series), at in pdf.groupby(["is_target", "series"]).indices.items():
            values = np.full(length, np.nan)
            values[days[at] - start] = pdf["ret"].to_numpy(dtype=float, na_value=np.nan)[at]
            (targets if is_target else drivers)[series] = values
        found = []
        past = {name: lagged(x, lags) for name, x in drivers.items()}
        for target, y in targets.items():
            y_lags, tests = lagged(y, lags), []
            for driver, x_lags in past.items():
                test = predictive_power(x_lags, y, y_lags)
                if test and test[0] >= min_rows and test[2] < alpha:
                    tests.append((target, driver, *test))
            found += sorted(tests, key=lambda t: (-t[3], t[1]))[:k]
        return pd.DataFrame(found, columns=["target", "driver", "n", "chi2", "p_value"])

    return run


def best_predictors(returns: DataFrame, roles: DataFrame, n_series: int, k: int = 4, lags: int = 25,
                    min_rows: int = 250, alpha: float = 0.05, block_size: int = 16) -> DataFrame:
    """For every target series, the ``k`` drivers whose past returns predict it best.

    ``returns`` has series, date and ``ret``; ``roles`` has series and ``is_target``, each
    pair once.  Drivers rank by the Granger statistic at ``lags`` lags (ties: smaller
    name) over the days where all values exist; pairs with fewer than ``min_rows`` such
    days or a p-value of ``alpha`` or more are left out.

    Targets and drivers are hashed into blocks of about ``block_size`` series.  A task
    tests one block of targets against one of drivers and emits at most ``k`` rows per target.
    """
    candidates = map_block_pairs(
        returns.join(roles, "series").select("series", "date", "ret", "is_target"),
        max(1, -(-n_series // block_size)), True, _best_predictors_group(lags, k, min_rows, alpha), PREDICTOR_SCHEMA,
    )
    w = Window.partitionBy("target").orderBy(F.col("chi2").desc(), "driver")
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("target", "rank", "driver", "n", "chi2", "p_value")


# --- influence between markets ---------------------------------------------------------

def influence_shares(r: np.ndarray, lags: int = 5, horizon: int = 10) -> tuple[int, np.ndarray | None]:
    """Rows used and, per series (row), the share of its forecast variance due to each series' shocks.

    ``r`` holds one column per series, with NaN for missing returns.  The shares are
    those of Pesaran and Shin's (1998) generalised decomposition, which does not depend on
    the order of the series, scaled to sum to 1.  None when there are too few rows
    or the series are linearly dependent.
    """
    size = r.shape[1]
    past = [np.vstack([np.full((k, size), np.nan), r[:-k]])[: len(r)] for k in range(1, lags + 1)]
    rows = np.column_stack([r, np.ones(len(r)), *past])
    rows = rows[~np.isnan(rows).any(axis=1)]
    y, x = rows[:, :size], rows[:, size:]
    noise = rounding(rows)
    if len(rows) < (lags + 1) * size + 1 or not full_rank(x, noise):
        return len(rows), None
    length = np.linalg.norm(x, axis=0)
    coefficients = np.linalg.lstsq(x / length, y, rcond=None)[0] / length[:, None]
    shocks = y - x @ coefficients
    cov = shocks.T @ shocks / len(rows)
    # Shocks carry the rounding noise of the returns, which is larger beside smaller shocks.
    size_of = np.linalg.norm(shocks, axis=0), np.linalg.norm(y, axis=0)
    if (size_of[0] <= noise * size_of[1]).any() or not full_rank(shocks, noise * (size_of[1] / size_of[0]).max()):
        return len(rows), None
    a = [coefficients[1 + k * size : 1 + (k + 1) * size].T for k in range(lags)]
    responses = [np.eye(size)]
    for h in range(1, horizon):
        responses.append(sum(a[i - 1] @ responses[h - i] for i in range(1, min(h, lags) + 1)))
    weight = sum((f @ cov) ** 2 for f in responses) / np.diag(cov)
    return len(rows), weight / weight.sum(axis=1, keepdims=True)


def _influence_group(lags: int, horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="date", columns="series", values="r", aggfunc="first", dropna=False).sort_index()
        names = list(wide.columns)
        n, shares = influence_shares(wide.to_numpy(dtype=float), lags, horizon)
        rows = [
            (pdf["panel"].iloc[0], a, b, n, None if shares is None else float(shares[i, j]))
            for i, a in enumerate(names)
            for j, b in enumerate(names)
        ]
        return pd.DataFrame(rows, columns=["panel", "series", "source", "n", "share"])

    return run


def variance_decomposition(returns: DataFrame, lags: int = 5, horizon: int = 10) -> DataFrame:
    """How much of each panel member's forecast variance comes from shocks in each member.

    ``returns`` has panel, series, date and ``r``.  One row per ordered pair of members, a
    member with itself included.  A group is one panel, bounded by its members and the calendar.
    """
    ship_package()
    rows = spread_groups(returns.select("panel", "series", "date", "r"), ("panel",))
    return rows.groupBy("panel").applyInPandas(_influence_group(lags, horizon), INFLUENCE_SCHEMA)
