"""How one market's moves carry over to another: after shocks, in turbulence, in the long run and in forecasts.

Responses to shocks are windows and aggregates.  The other studies are regressions or
correlations over time, which run with numpy in groups of one pair of aligned series or
one panel, bounded by the calendar.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions.least_squares import full_rank, lagged, rounding
from comove.functions.numeric import chi2_sf
from comove.functions.shipping import ship_package, spread_groups
from comove.operators.panels import returns_from_closes


# --- shocks --------------------------------------------------------------------------

def shock_responses(bars: DataFrame, members: DataFrame, days: int = 5, width: float = 2.0) -> DataFrame:
    """What a panel's target does from the day of a driver's shock to ``days`` aligned dates later.

    ``bars`` has panel, series, is_target, date and close on aligned dates, ``members`` panel,
    series and is_target.  A shock is a return more than ``width`` standard deviations
    below ('drop') or above ('jump') the driver's mean.  Responses count from the target's
    close before the shock; ``usual_response`` is the mean over all dates.
    Every panel, driver, shock and day has a row, with ``n`` = 0 where nothing happened.
    """
    in_order = Window.partitionBy("panel").orderBy("date")
    moves = [F.try_divide(F.lead("close", k).over(in_order), F.lag("close").over(in_order)) - 1 for k in range(days + 1)]
    target = bars.where("is_target").select("panel", "date", F.array(*moves).alias("moves"))
    usual = target.select("panel", F.posexplode("moves").alias("day", "move")).groupBy("panel", "day").agg(
        F.avg("move").alias("usual_response")
    )

    driver = Window.partitionBy("panel", "series")
    returns = returns_from_closes(bars.where("NOT is_target").select("panel", "series", "date", "close"), ("panel", "series"))
    returns = returns.withColumn("ret", F.when(F.col("date") > F.min("date").over(driver), F.col("ret")))
    away = F.col("ret") - F.avg("ret").over(driver)
    limit = width * F.stddev_samp("ret").over(driver)
    varies = F.min("ret").over(driver) < F.max("ret").over(driver)
    shock = F.when(varies & (away < -limit), "drop").when(varies & (away > limit), "jump")
    shocks = returns.select("panel", F.col("series").alias("driver"), "date", shock.alias("shock")).where("shock IS NOT NULL")

    keys = ["panel", "driver", "shock", "day"]
    found = (
        shocks.join(target, ["panel", "date"])
        .select("panel", "driver", "shock", F.posexplode("moves").alias("day", "move"))
        .groupBy(*keys)
        .agg(F.count("move").alias("n"), F.avg("move").alias("mean_response"), F.stddev_samp("move").alias("stddev_response"))
    )
    drivers = members.where("NOT is_target").select("panel", F.col("series").alias("driver")).distinct()
    cases = drivers.withColumn("shock", F.explode(F.array(F.lit("drop"), F.lit("jump")))).withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    return cases.join(found, keys, "left").join(usual, ["panel", "day"], "left").select(
        *keys, F.coalesce("n", F.lit(0)).alias("n"), "mean_response", "stddev_response", "usual_response"
    )


# --- long-run levels -------------------------------------------------------------------

# Below this statistic two series are tied at the 5% level (Engle and Granger's test, one regressor).
TIED_BELOW = -3.34


def long_run_tie(x: np.ndarray, y: np.ndarray, lags: int = 5) -> tuple[float, float] | None:
    """Slope of ln y on ln x, and the statistic of a unit root in what that leaves of ln y.

    After Engle and Granger (1987), with ``lags`` earlier changes.  None when there are too
    few values, a series is constant or a design is rank-deficient.
    """
    n = len(x)
    if n <= 2 * lags + 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return None
    lx, ly = np.log(x), np.log(y)
    # Logarithms carry the rounding noise of their own size, whatever remains of them.
    noise = n * np.finfo(float).eps * max(1.0, np.abs(lx).max(), np.abs(ly).max())
    lx, ly = lx - lx.mean(), ly - ly.mean()
    if np.abs(lx).max() <= noise:
        return None
    slope = float(lx @ ly / (lx @ lx))
    left = ly - slope * lx
    if np.abs(left).max() <= noise * max(1.0, abs(slope)):
        return None
    change = np.diff(left)
    design = np.column_stack([left[:-1], lagged(change, lags)])[lags:]
    change = change[lags:]
    if not full_rank(design, rounding(design)):
        return None
    length = np.linalg.norm(design, axis=0)
    q, r = np.linalg.qr(design / length)
    coefficients = np.linalg.solve(r, q.T @ change)
    errors = change - design / length @ coefficients
    variance = float(errors @ errors) / (len(change) - design.shape[1])
    spread = math.sqrt(variance) * float(np.linalg.norm(np.linalg.inv(r)[0]))
    return (slope, float(coefficients[0]) / spread) if spread > 0 else None


def _long_run_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf[(pdf["x"] > 0) & (pdf["y"] > 0)].sort_values("date")
    tie = long_run_tie(pdf["x"].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float)) or (None, None)
    return pd.DataFrame([(*key, len(pdf), *tie)], columns=["panel", "series", "n", "slope", "tau"])


def cointegration_tests(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Whether each panel target's price level is tied to a driver's in the long run.

    ``pairs`` has panel, series (the driver), date and the closes ``x`` (driver) and ``y``
    (target); only dates with both above 0 count.  A driver without any date has ``n`` = 0.
    """
    ship_package()
    rows = spread_groups(pairs.select("panel", "series", "date", "x", "y"), ("panel", "series"))
    tests = rows.groupBy("panel", "series").applyInPandas(
        _long_run_group, "panel string, series string, n long, slope double, tau double"
    )
    targets = members.where("is_target").select("panel", F.col("series").alias("target"))
    drivers = members.where("NOT is_target").select("panel", "series").distinct()
    return drivers.join(targets, "panel").join(tests, ["panel", "series"], "left").select(
        "panel", "target", F.col("series").alias("driver"), F.coalesce("n", F.lit(0)).alias("n"), "slope", "tau",
        (F.col("tau") < TIED_BELOW).alias("cointegrated"),
    )


# --- turbulence ------------------------------------------------------------------------

TURBULENCE_SCHEMA = (
    "panel string, cause string, effect string, lag int, n long, chi2 double, p_value double, "
    "cause_fit array<double>, effect_fit array<double>"
)


def carry_over_tests(cause: np.ndarray, effect: np.ndarray, max_lag: int) -> list[tuple[int, int, float | None, float | None]]:
    """``(lag, n, chi2, p_value)`` for lags 1..max_lag: do high values of ``cause`` precede those of ``effect``?

    After Cheung and Ng (1996): ``n`` times the sum of squared cross-correlations up to a lag.
    """
    n = len(cause)
    if n < 2 or np.ptp(cause) == 0 or np.ptp(effect) == 0:
        return [(p, n, None, None) for p in range(1, max_lag + 1)]
    a, b = effect - effect.mean(), cause - cause.mean()
    size, total, out = math.sqrt(float(a @ a) * float(b @ b)), 0.0, []
    for p in range(1, max_lag + 1):
        if n <= p:
            out.append((p, n, None, None))
            continue
        total += (float(a[p:] @ b[:-p]) / size) ** 2
        out.append((p, n, n * total, chi2_sf(n * total, p)))
    return out


def _turbulence_group(max_lag: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        panel, driver, target = key
        x_fit, y_fit = pdf["x_fit"].iloc[0], pdf["y_fit"].iloc[0]
        pdf = pdf[pdf["x"].notna() & pdf["y"].notna()].sort_values("date")
        x, y = pdf["x"].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float)
        rows = [(panel, driver, target, *test, x_fit, y_fit) for test in carry_over_tests(x, y, max_lag)]
        rows += [(panel, target, driver, *test, y_fit, x_fit) for test in carry_over_tests(y, x, max_lag)]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in TURBULENCE_SCHEMA.split(", ")])

    return run


def volatility_transmission(margins: DataFrame, members: DataFrame, trading_days: DataFrame, max_lag: int = 25) -> DataFrame:
    """Test whether turbulence in one market is followed by turbulence in another.

    ``margins`` are the members' fitted GARCH states.  Turbulence is a day's squared residual
    over its expected variance.  Only days in ``trading_days`` (series, date) of both markets
    count.  Each target and driver are tested in both directions; pairs with a member
    that could not be fitted have no rows.
    """
    ship_package()
    traded = trading_days.select("series", "date", F.lit(True).alias("traded"))
    roles = members.select("panel", "series", "is_target").distinct()
    states = (
        margins.where("mu IS NOT NULL")
        .join(traded, ["series", "date"], "left")
        .join(roles, ["panel", "series"])
        .select(
            "panel", "series", "is_target", "date", F.when(F.col("traded"), F.col("e") * F.col("e") / F.col("h")).alias("u"),
            F.array("mu", "omega", "alpha", "beta").alias("fit"),
        )
    )
    drivers = states.where("NOT is_target").selectExpr("panel", "series AS driver", "date", "u AS x", "fit AS x_fit")
    targets = states.where("is_target").selectExpr("panel", "series AS target", "date", "u AS y", "fit AS y_fit")
    keys = ("panel", "driver", "target")
    return spread_groups(drivers.join(targets, ["panel", "date"]), keys).groupBy(*keys).applyInPandas(
        _turbulence_group(max_lag), TURBULENCE_SCHEMA
    )


# --- forecasts --------------------------------------------------------------------------

def forecasts_by_year(rows: np.ndarray, own: int, years: np.ndarray, min_rows: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """``(year, own forecast, full forecast)`` of the last column, each year from the rows of earlier years.

    The first ``own`` columns serve the own forecast, all but the last the full one.  Earlier
    rows are kept as the triangle of their QR decomposition, so every row is used once.  Years with
    fewer than ``min_rows`` earlier rows or a rank-deficient design are left out.
    """
    found, seen, past, noise = [], 0, rows[:0], rounding(rows)
    for year in np.unique(years):
        now, forecasts = rows[years == year], []
        for columns in (slice(0, own), slice(0, -1)):
            if seen >= min_rows and full_rank(past[:, columns], noise):
                length = np.linalg.norm(past[:, columns], axis=0)
                coefficients = np.linalg.lstsq(past[:, columns] / length, past[:, -1], rcond=None)[0]
                forecasts.append(now[:, columns] / length @ coefficients)
        if len(forecasts) == 2:
            found.append((int(year), *forecasts))
        past, seen = np.linalg.qr(np.vstack([past, now]), mode="r"), seen + len(now)
    return found


def _root_mean_square(errors: np.ndarray) -> float | None:
    return float(np.sqrt(np.mean(errors**2))) if len(errors) else None


def _gain(own: np.ndarray, full: np.ndarray) -> float | None:
    """The part of the own forecast's squared error that the full one saves."""
    return 1 - float(full @ full) / float(own @ own) if own.any() else None


def _forecast_group(lags: int, min_rows: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        target = pdf.loc[pdf["is_target"], "series"].iloc[0]
        wide = pdf.pivot_table(index="date", columns="series", values="r", aggfunc="first", dropna=False).sort_index()
        traded = pdf[pdf["is_target"]].set_index("date")["traded"].reindex(wide.index).eq(True).to_numpy()
        y = wide[target].to_numpy(dtype=float)
        past = [lagged(wide[s].to_numpy(dtype=float), lags) for s in [target, *sorted(set(wide.columns) - {target})]]
        rows = np.column_stack([np.ones(len(y)), *past, y])
        usable = traded & ~np.isnan(rows).any(axis=1)
        rows, years = rows[usable], pd.to_datetime(wide.index[usable]).year.to_numpy()
        found = forecasts_by_year(rows, 1 + lags, years, min_rows) if len(rows) else []
        errors = [(year, rows[years == year, -1] - own, rows[years == year, -1] - full) for year, own, full in found]
        own, full = (np.concatenate([np.empty(0), *(e[i] for e in errors)]) for i in (1, 2))
        saved = own**2 - full**2 + (own - full) ** 2
        spread = float(np.std(saved, ddof=1)) if len(saved) > 1 else 0.0
        row = {
            "panel": key[0], "target": target, "n_test": len(own),
            "rmse_own": _root_mean_square(own), "rmse_full": _root_mean_square(full), "gain": _gain(own, full),
            "t_stat": float(saved.mean()) * math.sqrt(len(saved)) / spread if spread > 0 else None,
            "years": [e[0] for e in errors], "gains": [_gain(*e[1:]) for e in errors],
        }
        return pd.DataFrame([row])

    return run


def driver_forecast_gain(returns: DataFrame, members: DataFrame, trading_days: DataFrame, lags: int = 5,
                         min_rows: int = 250) -> DataFrame:
    """Whether a panel's drivers help forecast its target on days that the model has not seen.

    ``returns`` has panel, series, date and ``r``.  Each year is forecast from earlier years, by the
    target's own last ``lags`` returns and with the drivers' as well; only the target's
    days in ``trading_days`` (series, date) count.  ``t_stat`` is Clark and West's (2007).
    A group is one panel, bounded by its members and the calendar.
    """
    ship_package()
    traded = trading_days.select("series", "date", F.lit(True).alias("traded"))
    roles = members.select("panel", "series", "is_target").distinct()
    rows = returns.join(roles, ["panel", "series"]).join(traded, ["series", "date"], "left")
    schema = (
        "panel string, target string, n_test long, rmse_own double, rmse_full double, gain double, t_stat double, "
        "years array<int>, gains array<double>"
    )
    found = spread_groups(rows, ("panel",)).groupBy("panel").applyInPandas(_forecast_group(lags, min_rows), schema)
    return found.withColumn("gain_by_year", F.map_from_arrays("years", "gains")).drop("years", "gains")
