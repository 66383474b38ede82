"""Volatility models on panel returns: GARCH, EGARCH and DCC, fitted or at fixed parameters.

Each model is sequential in time, so Spark partitions the work by series (or by
panel for the multivariate DCC model): a group holds one series' aligned dates
or one panel's T x N return matrix, both bounded by the calendar length and
the panel size.  Groups run in parallel across the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.functions import volatility_models as VM
from comove.functions.shipping import apply_to_many_groups, ship_package, spread_groups

GARCH_FIT_SCHEMA = (
    "panel string, series string, n long, mu double, omega double, alpha double, beta double, "
    "loglik double, converged boolean"
)
EGARCH_FIT_SCHEMA = (
    "panel string, series string, n long, scale double, mu double, omega double, alpha double, "
    "beta double, loglik double, converged boolean"
)
GARCH_PATH_SCHEMA = "panel string, series string, date date, e double, h double, z double"
EGARCH_PATH_SCHEMA = "panel string, series string, date date, log_h double, z double"
DCC_FIT_SCHEMA = "panel string, n long, n_series int, a double, b double, loglik_corr double, converged boolean"
PAIR_PATH_SCHEMA = "panel string, series_a string, series_b string, date date, corr double"
FORECAST_SCHEMA = "panel string, horizon int, series_a string, series_b string, cov double, corr double"


def _clean(pdf: pd.DataFrame, value: str) -> pd.DataFrame:
    return pdf[pdf[value].notna()].sort_values("date")


def _none(v):
    if v is None:
        return None
    v = float(v)
    return v if math.isfinite(v) else None


# --- fixed parameters ------------------------------------------------------------

def _garch_path_group(mu: float, omega: float, alpha: float, beta: float, keep_missing: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = _clean(pdf, "r")
        r = rows["r"].to_numpy(dtype=float)
        e = r - mu
        if len(r) >= 2:
            h = VM.garch_variance(e, omega, alpha, beta, float(np.var(r, ddof=1)))
            with np.errstate(divide="ignore", invalid="ignore"):
                z = e / np.sqrt(h)
        else:
            h = np.full(len(r), np.nan)
            z = np.full(len(r), np.nan)
        path = pd.DataFrame(
            {"panel": rows["panel"], "series": rows["series"], "date": rows["date"], "e": e, "h": h, "z": z}
        )
        if keep_missing:
            path = pd.concat([path, pdf.loc[pdf["r"].isna(), ["panel", "series", "date"]]])
        return path

    return run


def garch_variance_at_params(returns: DataFrame, mu: float = 0.0, omega: float = 0.1,
                             alpha: float = 0.1, beta: float = 0.8, keep_missing: bool = False) -> DataFrame:
    """Conditional variances and standardised residuals at fixed GARCH(1,1) parameters.

    ``returns`` has panel, series, date and ``r``.  Rows with a NULL ``r`` take no part;
    ``keep_missing`` returns them with NULL values instead of dropping them.
    """
    ship_package()
    return spread_groups(returns, ("panel", "series")).groupBy("panel", "series").applyInPandas(
        _garch_path_group(mu, omega, alpha, beta, keep_missing), GARCH_PATH_SCHEMA
    )


def _egarch_path_group(mu: float, omega: float, alpha: float, beta: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = _clean(pdf, "r")
        r = rows["r"].to_numpy(dtype=float)
        e = r - mu
        var = float(np.var(r, ddof=1)) if len(r) >= 2 else 0.0
        if var > 0:
            lh = VM.egarch_log_variance(e, omega, alpha, beta, math.log(var))
            z = e / np.exp(0.5 * lh)
        else:
            lh = np.full(len(r), np.nan)
            z = np.full(len(r), np.nan)
        return pd.DataFrame(
            {"panel": rows["panel"], "series": rows["series"], "date": rows["date"], "log_h": lh, "z": z}
        )

    return run


def egarch_variance_at_params(returns: DataFrame, mu: float = 0.0, omega: float = 0.0,
                              alpha: float = 0.1, beta: float = 0.9) -> DataFrame:
    """Log conditional variances at fixed symmetric EGARCH(1,1) parameters."""
    ship_package()
    return spread_groups(returns, ("panel", "series")).groupBy("panel", "series").applyInPandas(
        _egarch_path_group(mu, omega, alpha, beta), EGARCH_PATH_SCHEMA
    )


def _pair_rows(panel: str, names: list[str], dates, r_t: np.ndarray) -> pd.DataFrame:
    frames = []
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            a, b = (i, j) if names[i] < names[j] else (j, i)
            frames.append(
                pd.DataFrame(
                    {
                        "panel": panel,
                        "series_a": names[a],
                        "series_b": names[b],
                        "date": dates,
                        "corr": r_t[:, a, b],
                    }
                )
            )
    if not frames:
        return pd.DataFrame(columns=["panel", "series_a", "series_b", "date", "corr"])
    return pd.concat(frames, ignore_index=True)


def _wide(pdf: pd.DataFrame, value: str) -> tuple[list[str], pd.Index, np.ndarray]:
    """Members' values side by side on the dates where all are present.

    A member without any value leaves no such date; it is never left out.
    """
    wide = pdf.groupby(["date", "series"])[value].first().unstack("series").sort_index()
    wide = wide.dropna(how="any")
    names = sorted(str(c) for c in wide.columns)
    wide = wide[names]
    return names, wide.index, wide.to_numpy(dtype=float)


def _dcc_path_group(a: float, b: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        panel = pdf["panel"].iloc[0]
        names, dates, z = _wide(pdf, "z")
        if len(dates) == 0 or len(names) < 2:
            return _pair_rows(panel, [], [], np.zeros((0, 0, 0)))
        _, q = VM.dcc_q(z, a, b)
        return _pair_rows(panel, names, list(dates), VM.unit_diagonal(q))

    return run


def dcc_correlation_at_params(garch_paths: DataFrame, a: float = 0.05, b: float = 0.9) -> DataFrame:
    """Correlations of each panel's member pairs at fixed DCC parameters.

    ``garch_paths`` holds members' standardised residuals ``z``; only dates
    where every member has one are used.  A member that has none on any date must
    still have rows (with NULL ``z``), so that its panel gives no correlations.
    """
    ship_package()
    return spread_groups(garch_paths.select("panel", "series", "date", "z"), ("panel",)).groupBy("panel").applyInPandas(
        _dcc_path_group(a, b), PAIR_PATH_SCHEMA
    )


# --- fitted models ---------------------------------------------------------------

def _garch_fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = _clean(pdf, "r")
    fit = VM.fit_garch(rows["r"].to_numpy(dtype=float))
    return pd.DataFrame(
        [
            {
                "panel": pdf["panel"].iloc[0],
                "series": pdf["series"].iloc[0],
                "n": fit.n,
                "mu": _none(fit.mu),
                "omega": _none(fit.omega),
                "alpha": _none(fit.alpha),
                "beta": _none(fit.beta),
                "loglik": _none(fit.loglik),
                "converged": fit.converged,
            }
        ]
    )


def fit_garch(returns: DataFrame) -> DataFrame:
    """Maximum-likelihood GARCH(1,1) with constant mean per panel member (``r`` column)."""
    ship_package()
    return spread_groups(returns, ("panel", "series")).groupBy("panel", "series").applyInPandas(_garch_fit_group, GARCH_FIT_SCHEMA)


def _egarch_fits(members: list[pd.DataFrame]) -> pd.DataFrame:
    fits = VM.fit_egarch_together([_clean(pdf, "ret")["ret"].to_numpy(dtype=float) for pdf in members])
    return pd.DataFrame(
        [
            {
                "panel": pdf["panel"].iloc[0],
                "series": pdf["series"].iloc[0],
                "n": fit.n,
                "scale": _none(fit.scale),
                "mu": _none(fit.mu),
                "omega": _none(fit.omega),
                "alpha": _none(fit.alpha),
                "beta": _none(fit.beta),
                "loglik": _none(fit.loglik),
                "converged": fit.converged,
            }
            for pdf, fit in zip(members, fits)
        ]
    )


def fit_egarch(returns: DataFrame) -> DataFrame:
    """Maximum-likelihood symmetric EGARCH(1,1) per panel member on rescaled ``ret``."""
    rows = returns.select("panel", "series", "date", "ret")
    return apply_to_many_groups(rows, ["panel", "series"], _egarch_fits, EGARCH_FIT_SCHEMA)


MARGIN_SCHEMA = (
    "panel string, series string, date date, r double, e double, h double, z double, "
    "mu double, omega double, alpha double, beta double"
)


def _garch_margin_group(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf[["panel", "series", "date", "r"]].sort_values("date").reset_index(drop=True)
    present = out["r"].notna().to_numpy()
    r = out["r"].to_numpy(dtype=float)[present]
    fit = VM.fit_garch(r)
    fitted = fit.mu is not None
    for name in ("e", "h", "z"):
        out[name] = np.nan
    for name in ("mu", "omega", "alpha", "beta"):
        out[name] = getattr(fit, name) if fitted else np.nan
    if fitted:
        e = r - fit.mu
        h = VM.garch_variance(e, fit.omega, fit.alpha, fit.beta, float(np.var(r, ddof=1)))
        out.loc[present, "e"], out.loc[present, "h"], out.loc[present, "z"] = e, h, e / np.sqrt(h)
    return out


def garch_margins(returns: DataFrame) -> DataFrame:
    """Every return row with its member's fitted GARCH(1,1) state and parameters.

    Members are fitted in parallel.  All rows stay: a member that cannot be fitted
    (too short or without variation) has NULL states.
    """
    ship_package()
    rows = spread_groups(returns.select("panel", "series", "date", "r"), ("panel", "series"))
    return rows.groupBy("panel", "series").applyInPandas(_garch_margin_group, MARGIN_SCHEMA)


class _PanelDcc:
    """The DCC fit of one panel from its members' GARCH margins.

    A panel with a member that has no margin has no fit: leaving the member out
    would describe another panel.
    """

    def __init__(self, pdf: pd.DataFrame):
        self.panel = pdf["panel"].iloc[0]
        self.names, self.dates, _ = _wide(pdf, "r")
        self.margins = pdf
        self.fit = VM.DccFit(None, None, None, None)
        if len(self.dates) >= 2 and len(self.names) >= 2:
            _, dates, self.z = _wide(pdf, "z")
            if len(dates) == len(self.dates):
                self.fit = VM.fit_dcc(self.z)

    def fit_row(self) -> pd.DataFrame:
        f = self.fit
        return pd.DataFrame(
            [
                {
                    "panel": self.panel,
                    "n": len(self.dates),
                    "n_series": len(self.names),
                    "a": _none(f.a),
                    "b": _none(f.b),
                    "loglik_corr": _none(f.loglik),
                    "converged": f.converged,
                }
            ]
        )

    def correlations(self) -> pd.DataFrame:
        if self.fit.a is None:
            return _pair_rows(self.panel, [], [], np.zeros((0, 0, 0)))
        _, q = VM.dcc_q(self.z, self.fit.a, self.fit.b)
        return _pair_rows(self.panel, self.names, list(self.dates), VM.unit_diagonal(q))

    def forecast(self, horizon: int) -> pd.DataFrame:
        cols = ["panel", "horizon", "series_a", "series_b", "cov", "corr"]
        if self.fit.a is None:
            return pd.DataFrame(columns=cols)
        a, b = self.fit.a, self.fit.b
        qbar, q = VM.dcc_q(self.z, a, b)
        z_last = self.z[-1]
        q_next = (1.0 - a - b) * qbar + a * np.outer(z_last, z_last) + b * q[-1]
        corr = VM.dcc_forecast_corr(qbar, q_next, a, b, horizon)
        # Every state is taken on the panel's last common date.
        h = {}
        for m in self.margins[self.margins["date"] == self.dates[-1]].itertuples():
            h_next = m.omega + m.alpha * m.e**2 + m.beta * m.h
            h[m.series] = VM.garch_forecast(h_next, m.omega, m.alpha, m.beta, horizon)
        rows = []
        for k in range(horizon):
            for i, na in enumerate(self.names):
                for j, nb in enumerate(self.names):
                    if na > nb:
                        continue
                    c = float(corr[k][i, j]) if i != j else 1.0
                    rows.append((self.panel, k + 1, na, nb, c * math.sqrt(h[na][k] * h[nb][k]), c))
        return pd.DataFrame(rows, columns=cols)


def _dcc_group(output: str, horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        model = _PanelDcc(pdf)
        if output == "fit":
            return model.fit_row()
        if output == "correlations":
            return model.correlations()
        return model.forecast(horizon)

    return run


def _panel_apply(returns: DataFrame, output: str, schema: str, horizon: int = 2) -> DataFrame:
    return spread_groups(garch_margins(returns), ("panel",)).groupBy("panel").applyInPandas(
        _dcc_group(output, horizon), schema
    )


def fit_dcc(returns: DataFrame) -> DataFrame:
    """DCC correlation parameters per panel on fitted GARCH(1,1) margins."""
    return _panel_apply(returns, "fit", DCC_FIT_SCHEMA)


def dcc_correlations(returns: DataFrame) -> DataFrame:
    """Fitted conditional correlation of every member pair of every panel on every date."""
    return _panel_apply(returns, "correlations", PAIR_PATH_SCHEMA)


def forecast_dcc(returns: DataFrame, horizon: int = 2) -> DataFrame:
    """Variance, covariance and correlation forecasts ``1..horizon`` days ahead per panel."""
    return _panel_apply(returns, "forecast", FORECAST_SCHEMA, horizon)


# --- uses of fitted volatility -------------------------------------------------------

def stress_periods(returns: DataFrame, members: DataFrame, multiple: float = 2.0) -> DataFrame:
    """Dates on which a panel member's GARCH variance exceeds ``multiple`` times its long-run level.

    ``members`` has panel and ``n_series``.  ``n_stressed`` counts the panel's members under
    stress on the date.  Members that cannot be fitted have no rows.
    """
    long_run = F.col("omega") / (1 - F.col("alpha") - F.col("beta"))
    together = Window.partitionBy("panel", "date")
    stressed = (
        garch_margins(returns)
        .withColumn("long_run", long_run)
        .where(F.col("h") > multiple * F.col("long_run"))
        .withColumn("n_stressed", F.count(F.lit(1)).over(together).cast("int"))
    )
    sizes = members.groupBy("panel").agg(F.first("n_series").cast("int").alias("n_series"))
    return stressed.join(sizes, "panel").select(
        "panel", "series", "date", "h", "long_run", "n_stressed", "n_series", "mu", "omega", "alpha", "beta"
    )


BACKTEST_SCHEMA = (
    "panel string, series string, n_train long, n_test long, mu double, omega double, alpha double, beta double, "
    "breaches long, breach_rate double, score double, constant_score double"
)
# A normal variable falls below minus this many standard deviations in 5% of cases.
LOSS_QUANTILE = 1.645


def _backtest_group(parts: int, min_rows: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r = _clean(pdf, "r")["r"].to_numpy(dtype=float)
        n_test = -(-len(r) // parts)
        train, test = r[: len(r) - n_test], r[len(r) - n_test :]
        row = {"panel": pdf["panel"].iloc[0], "series": pdf["series"].iloc[0], "n_train": len(train), "n_test": n_test}
        if len(train) >= min_rows and np.ptp(train) > 0:
            fit, v = VM.fit_garch(train, min_rows), float(np.var(train, ddof=1))
            h = VM.garch_variance(r - fit.mu, fit.omega, fit.alpha, fit.beta, v)[len(train) :]
            breaches = int(np.sum(test < fit.mu - LOSS_QUANTILE * np.sqrt(h)))
            row |= {"mu": fit.mu, "omega": fit.omega, "alpha": fit.alpha, "beta": fit.beta}
            row |= {"breaches": breaches, "breach_rate": breaches / n_test}
            row["score"] = float(np.mean(np.log(h) + (test - fit.mu) ** 2 / h))
            row["constant_score"] = float(np.mean(np.log(v) + (test - train.mean()) ** 2 / v))
        columns = [field.split()[0] for field in BACKTEST_SCHEMA.split(", ")]
        return pd.DataFrame([row]).reindex(columns=columns)

    return run


def backtest_garch(returns: DataFrame, parts: int = 5, min_rows: int = 10) -> DataFrame:
    """Test each member's GARCH forecasts on its last ``1 / parts`` of days, fitted on the days before.

    ``breaches`` counts test days with a loss beyond the 5% limit.  ``score`` is the mean of
    ``ln h + e^2 / h`` (lower is better), ``constant_score`` the same for constant variance.
    With fewer than ``min_rows`` training days, or none that differ, only the counts are given.
    """
    ship_package()
    return spread_groups(returns, ("panel", "series")).groupBy("panel", "series").applyInPandas(
        _backtest_group(parts, min_rows), BACKTEST_SCHEMA
    )
