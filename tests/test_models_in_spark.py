"""Models and pair searches through Spark, on small made-up series with results computed by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from comove.functions import volatility_models as VM
from comove.functions.shipping import apply_to_many_groups
from comove.operators import causality as G
from comove.operators import comovement as CM
from comove.operators import regression as M
from comove.operators import volatility as VO
from comove.sources.csv_folders import load_processed, write_series_folders

START = dt.date(2020, 1, 1)


def _days(n: int) -> list[dt.date]:
    return [START + dt.timedelta(days=i) for i in range(n)]


def _panel(spark, panel: str, members: dict[str, np.ndarray]):
    frames = [
        pd.DataFrame({"panel": panel, "series": name, "date": _days(len(r)), "r": r}) for name, r in members.items()
    ]
    return spark.createDataFrame(pd.concat(frames), "panel string, series string, date date, r double")


def test_egarch_finds_alternating_volatility():
    rng = np.random.default_rng(5)
    n, omega, alpha, beta = 2500, 0.1, 0.5, -0.8
    y, log_h = np.empty(n), 0.0
    for t in range(n):
        z = rng.standard_normal()
        y[t] = z * np.exp(0.5 * log_h)
        log_h = omega + alpha * (abs(z) - VM.ABS_NORMAL_MEAN) + beta * log_h
    fit = VM.fit_egarch(y / 100.0)
    assert fit.converged
    assert fit.beta == pytest.approx(beta, abs=0.1)
    assert fit.alpha == pytest.approx(alpha, abs=0.12)


def test_dcc_follows_from_the_fitted_margins(spark):
    rng = np.random.default_rng(1)
    common = rng.standard_normal(400)
    members = {name: common + rng.standard_normal(400) for name in ("a", "b", "c")}
    returns = _panel(spark, "p", members)
    fits = {r.series: r for r in VO.fit_garch(returns).collect()}
    z = np.column_stack([
        (members[s] - fits[s].mu) / np.sqrt(VM.garch_variance(
            members[s] - fits[s].mu, fits[s].omega, fits[s].alpha, fits[s].beta, np.var(members[s], ddof=1)))
        for s in ("a", "b", "c")
    ])
    (row,) = VO.fit_dcc(returns).collect()
    assert (row.n, row.n_series) == (400, 3)
    assert row.loglik_corr == pytest.approx(VM.dcc_loglik(z, row.a, row.b), rel=1e-6)
    corr = VO.dcc_correlations(returns).toPandas()
    assert len(corr) == 3 * 400
    first = corr[(corr["series_a"] == "a") & (corr["series_b"] == "b")].sort_values("date")["corr"].iloc[0]
    assert first == pytest.approx(VM.unit_diagonal(z.T @ z / 400)[0, 1], abs=1e-6)
    ahead = VO.forecast_dcc(returns).toPandas()
    assert len(ahead) == 2 * 6
    assert (ahead[ahead["series_a"] == ahead["series_b"]]["corr"] == 1).all()


@pytest.mark.parametrize("odd_member", [np.zeros(60), np.full(60, np.nan)], ids=["flat", "missing"])
def test_a_member_without_a_margin_leaves_its_panel_without_a_fit(spark, odd_member):
    rng = np.random.default_rng(2)
    returns = _panel(spark, "p", {"a": rng.standard_normal(60), "b": rng.standard_normal(60), "odd": odd_member})
    (row,) = VO.fit_dcc(returns).collect()
    assert (row.n_series, row.a, row.b, row.loglik_corr) == (3, None, None, None)
    assert VO.dcc_correlations(returns).count() == 0
    assert VO.forecast_dcc(returns).count() == 0


def test_fixed_dcc_needs_every_member(spark):
    rng = np.random.default_rng(3)
    members = {"a": rng.standard_normal(30), "b": rng.standard_normal(30)}
    whole = VO.garch_variance_at_params(_panel(spark, "p", members), keep_missing=True)
    assert VO.dcc_correlation_at_params(whole).count() == 30
    members["gone"] = np.full(30, np.nan)
    partial = VO.garch_variance_at_params(_panel(spark, "p", members), keep_missing=True)
    assert VO.dcc_correlation_at_params(partial).count() == 0


def test_granger_through_spark(spark):
    rng = np.random.default_rng(4)
    driver = rng.standard_normal(300)
    target = np.concatenate([[0.0], 0.8 * driver[:-1]]) + 0.3 * rng.standard_normal(300)
    pairs = pd.DataFrame({"panel": "p", "series": "d", "target": "t", "date": _days(300), "x": driver, "y": target})
    copy = pairs.assign(series="copy", x=2 * target)
    out = G.granger_significance(G.granger_causality(spark.createDataFrame(pd.concat([pairs, copy])), 3), 0.05).toPandas()
    leads = out[(out["cause"] == "d") & (out["effect"] == "t")]
    assert len(leads) == 3 and leads["significant"].all()
    repeated = out[(out["cause"] == "copy") | (out["effect"] == "copy")]
    assert len(repeated) == 6 and repeated["p_value"].isna().all()


def test_top_partners_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    common = rng.standard_normal(80)
    wide = pd.DataFrame({f"s{i:02d}": common * (i % 4) + rng.standard_normal(80) for i in range(12)}, index=_days(80))
    wide = wide.mask(rng.random(wide.shape) < 0.2)
    wide["flat"] = 1.0
    wide["short"] = wide["s01"].where(np.arange(80) < 20)
    long = wide.rename_axis("date").reset_index().melt("date", var_name="series")
    values = spark.createDataFrame(long, "date date, series string, value double")
    found = CM.top_partners(values, len(wide.columns), k=3, min_common=30, block_size=4).toPandas()
    corr = wide.corr(min_periods=30)
    for series in wide.columns:
        best = corr[series].drop(series).dropna().nlargest(3)
        rows = found[found["series"] == series].sort_values("rank")
        assert rows["partner"].tolist() == best.index.tolist()
        assert rows["corr"].tolist() == pytest.approx(best.tolist())


def test_models_are_scored_on_every_wanted_series(spark):
    rng = np.random.default_rng(7)
    frames = []
    for name, slope in (("m1", 1.0), ("m2", -1.0), ("m3", 0.0)):
        x = rng.random((200, 5))
        frames.append(pd.DataFrame({"series": name, "lag_3": x.tolist(), "label": 0.5 + slope * (x[:, 0] - 0.5)}))
    rows = spark.createDataFrame(pd.concat(frames), "series string, lag_3 array<double>, label double")
    models = M.fit_series_models(rows.where("series != 'm3'"))
    pairs = spark.createDataFrame(
        [("m1", "m1"), ("m1", "m2"), ("m1", "m3"), ("m2", "m1"), ("m3", "m1")], "model_series string, eval_series string"
    )
    found = {(r.model_series, r.eval_series): r for r in M.evaluate_pairs(rows, models, pairs).collect()}
    # No model was trained for m3.
    assert set(found) == {("m1", "m1"), ("m1", "m2"), ("m1", "m3"), ("m2", "m1")}
    assert found["m1", "m1"].r2 > 0.95
    assert found["m1", "m2"].r2 < -1 and found["m2", "m1"].r2 < -1
    assert found["m1", "m3"].r2 is None
    assert all(r.n == 200 for r in found.values())


def test_series_folders_hold_one_sorted_file_and_are_overwritten(spark):
    root = tempfile.mkdtemp(prefix="folders-") + "/processed"
    schema = "series string, date date, open double, high double, low double, close double, volume double"

    def bars(close: float):
        return spark.createDataFrame(
            [(s, d, 1.0, 1.0, 1.0, close, 1.0) for s in ("é_&_b", "007") for d in reversed(_days(3))], schema
        )

    write_series_folders(bars(1.0), root)
    write_series_folders(bars(2.0), root)
    assert sorted(os.listdir(root)) == ["007", "_files", "é_&_b"] and os.listdir(f"{root}/007") == ["quotes.csv"]
    assert os.listdir(os.path.dirname(root)) == ["processed"]
    text = open(f"{root}/é_&_b/quotes.csv", encoding="utf-8").read().splitlines()
    assert text[0] == "date,open,high,low,close,volume"
    assert [line[:10] for line in text[1:]] == ["2020-01-01", "2020-01-02", "2020-01-03"]
    back = load_processed(spark, root).toPandas()
    assert len(back) == 6 and (back["close"] == 2.0).all() and set(back["series"]) == {"007", "é_&_b"}
    # A series that the last write does not have, or a file that it did not write, no longer counts.
    with open(f"{root}/007/old.csv", "w") as file:
        file.write("date,open,high,low,close,volume\n2020-01-01,1,1,1,1,1\n")
    write_series_folders(bars(3.0).where("series = '007'"), root)
    assert [(r.series, r.close) for r in load_processed(spark, root).collect()] == [("007", 3.0)] * 3
    write_series_folders(bars(3.0).where("false"), root)
    assert load_processed(spark, root).count() == 0


def test_egarch_fits_of_many_members_equal_single_fits(spark):
    """Series of unlike length, one too short, one constant and one without a name."""
    rng = np.random.default_rng(8)
    members = {"long": 0.01 * rng.standard_normal(700), "short": 0.02 * rng.standard_normal(300),
               "few": np.ones(4), "flat": np.zeros(50), None: 0.03 * rng.standard_normal(500)}
    together = VM.fit_egarch_together(list(members.values()))
    rows = VO.fit_egarch(_panel(spark, "p", members).withColumnRenamed("r", "ret")).collect()
    assert {r.series: r.n for r in rows} == {name: len(r) for name, r in members.items()}
    for (name, ret), fit in zip(members.items(), together):
        alone, (row,) = VM.fit_egarch(ret), [r for r in rows if r.series == name]
        assert fit.converged == alone.converged == row.converged
        if alone.converged:
            e = fit.scale * ret - fit.mu
            log_h = VM.egarch_log_variance(e, fit.omega, fit.alpha, fit.beta, np.log(np.var(fit.scale * ret, ddof=1)))
            assert fit.loglik == pytest.approx(-0.5 * np.sum(VM.LOG_2PI + log_h + e * e * np.exp(-log_h)))
            assert fit.loglik == pytest.approx(alone.loglik, abs=1e-3) == row.loglik


def test_many_groups_reach_a_function_whole_and_bounded_in_number(spark):
    rows = spark.range(0, 30000).selectExpr("nullif(id % 7, 3) AS k", "id")
    count = lambda groups: pd.DataFrame(
        [(len(groups), g["k"].nunique(dropna=False), len(g), int(g["id"].sum())) for g in groups]
    )
    found = apply_to_many_groups(rows, ["k"], count, "together int, keys int, n long, total long", most=2).collect()
    expected = [(len(range(k, 30000, 7)), sum(range(k, 30000, 7))) for k in range(7)]
    assert sorted((r.n, r.total) for r in found) == sorted(expected)
    assert all(r.together <= 2 and r["keys"] == 1 for r in found)
