"""Numeric kernels: chi-square tail, Granger regressions, volatility models, boosting."""

from __future__ import annotations

import math

import numpy as np
import pytest

from comove.functions import volatility_models as VM
from comove.functions.boosting import TreeEnsemble, _cuts, _grow_tree, fit_boosted_trees
from comove.functions.numeric import chi2_sf, descend, linear_scan, nelder_mead
from comove.operators.causality import granger_tests


def test_chi2_tail_at_five_percent_points():
    assert chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-7)
    assert chi2_sf(5.991465, 2) == pytest.approx(0.05, abs=1e-7)
    assert chi2_sf(37.652484, 25) == pytest.approx(0.05, abs=1e-7)
    assert chi2_sf(0.0, 3) == 1.0


def test_linear_scan_matches_loop():
    rng = np.random.default_rng(0)
    inputs = rng.random(1000)
    got = linear_scan(2.0, inputs, 0.93)
    want = np.empty(1000)
    want[0] = 2.0
    for t in range(1, 1000):
        want[t] = 0.93 * want[t - 1] + inputs[t]
    assert np.allclose(got, want, rtol=1e-12)


def _brute_force_chi2(x, y, p):
    t = len(y)
    n = t - p
    target = y[p:]
    y_lags = np.column_stack([y[p - k: t - k] for k in range(1, p + 1)])
    x_lags = np.column_stack([x[p - k: t - k] for k in range(1, p + 1)])
    ones = np.ones((n, 1))

    def ssr(design):
        coef = np.linalg.lstsq(design, target, rcond=None)[0]
        resid = target - design @ coef
        return resid @ resid

    r = ssr(np.hstack([ones, y_lags]))
    u = ssr(np.hstack([ones, y_lags, x_lags]))
    return n * (r - u) / u


def test_granger_matches_least_squares_and_finds_planted_cause():
    rng = np.random.default_rng(7)
    t = 1500
    x = rng.standard_normal(t)
    y = np.zeros(t)
    y[2:] = 0.5 * x[:-2]
    y += rng.standard_normal(t)
    forward = granger_tests(x, y, 25)
    backward = granger_tests(y, x, 25)
    for p in (1, 2, 5, 25):
        assert forward[p - 1][2] == pytest.approx(_brute_force_chi2(x, y, p), rel=1e-8)
        assert forward[p - 1][1] == t - p
    assert forward[1][3] < 1e-10
    assert all(row[3] > 1e-3 for row in backward[:3])


def test_granger_degenerate_inputs():
    x = np.zeros(40)
    y = np.random.default_rng(1).standard_normal(40)
    rows = granger_tests(x, y, 25)
    assert all(r[2] is None for r in rows)
    short = granger_tests(np.arange(5.0), np.arange(5.0) ** 2, 3)
    assert [r[1] for r in short] == [4, 3, 2] and all(r[2] is None for r in short)
    with_nan = granger_tests(np.array([1.0, np.nan, 3.0] * 20), np.arange(60.0), 2)
    assert all(r[2] is None for r in with_nan)


def test_fixed_parameter_recursions():
    e = np.array([1.0, -2.0, 0.5])
    assert VM.garch_variance(e, 0.1, 0.1, 0.8, 1.0) == pytest.approx([1.0, 1.0, 1.3])
    h_next = 0.1 + 0.1 * 0.25 + 0.8 * 1.3
    assert VM.garch_forecast(h_next, 0.1, 0.1, 0.8, 2) == pytest.approx([1.165, 1.1485])
    assert VM.egarch_log_variance(e, 0.0, 0.1, 0.9, 0.0) == pytest.approx([0.0, 0.020212, 0.136391], abs=1e-6)
    z = np.array([[1.0, 1.0], [1.0, -1.0], [0.0, 0.0]])
    _, q = VM.dcc_q(z, 0.05, 0.9, np.array([[1.0, 0.5], [0.5, 1.0]]))
    assert VM.unit_diagonal(q)[:, 0, 1] == pytest.approx([0.5, 0.525, 0.4475])


def _simulate_garch(n, omega, alpha, beta, seed):
    rng = np.random.default_rng(seed)
    h = omega / (1 - alpha - beta)
    out = np.empty(n)
    for t in range(n):
        out[t] = math.sqrt(h) * rng.standard_normal()
        h = omega + alpha * out[t] ** 2 + beta * h
    return out


def test_garch_recovers_known_parameters():
    r = _simulate_garch(5000, 0.1, 0.1, 0.8, seed=3)
    fit = VM.fit_garch(r)
    assert fit.converged
    assert fit.alpha == pytest.approx(0.1, abs=0.04)
    assert fit.beta == pytest.approx(0.8, abs=0.08)
    assert fit.alpha + fit.beta < 1 and fit.omega > 0


def test_egarch_recovers_known_parameters():
    rng = np.random.default_rng(11)
    n, omega, alpha, beta = 5000, 0.0, 0.2, 0.9
    lh = 0.0
    y = np.empty(n)
    for t in range(n):
        z = rng.standard_normal()
        y[t] = math.exp(0.5 * lh) * z
        lh = omega + alpha * (abs(z) - math.sqrt(2 / math.pi)) + beta * lh
    fit = VM.fit_egarch(y / 100.0)
    assert fit.scale == 100.0
    assert fit.beta == pytest.approx(0.9, abs=0.06)
    assert fit.alpha == pytest.approx(0.2, abs=0.06)


def test_dcc_recovers_known_parameters():
    rng = np.random.default_rng(5)
    n, a, b = 4000, 0.05, 0.9
    qbar = np.array([[1.0, 0.4], [0.4, 1.0]])
    q = qbar.copy()
    z = np.empty((n, 2))
    for t in range(n):
        d = np.sqrt(np.diag(q))
        r = q / np.outer(d, d)
        z[t] = np.linalg.cholesky(r) @ rng.standard_normal(2)
        q = (1 - a - b) * qbar + a * np.outer(z[t], z[t]) + b * q
    fit = VM.fit_dcc(z)
    assert fit.a == pytest.approx(0.05, abs=0.03)
    assert fit.b == pytest.approx(0.9, abs=0.07)
    assert fit.loglik >= VM.dcc_loglik(z, a, b) - 1e-6


def test_nelder_mead_finds_quadratic_minimum():
    x, v, ok = nelder_mead(lambda p: (p[0] - 1) ** 2 + 10 * (p[1] + 2) ** 2, np.array([0.0, 0.0]))
    assert ok and x == pytest.approx([1.0, -2.0], abs=1e-4)


def test_boosted_trees_fit_a_persistent_level():
    rng = np.random.default_rng(0)
    level = np.cumsum(rng.standard_normal(3003))
    level = (level - level.min()) / (level.max() - level.min())
    x = np.column_stack([level[:-3] + 0.001 * rng.standard_normal(3000) for _ in range(5)])
    y = level[3:]
    model = fit_boosted_trees(x, y)
    pred = model.predict(x)
    r2 = 1 - np.sum((pred - y) ** 2) / np.sum((y - y.mean()) ** 2)
    assert model.n_trees == 50 and model.max_depth == 5
    assert r2 > 0.95
    assert np.mean((pred - y) ** 2) < np.mean((y - y.mean()) ** 2)


def test_garch_search_keeps_persistence_below_one():
    # A search may wander to where the part left beside alpha and beta is lost to rounding.
    for ta, tb in ((-800.0, 60.0), (60.0, -800.0), (900.0, 900.0)):
        _, omega, alpha, beta = VM._garch_params(np.array([0.0, 0.0, ta, tb]))
        assert 1.0 - alpha - beta > 0.0
        assert math.isfinite(omega / (1.0 - alpha - beta))


def test_dcc_likelihood_equals_plain_recursion():
    z = np.random.default_rng(5).standard_normal((150, 4)) @ np.array([[1, 0.5, 0, 0], [0, 1, 0, 0.3], [0, 0, 1, 0], [0, 0, 0, 1]])
    a, b = 0.04, 0.9
    qbar = z.T @ z / len(z)
    q, total = qbar, 0.0
    for t, row in enumerate(z):
        if t:
            q = (1 - a - b) * qbar + a * np.outer(z[t - 1], z[t - 1]) + b * q
        r = q / np.sqrt(np.outer(np.diag(q), np.diag(q)))
        total -= 0.5 * (np.linalg.slogdet(r)[1] + row @ np.linalg.solve(r, row) - row @ row)
    assert VM.DccLikelihood(z)(a, b) == pytest.approx(total, rel=1e-10)


def test_garch_fit_finds_variance_that_only_drifts():
    """Variance falls slowly from a high first level and does not react to single days."""
    rng = np.random.default_rng(5)
    h = 4.0 + 60.0 * 0.999 ** np.arange(4000)
    r = rng.standard_normal(4000) * np.sqrt(h)
    fit = VM.fit_garch(r)
    h1 = float(np.var(r, ddof=1))
    slow = max(
        VM.gaussian_loglik(r - r.mean(), VM.garch_variance(r - r.mean(), omega, alpha, beta, h1))
        for omega in (1e-9, 1e-4, 1e-3, 4e-3, 0.02, 0.1) for alpha in (0.0, 0.002, 0.005, 0.01) for beta in (0.98, 0.99, 0.995, 0.999, 0.9995)
        if alpha + beta < 1
    )
    assert fit.converged and fit.loglik >= slow - 1e-6


def test_gradient_search_ends_at_the_least_value():
    def bowl(x):
        a, b = x[0] - 1.0, x[1] - x[0] ** 2
        return a * a + 100.0 * b * b, np.array([2.0 * a - 400.0 * x[0] * b, 200.0 * b])

    x, value, ended = descend(bowl, np.array([-1.2, 1.0]))
    assert ended and value < 1e-8 and np.allclose(x, 1.0, atol=1e-3)


def test_rows_end_in_the_node_that_the_tree_sends_them_to():
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 9, (200, 3)).astype(float), rng.standard_normal(200)
    cuts = [_cuts(x[:, j], 64) for j in range(3)]
    bins = np.column_stack([np.searchsorted(cuts[j], x[:, j], side="left") for j in range(3)])
    feature, threshold, value, node_of = _grow_tree(bins, cuts, y, 4, 1)
    tree = TreeEnsemble(4, feature[None], threshold[None], value[None], np.ones(1))
    assert np.array_equal(value[node_of], tree.predict(x))
    assert np.allclose(value[node_of], [y[node_of == k].mean() for k in node_of])


def test_dcc_fit_needs_few_likelihoods(monkeypatch):
    z = np.random.default_rng(3).standard_normal((600, 3)) @ np.array([[1, 0.5, 0.2], [0, 1, 0.3], [0, 0, 1]])
    calls, likelihood = [], VM.DccLikelihood.__call__
    monkeypatch.setattr(VM.DccLikelihood, "__call__", lambda self, a, b: calls.append(a) or likelihood(self, a, b))
    fit = VM.fit_dcc(z)
    assert len(calls) < 400
    best = max(VM.dcc_loglik(z, a, b) for a in (1e-6, 0.005, 0.02, 0.05, 0.1) for b in (0.01, 0.3, 0.6, 0.85))
    assert fit.converged and fit.loglik >= best - 1e-3
