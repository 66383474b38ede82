"""Small numeric helpers used inside Spark tasks (numpy only, no SciPy).

* the chi-square upper tail, for Granger test p-values;
* a linear-recurrence scan, so GARCH and DCC filters run as a few vectorised
  passes instead of a Python loop per day;
* a bounded Nelder-Mead search and a gradient search for maximum-likelihood fits.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np


def chi2_sf(x: float, df: int) -> float:
    """Upper tail probability of a chi-square variable with ``df`` degrees of freedom.

    Uses the closed forms of the regularised upper incomplete gamma function
    at integer and half-integer shape: with ``h = x / 2``,
    ``Q = erfc(sqrt(h)) + sum_{j < df//2} exp((j + 1/2) ln h - h - lgamma(j + 3/2))``
    for odd ``df`` and ``Q = sum_{j < df/2} exp(j ln h - h - lgamma(j + 1))`` for even.
    """
    if x is None or not math.isfinite(x):
        return float("nan") if x is None or math.isnan(x) else 0.0
    if x <= 0:
        return 1.0
    h = x / 2.0
    log_h = math.log(h)
    if df % 2 == 1:
        total = math.erfc(math.sqrt(h))
        offset = 0.5
    else:
        total = 0.0
        offset = 0.0
    for j in range(df // 2):
        k = j + offset
        total += math.exp(k * log_h - h - math.lgamma(k + 1.0))
    return min(max(total, 0.0), 1.0)


# Steps that one matrix product solves in :func:`linear_scan`.
SCAN_BLOCK = 32


def scan_rows(inputs: np.ndarray, coef: float) -> np.ndarray:
    """Solve ``y[t] = coef * y[t-1] + inputs[t]`` along the last axis, from ``y[-1] = 0``.

    A scan over the last steps of all blocks gives what each block passes on to the
    next one; all blocks are then solved by one matrix product.
    """
    n = inputs.shape[-1]
    size = min(n, SCAN_BLOCK)
    powers = np.zeros(2 * size)
    powers[size:] = coef ** np.arange(size)
    # Row j holds what input j adds to the steps of its block: 0 before j, then 1, coef, coef^2, ...
    shares = np.ndarray((size, size), buffer=powers, offset=8 * size, strides=(-8, 8)).copy()
    if n == size:
        return inputs @ shares
    blocks = -(-n // size)
    padded = np.zeros((*inputs.shape[:-1], blocks * size))
    padded[..., :n] = inputs
    steps = padded.reshape(*inputs.shape[:-1], blocks, size)
    ends = (padded.reshape(-1, size) @ shares[:, -1].copy()).reshape(steps.shape[:-1])
    steps[..., 1:, 0] += coef * scan_rows(ends[..., :-1], coef**size)
    return (padded.reshape(-1, size) @ shares).reshape(padded.shape)[..., :n]


def linear_scan(first: np.ndarray, inputs: np.ndarray, coef: float) -> np.ndarray:
    """Solve ``y[0] = first; y[t] = coef * y[t-1] + inputs[t]`` for all t at once.

    ``inputs[0]`` is ignored.  Works on arrays of any trailing shape (for
    example T x N x N matrices).
    """
    y = np.array(inputs, dtype=float, copy=True)
    if len(y) == 0:
        return y
    y[0] = first
    if y.ndim == 1:
        return scan_rows(y, coef)
    rows = np.ascontiguousarray(y.reshape(len(y), -1).T)
    return np.ascontiguousarray(scan_rows(rows, coef).T).reshape(y.shape)


def nelder_mead(
    f: Callable[[np.ndarray], float],
    x0: np.ndarray,
    step: float = 0.5,
    max_iter: int = 3000,
    xatol: float = 1e-6,
    fatol: float = 1e-9,
) -> tuple[np.ndarray, float, bool]:
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex method.

    Returns the best point, its value and whether both tolerances were met
    before ``max_iter`` iterations.  Non-finite values count as +inf.
    """
    def g(x: np.ndarray) -> float:
        v = f(x)
        return v if np.isfinite(v) else np.inf

    n = len(x0)
    simplex = np.vstack([x0] + [x0 + step * np.eye(n)[i] for i in range(n)])
    values = np.array([g(x) for x in simplex])
    converged = False
    for _ in range(max_iter):
        order = np.argsort(values)
        simplex, values = simplex[order], values[order]
        if (
            np.max(np.abs(simplex[1:] - simplex[0])) <= xatol
            and np.max(np.abs(values[1:] - values[0])) <= fatol
        ):
            converged = True
            break
        centroid = simplex[:-1].mean(axis=0)
        worst = simplex[-1]
        reflected = centroid + (centroid - worst)
        fr = g(reflected)
        if fr < values[0]:
            expanded = centroid + 2.0 * (centroid - worst)
            fe = g(expanded)
            if fe < fr:
                simplex[-1], values[-1] = expanded, fe
            else:
                simplex[-1], values[-1] = reflected, fr
        elif fr < values[-2]:
            simplex[-1], values[-1] = reflected, fr
        else:
            if fr < values[-1]:
                contracted = centroid + 0.5 * (reflected - centroid)
            else:
                contracted = centroid + 0.5 * (worst - centroid)
            fc = g(contracted)
            if fc < min(fr, values[-1]):
                simplex[-1], values[-1] = contracted, fc
            else:
                simplex[1:] = simplex[0] + 0.5 * (simplex[1:] - simplex[0])
                values[1:] = np.array([g(x) for x in simplex[1:]])
    best = int(np.argmin(values))
    return simplex[best], float(values[best]), converged


def descend(
    f: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
    ftol: float = 1e-9,
) -> tuple[np.ndarray, float, bool]:
    """Minimise ``f``, which gives its value and gradient, from ``x0`` by BFGS steps.

    Returns the best point, its value and whether the steps ended because none lowers
    ``f`` by more than ``ftol`` before ``max_iter`` steps were made.
    """
    x, unit = np.asarray(x0, dtype=float), np.eye(len(x0))
    value, slope = f(x)
    if not np.isfinite(value):
        return x, np.inf, False
    inverse, fresh = unit / max(1.0, 10.0 * float(np.linalg.norm(slope))), True
    for _ in range(max_iter):
        step = -inverse @ slope
        if not slope @ step < 0:
            step = -slope
        # Far steps lead into flat corners of the parameter space.
        step /= max(1.0, float(np.max(np.abs(step))) / 2.0)
        share, promised = 1.0, float(slope @ step)
        for _ in range(30):
            new, at = f(x + share * step)
            if new <= value + 1e-4 * share * promised:
                break
            share *= 0.3
        else:
            new = np.inf
        if not value - new > ftol:
            if fresh:
                return x, value, True
            inverse, fresh = unit / max(1.0, 10.0 * float(np.linalg.norm(slope))), True
            continue
        moved, turned = share * step, at - slope
        x, value, slope = x + moved, new, at
        curve = float(moved @ turned)
        if curve > 1e-12:
            if fresh:
                inverse = unit * curve / float(turned @ turned)
            left = unit - np.outer(moved, turned) / curve
            inverse = left @ inverse @ left.T + np.outer(moved, moved) / curve
            fresh = False
    return x, value, False


def minimise(
    f: Callable[[np.ndarray], float],
    starts: list[np.ndarray],
    restarts: int = 1,
    xatol: float = 1e-6,
    fatol: float = 1e-9,
    max_iter: int = 3000,
) -> tuple[np.ndarray, float, bool]:
    """Best Nelder-Mead result over several starts; the winner is then restarted.

    A restart with a fresh, smaller simplex guards against the simplex
    collapsing early, a known weakness of the method.
    """
    best_x, best_v, best_ok = None, np.inf, False
    for x0 in starts:
        x, v, ok = nelder_mead(f, np.asarray(x0, dtype=float), xatol=xatol, fatol=fatol, max_iter=max_iter)
        if best_x is None or v < best_v:
            best_x, best_v, best_ok = x, v, ok
    for _ in range(restarts):
        x2, v2, ok2 = nelder_mead(f, best_x, step=0.1, xatol=xatol, fatol=fatol, max_iter=max_iter)
        improved = v2 < best_v - 1e-12
        if v2 <= best_v:
            best_x, best_v, best_ok = x2, v2, ok2
        if not improved:
            break
    return best_x, best_v, best_ok


def best_starts(
    f: Callable[[np.ndarray], float],
    candidates: list[np.ndarray],
    keep: int = 3,
    persistent: list[bool] | None = None,
) -> list[np.ndarray]:
    """Starting points for local search from a coarse grid scan.

    The ``keep`` candidates with the lowest ``f``, plus the best candidate
    flagged in ``persistent`` (high-persistence parameters) when it is not
    among them.  Likelihoods of volatility models often have a
    high-persistence basin and a low-persistence one; seeding both lets the
    local search reach the better optimum.
    """
    scored = []
    for i, x in enumerate(candidates):
        v = f(x)
        scored.append((v if np.isfinite(v) else np.inf, i, x))
    ranked = sorted(scored, key=lambda item: (item[0], item[1]))
    chosen = [i for _, i, _ in ranked[:keep]]
    if persistent is not None:
        flagged = [item for item in ranked if persistent[item[1]]]
        if flagged and flagged[0][1] not in chosen:
            chosen.append(flagged[0][1])
    return [candidates[i] for i in chosen]


def multi_start(
    f: Callable[[np.ndarray], float],
    grid: list[np.ndarray],
    persistent: list[bool] | None = None,
    seeds: int = 4,
    coarse_iter: int = 120,
    finalists: int = 2,
) -> tuple[np.ndarray, float, bool]:
    """Global-then-local minimisation for small, multimodal likelihoods.

    Scan ``grid``; run a short Nelder-Mead (``coarse_iter`` iterations) from
    the best ``seeds`` points and the best persistent one; finish the best
    ``finalists`` of those with a full search and a restart.
    """
    starts = best_starts(f, grid, keep=seeds, persistent=persistent)
    coarse = []
    for x0 in starts:
        x, v, _ = nelder_mead(f, np.asarray(x0, dtype=float), max_iter=coarse_iter)
        coarse.append((v, len(coarse), x))
    coarse.sort(key=lambda item: (item[0], item[1]))
    return minimise(f, [x for _, _, x in coarse[:finalists]])
