"""GARCH(1,1), symmetric EGARCH(1,1) and DCC recursions and likelihood fits.

These are per-group helpers: Spark groups returns by series or panel and calls
them on one group's arrays in date order.  Time is sequential within a group,
so the parallelism comes from the many series, pairs and panels.

Models (``e = r - mu``, ``z = e / sqrt(h)``):

* GARCH, Bollerslev (1986): ``h[t] = omega + alpha e[t-1]^2 + beta h[t-1]``
* EGARCH, Nelson (1991), symmetric:
  ``ln h[t] = omega + alpha (|z[t-1]| - sqrt(2/pi)) + beta ln h[t-1]``
* DCC, Engle (2002): ``Q[t] = (1-a-b) Qbar + a z[t-1] z[t-1]' + b Q[t-1]``,
  ``R[t]`` is ``Q[t]`` scaled to a unit diagonal.

The first conditional variance is the sample variance (n - 1) of the input.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from comove.functions.numeric import best_starts, descend, linear_scan, scan_rows

LOG_2PI = math.log(2.0 * math.pi)

# Coarse grids scanned before the local search (persistence near 1 is common).
GARCH_ALPHA_GRID = (0.01, 0.03, 0.06, 0.12, 0.25)
GARCH_BETA_GRID = (0.3, 0.6, 0.8, 0.9, 0.95, 0.98)
# Starts (alpha, beta) besides the grid's best: variance that hardly reacts and slowly moves to its long-run level.
GARCH_SLOW_STARTS = ((0.004, 0.993), (0.0003, 0.999))
EGARCH_ALPHA_GRID = (-0.1, 0.05, 0.1, 0.2, 0.4)
EGARCH_BETA_GRID = (-0.95, -0.7, -0.3, 0.0, 0.5, 0.8, 0.9, 0.95, 0.98, 0.995)
# The largest alpha + beta of a fit, so that every fit has a finite long-run variance.
MOST_PERSISTENCE = 1.0 - 1e-9
DCC_A_GRID = (0.002, 0.01, 0.03, 0.06, 0.12)
DCC_B_GRID = (0.3, 0.7, 0.85, 0.93, 0.97, 0.99)
ABS_NORMAL_MEAN = math.sqrt(2.0 / math.pi)


# --- GARCH -------------------------------------------------------------------------

def garch_variance(e: np.ndarray, omega: float, alpha: float, beta: float, h1: float) -> np.ndarray:
    """Conditional variances of a GARCH(1,1) filter started at ``h1``."""
    inputs = np.empty_like(e, dtype=float)
    inputs[1:] = omega + alpha * e[:-1] ** 2
    return linear_scan(h1, inputs, beta)


def gaussian_loglik(e: np.ndarray, h: np.ndarray) -> float:
    return float(-0.5 * np.sum(LOG_2PI + np.log(h) + e * e / h))


@dataclass
class GarchFit:
    n: int
    mu: float | None
    omega: float | None
    alpha: float | None
    beta: float | None
    loglik: float | None
    converged: bool | None


def _garch_params(theta: np.ndarray) -> tuple[float, float, float, float]:
    mu, log_omega, ta, tb = theta
    ea, eb = math.exp(min(ta, 700.0)), math.exp(min(tb, 700.0))
    # Beside large ea or eb the 1 is lost to rounding; alpha + beta still stays below 1.
    denom = (1.0 + ea + eb) / MOST_PERSISTENCE
    return mu, math.exp(min(log_omega, 700.0)), ea / denom, eb / denom


def fit_garch(r: np.ndarray, min_rows: int = 10) -> GarchFit:
    """Maximum-likelihood GARCH(1,1) with constant mean.

    Searches over ``mu``, ``ln omega`` and a softmax of ``(alpha, beta, 1 - alpha - beta)``,
    which keeps ``omega > 0``, ``alpha, beta >= 0`` and ``alpha + beta < 1``.
    """
    r = np.asarray(r, dtype=float)
    n = len(r)
    if n < min_rows:
        return GarchFit(n, None, None, None, None, None, None)
    h1 = float(np.var(r, ddof=1))
    if not h1 > 0:
        return GarchFit(n, None, None, None, None, None, False)

    def negloglik(theta: np.ndarray) -> float:
        mu, omega, alpha, beta = _garch_params(theta)
        e = r - mu
        h = garch_variance(e, omega, alpha, beta, h1)
        if not np.all(h > 0):
            return np.inf
        return -gaussian_loglik(e, h)

    def with_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
        mu, omega, alpha, beta = _garch_params(theta)
        e = r - mu
        h = garch_variance(e, omega, alpha, beta, h1)
        if not np.all(h > 0):
            return np.inf, np.zeros(4)
        squares, precision = e * e, 1.0 / h
        scaled = squares * precision
        value = 0.5 * float(n * LOG_2PI + np.sum(np.log(h)) + np.sum(scaled))
        # What a day's variance adds to the loss, by itself and through all later days.
        weight = scan_rows((0.5 * precision * (1.0 - scaled))[:0:-1], beta)[::-1]
        by_alpha, by_beta = float(weight @ squares[:-1]), float(weight @ h[:-1])
        mixed = (alpha * by_alpha + beta * by_beta) / MOST_PERSISTENCE
        return value, np.array([
            -float(e @ precision) - 2.0 * alpha * float(weight @ e[:-1]),
            omega * float(np.sum(weight)),
            alpha * (by_alpha - mixed),
            beta * (by_beta - mixed),
        ])

    mean = float(np.mean(r))

    def start(alpha: float, beta: float) -> np.ndarray:
        rest = 1.0 - alpha - beta
        return np.array([mean, math.log(h1 * rest), math.log(alpha / rest), math.log(beta / rest)])

    pairs = [(a, b) for a in GARCH_ALPHA_GRID for b in GARCH_BETA_GRID if 1.0 - a - b > 0.005]
    starts = best_starts(negloglik, [start(a, b) for a, b in pairs], 3, [a + b >= 0.95 for a, b in pairs])
    starts += [start(a, b) for a, b in GARCH_SLOW_STARTS]
    theta, value, ok = min((descend(with_gradient, x0) for x0 in starts), key=lambda found: found[1])
    mu, omega, alpha, beta = _garch_params(theta)
    return GarchFit(n, mu, omega, alpha, beta, -value, ok)


def garch_forecast(h_next: float, omega: float, alpha: float, beta: float, horizon: int) -> list[float]:
    """``h[T+1..T+horizon]`` given ``h[T+1]``: ``h[T+k] = omega + (alpha + beta) h[T+k-1]``."""
    out = [h_next]
    for _ in range(1, horizon):
        out.append(omega + (alpha + beta) * out[-1])
    return out


# --- EGARCH ------------------------------------------------------------------------

def egarch_log_variance(e: np.ndarray, omega: float, alpha: float, beta: float,
                        log_h1: float) -> np.ndarray:
    """Log conditional variances of a symmetric EGARCH(1,1) filter.

    The recursion is nonlinear, so it runs as a plain loop over Python floats
    (faster than indexing numpy arrays element by element).
    """
    n = len(e)
    values = e.tolist()
    out = [0.0] * n
    lh = float(log_h1)
    exp = math.exp
    c = ABS_NORMAL_MEAN
    for t in range(n):
        out[t] = lh
        z = values[t] * exp(min(-0.5 * lh, 700.0))
        lh = omega + alpha * ((z if z >= 0.0 else -z) - c) + beta * lh
    return np.array(out)


@dataclass
class EgarchFit:
    n: int
    scale: float | None
    mu: float | None
    omega: float | None
    alpha: float | None
    beta: float | None
    loglik: float | None
    converged: bool | None


def rescale_power(ret: np.ndarray) -> float:
    """``10^k`` for the smallest integer ``k >= 0`` making the sample variance at least 1."""
    var = float(np.var(ret, ddof=1)) if len(ret) > 1 else 0.0
    if not var > 0:
        return 1.0
    k = 0
    while var * 100.0**k < 1.0 and k < 300:
        k += 1
    return 10.0**k


# Fixed EGARCH starts (alpha, beta): persistent, short-lived and alternating volatility.
EGARCH_SEEDS = ((0.1, 0.9), (0.2, 0.995), (0.4, 0.97), (0.05, 0.5), (0.2, -0.7), (0.4, -0.95), (-0.1, 0.9), (0.3, 0.0),
                (0.08, -0.98), (0.02, -0.998), (0.02, 0.998), (-0.03, 0.995))
EGARCH_GRID_STARTS = 4
# Starts of a series that are followed to their end.
EGARCH_FINALISTS = 3
# Shares of a Newton step that are tried, and moves of mu in standard errors of the mean.
EGARCH_STEPS = np.array([2.0, 1.0, 0.5, 0.2, 0.05, 0.0])
EGARCH_MEAN_MOVES = np.array([-2.0, -0.5, -0.1, -0.02, 0.02, 0.1, 0.5, 2.0])
# Points around another one whose losses give slopes and curvature: along each axis, and along pairs of axes.
EGARCH_WIDTH = 1e-3
_PAIRS = np.eye(3) + np.roll(np.eye(3), 1, axis=1)
EGARCH_AROUND = EGARCH_WIDTH * np.vstack([np.eye(3), -np.eye(3), _PAIRS, -_PAIRS])


class EgarchLikelihoods:
    """EGARCH losses (negative log-likelihoods) of many series at many parameter points.

    Days follow one another, so the loop runs over days once and numpy over all points
    of all series together.  ``series`` come longest first; a series that has ended drops
    out of the rest of the loop.  A point is a row ``(mu, long-run ln h, alpha,
    atanh beta)`` and ``owner`` has its series' number; owners ascend.
    """

    def __init__(self, series: list[np.ndarray]):
        self.days = np.array([len(y) for y in series])
        self.values = np.zeros((self.days[0], len(series)))
        for number, y in enumerate(series):
            self.values[: len(y), number] = y
        self.log_h1 = np.log([np.var(y, ddof=1) for y in series])

    def _spans(self, owner: np.ndarray):
        """Spans of days with the number of points whose series last through them."""
        days, first = self.days[owner], 0
        for last in np.unique(days):
            yield self.values[first:last], int(np.sum(days >= last))
            first = last

    def losses(self, points: np.ndarray, owner: np.ndarray) -> np.ndarray:
        mu, long_run, alpha, tb = np.ascontiguousarray(points.T)
        beta, reaction = np.tanh(tb), 0.5 * alpha
        level = reaction * ABS_NORMAL_MEAN - 0.5 * long_run * (1.0 - beta)
        # With g = -ln(h) / 2 a day needs few operations: g' = beta g + level - alpha / 2 |e| exp(g).
        g = -0.5 * self.log_h1[owner]
        squares, logs, work, scale = np.zeros((4, len(points)))
        with np.errstate(all="ignore"):
            for rows, n in self._spans(owner):
                who, m, b, lv, re = owner[:n], mu[:n], beta[:n], level[:n], reaction[:n]
                now, sq, lg, z, p = g[:n], squares[:n], logs[:n], work[:n], scale[:n]
                for row in rows:
                    np.subtract(row[who], m, z)
                    np.exp(now, p)
                    np.multiply(z, p, z)
                    np.add(lg, now, lg)
                    np.multiply(now, b, now)
                    np.add(now, lv, now)
                    np.abs(z, z)
                    np.multiply(z, re, p)
                    np.subtract(now, p, now)
                    np.multiply(z, z, z)
                    np.add(sq, z, sq)
            found = 0.5 * (self.days[owner] * LOG_2PI + squares) - logs
        return np.where(np.isfinite(found), found, np.inf)

    def descend(self, points: np.ndarray, owner: np.ndarray, least_gain: float,
                rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Newton steps from all points together, by differences of losses around each point.

        The loss has a kink wherever ``mu`` equals a return, above all at 0 for series with many
        unchanged days.  So ``mu`` moves by trial and the steps are those of the other three.
        Returns the points reached, their losses and whether each ended because a round
        gained no more than ``least_gain``.
        """
        points, values = points.copy(), self.losses(points, owner)
        active, ended = np.flatnonzero(np.isfinite(values)), np.zeros(len(points), dtype=bool)
        error = np.exp(0.5 * self.log_h1) / np.sqrt(self.days)
        for _ in range(rounds):
            if len(active) == 0:
                break
            every, who, at, value = np.arange(len(active)), owner[active], points[active], values[active]
            means = np.hstack([np.zeros((len(at), 1)), at[:, :1] + error[who, None] * EGARCH_MEAN_MOVES])
            around = np.repeat(at[:, None], len(EGARCH_AROUND) + means.shape[1], axis=1)
            around[:, : len(EGARCH_AROUND), 1:] += EGARCH_AROUND
            around[:, len(EGARCH_AROUND) :, 0] = means
            near = self.losses(around.reshape(-1, 4), np.repeat(who, around.shape[1])).reshape(len(at), -1)
            near, by_mean = near[:, : len(EGARCH_AROUND)], near[:, len(EGARCH_AROUND) :]
            usable = np.isfinite(near).all(axis=1)
            up, down, both = near[:, :3], near[:, 3:6], near[:, 6:9] + near[:, 9:]
            curvature = np.tile(np.eye(3), (len(at), 1, 1))
            with np.errstate(invalid="ignore"):
                gradient = np.where(usable[:, None], (up - down) / (2 * EGARCH_WIDTH), 0.0)
                bend = up + down - 2 * value[:, None]
                for i in range(3):
                    j = (i + 1) % 3
                    curvature[usable, i, i] = (bend[:, i] / EGARCH_WIDTH**2)[usable]
                    cross = (both[:, i] - 2 * value - bend[:, i] - bend[:, j]) / (2 * EGARCH_WIDTH**2)
                    curvature[usable, i, j] = curvature[usable, j, i] = cross[usable]
            # Where the loss bends downwards, the step still leads down.
            bends, axes = np.linalg.eigh(curvature)
            bends = np.maximum(np.abs(bends), 1e-3)
            step = -np.einsum("nij,nj,nkj,nk->ni", axes, 1.0 / bends, axes, gradient)
            step /= np.maximum(1.0, np.abs(step).max(axis=1, keepdims=True) / 2.0)
            tried = np.repeat(at[:, None], 2 * len(EGARCH_STEPS), axis=1)
            tried[..., 1:] += np.tile(EGARCH_STEPS, 2)[:, None] * step[:, None]
            best = by_mean.argmin(axis=1)
            moved = np.where(by_mean[every, best] < value, means[every, best], at[:, 0])
            tried[:, len(EGARCH_STEPS) :, 0] = moved[:, None]
            reached = self.losses(tried.reshape(-1, 4), np.repeat(who, tried.shape[1])).reshape(len(at), -1)
            best = reached.argmin(axis=1)
            gain = value - reached[every, best]
            better = gain > 0
            points[active[better]], values[active[better]] = tried[every, best][better], reached[every, best][better]
            ended[active[gain <= least_gain]] = True
            active = active[gain > least_gain]
        return points, values, ended


def _egarch_optima(series: list[np.ndarray]) -> list[tuple[np.ndarray, float, bool]]:
    """The best point found for each series, its loss and whether the search ended there."""
    model, count = EgarchLikelihoods(series), len(series)
    means = np.array([np.mean(y) for y in series])

    def starts(pairs: np.ndarray) -> np.ndarray:
        """Points of every series (first axis) for rows (alpha, beta)."""
        alpha, beta = np.broadcast_to(pairs, (count, *pairs.shape[-2:])).transpose(2, 0, 1)
        level = np.broadcast_to(model.log_h1[:, None], alpha.shape)
        return np.stack([np.broadcast_to(means[:, None], alpha.shape), level, alpha, np.arctanh(beta)], axis=-1)

    grid = np.array([(a, b) for a in EGARCH_ALPHA_GRID for b in EGARCH_BETA_GRID])
    scanned = model.losses(starts(grid).reshape(-1, 4), np.repeat(np.arange(count), len(grid))).reshape(count, -1)
    chosen = grid[np.argsort(scanned, axis=1, kind="stable")[:, :EGARCH_GRID_STARTS]]
    first = np.concatenate([starts(np.array(EGARCH_SEEDS)), starts(chosen)], axis=1)
    owner = np.repeat(np.arange(count), first.shape[1])
    points, values, _ = model.descend(first.reshape(-1, 4), owner, 1e-2, 8)
    # Starts by series and loss.
    ranked = np.lexsort((values, owner)).reshape(count, -1)[:, :EGARCH_FINALISTS].ravel()
    points, values, ended = model.descend(points[ranked], owner[ranked], 1e-4, 60)
    best = values.reshape(count, -1).argmin(axis=1) + EGARCH_FINALISTS * np.arange(count)
    return list(zip(points[best], values[best], ended[best]))


def fit_egarch_together(returns: list[np.ndarray], min_rows: int = 10) -> list[EgarchFit]:
    """Maximum-likelihood symmetric EGARCH(1,1) on ``scale * ret`` of each series, ``|beta| < 1``.

    The likelihood often has several local optima (persistent, short-lived and
    alternating volatility).  Fixed starts in each regime and the best points of a
    coarse grid climb together; the highest end points then climb on until they gain
    nothing that matters beside a likelihood of thousands of units.
    """
    fits, scaled = [], {}
    for number, ret in enumerate(returns):
        ret = np.asarray(ret, dtype=float)
        n = len(ret)
        scale = rescale_power(ret) if n > 1 else None
        usable = n >= min_rows and float(np.var(ret * scale, ddof=1)) > 0
        fits.append(EgarchFit(n, scale, None, None, None, None, None, None if n < min_rows else False))
        if usable:
            scaled[number] = ret * scale
    order = sorted(scaled, key=lambda number: -len(scaled[number]))
    for number, (theta, loss, ended) in zip(order, _egarch_optima([scaled[k] for k in order]) if order else []):
        if np.isfinite(loss):
            mu, long_run, alpha, beta = *map(float, theta[:3]), math.tanh(theta[3])
            omega = long_run * (1.0 - beta)
            fits[number] = EgarchFit(
                fits[number].n, fits[number].scale, mu, omega, alpha, beta, -float(loss), bool(ended)
            )
    return fits


def fit_egarch(ret: np.ndarray, min_rows: int = 10) -> EgarchFit:
    """The fit of one series, see :func:`fit_egarch_together`."""
    return fit_egarch_together([ret], min_rows)[0]


# --- DCC ---------------------------------------------------------------------------

def dcc_q(z: np.ndarray, a: float, b: float, qbar: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``Qbar`` and the ``T x N x N`` sequence of ``Q[t]`` (``Q[0] = Qbar``).

    ``Qbar`` defaults to the sample second moment ``(1/T) sum z z'``.
    """
    t_len = z.shape[0]
    if qbar is None:
        qbar = z.T @ z / t_len
    outer = np.einsum("ti,tj->tij", z, z)
    inputs = np.empty_like(outer)
    inputs[1:] = (1.0 - a - b) * qbar + a * outer[:-1]
    return qbar, linear_scan(qbar, inputs, b)


def unit_diagonal(q: np.ndarray) -> np.ndarray:
    """Scale covariance-like matrices (..., N, N) to a unit diagonal."""
    d = np.sqrt(np.einsum("...ii->...i", q))
    return q / (d[..., :, None] * d[..., None, :])


class DccLikelihood:
    """``-0.5 * sum_t (ln det R[t] + z' R[t]^-1 z - z' z)`` of one panel at any ``a`` and ``b``.

    Days lie on the last axis and a Cholesky decomposition runs over all of them together.
    """

    def __init__(self, z: np.ndarray):
        self.z = np.ascontiguousarray(z.T)
        self.size, self.days = self.z.shape
        self.row, self.col = np.tril_indices(self.size)
        self.outer = self.z[self.row] * self.z[self.col]
        self.qbar = self.outer.mean(axis=1, keepdims=True)
        self.squares = float(np.sum(self.z * self.z))

    def __call__(self, a: float, b: float) -> float:
        inputs = np.empty_like(self.outer)
        inputs[:, :1] = self.qbar
        inputs[:, 1:] = (1.0 - a - b) * self.qbar + a * self.outer[:, :-1]
        # Q[t] with the rescaled z as one more row, whose factor is L^-1 z.
        factor = np.zeros((self.size + 1, self.size, self.days))
        factor[self.row, self.col] = scan_rows(inputs, b)
        variance = factor[range(self.size), range(self.size)]
        with np.errstate(all="ignore"):
            factor[-1] = self.z * np.sqrt(variance)
            pivots = np.empty_like(variance)
            for j in range(self.size):
                if j:
                    factor[j:, j] -= np.einsum("ikt,kt->it", factor[j:, :j], factor[j, :j])
                pivots[j] = factor[j, j]
                factor[j:, j] /= np.sqrt(pivots[j])
            if not np.all(pivots > 0):
                return -np.inf
            return float(-0.5 * (np.sum(np.log(pivots / variance)) + np.sum(factor[-1] ** 2) - self.squares))


def dcc_loglik(z: np.ndarray, a: float, b: float) -> float:
    """The correlation part of the log-likelihood at ``a`` and ``b``, see :class:`DccLikelihood`."""
    return DccLikelihood(z)(a, b)


def _dcc_params(theta: np.ndarray) -> tuple[float, float]:
    ea, eb = math.exp(min(theta[0], 700.0)), math.exp(min(theta[1], 700.0))
    denom = 1.0 + ea + eb
    return ea / denom, eb / denom


@dataclass
class DccFit:
    a: float | None
    b: float | None
    loglik: float | None
    converged: bool | None


def fit_dcc(z: np.ndarray) -> DccFit:
    """Maximum-likelihood DCC correlation parameters with ``a, b >= 0``, ``a + b < 1``."""
    if z.shape[0] < 2 or z.shape[1] < 2:
        return DccFit(None, None, None, None)

    loglik = DccLikelihood(z)

    def negloglik(theta: np.ndarray) -> float:
        return -loglik(*_dcc_params(theta))

    def with_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
        value, width = negloglik(theta), 1e-6
        return value, np.array([negloglik(theta + width * axis) - value for axis in np.eye(2)]) / width

    grid, persistent = [], []
    for a in DCC_A_GRID:
        for b in DCC_B_GRID:
            rest = 1.0 - a - b
            if rest > 0.005:
                grid.append(np.array([math.log(a / rest), math.log(b / rest)]))
                persistent.append(a + b >= 0.95)
    starts = best_starts(negloglik, grid, 2, persistent)
    theta, value, ok = min((descend(with_gradient, x0, ftol=1e-6) for x0 in starts), key=lambda found: found[1])
    a, b = _dcc_params(theta)
    return DccFit(a, b, -value, ok)


def dcc_forecast_corr(qbar: np.ndarray, q_next: np.ndarray, a: float, b: float,
                      horizon: int) -> list[np.ndarray]:
    """``R[T+1..T+horizon]`` by the Engle and Sheppard (2001) approximation."""
    rbar = unit_diagonal(qbar)
    r1 = unit_diagonal(q_next)
    out = [r1]
    for k in range(2, horizon + 1):
        w = (a + b) ** (k - 1)
        out.append((1.0 - w) * rbar + w * r1)
    return out
