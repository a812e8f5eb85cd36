"""ARIMA kernel run inside grouped pandas functions.

Spark distributes the series; this module only fits the short weekly series (a few
hundred points each) of one batch with NumPy, each candidate order to all of them at once:

* ``d`` is chosen by repeated KPSS level-stationarity tests (Kwiatkowski,
  Phillips, Schmidt and Shin, 1992), as in Hyndman and Khandakar (2008).
* Each ``(p, q)`` candidate starts from Hannan-Rissanen (1982) least squares
  and is refined by Gauss-Newton on the conditional sum of squares. Fits that
  are non-stationary or non-invertible are rejected. All candidates of one
  series are scored on the same observations.
* ``variance = SSE / m``, ``log_likelihood = -m/2 (ln(2 pi variance) + 1)`` and
  ``AIC = -2 log_likelihood + 2k``, with k counting coefficients, any
  constant and the variance.
* Forecasts follow the ARMA recursion; interval widths come from the
  psi-weights of the integrated model (Box and Jenkins, 1970).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# 5% critical value of the KPSS level-stationarity statistic.
KPSS_CRITICAL_5PCT = 0.463
VARIANCE_FLOOR = 1e-10
MAX_DIFFERENCES = 2
# Shares of a Gauss-Newton step, tried in this order; those of one group are tried at once.
STEP_SHARES = [0.5 ** np.arange(low, high) for low, high in ((0, 1), (1, 2), (2, 4), (4, 8))]
# Two-sided 95% normal quantile.
Z_95 = 1.959963984540054


@dataclass
class Fit:
    p: int
    d: int
    q: int
    has_drift: bool
    constant: float
    ar: list[float]
    ma: list[float]
    variance: float
    log_likelihood: float
    aic: float
    n_used: int
    tail_y: list[float] = field(default_factory=list)
    tail_w: list[float] = field(default_factory=list)
    resid_tail: list[float] = field(default_factory=list)


class Candidate(NamedTuple):
    """What is kept of a fitted candidate order until the best one is known."""

    aic: float
    coefficients: list[float]
    sse: float
    resid_tail: list[float]


def score(sse: float, m: int, k: int) -> tuple[float, float, float]:
    """(variance, log-likelihood, AIC) of a fit with ``k`` coefficients on ``m`` residuals."""
    variance = sse / m
    floored = max(variance, VARIANCE_FLOOR)
    loglik = -m / 2.0 * (math.log(2.0 * math.pi * floored) + 1.0)
    return variance, loglik, -2.0 * loglik + 2.0 * (k + 1)


def kpss_statistic(y: np.ndarray) -> float:
    """KPSS statistic for level stationarity with a Bartlett long-run variance."""
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(4 * (n / 100.0) ** 0.25)
    lrv = float(e @ e) / n
    for k in range(1, min(lags, n - 1) + 1):
        lrv += 2.0 * (1.0 - k / (lags + 1.0)) * float(e[k:] @ e[:-k]) / n
    if lrv <= 1e-12:
        return 0.0
    return float(s @ s) / (n * n) / lrv


def choose_d(y: np.ndarray, max_d: int = MAX_DIFFERENCES) -> int:
    d = 0
    w = y
    while d < max_d and len(w) > 8 and kpss_statistic(w) > KPSS_CRITICAL_5PCT:
        w = np.diff(w)
        d += 1
    return d


def _stationary(coefs: np.ndarray) -> np.ndarray:
    """For each row c, whether 1 - c1 z - ... - cp z^p has every root outside the unit circle.

    The order is reduced one by one (Levinson's recursion backwards); the last
    coefficient of every order on the way must be smaller than one.
    """
    c = coefs / (1.0 - 1e-6) ** np.arange(1, coefs.shape[1] + 1)
    inside = np.isfinite(c).all(axis=1)
    c = np.where(inside[:, None], c, 0.0)
    while c.shape[1]:
        last = c[:, -1:]
        inside &= np.abs(last[:, 0]) < 1.0
        last = np.where(inside[:, None], last, 0.0)
        c = np.where(inside[:, None], (c[:, :-1] + last * c[:, -2::-1]) / (1.0 - last * last), 0.0) if c.shape[1] > 1 else c[:, :0]
    return inside


def _invertible(coefs: np.ndarray) -> np.ndarray:
    return _stationary(-coefs)


def _lag_matrix(w: np.ndarray, lags: int, start: int) -> np.ndarray:
    """Columns w[t-1], ..., w[t-lags] for t = start .. len(w) - 1."""
    n = len(w)
    return np.column_stack([w[start - i : n - i] for i in range(1, lags + 1)]) if lags else np.empty((n - start, 0))


def _innovations(w: np.ndarray, order: int) -> np.ndarray:
    """Residuals of a long autoregression, zero for the first ``order`` weeks."""
    x = np.hstack([np.ones((len(w) - order, 1)), _lag_matrix(w, order, order)])
    out = np.zeros(len(w))
    out[order:] = w[order:] - x @ np.linalg.lstsq(x, w[order:], rcond=None)[0]
    return out


def ma_filter(u: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """e[t] = u[t] - theta_1 e[t-1] - ... - theta_q e[t-q], with e = 0 before the start.

    ``u`` has the axes series, column and week, ``theta`` one row per series. Weeks
    come first while filtering, so each week is one step over all series at once.
    """
    (series, columns, weeks), q = u.shape, theta.shape[1]
    e = np.zeros((weeks + q, columns * series))
    e[q:] = u.transpose(2, 1, 0).reshape(weeks, -1)
    lags = list(enumerate(np.tile(-theta.T[::-1], columns)))
    part, rows = np.empty(columns * series), list(e)
    for week in range(weeks):
        now = rows[week + q]
        for lag, factor in lags:
            np.multiply(factor, rows[week + lag], part)
            np.add(now, part, now)
    return np.ascontiguousarray(e[q:].reshape(weeks, columns, series).transpose(2, 1, 0))


def _slopes(x: np.ndarray, r: np.ndarray, theta: np.ndarray, first: np.ndarray, p: int) -> np.ndarray:
    """Derivatives of the residuals ``r``, with changed sign: the inputs passed through the MA filter.

    ``x`` holds a constant, if any, and ``p`` lags of a series that starts in week
    ``first``. The filtered lag i + 1 is the filtered lag i one week later, plus the
    response to the value that enters in the first week. So one lag, the
    response and the residuals are filtered, whatever the order.
    """
    fixed, q, rows = x.shape[1], theta.shape[1], np.arange(len(x))
    if not q:
        return x
    pulse = np.zeros_like(r)
    pulse[rows, first] = 1.0
    filtered = ma_filter(np.stack([r, pulse, x[:, fixed - p]] if p else [r, pulse][: 1 + fixed], axis=1), theta)
    out = np.zeros((len(x), fixed + q, x.shape[2]))
    if fixed > p:
        np.cumsum(filtered[:, 1], axis=1, out=out[:, 0])
    if p:
        out[:, fixed - p] = filtered[:, 2]
    for i in range(fixed - p + 1, fixed):
        np.multiply(filtered[:, 1], x[rows, i, first][:, None], out=out[:, i])
        out[:, i, 1:] += out[:, i - 1, :-1]
    for i in range(1, q + 1):
        out[:, fixed + i - 1, i:] = filtered[:, 0, :-i]
    return out


def _fit_together(ws: list[np.ndarray], noise: list[np.ndarray], settled: list[int], p: int, q: int, with_constant: bool, start: int):
    """Fit ARMA(p, q) to each of ``ws`` by conditional least squares, all at once.

    Starts from least squares on lagged values and, from week ``settled`` on, on
    lagged innovations ``noise``; then Gauss-Newton, where a step that
    gains nothing is halved up to seven times. Series end in
    the last column, and shorter ones are padded with zeros in front, which
    leaves their residuals as they are. Returns coefficients (constant, AR, MA),
    residuals and their sum of squares. Trial steps into a non-invertible region
    overflow and fail the decrease test, so they raise no floating-point warnings.
    """
    w = _table(ws, right=True)
    length, weeks = np.array([len(one) for one in ws]), w.shape[1] - start
    since = lambda week: np.arange(weeks) >= (weeks - length + week)[:, None]
    used = since(start)
    target = np.where(used, w[:, start:], 0.0)
    inputs = [np.ones_like(target)] if with_constant else []
    inputs += [w[:, start - i : w.shape[1] - i] for i in range(1, p + 1)]
    x = np.stack(inputs, axis=1) * used[:, None] if inputs else np.zeros((len(ws), 0, weeks))
    columns, fixed = x, x.shape[1]
    if q:
        e = np.hstack([np.zeros((len(ws), q)), _table(noise, right=True)])
        lagged = np.stack([e[:, q + start - i : e.shape[1] - i] for i in range(1, q + 1)], axis=1)
        columns = np.concatenate([x, lagged], axis=1) * since(np.array(settled))[:, None]
    moments = columns @ target[:, :, None]
    beta = (np.linalg.pinv(columns @ columns.transpose(0, 2, 1), rcond=1e-13, hermitian=True) @ moments)[:, :, 0]
    beta[~_invertible(beta[:, fixed:]), fixed:] = 0.0
    first = weeks - length + start

    def residuals(rows: np.ndarray, b: np.ndarray) -> np.ndarray:
        u = target[rows] - (b[:, None, :fixed] @ x[rows])[:, 0]
        return ma_filter(u[:, None], b[:, fixed:])[:, 0] if q else u

    with np.errstate(over="ignore", invalid="ignore"):
        active = np.arange(len(ws))
        r = residuals(active, beta)
        sse = np.sum(r * r, axis=1)
        for _ in range(12 if beta.shape[1] else 0):
            slopes = _slopes(x[active], r[active], beta[active, fixed:], first[active], p)
            normal = slopes @ slopes.transpose(0, 2, 1)
            ridge = 1e-10 * np.trace(normal, axis1=1, axis2=2) + 1e-30
            slope = slopes @ r[active, :, None]
            step = np.linalg.solve(normal + ridge[:, None, None] * np.eye(normal.shape[1]), slope)[:, :, 0]
            # No trials where the step promises to gain next to nothing.
            gain = np.sum(step * slope[:, :, 0], axis=1)
            moving, left = np.zeros(len(active), bool), np.flatnonzero(gain > 1e-9 * sse[active])
            for shares in STEP_SHARES:
                if not len(left):
                    break
                rows = np.repeat(active[left], len(shares))
                trial = beta[rows] + (step[left, None] * shares[:, None]).reshape(len(rows), -1)
                trial_r = residuals(rows, trial)
                trial_sse = np.sum(trial_r * trial_r, axis=1)
                better = (trial_sse < sse[rows]).reshape(len(left), -1)
                hit = better.any(axis=1)
                at = (np.arange(len(left)) * len(shares) + better.argmax(axis=1))[hit]
                won = rows[at]
                moving[left[hit]] = (sse[won] - trial_sse[at]) > 1e-7 * np.maximum(sse[won], 1e-12)
                beta[won], r[won], sse[won] = trial[at], trial_r[at], trial_sse[at]
                left = left[~hit]
            active = active[moving]
            if not len(active):
                break
    return beta, r, sse


def _orders(min_order: int, max_order: int):
    for total in range(min_order, max_order + 1):
        for p in range(total, -1, -1):
            yield p, total - p


def fit_many(
    series: Sequence[np.ndarray],
    min_order: int = 0,
    max_order: int = 2,
    order: tuple[int, int, int] | None = None,
    drift: bool | None = None,
    caches: Sequence[dict] | None = None,
) -> list[Fit | ValueError]:
    """Fit ARIMA to each series: the given ``order``, or the lowest-AIC order searched.

    The search bound applies to ``p + q``. With ``d = 0`` a mean is always
    fitted; with ``d = 1`` both drift and no drift are tried unless ``drift``
    pins it; with ``d = 2`` no constant is fitted. ``caches``, one per series, may
    be shared by several searches over the same series: candidates fitted on
    the same observations are then fitted once. A series that cannot be fitted
    has the error in its place.
    """
    candidates = list(_orders(min_order, max_order)) if order is None else [(order[0], order[2])]
    if not candidates:
        return [ValueError(f"no ARIMA order with {min_order} <= p + q <= {max_order}") for _ in series]
    start = max(p for p, _ in candidates)
    out: list[Fit | ValueError] = [ValueError("no candidate order could be fitted") for _ in series]
    best: dict[int, tuple[Candidate, tuple]] = {}
    alike: dict[int, list[tuple[int, np.ndarray, np.ndarray, dict]]] = {}
    for i, (y, cache) in enumerate(zip(series, caches or [{} for _ in series])):
        y = np.asarray(y, dtype=float)
        if not np.all(np.isfinite(y)):
            out[i] = ValueError("series has values that are not finite")
            continue
        if order is None and "d" not in cache:
            cache["d"] = choose_d(y)
        d = cache["d"] if order is None else order[1]
        if len(y) - d < 3:
            out[i] = ValueError(f"series too short to fit: {len(y)} points")
            continue
        alike.setdefault(d, []).append((i, y, np.diff(y, d), cache))
    for d, members in alike.items():
        if d == 0:
            constants = [True]
        elif drift is not None:
            constants = [bool(drift)]
        else:
            constants = [True, False] if d == 1 else [False]
        for p, q in candidates:
            for with_constant in constants:
                key = (d, p, q, with_constant, start)
                _fit_missing([member[1:] for member in members if key not in member[3]], key)
                for i, _, _, cache in members:
                    found = cache[key]
                    if found is not None and (i not in best or found.aic < best[i][0].aic - 1e-9):
                        best[i] = found, key
        for i, y, w, _ in members:
            if i in best:
                out[i] = _as_fit(y, w, *best[i])
    return out


def fit_series(y: np.ndarray, *bounds: int, cache: dict | None = None, **options) -> Fit:
    """``fit_many`` for a single series; raises its error."""
    (fit,) = fit_many([y], *bounds, caches=None if cache is None else [cache], **options)
    if isinstance(fit, ValueError):
        raise fit
    return fit


def _fit_missing(members: list[tuple[np.ndarray, np.ndarray, dict]], key: tuple[int, int, int, bool, int]) -> None:
    """Fit one candidate to all (y, differenced y, cache) and keep each ``Candidate``, or None, in the cache."""
    d, p, q, with_constant, start = key
    k = p + q + with_constant
    ready, noise, settled = [], [], []
    for y, w, cache in members:
        cache[key] = None
        n = len(w)
        # Hannan-Rissanen: a long autoregression estimates the innovations.
        long_order = max(p + q + 1, min(int(round(math.log(n) ** 2)), n // 4, 20))
        if n - start <= k + 1 or (q and n - long_order <= long_order + 2):
            continue
        ready.append((y, w, cache))
        if q:
            if (known := ("innovations", d, long_order)) not in cache:
                cache[known] = _innovations(w, long_order)
            noise.append(cache[known])
            from_week = max(start, long_order + q)
            settled.append(from_week if n - from_week > k + 1 else start)
    if not ready:
        return
    beta, resid, sse = _fit_together([w for _, w, _ in ready], noise, settled, p, q, with_constant, start)
    ar, ma = beta[:, with_constant : with_constant + p], beta[:, with_constant + p :]
    usable = np.isfinite(sse) & _stationary(ar) & _invertible(ma)
    tails = resid[:, resid.shape[1] - q :].tolist()
    for (_, w, cache), good, b, total, tail in zip(ready, usable.tolist(), beta.tolist(), sse.tolist(), tails):
        if good:
            cache[key] = Candidate(score(total, len(w) - start, k)[2], b, total, tail)


def _as_fit(y: np.ndarray, w: np.ndarray, found: Candidate, key: tuple[int, int, int, bool, int]) -> Fit:
    """The fit that ``_fit_missing`` found for the candidate ``key``."""
    (d, p, q, with_constant, start), b = key, found.coefficients
    variance, loglik, aic = score(found.sse, len(w) - start, p + q + with_constant)
    return Fit(
        p=p,
        d=d,
        q=q,
        has_drift=bool(with_constant and d >= 1),
        constant=b[0] if with_constant else 0.0,
        ar=b[with_constant : with_constant + p],
        ma=b[with_constant + p :],
        variance=variance,
        log_likelihood=loglik,
        aic=aic,
        n_used=len(w) - start,
        tail_y=y[len(y) - d :].tolist(),
        tail_w=w[len(w) - p :].tolist(),
        resid_tail=found.resid_tail,
    )


def _table(lists, right: bool = False) -> np.ndarray:
    """Lists of numbers as rows of one array, padded with zeros behind, or in front if ``right``; None is empty."""
    lists = [() if values is None else values for values in lists]
    width = max(map(len, lists), default=0)
    out = np.zeros((len(lists), width))
    for row, values in zip(out, lists):
        if len(values):
            row[width - len(values) if right else 0 :][: len(values)] = values
    return out


def psi_weights(ar: np.ndarray, ma: np.ndarray, d: np.ndarray, steps: int) -> np.ndarray:
    """psi-weights for lags 0 to ``steps - 1``, one row per model."""
    poly = np.hstack([np.ones((len(d), 1)), -ar, np.zeros((len(d), 2))])
    for times in (1, 2):
        lagged = np.hstack([np.zeros((len(d), 1)), poly[:, :-1]])
        poly = np.where((d >= times)[:, None], poly - lagged, poly)
    psi = np.zeros((len(d), steps))
    psi[:, 0] = 1.0
    for j in range(1, steps):
        reach = min(j, poly.shape[1] - 1)
        psi[:, j] = -np.sum(poly[:, 1 : reach + 1] * psi[:, j - reach : j][:, ::-1], axis=1)
        if j <= ma.shape[1]:
            psi[:, j] += ma[:, j - 1]
    return psi


def forecast_paths(
    d, constant, ar, ma, variance, tail_y, tail_w, resid_tail, steps: int, confidence: float = 0.95
) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and interval half-widths of many models, ``steps`` steps ahead.

    Every argument before ``steps`` has one entry per model; both results have
    one row per model and one column per step.
    """
    d, constant, variance = np.asarray(d, int), np.asarray(constant, float), np.asarray(variance, float)
    ar, ma = _table(ar), _table(ma)
    p, q = ar.shape[1], ma.shape[1]
    ahead = np.zeros((len(d), steps))
    # Values and residuals before the forecast, as many as the longest model looks back.
    past = _table(tail_w, right=True)
    w = np.hstack([np.zeros((len(d), p)), past, ahead])
    noise = np.hstack([np.zeros((len(d), q)), _table(resid_tail, right=True), ahead])
    for h in range(steps, 0, -1):
        at_w, at_e = w.shape[1] - h, noise.shape[1] - h
        recent_w, recent_e = w[:, at_w - p : at_w][:, ::-1], noise[:, at_e - q : at_e][:, ::-1]
        w[:, at_w] = constant + np.sum(ar * recent_w, axis=1) + np.sum(ma * recent_e, axis=1)
    changes = w[:, w.shape[1] - steps :]
    levels = np.hstack([np.zeros((len(d), 2)), _table(tail_y, right=True)])[:, -2:]
    slope = (levels[:, 1] - levels[:, 0])[:, None] + np.cumsum(changes, axis=1)
    once = levels[:, 1:] + np.cumsum(changes, axis=1)
    twice = levels[:, 1:] + np.cumsum(slope, axis=1)
    values = np.choose(d[:, None], [changes, once, twice])
    z = Z_95 if confidence == 0.95 else NormalDist().inv_cdf(0.5 + confidence / 2.0)
    spread = np.cumsum(psi_weights(ar, ma, d, steps) ** 2, axis=1)
    return values, z * np.sqrt(variance[:, None] * spread)
