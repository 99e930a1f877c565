"""Forecast intervals of ARIMA(p,1,0), also for series with missing closes.

The moves between neighbouring records are a stationary AR(p); a known close after a
gap shows only the sum of the moves since the last known one. So all known closes
given the first, and the closes to come, are sums of normal moves: their joint
covariance follows from the model's autocovariances, and gives the exact density
and the forecasts with their errors. Series hold at most 60 records, so these
matrices stay small.

Series without gaps take their coefficients from :mod:`arima`, whose likelihood is
the same there.
"""

from __future__ import annotations

import numpy as np

from quoteframe.functions import arima

# Standard deviations on either side of a 95% interval.
WIDTH_95 = 1.959964
_STEP = 1e-4
_MAX_STEPS = 60
# tanh(5) is 0.9999; closer to 1, covariances lose their digits.
_FURTHEST = 5.0


def autocovariances(r: np.ndarray, n: int) -> np.ndarray:
    """Autocovariances (B, n) of AR models with innovation variance 1, from partial autocorrelations (B, p)."""
    phi, p = arima.pacf_to_ar(r), r.shape[1]
    left = np.prod(1 - r**2, axis=1)
    out = np.zeros((len(r), max(n, p + 1)))
    out[:, 0] = 1 / left
    error = out[:, 0].copy()
    for k in range(1, p + 1):
        shorter = arima.pacf_to_ar(r[:, : k - 1])
        out[:, k] = r[:, k - 1] * error + (shorter * out[:, k - 1 : 0 : -1]).sum(axis=1)
        error *= 1 - r[:, k - 1] ** 2
    for k in range(p + 1, n):
        out[:, k] = (phi * out[:, k - 1 : k - p - 1 : -1]).sum(axis=1)
    return out[:, :n]


def _sums(known: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Which moves make up the step from each known close to the next, and from the last one to each forecast."""
    places = np.flatnonzero(known)
    moves = np.arange(1, len(known) + horizon)
    between = (moves > places[:-1, None]) & (moves <= places[1:, None])
    ahead = (moves > places[-1]) & (moves <= (len(known) - 1 + np.arange(1, horizon + 1))[:, None])
    return between.astype(float), ahead.astype(float)


def _covariances(r: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    n = rows.shape[1]
    lags = np.abs(np.subtract.outer(np.arange(n), np.arange(n)))
    return rows @ autocovariances(r, n)[:, lags] @ columns.T


def _least(r: np.ndarray, steps: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """-2 log density of the known steps, up to a constant, at its best innovation variance, which comes second."""
    try:
        factor = np.linalg.cholesky(_covariances(r, between, between))
    except np.linalg.LinAlgError:
        return np.full(len(r), np.inf), np.full(len(r), np.nan)
    white = np.linalg.solve(factor, np.broadcast_to(steps[:, None], (len(r), len(steps), 1)))[..., 0]
    sigma2 = (white**2).mean(axis=1)
    return len(steps) * np.log(sigma2) + 2 * np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(axis=1), sigma2


def fit_with_gaps(steps: np.ndarray, between: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Partial autocorrelations at the greatest density, by Newton's method from ``start``.

    They are searched as tanh(u), so every point is stationary. All points that a step
    needs are evaluated together.
    """
    u, p = np.arctanh(np.clip(start, -0.98, 0.98)), len(start)
    unit = np.eye(p) * _STEP
    upper = np.triu_indices(p, 1)
    at = lambda points: _least(np.tanh(points), steps, between)[0]
    value = at(u[None])[0]
    for _ in range(_MAX_STEPS):
        found = at(np.concatenate([u + unit, u - unit, u + unit[upper[0]] + unit[upper[1]]]))
        ahead, behind, both = found[:p], found[p : 2 * p], found[2 * p :]
        slope = (ahead - behind) / (2 * _STEP)
        bend = np.diag((ahead + behind - 2 * value) / _STEP**2)
        bend[upper] = (both - ahead[upper[0]] - ahead[upper[1]] + value) / _STEP**2
        bend = np.triu(bend) + np.triu(bend, 1).T
        if not np.isfinite(bend).all():
            break
        # Where the density bends the other way, go downhill all the same.
        size, axes = np.linalg.eigh(bend)
        move = -axes @ ((axes.T @ slope) / np.maximum(np.abs(size), 1e-3))
        move /= max(1.0, np.abs(move).max())
        tries = np.clip(u + move * 0.5 ** np.arange(12)[:, None], -_FURTHEST, _FURTHEST)
        values = at(tries)
        best = int(np.argmin(values))
        if not values[best] < value:
            break
        settled = np.abs(tries[best] - u).max() < 1e-9
        u, value = tries[best], values[best]
        if settled:
            break
    return np.tanh(u)


def _ar_to_pacf(phi: np.ndarray) -> np.ndarray:
    """The inverse of :func:`arima.pacf_to_ar` for one model."""
    out = []
    while len(phi):
        last = phi[-1]
        out.append(last)
        phi = (phi[:-1] + last * phi[-2::-1]) / (1 - last**2) if len(phi) > 1 else phi[:0]
    return np.array(out[::-1])


def _usable(closes: np.ndarray) -> np.ndarray | None:
    """The series from its first known close on, if it can be forecast."""
    known = ~np.isnan(closes)
    if known.sum() < arima.MIN_OBS:
        return None
    with np.errstate(over="ignore"):
        return closes[np.argmax(known) :] if np.isfinite(np.diff(closes[known])).all() else None


def _forecast(closes: np.ndarray, start: np.ndarray | None, horizon: int, p: int) -> np.ndarray | None:
    known = ~np.isnan(closes)
    values = closes[known]
    if np.all(values == values[0]):
        return np.full((horizon, 3), values[0])
    if start is None and known.all():
        return None
    scale = np.abs(np.diff(values)).max()
    steps = np.diff(values) / scale
    between, ahead = _sums(known, horizon)
    r = start
    if not known.all():
        starts = [np.zeros(p)] if start is None else [start, np.zeros(p)]
        fits = np.stack([fit_with_gaps(steps, between, s) for s in starts])
        r = fits[np.argmin(_least(fits, steps, between)[0])]
    sigma2 = _least(r[None], steps, between)[1][0]
    across = _covariances(r[None], ahead, between)[0]
    weights = np.linalg.solve(_covariances(r[None], between, between)[0], across.T).T
    error = sigma2 * np.diag(_covariances(r[None], ahead, ahead)[0] - weights @ across.T)
    middle, width = values[-1] + scale * (weights @ steps), WIDTH_95 * scale * np.sqrt(np.maximum(error, 0))
    return np.stack([middle, middle - width, middle + width], axis=1)


def _forecast_complete(closes: list[np.ndarray], phi: np.ndarray, sigma2: np.ndarray, horizon: int) -> np.ndarray:
    """Forecasts and bounds (B, horizon, 3) of series without gaps, all at once.

    With every move known, the model's own recursion gives the expected moves, and its
    response to one innovation gives how errors add up.
    """
    p = phi.shape[1]
    moves = np.stack([np.diff(c[-p - 1 :])[::-1] for c in closes])
    response = np.zeros((len(closes), p))
    response[:, 0] = 1
    close, reach, spread = np.array([c[-1] for c in closes]), np.ones(len(closes)), np.zeros(len(closes))
    out = np.empty((len(closes), horizon, 3))
    for k in range(horizon):
        move, answer = (phi * moves).sum(axis=1), (phi * response).sum(axis=1)
        close, spread = close + move, spread + reach**2
        width = WIDTH_95 * np.sqrt(sigma2 * spread)
        out[:, k] = np.stack([close, close - width, close + width], axis=1)
        moves, response = np.column_stack([move, moves[:, :-1]]), np.column_stack([answer, response[:, :-1]])
        reach = reach + answer
    return out


def forecast_intervals(series: list[np.ndarray], horizon: int = arima.HORIZON, p: int = arima.AR_ORDER) -> list[np.ndarray | None]:
    """Per close series, forecast, lower and upper bound (horizon, 3) after its last record.

    NaN marks a missing close; records before the first known one don't count. None
    with fewer than 12 known closes or without a fit. Equal closes are forecast as
    that close, without a width.
    """
    series = [_usable(s) for s in series]
    # Without gaps this is the fit. Gaps are filled in evenly first: that is where their search starts.
    filled = [s if s is None else np.interp(np.arange(len(s)), np.flatnonzero(~np.isnan(s)), s[~np.isnan(s)]) for s in series]
    _, phi, sigma2, status = arima.fit_closes([np.zeros(0) if s is None else s for s in filled], p)
    found: list[np.ndarray | None] = [None] * len(series)
    # A variance beyond the range of doubles is left to the search, which works on scaled moves.
    complete = [i for i, s in enumerate(series) if status[i] == "ok" and 0 < sigma2[i] < np.inf and not np.isnan(s).any()]
    if complete:
        for i, rows in zip(complete, _forecast_complete([series[i] for i in complete], phi[complete], sigma2[complete], horizon)):
            found[i] = rows
    for i, s in enumerate(series):
        if s is not None and found[i] is None:
            found[i] = _forecast(s, _ar_to_pacf(phi[i]) if status[i] == "ok" else None, horizon, p)
    return found
