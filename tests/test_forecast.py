import datetime as dt
import json

import numpy as np
import pytest
from quoteframe import schemas
from quoteframe.functions import intervals

EXPECTED_PHI = [-0.201292, 0.094931, -0.033538, -0.030810, 0.185315]
EXPECTED_FORECAST = [83.543845, 83.167330, 83.575000, 83.438060, 83.494601, 83.479979, 83.410548]


def lcg_closes(n=60):
    """A reproducible close series from a linear congruential generator."""
    x, cents, out = 42, 10000, []
    for _ in range(n):
        x = (1103515245 * x + 12345) % 2**31
        cents += ((x >> 16) % 401) - 200
        out.append(cents / 100)
    return out


def weekdays(n, start=dt.date(2024, 1, 1)):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def prices_df(spark, series):
    rows = []
    for symbol, closes in series.items():
        for d, c in zip(weekdays(len(closes)), closes):
            rows.append((c, c, c, c, 10, d, symbol))
    return spark.createDataFrame(rows, schemas.STOCK_PRICES)


def _payload(entries):
    return json.dumps({"Time Series (Daily)": {d: f for d, f in entries}})


def _normal_log_density(x, phi, sigma2):
    """Log-density of differences ``x`` under a stationary AR model, from its full covariance matrix."""
    weights = [1.0]
    for j in range(1, 4000):
        weights.append(sum(phi[i] * weights[j - 1 - i] for i in range(min(len(phi), j))))
    w = np.array(weights)
    cov = sigma2 * np.array([w[: len(w) - k] @ w[k:] for k in range(len(x))])[np.abs(np.subtract.outer(np.arange(len(x)), np.arange(len(x))))]
    return -0.5 * (len(x) * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + x @ np.linalg.solve(cov, x))


def _covariance(phi, n):
    """Autocovariance matrix of ``n`` values of an AR model with unit innovations, from its impulse weights."""
    weights = [1.0]
    for j in range(1, 4000):
        weights.append(sum(phi[i] * weights[j - 1 - i] for i in range(min(len(phi), j))))
    w = np.array(weights)
    return np.array([w[: len(w) - k] @ w[k:] for k in range(n)])[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]


def _gap_density(closes, phi):
    """Greatest log-density of the known closes given the first, over innovation variances, up to a constant."""
    known = np.flatnonzero(~np.isnan(closes))
    levels = np.tril(np.ones((len(closes) - 1, len(closes) - 1)))  # a close is the sum of all moves up to it
    cov = (levels @ _covariance(phi, len(closes) - 1) @ levels.T)[np.ix_(known[1:] - 1, known[1:] - 1)]
    y = closes[known[1:]] - closes[known[0]]
    return -0.5 * (len(y) * np.log(y @ np.linalg.solve(cov, y)) + np.linalg.slogdet(cov)[1])


def test_series_that_cannot_be_forecast_leave_others_alone():
    few = np.r_[np.arange(11.0), np.full(20, np.nan)]
    flat = np.r_[np.nan, np.full(12, 3.0), np.nan]
    huge = np.array([1e308, -1e308] * 10)
    closes = np.array(lcg_closes())
    found = intervals.forecast_intervals([few, flat, huge, np.zeros(0), closes])
    assert found[0] is None and found[2] is None and found[3] is None
    assert (found[1] == 3.0).all() and found[1].shape == (7, 3)
    assert found[4] == pytest.approx(intervals.forecast_intervals([closes])[0])
