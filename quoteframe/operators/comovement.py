"""Symbols that move alike: correlated returns, and past courses like the latest one.

Both compare every symbol with every other. Symbols are dealt into blocks of bounded
size, and each pair of blocks is one group: it holds the series of two blocks as
matrices, compares them by matrix products, and passes on only the best partners
of each symbol. No task sees all pairs, and no row is made per pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteframe.functions.shipping import ship_package
from quoteframe.operators.indicators import symbol_window

BLOCK_SYMBOLS = 500
PARTNERS = 10
DIGITS = 9
# Below this share of its mean square, a variance from sums is computed anew from the values.
_DOUBTFUL = 1e-8


def _closes(prices: DataFrame) -> DataFrame:
    return prices.select("symbol", "date", "close").where("close > 0").dropDuplicates()


def _series(rows: DataFrame, value: str) -> DataFrame:
    """Per symbol, its days and values in date order; a symbol has one bar per trading day at most."""
    both = rows.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col(value).alias("v")))).alias("s"))
    return both.select("symbol", F.col("s.day").alias("days"), F.col("s.v").alias("series"))


def _block_count(rows: DataFrame, block_symbols: int) -> int:
    return rows.select("symbol").distinct().count() // block_symbols + 1


def _block(blocks: int):
    return F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")


def _best(found: DataFrame, score: str, partners: int) -> DataFrame:
    """The ``partners`` best peers per symbol, ranked by ``score``, ties by peer."""
    order = Window.partitionBy("symbol").orderBy(F.col(score).desc(), "peer")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners)


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and number of shared days of all columns of ``left`` with all of ``right`` (NaN: no value).

    The correlation is NaN where either side is constant on the shared days.
    """
    masks = [(~np.isnan(m)).astype(float) for m in (left, right)]
    # Moved to their medians, the sums lose no digits to a large common part.
    x, y = (np.nan_to_num(m - np.nanmedian(m, axis=0)) for m in (left, right))
    n = masks[0].T @ masks[1]
    sx, sy = x.T @ masks[1], masks[0].T @ y
    squares = n * ((x * x).T @ masks[1]), n * (masks[0].T @ (y * y))
    var = squares[0] - sx * sx, squares[1] - sy * sy
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (n * (x.T @ y) - sx * sy) / np.sqrt(var[0] * var[1])
    for i, j in zip(*np.nonzero((var[0] <= _DOUBTFUL * squares[0]) | (var[1] <= _DOUBTFUL * squares[1]))):
        shared = ~np.isnan(left[:, i]) & ~np.isnan(right[:, j])
        a, b = left[shared, i], right[shared, j]
        r[i, j] = np.nan
        if len(a) and np.ptp(a) and np.ptp(b):
            a, b = a - a.mean(), b - b.mean()
            r[i, j] = (a @ b) / np.sqrt((a @ a) * (b @ b))
    return np.clip(r, -1, 1), n.astype(np.int64)


def correlated_symbols(prices: DataFrame, min_dates: int = 20, partners: int = PARTNERS, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Per symbol, the ``partners`` others whose daily returns correlate most with its own.

    A return is a close over the symbol's previous one, minus 1; closes that are null or
    not above 0 are left out first. Pairs count over the dates on which both have a
    return, if there are at least ``min_dates`` of them and neither side is constant there.
    """
    ship_package(prices.sparkSession)
    moves = _closes(prices).withColumn("move", F.col("close") / F.lag("close").over(symbol_window()) - 1).where("move IS NOT NULL")
    blocks = _block_count(prices, block_symbols)
    series = _series(moves, "move").withColumn("block", _block(blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = series.withColumn("other", other).select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("symbol", ignore_index=True)
        days = np.unique(np.concatenate(group["days"].to_list()))
        values = np.full((len(days), len(group)), np.nan)
        for i, (d, v) in enumerate(zip(group["days"], group["series"])):
            values[np.searchsorted(days, d), i] = v
        sides = [np.flatnonzero(group["block"] == b) for b in key]
        r, n = correlations(values[:, sides[0]], values[:, sides[1]])
        r = np.where((n >= min_dates) & (sides[0][:, None] != sides[1]), np.round(r, DIGITS), np.nan)
        symbols, out = group["symbol"].to_numpy(), []
        views = [(sides[0], sides[1], r, n)] + ([(sides[1], sides[0], r.T, n.T)] if key[0] != key[1] else [])
        for own, peers, score, shared in views:
            best = np.argsort(-score, axis=1, kind="stable")[:, :partners]  # peers lie in order, NaN sorts last
            row = np.repeat(np.arange(len(own)), best.shape[1])
            at = row, best.ravel()
            found = pd.DataFrame({"symbol": symbols[own[row]], "peer": symbols[peers[at[1]]], "correlation": score[at], "n_dates": shared[at]})
            out.append(found.dropna(subset="correlation"))
        return pd.concat(out)

    found = paired.groupBy("low", "high").applyInPandas(compare, "symbol string, peer string, correlation double, n_dates long")
    return _best(found, "correlation", partners).select("symbol", "peer", "rank", "correlation", "n_dates")


def _shapes(courses: np.ndarray) -> np.ndarray:
    """Rows moved to mean 0 and length 1, so that their products are correlations; NaN where all values are equal."""
    centred = courses - courses.mean(axis=1, keepdims=True)
    size = np.where(np.ptp(courses, axis=1) > 0, np.sqrt((centred**2).sum(axis=1)), np.nan)
    return centred / size[:, None]


def similar_price_courses(prices: DataFrame, length: int = 60, later: int = 7, partners: int = PARTNERS, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Per symbol, the past courses of ``length`` bars of other symbols most like its latest one, and what followed.

    Likeness is the correlation of closes by position. Of one peer, only its most
    similar course counts (of equal ones the later), and only courses that have
    ``later`` bars after them.
    """
    ship_package(prices.sparkSession)
    blocks = _block_count(prices, block_symbols)
    series = _series(_closes(prices), "close").where(F.size("series") >= length).withColumn("block", _block(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    latest = series.select("symbol", F.lit(None).cast("array<int>").alias("days"), F.slice("series", -length, length).alias("series"), F.col("block").alias("own"), every.alias("peers"))
    past = series.where(F.size("series") >= length + later).select("symbol", "days", "series", every.alias("own"), F.col("block").alias("peers"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("symbol", ignore_index=True)
        wanted = group[group["days"].isna()]
        # Without a type, empty columns hold floats, which Arrow does not take for strings.
        out = [pd.DataFrame({"symbol": [], "peer": [], "similarity": [], "end_day": [], "later_return": []}, dtype=object)]
        if len(wanted):
            shapes, symbols = _shapes(np.stack(wanted["series"].to_list())), wanted["symbol"].to_numpy()
            for peer in group[group["days"].notna()].itertuples():
                closes = np.asarray(peer.series)
                courses = _shapes(np.lib.stride_tricks.sliding_window_view(closes[:-later], length))
                likeness = np.round(np.clip(shapes @ courses.T, -1, 1), DIGITS)
                likeness = np.where(np.isnan(likeness), -np.inf, likeness)[:, ::-1]
                end = len(closes) - later - 1 - likeness.argmax(axis=1)
                out.append(pd.DataFrame({"symbol": symbols, "peer": peer.symbol, "similarity": likeness.max(axis=1), "end_day": np.asarray(peer.days)[end], "later_return": closes[end + later] / closes[end] - 1}))
        found = pd.concat(out)
        found = found[(found["symbol"] != found["peer"]) & np.isfinite(found["similarity"].astype(float))]
        return found.sort_values(["similarity", "peer"], ascending=[False, True]).groupby("symbol").head(partners)

    found = latest.unionByName(past).groupBy("own", "peers").applyInPandas(compare, "symbol string, peer string, similarity double, end_day int, later_return double")
    return _best(found, "similarity", partners).select("symbol", "peer", "rank", "similarity", F.date_from_unix_date("end_day").alias("peer_end"), "later_return")
