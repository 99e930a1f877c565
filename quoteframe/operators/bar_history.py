"""Bars and indicators as they were known over time.

A payload only tells what the feed said when it landed. Of all fetches landed up
to an instant, the latest by fetch time decides a bar, as in the price load. So a
running maximum over the landing times gives every bar's course in one pass, with
no replay of the loads in between.

The indicator history is rebuilt from these courses. A nightly run can only change
the indicators of a changed bar and of the 14 bars after it, so a symbol's runs
recompute those and leave the rest as they are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteframe import schemas
from quoteframe.functions.shipping import ship_package
from quoteframe.operators.bars import explode_typed
from quoteframe.operators.history import HISTORY_COLUMNS, KEY
from quoteframe.operators.indicators import MA_ROWS, RSI_ROWS
from quoteframe.operators.payloads import decode_fetches

# The nightly run loads what landed before this time of day.
RUN_AT = dt.timedelta(hours=2, minutes=15)
# Indicators closer than this count as equal.
TOLERANCE = 1e-9


def bar_courses(payloads: DataFrame, known_from: Column, columns: list[str]) -> DataFrame:
    """``date, symbol, known_from, known_to`` and ``columns`` for every stretch of time in which they stay the same.

    ``known_from`` turns ``landed_at`` into the time from which a fetch counts.
    Fetches that count from the same time take effect together.
    """
    bars = explode_typed(decode_fetches(payloads), extra=("fetched_at", "landed_at"), only_accepted=True)
    order = F.struct("fetched_at", "fetch_id", *columns)
    # One candidate per key, time and task crosses the shuffle.
    news = bars.groupBy(*KEY, known_from.alias("known_from")).agg(F.max(order).alias("bar"))
    in_time = Window.partitionBy(*KEY).orderBy("known_from")
    known = news.withColumn("bar", F.max("bar").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    known = known.select(*KEY, "known_from", F.struct(*[f"bar.{c}" for c in columns]).alias("bar"))
    changed = known.withColumn("before", F.lag("bar").over(in_time)).where("before IS NULL OR before != bar")
    return changed.select(*KEY, *[f"bar.{c}" for c in columns], "known_from", F.lead("known_from").over(in_time).alias("known_to"))


def point_in_time_prices(payloads: DataFrame) -> DataFrame:
    """Every daily bar's values and from when to when they were the known ones."""
    return bar_courses(payloads, F.col("landed_at"), schemas.MEASURES)


def next_run(landed_at: Column) -> Column:
    """The first nightly run after ``landed_at``."""
    offset = F.lit(RUN_AT)
    return (landed_at - offset).cast("date").cast("timestamp_ntz") + F.lit(dt.timedelta(days=1)) + offset


def _indicators(closes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Moving average and RSI (n, 2) at positions ``rows`` of the known closes."""
    places = rows[:, None] + np.arange(-RSI_ROWS, 1)
    frame = np.where(places >= 0, closes[np.maximum(places, 0)], np.nan)
    moves = np.nan_to_num(np.diff(frame, axis=1))
    gain, loss = np.maximum(moves, 0).sum(axis=1), np.maximum(-moves, 0).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(loss == 0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss))
    return np.stack([np.nanmean(frame[:, -MA_ROWS:], axis=1), rsi], axis=1)


def replay_runs(courses: pd.DataFrame) -> pd.DataFrame:
    """One symbol's indicator versions from its bars' courses (date, close, known_from).

    A symbol has at most one bar per trading day, so what a task holds is bounded by
    the calendar.
    """
    dates, bar = np.unique(courses["date"].to_numpy(), return_inverse=True)
    order = np.argsort(courses["known_from"].to_numpy(), kind="stable")
    bar, close, time = (x[order] for x in (bar, courses["close"].to_numpy(float), courses["known_from"].to_numpy()))
    known, closes = np.zeros(len(dates), bool), np.zeros(len(dates))
    current, since = np.full((len(dates), 2), np.nan), np.full(len(dates), np.datetime64("NaT", "us"))
    done = []
    runs = np.flatnonzero(np.r_[True, time[1:] != time[:-1], True])
    for start, end in zip(runs[:-1], runs[1:]):
        now = time[start]
        known[bar[start:end]], closes[bar[start:end]] = True, close[start:end]
        held = np.flatnonzero(known)
        reach = np.unique(np.searchsorted(held, bar[start:end])[:, None] + np.arange(RSI_ROWS + 1))
        reach = reach[reach < len(held)]
        values, at = _indicators(closes[held], reach), held[reach]
        news = np.isnat(since[at]) | (np.abs(values - current[at]) > TOLERANCE).any(axis=1)
        values, at = values[news], at[news]
        ended = at[~np.isnat(since[at])]
        done.append((ended, current[ended], since[ended], np.full(len(ended), now)))
        current[at], since[at] = values, now
    done.append((np.arange(len(dates)), current, since, np.full(len(dates), np.datetime64("NaT", "us"))))
    at, values, valid_from, valid_to = (np.concatenate(parts) for parts in zip(*done))
    return pd.DataFrame({
        "date": dates[at], "symbol": courses["symbol"].iloc[0], "moving_avg_7d": values[:, 0], "rsi_14d": values[:, 1],
        "valid_from": valid_from, "valid_to": valid_to,
    })


def rebuild_history(payloads: DataFrame) -> DataFrame:
    """The indicator history that nightly runs over the landed payloads would have left.

    Price table and history start empty. Each night at 02:15 a run loads what landed
    before, and records the indicators that are new or changed by more than 1e-9.
    """
    ship_package(payloads.sparkSession)
    courses = bar_courses(payloads, next_run(F.col("landed_at")), ["close"])
    found = courses.select("date", "symbol", "close", "known_from").groupBy("symbol").applyInPandas(
        replay_runs, "date date, symbol string, moving_avg_7d double, rsi_14d double, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    version = F.md5(F.concat_ws("|", F.col("date").cast("string"), "symbol", F.col("valid_from").cast("string")))
    return found.withColumns({"scd_id": version, "updated_at": F.col("valid_from")}).select(*HISTORY_COLUMNS)
