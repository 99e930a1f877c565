import datetime as dt
from collections import defaultdict

import pytest

from quoteframe import queries as Q
from tests import payload_rules as R
from tests.compare import assert_rows_equal, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _accepted(spark, base):
    """Typed bars per accepted fetch: (landed_at, (fetched_at, fetch_id), symbol, bars)."""
    fetches = {r["fetch_id"]: r for r in map(lambda r: r.asDict(), spark.read.parquet(f"{base}/quote_payloads.parquet").collect())}
    out = []
    for r in fetches.values():
        status, entries = R.decode(r["http_status"], r["payload"])
        typed = [R.type_entry(k, f, r["symbol"]) for k, f in R.kept(entries)] if status == "ok" else []
        if typed and not any(t["is_bad"] for t in typed):
            out.append((r["landed_at"], (r["fetched_at"], r["fetch_id"]), r["symbol"], typed))
    return sorted(out, key=lambda f: f[0])


def _indicators(closes):
    """Moving average and RSI of every close of one symbol, in date order."""
    moves = [0.0, *(b - a for a, b in zip(closes, closes[1:]))]
    out = []
    for i in range(len(closes)):
        last, frame = closes[max(0, i - 6) : i + 1], moves[max(0, i - 13) : i + 1]
        gain, loss = sum(m for m in frame if m > 0), -sum(m for m in frame if m < 0)
        out.append((sum(last) / len(last), 100.0 if loss == 0 else 100 - 100 / (1 + gain / loss)))
    return out


def test_rebuilt_history_equals_a_nightly_replay(spark, base):
    waiting, best, open_versions, closed = _accepted(spark, base), {}, {}, []
    run = waiting[0][0].replace(hour=2, minute=15, second=0, microsecond=0)
    while waiting:
        landed = [f for f in waiting if f[0] < run]
        waiting = waiting[len(landed) :]
        for _, rank, symbol, typed in landed:
            for t in typed:
                key = (symbol, t["date"])
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, t["close"])
        by_symbol = defaultdict(list)
        for symbol, date in sorted(best) if landed else []:
            by_symbol[symbol].append(date)
        for symbol, dates in by_symbol.items():
            for date, values in zip(dates, _indicators([best[symbol, d][1] for d in dates])):
                old = open_versions.get((date, symbol))
                if old is None or any(abs(a - b) > 1e-9 for a, b in zip(old[0], values)):
                    if old is not None:
                        closed.append((date, symbol, *old[0], old[1], run))
                    open_versions[date, symbol] = (values, run)
        run += dt.timedelta(days=1)
    expected = closed + [(*key, *values, since, None) for key, (values, since) in open_versions.items()]
    got = Q.history_rebuild(spark, base)
    rows = got.collect()
    assert len({r.scd_id for r in rows}) == len(rows) and all(len(r.scd_id) == 32 and r.updated_at == r.valid_from for r in rows)
    key = lambda r: (r[1], r[0], r[4])
    mine = sorted(((r.date, r.symbol, r.moving_avg_7d, r.rsi_14d, r.valid_from, r.valid_to) for r in rows), key=key)
    for a, b in zip(mine, sorted(expected, key=key), strict=True):
        assert a[:2] == b[:2] and a[4:] == b[4:] and a[2:4] == pytest.approx(b[2:4], abs=1e-7)


def test_prices_known_at_each_moment(spark, base):
    measures = ["open", "high", "low", "close", "volume"]
    courses, best = defaultdict(list), {}
    fetches = _accepted(spark, base)
    for at in sorted({f[0] for f in fetches}):
        for _, rank, symbol, typed in (f for f in fetches if f[0] == at):
            for t in typed:
                key = (t["date"], symbol)
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, tuple(t[m] for m in measures))
                    if courses[key] and courses[key][-1][1] == at:
                        courses[key].pop()
                    if not courses[key] or courses[key][-1][0] != best[key][1]:
                        courses[key].append((best[key][1], at))
    expected = [
        (*key, *bar, since, until) for key, course in courses.items() for (bar, since), until in zip(course, [*(at for _, at in course[1:]), None])
    ]
    got = Q.point_in_time_prices(spark, base)
    assert_rows_equal(rows_of(got), expected)
    latest = Q.latest_bars(spark, base).select("date", "symbol", *measures)
    assert_rows_equal(rows_of(got.where("known_to IS NULL").select("date", "symbol", *measures)), rows_of(latest))
