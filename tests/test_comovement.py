import datetime as dt
from itertools import pairwise

import numpy as np
import pytest

from quoteframe.operators.comovement import correlated_symbols, similar_price_courses

DAY = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def closes():
    """Made-up closes per symbol and day number: gaps, a flat symbol, twins, short histories and bad closes."""
    rng = np.random.default_rng(11)
    walk = lambda n, start: 50 * np.exp(np.cumsum(rng.normal(0, 0.02, n))) + start
    out = {f"S{i:02d}": {int(d): float(c) for d, c in zip(np.sort(rng.choice(160, 130, replace=False)), walk(130, i))} for i in range(14)}
    out["flat"] = {d: 7.0 for d in range(150)}
    out["s00"] = {d: 3 * c for d, c in out["S00"].items()}
    out["short"] = {d: 1.0 + d for d in range(15)}
    out["late"] = {d: (5.0 if d < 100 else 5.0 + d % 3) for d in range(160)}
    out["S03"] |= {7: None, 9: 0.0, 12: -1.0}
    return out


@pytest.fixture(scope="module")
def prices(spark, closes):
    rows = [(s, DAY + dt.timedelta(days=d), c) for s, days in closes.items() for d, c in days.items()]
    return spark.createDataFrame(rows + rows[:50], "symbol string, date date, close double")


def _usable(days):
    return {d: c for d, c in sorted(days.items()) if c is not None and c > 0}


def _check(got, expected, partners=10):
    """Rows of (symbol, peer, rank, score, ...) hold each symbol's best peers with the right values."""
    by_symbol = {}
    for row in got:
        by_symbol.setdefault(row[0], []).append(row)
    assert set(by_symbol) == {a for a, _ in expected}
    for symbol, rows in by_symbol.items():
        rows.sort(key=lambda r: r[2])
        best = sorted(((-round(v[0], 7), peer) for (s, peer), v in expected.items() if s == symbol))[:partners]
        assert [r[2] for r in rows] == list(range(1, len(best) + 1))
        assert [round(r[3], 7) for r in rows] == pytest.approx([-score for score, _ in best], abs=2e-7)
        for r in rows:
            assert r[3:] == pytest.approx(expected[symbol, r[1]], abs=1e-8)


@pytest.mark.parametrize("block_symbols", [500, 4])
def test_correlations_equal_those_of_single_pairs(prices, closes, block_symbols):
    moves = {s: {b: days[b] / days[a] - 1 for a, b in pairwise(days)} for s, days in ((s, _usable(d)) for s, d in closes.items())}
    expected = {}
    for a in moves:
        for b in moves:
            shared = sorted(moves[a].keys() & moves[b].keys())
            x, y = [moves[a][d] for d in shared], [moves[b][d] for d in shared]
            if a != b and len(shared) >= 20 and len(set(x)) > 1 and len(set(y)) > 1:
                expected[a, b] = (float(np.corrcoef(x, y)[0, 1]), len(shared))
    assert expected["S00", "s00"][0] == pytest.approx(1)
    _check([tuple(r) for r in correlated_symbols(prices, block_symbols=block_symbols).collect()], expected)


@pytest.mark.parametrize("block_symbols", [500, 4])
def test_similar_courses_equal_those_of_a_plain_search(prices, closes, block_symbols):
    series = {s: list(_usable(days).items()) for s, days in closes.items()}
    expected = {}
    for a, own in series.items():
        latest = [c for _, c in own[-60:]]
        if len(latest) < 60 or len(set(latest)) == 1:
            continue
        for b, peer in series.items():
            found = []
            for end in range(59, len(peer) - 7):
                course = [c for _, c in peer[end - 59 : end + 1]]
                if len(set(course)) > 1:
                    found.append((round(float(np.corrcoef(latest, course)[0, 1]), 9), end))
            if a != b and found:
                score, end = max(found)
                expected[a, b] = (score, peer[end][0], peer[end + 7][1] / peer[end][1] - 1)
    rows = similar_price_courses(prices, block_symbols=block_symbols).collect()
    _check([(r.symbol, r.peer, r["rank"], r.similarity, (r.peer_end - DAY).days, r.later_return) for r in rows], expected)


def test_no_prices_give_no_partners(prices):
    assert correlated_symbols(prices.limit(0)).collect() == similar_price_courses(prices.limit(0)).collect() == []


def test_a_latest_course_without_any_past_course_has_no_partners(spark):
    rows = [(DAY + dt.timedelta(days=i), "AB", float(1 + i % 7)) for i in range(62)]
    assert similar_price_courses(spark.createDataFrame(rows, "date date, symbol string, close double")).collect() == []
