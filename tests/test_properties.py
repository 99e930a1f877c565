"""Property tests over small generated inputs (few examples: each runs Spark jobs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteframe import schemas
from quoteframe.operators import history as H
from quoteframe.sources.tables import upsert
from tests.compare import assert_rows_equal, rows_of

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
D0 = dt.date(2024, 1, 1)

closes = st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False).map(lambda x: round(x, 4)))
series = st.lists(st.tuples(st.integers(0, 60), closes), min_size=1, max_size=30, unique_by=lambda t: t[0])
panels = st.dictionaries(st.sampled_from(["A", "B", "QX", "a b"]), series, min_size=1, max_size=3)


def plain_indicators(panel):
    """The indicator rules written out row by row."""
    out = []
    for symbol, rows in panel.items():
        rows = sorted(rows)
        ups, downs = [], []
        for i, (day, close) in enumerate(rows):
            frame = [c for _, c in rows[max(0, i - 6): i + 1] if c is not None]
            ma = sum(frame) / len(frame) if frame else None
            prev = rows[i - 1][1] if i > 0 else None
            d = close - prev if close is not None and prev is not None else None
            ups.append(d if d is not None and d > 0 else 0.0)
            downs.append(-d if d is not None and d < 0 else 0.0)
            gain, loss = sum(ups[max(0, i - 13): i + 1]), sum(downs[max(0, i - 13): i + 1])
            rsi = 100.0 if loss == 0 else 100.0 - 100.0 / (1.0 + gain / loss)
            out.append((D0 + dt.timedelta(days=day), symbol, ma, rsi))
    return out


def frame_of(spark, panel, parts=1):
    rows = [(1.0, 1.0, 1.0, c, 1, D0 + dt.timedelta(days=day), s) for s, pts in panel.items() for day, c in pts]
    return spark.createDataFrame(rows, schemas.STOCK_PRICES).repartition(parts)


bars = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 20), st.floats(0, 100).map(lambda x: round(x, 2))),
                max_size=15, unique_by=lambda t: t[:2])


@SETTINGS
@given(target=bars, batch=bars)
def test_upsert_replay_and_empty_batch_change_nothing(spark, target, batch):
    def df(rows):
        return spark.createDataFrame(
            [(c, c, c, c, 1, D0 + dt.timedelta(days=d), s) for s, d, c in rows], schemas.STOCK_PRICES
        )

    once = rows_of(upsert(df(target), df(batch), schemas.KEY))
    twice = rows_of(upsert(spark.createDataFrame(once, schemas.STOCK_PRICES), df(batch), schemas.KEY))
    assert_rows_equal(twice, once)
    assert_rows_equal(rows_of(upsert(df(target), df([]), schemas.KEY)), rows_of(df(target)))
    expected = {(s, d): c for s, d, c in target}
    expected.update({(s, d): c for s, d, c in batch})
    assert sorted((r[6], (r[5] - D0).days, r[3]) for r in once) == sorted((s, d, c) for (s, d), c in expected.items())


runs = st.lists(
    st.dictionaries(st.sampled_from(["K1", "K2", "K3", "K4"]), st.one_of(st.none(), st.sampled_from([1.0, 2.0])), max_size=4),
    min_size=1, max_size=4,
)


@SETTINGS
@given(runs=runs)
def test_history_keeps_one_open_version_and_reruns_change_nothing(spark, runs):
    history = spark.createDataFrame([], schemas.CALC_HISTORY)
    for i, values in enumerate(runs):
        current = spark.createDataFrame(
            [(D0, k, v, 50.0) for k, v in values.items()], schemas.INDICATORS
        )
        at = dt.datetime(2024, 2, 1) + dt.timedelta(days=i)
        history = spark.createDataFrame(rows_of(H.snapshot_history(history, current, at)), schemas.CALC_HISTORY)
        open_keys = [r.symbol for r in history.where("valid_to IS NULL").collect()]
        assert sorted(open_keys) == sorted(values)
        assert H.history_integrity(history).count() == 0
    again = H.snapshot_history(history, current, at + dt.timedelta(days=1))
    assert_rows_equal(rows_of(again), rows_of(history))
