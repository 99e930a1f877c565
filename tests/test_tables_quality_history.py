import datetime as dt

import pytest

from quoteframe import queries as Q
from quoteframe import schemas
from quoteframe.operators import bars as B
from quoteframe.operators import history as H
from quoteframe.operators import quality as QC
from quoteframe.plans import ingest as I
from quoteframe.session import work_dir
from quoteframe.sources import tables as TB
from tests.compare import assert_rows_equal, duckdb_rows, rows_of

D = dt.date


def bar(symbol, day, close):
    return (close, close, close, close, 1, day, symbol)


def test_upsert_fixture_replay_and_empty_batch(spark):
    target = spark.createDataFrame(
        [bar("AAA", D(2023, 12, 29), 10.0), bar("AAA", D(2024, 1, 2), 8.0), bar("BBB", D(2024, 1, 2), 50.0)], schemas.STOCK_PRICES
    )
    batch = spark.createDataFrame([bar("AAA", D(2024, 1, 2), 8.5), bar("AAA", D(2024, 1, 3), 9.0)], schemas.STOCK_PRICES)
    actions = {(r.symbol, r.date): r.action for r in B.merge_actions(batch, target).collect()}
    assert actions == {("AAA", D(2024, 1, 2)): "update", ("AAA", D(2024, 1, 3)): "insert"}
    work = work_dir(spark, "test-upsert")
    table = I.load_batch(spark, batch, f"{work}/prices", f"{work}/s1", initial_prices=target)
    expected = [bar("AAA", D(2023, 12, 29), 10.0), bar("AAA", D(2024, 1, 2), 8.5), bar("AAA", D(2024, 1, 3), 9.0), bar("BBB", D(2024, 1, 2), 50.0)]
    assert_rows_equal(rows_of(table.read()), expected)
    table.upsert(batch, schemas.KEY, f"{work}/s2")
    assert_rows_equal(rows_of(table.read()), expected)
    table.upsert(spark.createDataFrame([], schemas.STOCK_PRICES), schemas.KEY, f"{work}/s3")
    assert_rows_equal(rows_of(table.read()), expected)


def test_upsert_latest_keeps_newest_in_any_order(spark):
    schema = "date date, symbol string, close double, fetched_at timestamp_ntz, fetch_id long"
    t = dt.datetime(2024, 1, 2, 6)
    initial = spark.createDataFrame([(D(2024, 1, 2), "S", 1.0, None, None)], schema)
    newer = spark.createDataFrame([(D(2024, 1, 2), "S", 3.0, t + dt.timedelta(hours=1), 2)], schema)
    older = spark.createDataFrame([(D(2024, 1, 2), "S", 2.0, t, 1)], schema)
    order = ["fetched_at", "fetch_id"]
    a = TB.upsert_latest(TB.upsert_latest(initial, newer, schemas.KEY, order), older, schemas.KEY, order)
    b = TB.upsert_latest(TB.upsert_latest(initial, older, schemas.KEY, order), newer, schemas.KEY, order)
    assert rows_of(a.select("close")) == rows_of(b.select("close")) == [(3.0,)]


CHECK_QUERIES = [
    (Q.price_key_check, QC.PRICE_KEY_CHECK_SQL),
    (Q.price_gaps, QC.PRICE_GAPS_SQL),
    (Q.zero_filled_bars, QC.ZERO_FILLED_BARS_SQL),
    (Q.current_versions, H.CURRENT_VERSIONS_SQL),
    (Q.history_as_of, H.HISTORY_AS_OF_SQL),
    (Q.history_changes_between, H.HISTORY_CHANGES_BETWEEN_SQL),
    (Q.history_integrity, H.HISTORY_INTEGRITY_SQL),
]


@pytest.mark.parametrize("query,sql", CHECK_QUERIES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    df = query(spark, base)
    assert_rows_equal(rows_of(df), duckdb_rows(base, sql, df.columns))


T1, T2, T3, T4 = (dt.datetime(2024, 2, d, 2, 15) for d in (1, 2, 3, 4))
# moving_avg_7d per symbol at each run; None means absent from that run.
RUNS = {
    "SAME": (1.0, 1.0, 1.0),
    "EDIT": (1.0, 2.0, 2.0),
    "FILL": ("null", "null", 3.0),
    "GONE": (1.0, None, None),
    "BACK": (1.0, None, 1.0),
    "LATE": (None, 4.0, 4.0),
}


def _current(spark, run, swap):
    rows = []
    for sym, values in RUNS.items():
        v = values[run]
        if v is None:
            continue
        v = None if v == "null" else v
        ma, rsi = (50.0, v) if swap else (v, 50.0)
        rows.append((D(2024, 1, 31), sym, ma, rsi))
    return spark.createDataFrame(rows, schemas.INDICATORS)


@pytest.mark.parametrize("swap", [False, True])
def test_history_three_runs(spark, swap):
    history = spark.createDataFrame([], schemas.CALC_HISTORY)
    for run, at in enumerate((T1, T2, T3)):
        history = spark.createDataFrame(rows_of(H.snapshot_history(history, _current(spark, run, swap), at)), schemas.CALC_HISTORY)
    versions = {}
    for r in history.collect():
        versions.setdefault(r.symbol, []).append((r.valid_from, r.valid_to, r.rsi_14d if swap else r.moving_avg_7d))
    for v in versions.values():
        v.sort()
    assert versions == {
        "SAME": [(T1, None, 1.0)],
        "EDIT": [(T1, T2, 1.0), (T2, None, 2.0)],
        "FILL": [(T1, T3, None), (T3, None, 3.0)],
        "GONE": [(T1, T2, 1.0)],
        "BACK": [(T1, T2, 1.0), (T3, None, 1.0)],
        "LATE": [(T2, None, 4.0)],
    }
    assert history.count() == 9 and history.where("valid_to IS NULL").count() == 5
    assert len({r.scd_id for r in history.collect()}) == 9
    again = H.snapshot_history(history, _current(spark, 2, swap), T4)
    assert_rows_equal(rows_of(again), rows_of(history))
    assert H.history_integrity(history).count() == 0


def test_indicator_drift_names_the_cause(spark):
    days = [D(2024, 1, d) for d in range(1, 11)]
    stored = [("REV", d, 1.0) for d in days] + [("INS", d, 1.0) for d in days if d != days[4]] + [("REM", d, 1.0) for d in days]
    history = spark.createDataFrame([(d, s, v, 50.0, f"{s}{d}", T1, T1, None) for s, d, v in stored], schemas.CALC_HISTORY)
    value = lambda s, d: 2.0 if (s, d) in {("REV", days[9]), ("INS", days[5]), ("REM", days[3]), ("REM", days[9])} else 1.0
    bars = [(d, s, value(s, d), 50.0) for s in ("REV", "INS", "REM") for d in days if (s, d) != ("REM", days[1])]
    bars.append((days[0], "NEW", 1.0, None))
    got = rows_of(H.indicator_drift(history, spark.createDataFrame(bars, schemas.INDICATORS)).select("symbol", "date", "indicator", "cause"))
    # The last row's span starts after the removed bar: the sixth earlier bar is the fourth day's.
    assert sorted(got) == [
        ("INS", days[5], "moving_avg_7d", "inserted"), ("REM", days[3], "moving_avg_7d", "removed"),
        ("REM", days[9], "moving_avg_7d", "revised"), ("REV", days[9], "moving_avg_7d", "revised"),
    ]


def test_history_reads_filter_in_the_scan(spark, data_root):
    for query in (Q.history_as_of, Q.current_versions, Q.history_changes_between):
        plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "valid_" in plan.split("PushedFilters: [")[1].split("]")[0]


def test_snapshot_compares_once(spark):
    history = spark.createDataFrame([], schemas.CALC_HISTORY)
    plan = H.snapshot_changes(history, _current(spark, 0, False), T1)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def test_snapshot_refuses_repeated_keys(spark):
    cur = _current(spark, 0, False)
    with pytest.raises(ValueError):
        H.require_unique_keys(cur.unionByName(cur))


def test_price_gaps_counts_weekdays_only(spark):
    rows = [bar("G", D(2024, 1, 5), 1.0), bar("G", D(2024, 1, 8), 1.0), bar("G", D(2024, 1, 11), 1.0), bar("G", D(2024, 1, 11), 1.0)]
    got = rows_of(QC.price_gaps(spark.createDataFrame(rows, schemas.STOCK_PRICES)))
    assert got == [("G", D(2024, 1, 8), D(2024, 1, 11), 2)]


def test_history_times_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        history = spark.createDataFrame([], schemas.CALC_HISTORY)
        rows = H.snapshot_history(history, _current(spark, 0, False), T1).collect()
        assert {r.valid_from for r in rows} == {T1}
        assert rows_of(H.history_as_of(spark.createDataFrame(rows, schemas.CALC_HISTORY), T1)) != []
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
