import datetime as dt
import json
import time

import pytest

from quoteframe import queries as Q
from quoteframe import schemas
from quoteframe.operators import bars as B
from quoteframe.operators import payloads as P
from quoteframe.plans import ingest as I
from quoteframe.session import work_dir
from tests import payload_rules as R
from tests.compare import assert_rows_equal, explain_text, rows_of

T0 = dt.datetime(2024, 1, 6, 6, 0, 0)

# The worked example of one payload: a non-object entry, an empty key, a bar
# with only a close and an empty bar, plus a volume beyond 2^31.
EXAMPLE = """{"Time Series (Daily)": {
  "2024-01-05": {"1. open": "11.0", "2. high": "12.5", "3. low": "10.5", "4. close": "12.0", "5. volume": "3000000000"},
  "2024-01-04": "not an object",
  "": {"4. close": "99.0"},
  "2024-01-02": {"4. close": "8.0"},
  "2024-01-03": {}
}}"""


def series(entries, newest_first=True):
    """A payload body from (date, close) pairs; the rest of each bar is fixed."""
    body = {d: {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": c, "5. volume": "100"} for d, c in entries}
    items = list(body.items())
    if not newest_first:
        items.reverse()
    return json.dumps({"Meta Data": {"2. Symbol": "X"}, "Time Series (Daily)": dict(items)})


def weekdays(n, start=dt.date(2024, 1, 1)):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d.isoformat())
        d += dt.timedelta(days=1)
    return out


def payload_df(spark, rows):
    data = [(i + 1, sym, T0 + dt.timedelta(minutes=i), T0, status, body) for i, (sym, status, body) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.QUOTE_PAYLOADS)


def test_example_payload_bars(spark):
    df = payload_df(spark, [("EX", 200, EXAMPLE)])
    got = rows_of(B.typed_bars(df).select("date", "open", "high", "low", "close", "volume", "is_bad"))
    D = dt.date
    assert_rows_equal(got, [
        (D(2024, 1, 5), 11.0, 12.5, 10.5, 12.0, 3000000000, False),
        (D(2024, 1, 2), 0.0, 0.0, 0.0, 8.0, 0, False),
        (D(2024, 1, 3), 0.0, 0.0, 0.0, 0.0, 0, False),
    ])
    assert rows_of(P.records_per_symbol(df).select("n_records")) == [(3,)]
    capped = P.kept_entries(P.decode_fetches(df, cap=2)).select("rank", "date_str")
    assert sorted(rows_of(capped)) == [(1, "2024-01-05"), (2, "2024-01-02")]
    flat = rows_of(P.flatten_entries(df).select("pos", "date_str", "is_object"))
    assert sorted(flat) == [(0, "2024-01-05", True), (1, "2024-01-04", False), (2, "", True), (3, "2024-01-02", True), (4, "2024-01-03", True)]


def test_damaged_fetches_only_affect_themselves(spark):
    days = weekdays(100)
    good = [(d, f"{10 + i / 10:.2f}") for i, d in enumerate(days)]
    newest = list(reversed(good))
    rows = [
        ("GOOD", 200, series(newest[:20])),
        ("E500", 500, "<html>oops</html>"),
        ("NOTE", 200, '{"Note": "slow down"}'),
        ("HTML", 200, "<html>"),
        ("EMPT", 200, '{"Time Series (Daily)": {}}'),
        ("HUND", 200, series(newest)),
        ("ABC", 200, series([(d, "abc" if i == 3 else c) for i, (d, c) in enumerate(newest[:20])])),
        ("NULC", 200, series(newest[:20]).replace(f'"4. close": "{newest[5][1]}"', '"4. close": null')),
        ("VOL", 200, series(newest[:20]).replace('"5. volume": "100"', '"5. volume": "1.5"', 1)),
        ("FEB", 200, series([("2024-02-30", "1.0")] + newest[:5])),
        ("NOCL", 200, json.dumps({"Time Series (Daily)": {d: {"1. open": "1"} for d, _ in newest[:5]}})),
        ("DUPK", 200, '{"Time Series (Daily)": {"2024-01-03": {"4. close": "1"}, "2024-01-02": {"4. close": "2"}, "2024-01-03": {"4. close": "3"}}}'),
    ]
    df = payload_df(spark, rows)
    status = dict(rows_of(P.payload_status(df).select("symbol", "status")))
    assert status == {
        "GOOD": "ok", "E500": "http_error", "NOTE": "no_series", "HTML": "bad_json", "EMPT": "empty", "HUND": "ok",
        "ABC": "ok", "NULC": "ok", "VOL": "ok", "FEB": "ok", "NOCL": "ok", "DUPK": "ok",
    }
    verdict = {r.symbol: (r.n_rows, r.n_bad, r.accepted) for r in B.symbol_validation(df).collect()}
    assert verdict["GOOD"] == (20, 0, True)
    assert verdict["HUND"] == (90, 0, True)
    assert not verdict["ABC"][2] and not verdict["NULC"][2] and not verdict["VOL"][2] and not verdict["FEB"][2]
    assert verdict["NOCL"] == (5, 0, True)
    assert verdict["DUPK"] == (2, 0, True)
    counts = dict(rows_of(P.records_per_symbol(df).select("symbol", "n_records")))
    assert counts["HUND"] == 100 and counts["E500"] == 0 and counts["EMPT"] == 0
    latest = B.latest_bars(df)
    assert latest.where("symbol = 'HUND'").count() == 90
    assert rows_of(latest.where("symbol = 'HUND'").selectExpr("min(date)")) == [(dt.date.fromisoformat(days[10]),)]
    dup = dict(rows_of(latest.where("symbol = 'DUPK'").select("date", "close")))
    assert dup == {dt.date(2024, 1, 3): 3.0, dt.date(2024, 1, 2): 2.0}
    assert latest.where("symbol IN ('ABC', 'NULC', 'VOL', 'FEB', 'E500', 'NOTE', 'HTML', 'EMPT')").count() == 0
    zero = rows_of(latest.where("symbol = 'NOCL'").select("close").distinct())
    assert zero == [(0.0,)]


def test_newer_fetch_wins_and_late_landing_does_not(spark):
    old = series([("2024-01-02", "5.0")])
    new = series([("2024-01-02", "6.0")])
    data = [
        (10, "S", T0 + dt.timedelta(hours=2), T0, 200, new),
        (11, "S", T0, T0 + dt.timedelta(days=3), 200, old),
    ]
    df = spark.createDataFrame(data, schemas.QUOTE_PAYLOADS)
    assert rows_of(B.latest_bars(df).select("close", "fetch_id")) == [(6.0, 10)]


def test_symbols_compare_exactly_and_long_symbols_are_rejected(spark):
    long_symbol = "OTC" + "X" * 20
    df = payload_df(spark, [("ab ", 200, series([("2024-01-02", "1.0")])), (long_symbol, 200, series([("2024-01-02", "1.0")]))])
    verdict = {r.symbol: r.accepted for r in B.symbol_validation(df).collect()}
    assert verdict == {"ab ": True, long_symbol: False}


def _payload_rows(spark, base):
    return [r.asDict() for r in spark.read.parquet(f"{base}/quote_payloads.parquet").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_and_counts_match_reference(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = _payload_rows(spark, base)
    expected = {}
    for r in rows:
        status, entries = R.decode(r["http_status"], r["payload"])
        n = len(R.valid_entries(entries)) if entries is not None else 0
        expected[r["fetch_id"]] = (r["symbol"], status, n)
    got_status = {r.fetch_id: (r.symbol, r.status) for r in Q.payload_status(spark, base).collect()}
    got_counts = {r.fetch_id: r.n_records for r in Q.records_per_symbol(spark, base).collect()}
    assert got_status == {k: v[:2] for k, v in expected.items()}
    assert got_counts == {k: v[2] for k, v in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_bars_match_reference(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = []
    seen = set()
    for r in _payload_rows(spark, base):
        if r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        status, entries = R.decode(r["http_status"], r["payload"])
        if entries is None:
            continue
        for rank, (k, f) in enumerate(R.kept(entries), start=1):
            t = R.type_entry(k, f, r["symbol"])
            expected.append((r["fetch_id"], rank, t["date"], t["open"], t["high"], t["low"], t["close"], t["volume"], t["is_bad"]))
    got = Q.typed_bars(spark, base).select("fetch_id", "rank", "date", "open", "high", "low", "close", "volume", "is_bad")
    assert_rows_equal(rows_of(got), expected, places=9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,cap,order", [
    (Q.ingest_prices, 90, "document"),
    (Q.ingest_prices_by_date, 90, "latest_dates"),
    (Q.backfill_prices, None, "document"),
])
def test_loads_match_reference(spark, data_root, folder, query, cap, order):
    base = f"{data_root}/{folder}"
    target = [tuple(r) for r in spark.read.parquet(f"{base}/stock_prices.parquet").collect()]
    expected = R.load(_payload_rows(spark, base), target, cap=cap, order=order)
    assert_rows_equal(rows_of(query(spark, base)), expected, places=9)


def test_ingest_replay_is_a_no_op(spark, data_root):
    base = f"{data_root}/sf0.01"
    payloads = spark.read.schema(schemas.QUOTE_PAYLOADS).parquet(f"{base}/quote_payloads.parquet")
    prices = spark.read.schema(schemas.STOCK_PRICES).parquet(f"{base}/stock_prices.parquet")
    work = work_dir(spark, "test-replay")
    I.ingest_prices(spark, payloads, f"{work}/prices", f"{work}/run1", initial_prices=prices)
    once = rows_of(I.price_table(spark, f"{work}/prices").read())
    I.ingest_prices(spark, payloads, f"{work}/prices", f"{work}/run2", initial_prices=prices)
    twice = rows_of(I.price_table(spark, f"{work}/prices").read())
    assert_rows_equal(twice, once, places=12)
    quarantine = spark.read.parquet(f"{work}/run1/quarantine")
    audit = spark.read.parquet(f"{work}/run1/audit")
    assert quarantine.count() > 0
    assert audit.count() == payloads.select("fetch_id").distinct().count()


def test_payload_text_is_only_dealt_out_on_request(spark, data_root):
    payloads = spark.read.parquet(f"{data_root}/sf0.001/quote_payloads.parquet")
    assert "Exchange" not in explain_text(P.decode_fetches(payloads))
    assert "RoundRobinPartitioning(6)" in explain_text(P.decode_fetches(payloads, partitions=6))


def test_only_double_quoted_json_and_whole_numbers_count(spark):
    """Bodies made up for the test: single quotes, a number that ends with a line break, and text after the object."""
    bar = '{"4. close": "5.0%s"}'
    bodies = ["{'Time Series (Daily)': {}}", '{"Time Series (Daily)": {"2026-01-05": ' + bar % "" + "}}", '{"Time Series (Daily)": {"2026-01-05": ' + bar % "\\n" + "}}"]
    bodies += [bodies[1] + " " + more for more in ("", "x", "{}", ", {}", "}")]
    rows = [(i, "X", dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 6), 200, b) for i, b in enumerate(bodies)]
    got = {r.fetch_id: (r.status, r.accepted) for r in P.decode_fetches(spark.createDataFrame(rows, schemas.QUOTE_PAYLOADS)).collect()}
    assert got == {0: ("bad_json", False), 1: ("ok", True), 2: ("ok", False), 3: ("ok", True)} | {i: ("bad_json", False) for i in (4, 5, 6, 7)}


def test_text_after_the_object_makes_a_payload_bad(spark):
    good = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "1"}}}'
    after = [" ", "x", "{}", ',{"z":{}}', ',"z":{}', ',"end":true', ',"end":true,"z":{}', ',"end":true}', "}", "]", '],"z":[{}']
    got = rows_of(P.payload_status(payload_df(spark, [("S", 200, good + text) for text in after])).select("fetch_id", "status"))
    assert dict(got) == {i: "ok" if i == 1 else "bad_json" for i in range(1, len(after) + 1)}


def test_a_string_with_the_text_of_an_object_is_no_object(spark):
    entries = {"2024-01-03": json.dumps({"4. close": "1"}), "2024-01-02": {"4. close": "2"}}
    both = payload_df(spark, [("A", 200, json.dumps({"Time Series (Daily)": entries}))])
    assert sorted(rows_of(P.flatten_entries(both).select("date_str", "is_object"))) == [("2024-01-02", True), ("2024-01-03", False)]
    only = {"2024-01-03": " " + entries["2024-01-03"]}
    bodies = [{"Time Series (Daily)": only}, {"Time Series (Daily)": json.dumps(entries)}]
    status = P.payload_status(payload_df(spark, [("A", 200, json.dumps(b)) for b in bodies])).select("fetch_id", "status")
    assert dict(rows_of(status)) == {1: "empty", 2: "no_series"}


def test_bare_numbers_keep_their_text(spark):
    """Bodies made up for the test: numbers without quotes, next to strings that look like members."""
    bars = '{"1. open": 51.8630, "2. high":-0.10e2 , "3. low" : 7, "4. close": "\\": 5,", "5. volume": ": 6,", "note": [1.50, 2]}'
    bodies = ['{"n": 1.0, "Time Series (Daily)": {"2024-01-02": %s, "2024-01-03": 4}}' % bars]
    bodies += ['{"Time Series (Daily)": {"2024-01-02": {"4. close": %s}}}' % wrong for wrong in ("05", "5.", "5 6", "+5")]
    decoded = {r.fetch_id: r for r in P.decode_fetches(payload_df(spark, [("S", 200, b) for b in bodies])).collect()}
    assert [decoded[i].status for i in range(1, 6)] == ["ok", *["bad_json"] * 4]
    first, second = decoded[1].entries
    assert second.fields is None
    names = ("1. open", "2. high", "3. low", "4. close", "5. volume")
    assert [first.fields[n] for n in names] == ["51.8630", "-0.10e2", "7", '": 5,', ": 6,"]


def test_a_long_history_of_bare_numbers_is_read_in_one_pass(spark):
    """An entry costs the same in a short and in a long history."""
    day = lambda i: (dt.date(1960, 1, 1) + dt.timedelta(days=i)).isoformat()
    body = lambda n: json.dumps({"Time Series (Daily)": {day(i): {"4. close": i + 0.5, "5. volume": i} for i in range(n)}})
    seconds = {}
    for n, copies in ((200, 100), (20_000, 1)) * 2:
        df = payload_df(spark, [("S", 200, body(n))] * copies)
        started = time.perf_counter()
        assert P.records_per_symbol(df).selectExpr("sum(n_records)").collect()[0][0] == 20_000
        seconds[n] = time.perf_counter() - started
    assert seconds[20_000] < 5 * seconds[200] + 5
