from quoteframe.operators import payloads as P
from quoteframe.sources import live
from tests.compare import rows_of


def test_live_source_spreads_symbols_and_isolates_failures(spark):
    live.register(spark)
    df = (
        spark.read.format("quote_api")
        .option("symbols", "AAA,BBB,DOWN,RATE,CCC")
        .option("partitions", "3")
        .option("fetch", "tests.fake_feed:fetch")
        .load()
    )
    assert df.rdd.getNumPartitions() == 3
    status = dict(rows_of(P.payload_status(df).select("symbol", "status")))
    assert status == {"AAA": "ok", "BBB": "ok", "CCC": "ok", "DOWN": "no_response", "RATE": "no_series"}
    assert df.select("fetch_id").distinct().count() == 5


def test_live_source_pauses_between_fetches(spark, monkeypatch):
    waits = []
    monkeypatch.setattr(live.time, "sleep", waits.append)
    reader = live.QuoteApiReader({"symbols": "AAA,BBB,CCC", "partitions": "1", "fetch": "tests.fake_feed:fetch", "pause": "12"})
    assert len([row for part in reader.partitions() for row in reader.read(part)]) == 3
    assert waits == [12.0, 12.0]
