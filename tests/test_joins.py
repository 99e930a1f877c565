from quoteframe.operators.joins import drop_keys, keep_keys
from tests.compare import explain_text, rows_of


def test_key_filters_broadcast_only_small_key_sets(spark):
    rows = spark.createDataFrame([(i, f"s{i % 7}") for i in range(200)], "id long, symbol string")
    keys = spark.createDataFrame([("s1",), ("s3",), ("s3",)], "symbol string")
    small = keep_keys(rows, keys, ["symbol"])
    large = keep_keys(rows, keys, ["symbol"], limit=1)
    assert sorted(rows_of(small)) == sorted(rows_of(large)) == sorted((i, f"s{i % 7}") for i in range(200) if i % 7 in (1, 3))
    assert "BroadcastHashJoin" in explain_text(small)
    kept = sorted(rows_of(drop_keys(rows, keys, ["symbol"])))
    assert kept == sorted((i, f"s{i % 7}") for i in range(200) if i % 7 not in (1, 3))
