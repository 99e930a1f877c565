"""Explicit schemas of every table the pipelines read or write.

Reads always pass one of these, so a file with a drifted schema fails fast
instead of being silently re-inferred.
"""

from pyspark.sql import types as T

TICKERS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

QUOTE_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

STOCK_PRICES = T.StructType(
    [
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
    ]
)

PREDICTED_PRICES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("predicted_close", T.DoubleType()),
    ]
)

PREDICTED_INTERVALS = T.StructType(
    PREDICTED_PRICES.fields + [T.StructField("lower_95", T.DoubleType()), T.StructField("upper_95", T.DoubleType())]
)

INDICATORS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("moving_avg_7d", T.DoubleType()),
        T.StructField("rsi_14d", T.DoubleType()),
    ]
)

CALC_HISTORY = T.StructType(
    INDICATORS.fields
    + [
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)

PRICE_COLUMNS = [f.name for f in STOCK_PRICES.fields]
MEASURES = ["open", "high", "low", "close", "volume"]
KEY = ["date", "symbol"]

BY_NAME = {
    "tickers": TICKERS,
    "quote_payloads": QUOTE_PAYLOADS,
    "stock_prices": STOCK_PRICES,
    "predicted_prices": PREDICTED_PRICES,
    "predicted_intervals": PREDICTED_INTERVALS,
    "calc_history": CALC_HISTORY,
}
