"""Named queries: each is ``(spark, base_dir) -> DataFrame`` over the tables in ``base_dir``.

``base_dir`` holds one Parquet file per table (``quote_payloads.parquet``,
``stock_prices.parquet``, ...). Queries that run a job (loads, upserts,
snapshots, streams) write their tables to a fresh folder under the
session's checkpoint folder and return the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteframe.operators import bar_history as BH
from quoteframe.operators import bars as B
from quoteframe.operators import comovement as CM
from quoteframe.operators import history as H
from quoteframe.operators import payloads as P
from quoteframe.operators import quality as Q
from quoteframe.plans import analytics as AN
from quoteframe.plans import incremental as INC
from quoteframe.plans import ingest as I
from quoteframe.plans import warehouse as WH
from quoteframe.session import work_dir
from quoteframe.sources.tables import read_table

# Parameters of the standard runs.
SNAPSHOT_AS_OF = dt.datetime(2026, 6, 1, 2, 15, 0)
HISTORY_AT = dt.datetime(2026, 5, 10, 12, 0, 0)
CHANGES_FROM = dt.datetime(2026, 4, 20, 0, 0, 0)
CHANGES_TO = dt.datetime(2026, 5, 16, 12, 0, 0)
RANGE_START = dt.date(2026, 4, 1)
RANGE_END = dt.date(2026, 4, 30)
# AR coefficients for the fixed-coefficient forecast.
FIXED_PHI = [-0.201292, 0.094931, -0.033538, -0.030810, 0.185315]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ------------------------------------------------------------------ indicators


def correlated_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, the ten others whose daily returns move most closely with its own."""
    return CM.correlated_symbols(_t(spark, base_dir, "stock_prices"))


def similar_price_courses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, the past courses of others most like its latest 60 bars, and how prices moved after them."""
    return CM.similar_price_courses(_t(spark, base_dir, "stock_prices"))


# ------------------------------------------------------------------ checks


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts per column of the published indicator view; zero passes."""
    return Q.check_view_not_null(_t(spark, base_dir, "stock_prices"))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """(date, symbol) pairs that occur more than once in the published indicator view."""
    return Q.check_view_unique(_t(spark, base_dir, "stock_prices"), ["date", "symbol"])


def check_unique_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates that occur more than once in the published view (the check on date alone)."""
    return Q.check_view_unique(_t(spark, base_dir, "stock_prices"), ["date"])


def price_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """(date, symbol) keys stored more than once in the price table, with distinct-row counts."""
    return Q.price_key_check(_t(spark, base_dir, "stock_prices"))


def price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars with weekdays missing since the symbol's previous bar."""
    return Q.price_gaps(_t(spark, base_dir, "stock_prices"))


def zero_filled_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars whose open, high, low and volume were loaded as 0."""
    return Q.zero_filled_bars(_t(spark, base_dir, "stock_prices"))


# ------------------------------------------------------------------ payloads and bars


def payload_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed fetch, once, with the reason it can or cannot be loaded."""
    return P.payload_status(_t(spark, base_dir, "quote_payloads"))


def flatten_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry of each usable payload, valid or not, in document order."""
    return P.flatten_entries(_t(spark, base_dir, "quote_payloads"))


def first_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fetch's first 90 valid entries in document order, as the loader keeps them."""
    return P.first_entries(_t(spark, base_dir, "quote_payloads"))


def records_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch: valid entries delivered before the 90-entry cap (0 for unusable fetches)."""
    return P.records_per_symbol(_t(spark, base_dir, "quote_payloads"))


def landed_payload_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What arrived per symbol and landing day: files, bytes, and fetches that can't be decoded."""
    return P.landed_payload_audit(_t(spark, base_dir, "quote_payloads"))


def typed_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept entry typed as a daily bar and flagged when the loader would fail on it."""
    return B.typed_bars(_t(spark, base_dir, "quote_payloads"))


def symbol_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each fetch as a whole, writing rejected fetches and bad rows to quarantine."""
    work = work_dir(spark, "symbol_validation")
    fetches = I.stage_fetches(_t(spark, base_dir, "quote_payloads"), f"{work}/fetches")
    B.quarantine_rows(fetches).write.mode("errorifexists").parquet(f"{work}/quarantine")
    return B.validation(fetches)


def latest_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upsert batch: accepted bars reduced to one per (date, symbol), latest fetch winning."""
    return B.latest_bars(_t(spark, base_dir, "quote_payloads"))


def merge_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each upsert-batch row updates a stored price row or inserts a new one."""
    return B.merge_actions(latest_bars(spark, base_dir), _t(spark, base_dir, "stock_prices"))


def skipped_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed symbols for which no fetch delivered a record, with their fetch counts."""
    return P.skipped_symbols(_t(spark, base_dir, "tickers"), _t(spark, base_dir, "quote_payloads"))


def fetch_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches and symbols per calendar day and fetch status."""
    return P.fetch_health_daily(_t(spark, base_dir, "quote_payloads"))


def symbols_per_day_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct symbols with a usable fetch per calendar day."""
    return P.symbols_per_day_approx(_t(spark, base_dir, "quote_payloads"))


def bar_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each daily bar changed across the accepted fetches that carried it."""
    return B.bar_revisions(_t(spark, base_dir, "quote_payloads"))


def symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed symbol: stored history and how its fetches went."""
    tickers = _t(spark, base_dir, "tickers").select("symbol").distinct()
    prices = _t(spark, base_dir, "stock_prices").dropDuplicates()
    bars = prices.groupBy("symbol").agg(
        F.count("*").alias("n_bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    status = P.payload_status(_t(spark, base_dir, "quote_payloads"))
    fetches = status.groupBy("symbol").agg(
        F.count("*").alias("n_fetches"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.max(F.when(F.col("status") == "ok", F.col("fetched_at"))).alias("last_ok_at"),
    )
    out = tickers.join(bars, "symbol", "left").join(fetches, "symbol", "left")
    return out.select(
        "symbol",
        F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"),
        "first_date",
        "last_date",
        F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches"),
        F.coalesce("n_ok", F.lit(0)).cast("long").alias("n_ok"),
        "last_ok_at",
    )


# ------------------------------------------------------------------ loads and upserts


def _ingest(spark: SparkSession, base_dir: str, job: str, **kw) -> DataFrame:
    work = work_dir(spark, job)
    out = I.ingest_prices(
        spark, _t(spark, base_dir, "quote_payloads"), f"{work}/stock_prices", work,
        initial_prices=_t(spark, base_dir, "stock_prices"), **kw,
    )
    return I.price_table(spark, out.prices).read()


def ingest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed payload into the price table (first 90 valid entries per fetch)."""
    return _ingest(spark, base_dir, "ingest_prices")


def ingest_prices_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price load keeping each fetch's 90 latest-dated valid entries."""
    return _ingest(spark, base_dir, "ingest_prices_by_date", order=P.LATEST_DATES)


def backfill_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price load with no entry cap (initial or repair load of full histories)."""
    return _ingest(spark, base_dir, "backfill_prices", cap=None)


# ------------------------------------------------------------------ forecasts


# ------------------------------------------------------------------ history


def history_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator versions that were current at HISTORY_AT."""
    return H.history_as_of(_t(spark, base_dir, "calc_history"), HISTORY_AT)


def current_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The open versions of the indicator history."""
    return H.current_versions(_t(spark, base_dir, "calc_history"))


def history_changes_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions opened or closed between CHANGES_FROM and CHANGES_TO."""
    return H.history_changes_between(_t(spark, base_dir, "calc_history"), CHANGES_FROM, CHANGES_TO)


def history_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken version chains: several open versions, overlaps or empty intervals."""
    return H.history_integrity(_t(spark, base_dir, "calc_history"))


def analytics_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and test the indicators, then record their history when every check passes."""
    work = work_dir(spark, "analytics_build")
    out = AN.analytics_build(
        spark,
        _t(spark, base_dir, "stock_prices"),
        f"{work}/calc_history",
        SNAPSHOT_AS_OF,
        work,
        initial_history=_t(spark, base_dir, "calc_history"),
    )
    return AN.history_table(spark, out.history).read()


def history_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild a lost indicator history from the landed payloads, as if every nightly run had happened."""
    table = AN.history_table(spark, f"{work_dir(spark, 'history_rebuild')}/calc_history")
    table.create_if_absent(BH.rebuild_history(_t(spark, base_dir, "quote_payloads")))
    return table.read()


def point_in_time_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily bar as it was known at each moment, so that backtests see no price before it arrived."""
    path = f"{work_dir(spark, 'point_in_time_prices')}/price_history"
    BH.point_in_time_prices(_t(spark, base_dir, "quote_payloads")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish prices, forecasts, indicators and history under their names, and read each by its name."""
    tables = (_t(spark, base_dir, name) for name in ("stock_prices", "predicted_prices", "calc_history"))
    WH.publish_warehouse(spark, *tables, root=work_dir(spark, "warehouse"))
    return WH.describe_warehouse(spark)


# ------------------------------------------------------------------ streams

# As a pattern, the path fits a single file as well as a folder of files.
PAYLOAD_TABLE = "quote_payloads.[p]arquet"
