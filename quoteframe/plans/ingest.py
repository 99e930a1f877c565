"""The price load: landed payloads -> validated bars -> upserted price table.

One run:

1. decodes every payload row once and writes the compact per-fetch result
   (status, kept entries, typed bars, verdict) to a staging table, which
   cuts the lineage back to the raw JSON;
2. writes the audit table (per-fetch record counts) and the quarantine
   table (rejected fetches with their bad rows) from that staging table;
3. reduces accepted bars to one per (date, symbol), latest fetch winning,
   and upserts them into the price table, rewriting only touched months.

Loading the same payloads again changes nothing: the reduction and the
upsert are both idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteframe import schemas
from quoteframe.functions import series as S
from quoteframe.operators import bars as B
from quoteframe.operators.payloads import DOCUMENT_ORDER, decode_fetches
from quoteframe.sources.tables import MonthlyTable

# What a price load reads of a fetch; forecasts start from the kept entries.
LOAD_COLUMNS = ["fetch_id", "symbol", "fetched_at", "status", "n_valid", "typed", "n_rows", "n_bad", "accepted"]
FORECAST_COLUMNS = ["kept"]


@dataclass
class IngestOutputs:
    fetches: str
    audit: str
    quarantine: str
    prices: str


def stage_fetches(
    payloads: DataFrame, path: str, cap: int | None = S.DEFAULT_ENTRY_CAP, order: str = DOCUMENT_ORDER, columns: list[str] = LOAD_COLUMNS
) -> DataFrame:
    """Decode payloads once and write ``columns`` of the per-fetch result to ``path``; return it read back."""
    decode_fetches(payloads, cap=cap, order=order).select(*columns).write.mode("errorifexists").parquet(path)
    return payloads.sparkSession.read.parquet(path)


def audit_rows(fetches: DataFrame) -> DataFrame:
    """Per landed fetch: status, valid entries before the cap, kept rows, bad rows, verdict."""
    return fetches.select(
        "fetch_id", "symbol", "fetched_at", "status", F.col("n_valid").alias("n_records"),
        F.col("n_rows").alias("n_kept"), "n_bad", "accepted",
    ).dropDuplicates(["fetch_id"])


def price_batch(fetches: DataFrame) -> DataFrame:
    """The upsert batch from staged fetches (one bar per key, latest fetch winning)."""
    return B.reduce_latest(B.accepted_bars(fetches)).select(*schemas.PRICE_COLUMNS)


def ingest_prices(
    spark: SparkSession,
    payloads: DataFrame,
    prices_path: str,
    work: str,
    initial_prices: DataFrame | None = None,
    cap: int | None = S.DEFAULT_ENTRY_CAP,
    order: str = DOCUMENT_ORDER,
) -> IngestOutputs:
    """Load ``payloads`` into the price table at ``prices_path``.

    The table is created from the distinct rows of ``initial_prices`` (or
    empty) when absent. ``work`` is a fresh folder for this run's staging,
    audit and quarantine tables.
    """
    out = IngestOutputs(f"{work}/fetches", f"{work}/audit", f"{work}/quarantine", prices_path)
    fetches = stage_fetches(payloads, out.fetches, cap=cap, order=order)
    audit_rows(fetches).write.mode("errorifexists").parquet(out.audit)
    B.quarantine_rows(fetches).write.mode("errorifexists").parquet(out.quarantine)
    load_batch(spark, price_batch(fetches), prices_path, f"{work}/stage-prices", initial_prices)
    return out


def price_table(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, schemas.STOCK_PRICES)


def load_batch(
    spark: SparkSession, batch: DataFrame, prices_path: str, staging: str, initial_prices: DataFrame | None = None
) -> MonthlyTable:
    """Create the price table if absent, then upsert ``batch`` on (date, symbol)."""
    table = price_table(spark, prices_path)
    if initial_prices is None:
        initial_prices = spark.createDataFrame([], schemas.STOCK_PRICES)
    table.create_if_absent(initial_prices.select(*schemas.PRICE_COLUMNS).dropDuplicates())
    table.upsert(batch, schemas.KEY, staging)
    return table
