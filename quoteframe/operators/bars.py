"""Typed bars, per-fetch validation, and the upsert batch built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteframe import schemas
from quoteframe.operators.payloads import decode_fetches, explode_array

BAR_COLUMNS = ["rank", "date", "open", "high", "low", "close", "volume", "is_bad", "bad_reason"]


def explode_typed(fetches: DataFrame, extra: tuple[str, ...] = (), only_accepted: bool = False) -> DataFrame:
    """One row per typed bar of each decoded fetch (of accepted fetches only, if asked)."""
    if only_accepted:
        fetches = fetches.withColumn("_typed", F.when(F.col("accepted"), F.col("typed")))
    else:
        fetches = fetches.withColumn("_typed", F.col("typed"))
    rows = explode_array(fetches, "_typed", ["fetch_id", "symbol", *extra])
    return rows.select("fetch_id", "symbol", *extra, *[F.col(f"e.{c}").alias(c) for c in BAR_COLUMNS + ["date_str"]])


def typed_bars(payloads: DataFrame) -> DataFrame:
    """Each kept entry typed as a daily bar, flagged when the loader would fail on it.

    A missing member loads as 0; a null or malformed member, a date key that
    is not a real ``yyyy-MM-dd`` date, or a symbol over 20 characters makes
    the row bad.
    """
    rows = explode_typed(decode_fetches(payloads)).select(
        "fetch_id", "symbol", F.col("rank").cast("int").alias("rank"), *BAR_COLUMNS[1:]
    )
    return rows.dropDuplicates(["fetch_id", "rank"])


def symbol_validation(payloads: DataFrame) -> DataFrame:
    """Accept or reject each fetch as a whole; one bad row rejects the fetch's batch.

    One row per fetch with kept rows; the filter runs after the per-fetch
    de-duplication so it is not pushed into the decoding.
    """
    return validation(decode_fetches(payloads))


def validation(fetches: DataFrame) -> DataFrame:
    """Per decoded fetch with kept rows: row and bad-row counts and the verdict, each fetch once."""
    rows = fetches.select("fetch_id", "symbol", "n_rows", "n_bad", "accepted")
    return rows.dropDuplicates(["fetch_id"]).where(F.col("n_rows") > 0)


def quarantine_rows(fetches: DataFrame) -> DataFrame:
    """Rejected fetches with their bad rows, for the quarantine table."""
    rejected = fetches.where((F.col("n_rows") > 0) & ~F.col("accepted"))
    bad = explode_typed(rejected, extra=("fetched_at", "n_rows", "n_bad")).where("is_bad")
    return bad.select(
        "fetch_id", "symbol", "fetched_at", "n_rows", "n_bad", F.col("rank").cast("int").alias("rank"),
        "date_str", "bad_reason",
    ).dropDuplicates(["fetch_id", "rank"])


def reduce_latest(bars: DataFrame) -> DataFrame:
    """One bar per (date, symbol): all measures from the latest fetched_at, ties to the larger fetch_id.

    ``max_by`` is aggregated map-side first, so a heavily polled symbol sends
    one candidate per key and partition through the shuffle, not one per fetch.
    """
    row = F.struct(*[F.col(c) for c in schemas.MEASURES], F.col("fetch_id"))
    order = F.struct("fetched_at", "fetch_id")
    latest = bars.groupBy("date", "symbol").agg(F.max_by(row, order).alias("b"))
    return latest.select(*[F.col(f"b.{c}").alias(c) for c in schemas.MEASURES], "date", "symbol", F.col("b.fetch_id").alias("fetch_id"))


def accepted_bars(fetches: DataFrame) -> DataFrame:
    """Typed bars of accepted fetches with their fetch's time, before any reduction."""
    return explode_typed(fetches, extra=("fetched_at",), only_accepted=True)


def latest_bars(payloads: DataFrame) -> DataFrame:
    """The upsert batch: accepted bars reduced to one per (date, symbol), latest fetch winning."""
    return reduce_latest(accepted_bars(decode_fetches(payloads)))


def merge_actions(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Label each batch row 'update' when the target holds its key, else 'insert'."""
    keys = target.select("date", "symbol").distinct().withColumn("_hit", F.lit(True))
    joined = batch.select("date", "symbol").join(keys, ["date", "symbol"], "left")
    return joined.select(
        "date", "symbol", F.when(F.col("_hit"), F.lit("update")).otherwise(F.lit("insert")).alias("action")
    )


def bar_revisions(payloads: DataFrame) -> DataFrame:
    """How each daily bar changed across the accepted fetches that carried it."""
    bars = accepted_bars(decode_fetches(payloads)).dropDuplicates(["fetch_id", "rank"])
    version = F.struct(*[F.col(c) for c in schemas.MEASURES])
    return bars.groupBy("date", "symbol").agg(
        F.countDistinct("fetch_id").alias("n_fetches"),
        F.countDistinct(version).alias("n_versions"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min_by("close", F.struct(F.col("fetched_at"), -F.col("fetch_id"))).alias("first_close"),
        F.max_by("close", F.struct("fetched_at", "fetch_id")).alias("last_close"),
    )
