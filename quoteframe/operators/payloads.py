"""Operators over landed quote payloads: decode, classify, flatten, cap, audit.

:func:`decode_fetches` is the one place a payload is parsed. It works row by
row (no shuffle): each output row is one landed fetch with its status, all
its entries, the entries a loader keeps, and those entries typed as bars.
Later operators explode or aggregate that compact result.

A re-delivered file repeats a whole payload row. Rather than shuffling raw
payload text to drop the copies, operators drop them after decoding, on the
small per-fetch or per-entry rows.

The decoded columns are expensive expressions, so operators never filter on
them directly: Spark would copy the whole expression into the pushed-down
predicate and parse every payload again. Arrays are exploded with the
``_outer`` generators (a plain ``explode`` infers a ``size(...) > 0`` filter
that is pushed down the same way) and filtered on the generated column, and
fetch-level filters run after an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteframe.functions import series as S

# Orders in which a loader may pick the entries it keeps per fetch.
DOCUMENT_ORDER = "document"
LATEST_DATES = "latest_dates"


def _kept_sql(valid: str, cap: int | None, order: str) -> str:
    if cap is None:
        return valid
    if order == DOCUMENT_ORDER:
        return f"slice({valid}, 1, {cap})"
    if order != LATEST_DATES:
        raise ValueError(f"unknown entry order {order!r}")
    # The latest `cap` entries with a strict yyyy-MM-dd key, newest first,
    # followed by every entry with another key (those make the fetch bad).
    dated = (
        f"transform({valid}, e -> named_struct('d', CASE WHEN e.date_str RLIKE '{S.DATE_PATTERN}' "
        f"THEN try_to_date(e.date_str, 'yyyy-MM-dd') END, 'e', e))"
    )
    newest = (
        f"slice(array_sort(filter({dated}, x -> x.d IS NOT NULL), "
        f"(a, b) -> CASE WHEN a.d > b.d THEN -1 WHEN a.d < b.d THEN 1 ELSE 0 END), 1, {cap})"
    )
    others = f"filter({dated}, x -> x.d IS NULL)"
    return f"transform(concat({newest}, {others}), x -> x.e)"


def decode_fetches(payloads: DataFrame, cap: int | None = S.DEFAULT_ENTRY_CAP, order: str = DOCUMENT_ORDER, partitions: int | None = None) -> DataFrame:
    """One row per landed payload row with everything a loader derives from it.

    Columns: ``fetch_id, symbol, fetched_at, landed_at, http_status, status,
    usable, entries, n_valid, kept, typed, n_rows, n_bad, accepted``.

    * ``status``: ``no_response``, ``http_error``, ``bad_json``, ``no_series``,
      ``empty`` or ``ok`` (first that applies).
    * ``usable``: a 2xx/3xx response whose series is a JSON object.
    * ``entries``: every entry in document order (repeated keys collapsed).
    * ``kept``: the valid entries the loader keeps (``cap`` of them in
      ``order``; all of them when ``cap`` is None).
    * ``typed``: ``kept`` typed as bars, each with ``is_bad``/``bad_reason``.
    * ``accepted``: the fetch has kept rows and none is bad.

    Decoding is CPU-bound and row-local. ``partitions`` deals the payloads out
    first, which helps where a few large files would leave most cores idle;
    without it, payload text is never shuffled.
    """
    in_range = F.col("http_status").between(200, 399)
    df = payloads.select("fetch_id", "symbol", "fetched_at", "landed_at", "http_status", "payload")
    if partitions:
        df = df.repartition(partitions)
    df = df.withColumn("_series", F.when(in_range, S.series_map(F.col("payload"))))
    df = df.withColumn("entries", F.expr(S.entries_sql("_series")))
    df = df.withColumn("_valid", F.expr(S.valid_entries_sql("entries")))
    df = df.withColumn("n_valid", F.when(F.col("_valid").isNull(), F.lit(0)).otherwise(F.size("_valid")).cast("long"))
    df = df.withColumn(
        "status", S.fetch_status(F.col("http_status"), F.col("payload"), F.col("_series"), F.col("n_valid"))
    )
    df = df.withColumn("usable", F.col("status").isin("ok", "empty"))
    df = df.withColumn("kept", F.expr(_kept_sql("_valid", cap, order)))
    df = df.withColumn("typed", F.expr(S.typed_entries_sql("kept", "symbol")))
    df = df.withColumn("n_rows", F.when(F.col("typed").isNull(), 0).otherwise(F.size("typed")).cast("long"))
    df = df.withColumn(
        "n_bad",
        F.when(F.col("typed").isNull(), 0).otherwise(F.size(F.filter("typed", lambda t: t["is_bad"]))).cast("long"),
    )
    df = df.withColumn("accepted", (F.col("n_rows") > 0) & (F.col("n_bad") == 0))
    return df.drop("payload", "_series", "_valid")


def payload_status(payloads: DataFrame) -> DataFrame:
    """Every landed fetch, once, classified as loadable or by why it is not."""
    fetches = decode_fetches(payloads).select("fetch_id", "symbol", "fetched_at", "status")
    return fetches.dropDuplicates(["fetch_id"])


def explode_array(df: DataFrame, array: str, keep: list[str], pos: bool = False) -> DataFrame:
    """Rows of ``keep`` with each element ``e`` (and its 0-based ``pos``) of a decoded array.

    Null or empty arrays give no rows. The outer generator plus a filter on
    the generated column keeps Spark from re-evaluating the array expression
    in an inferred, pushed-down ``size(array) > 0`` predicate.
    """
    if pos:
        rows = df.select(*keep, F.posexplode_outer(array).alias("pos", "e"))
        return rows.where(F.col("pos").isNotNull())
    rows = df.select(*keep, F.explode_outer(array).alias("e"))
    return rows.where(F.col("e").isNotNull())


def flatten_entries(payloads: DataFrame) -> DataFrame:
    """One row per entry of each usable fetch, valid or not, in document order."""
    rows = explode_array(decode_fetches(payloads), "entries", ["fetch_id", "symbol"], pos=True)
    rows = rows.select(
        "fetch_id",
        "symbol",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.date_str").alias("date_str"),
        F.col("e.fields").isNotNull().alias("is_object"),
        F.col("e.fields").alias("fields"),
    )
    return rows.dropDuplicates(["fetch_id", "pos"])


def kept_entries(fetches: DataFrame) -> DataFrame:
    """Explode decoded fetches into their kept entries: ``fetch_id, symbol, rank, date_str, fields``."""
    rows = explode_array(fetches, "kept", ["fetch_id", "symbol"], pos=True)
    return rows.select(
        "fetch_id",
        "symbol",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.date_str").alias("date_str"),
        F.col("e.fields").alias("fields"),
    )


def first_entries(payloads: DataFrame, cap: int = S.DEFAULT_ENTRY_CAP) -> DataFrame:
    """Each fetch's first ``cap`` valid entries in document order, as the loader keeps them."""
    return kept_entries(decode_fetches(payloads, cap=cap)).dropDuplicates(["fetch_id", "rank"])


def records_per_symbol(payloads: DataFrame) -> DataFrame:
    """Audit: valid entries each fetch delivered before the cap (0 for unusable fetches)."""
    fetches = decode_fetches(payloads).select(
        "fetch_id", "symbol", "fetched_at", F.col("n_valid").alias("n_records")
    )
    return fetches.dropDuplicates(["fetch_id"])


def landed_payload_audit(payloads: DataFrame) -> DataFrame:
    """Files and bytes per symbol and landing day, and how many fetches have no body or one that isn't a JSON object."""
    body = F.col("payload")
    files = payloads.select(
        "symbol", F.to_date("landed_at").alias("landed_date"), "fetch_id", F.coalesce(F.octet_length(body), F.lit(0)).alias("bytes"),
        body.isNull().alias("no_body"), (body.isNotNull() & ~S.is_json_object(body)).alias("undecoded"),
    )
    # A fetch that was delivered again is a further file, but one fetch.
    fetches = files.groupBy("symbol", "landed_date", "fetch_id").agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.max("no_body").alias("no_body"), F.max("undecoded").alias("undecoded")
    )
    return fetches.groupBy("symbol", "landed_date").agg(
        F.sum("files").alias("n_files"), F.sum("bytes").alias("n_bytes"), F.count("fetch_id").alias("n_fetches"),
        F.count_if("no_body").alias("n_no_body"), F.count_if("undecoded").alias("n_undecoded"),
    )


def skipped_symbols(tickers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Listed symbols with no usable fetch that delivered a record, so nothing was loaded."""
    listed = tickers.select("symbol").distinct()
    fetches = payloads.select("symbol", "fetch_id").distinct().groupBy("symbol").agg(
        F.count("fetch_id").alias("n_fetches")
    )
    status = decode_fetches(payloads).select("symbol", "status")
    delivered = status.groupBy("symbol").agg(F.bool_or(F.col("status") == "ok").alias("_ok")).where("_ok")
    skipped = listed.join(delivered.select("symbol"), "symbol", "left_anti")
    return skipped.join(fetches, "symbol", "left").select(
        "symbol", F.coalesce(F.col("n_fetches"), F.lit(0)).cast("long").alias("n_fetches")
    )


def fetch_health_daily(payloads: DataFrame) -> DataFrame:
    """Fetches and symbols per calendar day of fetched_at and fetch status."""
    status = payload_status(payloads)
    return status.groupBy(F.to_date("fetched_at").alias("fetch_date"), "status").agg(
        F.count("*").alias("n_fetches"), F.countDistinct("symbol").alias("n_symbols")
    )


def symbols_per_day_approx(payloads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols with a usable (status ok) fetch per calendar day.

    HyperLogLog++ keeps a fixed-size sketch per day, so the cost does not
    grow with the number of symbols; ``rsd`` is its relative standard error.
    """
    status = decode_fetches(payloads).select(F.to_date("fetched_at").alias("fetch_date"), "symbol", "status")
    ok_symbol = F.when(F.col("status") == "ok", F.col("symbol"))
    counts = status.groupBy("fetch_date").agg(
        F.approx_count_distinct(ok_symbol, rsd).alias("n"), F.count_if(F.col("status") == "ok").alias("_n_ok")
    )
    counts = counts.where(F.col("_n_ok") > 0)
    return counts.select("fetch_date", F.greatest(F.col("n"), F.lit(1)).cast("long").alias("n_symbols_approx"))

