"""Type-2 history of the indicator table.

A version is one row of the history; it is *open* while ``valid_to`` is
null. One snapshot run at ``as_of`` compares the open versions with the
current indicators per (date, symbol), exactly and null-safely:

* an open version that differs from current, or whose key current lacks,
  is closed (``valid_to = as_of``), with no tombstone row;
* a key of current with no equal open version gets a new version
  (``valid_from = updated_at = as_of``), whether it is new, changed or back.

Only open versions meet the current table, in one full outer join; closed
versions pass through untouched. Per-key decisions use windows over the
join's output, which is already partitioned by the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["date", "symbol"]
CHECK_COLUMNS = ["moving_avg_7d", "rsi_14d"]
# Earlier bars that an indicator depends on.
INDICATOR_SPANS = {"moving_avg_7d": 6, "rsi_14d": 14}
HISTORY_COLUMNS = ["date", "symbol", "moving_avg_7d", "rsi_14d", "scd_id", "updated_at", "valid_from", "valid_to"]


def ntz(t: dt.datetime):
    """A timestamp_ntz literal, built from text so no session time zone applies."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def versions(history: DataFrame) -> DataFrame:
    """The distinct versions (rows repeating an ``scd_id`` are one version)."""
    return history.dropDuplicates(["scd_id"])


def open_versions(history: DataFrame) -> DataFrame:
    return versions(history.where(F.col("valid_to").isNull()))


def require_unique_keys(current: DataFrame, key: list[str] = KEY) -> None:
    """Refuse a current table with null or repeated keys (one aggregation job)."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    counts = current.groupBy(*key).agg(F.count("*").alias("_n"), F.max(null_key).alias("_null"))
    broken = counts.where((F.col("_n") > 1) | F.col("_null")).limit(1).collect()
    if broken:
        what = "null" if broken[0]["_null"] else "repeated"
        raise ValueError(f"current table has {what} keys; refusing to snapshot")


def _compare(history: DataFrame, current: DataFrame, key: list[str], check_cols: list[str]) -> DataFrame:
    """Open versions full-outer-joined to current, with per-row and per-key verdicts."""
    opened = open_versions(history)
    cur = current.select(*key, *[F.col(c).alias(f"new_{c}") for c in check_cols], F.lit(True).alias("_in_current"))
    joined = opened.join(cur, key, "full_outer")
    in_cur = F.coalesce(F.col("_in_current"), F.lit(False))
    has_open = F.col("scd_id").isNotNull()
    same = has_open & in_cur
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    per_key = Window.partitionBy(*key)
    return (
        joined.withColumn("_in_current", in_cur)
        .withColumn("_same", same)
        .withColumn("_key_has_same", F.max(F.col("_same").cast("int")).over(per_key) == 1)
        .withColumn("_key_rank", F.row_number().over(per_key.orderBy(F.col("scd_id").asc_nulls_last())))
    )


def new_scd_id(key: list[str], as_of: dt.datetime):
    """A version id: 32 hex characters from the key and the run time."""
    parts = [F.col(k).cast("string") for k in key] + [F.lit(as_of.isoformat(sep=" "))]
    return F.md5(F.concat_ws("|", *parts))


def snapshot_history(
    history: DataFrame,
    current: DataFrame,
    as_of: dt.datetime,
    key: list[str] = KEY,
    check_cols: list[str] = CHECK_COLUMNS,
) -> DataFrame:
    """The whole history after one snapshot run at ``as_of``."""
    closed_before = versions(history.where(F.col("valid_to").isNotNull())).select(*HISTORY_COLUMNS)
    compared = _compare(history, current, key, check_cols)
    kept = F.when(F.col("_same"), F.struct(*HISTORY_COLUMNS))
    return closed_before.unionByName(_outcomes(compared, [kept, _closed(as_of), _opened(as_of, key, check_cols)]))


def snapshot_changes(
    history: DataFrame,
    current: DataFrame,
    as_of: dt.datetime,
    key: list[str] = KEY,
    check_cols: list[str] = CHECK_COLUMNS,
) -> DataFrame:
    """Only the versions that a snapshot run at ``as_of`` closes or opens."""
    return _outcomes(_compare(history, current, key, check_cols), [_closed(as_of), _opened(as_of, key, check_cols)])


def _outcomes(compared: DataFrame, versions_of_row: list[Column]) -> DataFrame:
    """The versions that each compared row leads to (null: none), all from one pass over the comparison."""
    found = compared.select(F.explode(F.array_compact(F.array(*versions_of_row))).alias("version"))
    return found.select("version.*")


def _closed(as_of: dt.datetime) -> Column:
    """The row's open version with its end, if it no longer holds."""
    ended = [ntz(as_of).alias(c) if c == "valid_to" else F.col(c) for c in HISTORY_COLUMNS]
    return F.when(F.col("scd_id").isNotNull() & ~F.col("_same"), F.struct(*ended))


def _opened(as_of: dt.datetime, key: list[str], check_cols: list[str]) -> Column:
    """A new version of the row's key, if current values have no equal open version."""
    ts = ntz(as_of)
    values = {c: F.col(c) for c in key} | {c: F.col(f"new_{c}") for c in check_cols}
    values |= {"scd_id": new_scd_id(key, as_of), "updated_at": ts, "valid_from": ts, "valid_to": F.lit(None).cast("timestamp_ntz")}
    is_new = F.col("_in_current") & ~F.col("_key_has_same") & (F.col("_key_rank") == 1)
    return F.when(is_new, F.struct(*[values[c].alias(c) for c in HISTORY_COLUMNS]))


def snapshot_insert(history: DataFrame, current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The versions a run opens: new keys, returning keys and changed keys."""
    added = _outcomes(_compare(history, current, KEY, CHECK_COLUMNS), [_opened(as_of, KEY, CHECK_COLUMNS)])
    return added.select(*KEY, *CHECK_COLUMNS, "valid_from")


def snapshot_change(history: DataFrame, current: DataFrame) -> DataFrame:
    """Open versions whose key is current but whose values differ, with old and new values."""
    cmp = _compare(history, current, KEY, CHECK_COLUMNS)
    changed = cmp.where(F.col("scd_id").isNotNull() & F.col("_in_current") & ~F.col("_same"))
    return changed.select(
        "scd_id", *KEY,
        *[F.col(c).alias(f"old_{c}") for c in CHECK_COLUMNS],
        *[F.col(f"new_{c}") for c in CHECK_COLUMNS],
    )


def snapshot_hard_delete(history: DataFrame, current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open versions whose key left the current table, closed at ``as_of``."""
    gone = open_versions(history).join(current.select(*KEY).distinct(), KEY, "left_anti")
    return gone.select("scd_id", *KEY, ntz(as_of).alias("valid_to"))


def history_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The versions current at instant ``at``."""
    t = ntz(at)
    live = history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    return versions(live).select("scd_id", *KEY, *CHECK_COLUMNS)


def current_versions(history: DataFrame) -> DataFrame:
    return open_versions(history).select("scd_id", *KEY, *CHECK_COLUMNS, "valid_from")


def history_changes_between(history: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Change feed: versions opened or closed in ``(t1, t2]``."""
    lo, hi = ntz(t1), ntz(t2)
    within = lambda c: (F.col(c) > lo) & (F.col(c) <= hi)
    opened = versions(history.where(within("valid_from"))).select(
        "scd_id", F.lit("opened").alias("event"), *KEY, F.col("valid_from").alias("at")
    )
    closed = versions(history.where(within("valid_to"))).select(
        "scd_id", F.lit("closed").alias("event"), *KEY, F.col("valid_to").alias("at")
    )
    return opened.unionByName(closed)


def indicator_drift(history: DataFrame, current: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Open versions whose stored indicator differs from the current one, with the likely cause.

    An indicator depends on the bars from ``INDICATOR_SPANS`` bars earlier up to
    its own date. The cause is ``removed`` when a date of that span has an open
    version but no bar, else ``inserted`` when it has a bar but no open version,
    else ``revised``. Both kinds of date are found in one ordered pass per
    symbol: the latest such date must not lie before the span's start.
    """
    opened = open_versions(history)
    bars = current.select(*KEY, *[F.col(c).alias(f"new_{c}") for c in CHECK_COLUMNS], F.lit(True).alias("bar"), F.lit(False).alias("stored"))
    stored = opened.select(*KEY, F.lit(False).alias("bar"), F.lit(True).alias("stored"))
    days = bars.unionByName(stored, allowMissingColumns=True).groupBy(*KEY).agg(
        *[F.max(c).alias(c) for c in (*[f"new_{c}" for c in CHECK_COLUMNS], "bar", "stored")]
    )
    so_far = Window.partitionBy("symbol").orderBy("date")
    same_kind = Window.partitionBy("symbol", "bar").orderBy("date")
    days = days.withColumn("removed", F.max(F.when(~F.col("bar"), F.col("date"))).over(so_far))
    days = days.withColumn("inserted", F.max(F.when(~F.col("stored"), F.col("date"))).over(so_far))
    for c, bars_before in INDICATOR_SPANS.items():
        days = days.withColumn(f"start_{c}", F.lag("date", bars_before).over(same_kind))
    pairs = F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(c).alias("stored_value"), F.col(f"new_{c}").alias("current_value"), F.col(f"start_{c}").alias("start"))
        for c in CHECK_COLUMNS
    ])
    judged = opened.join(days.where("bar AND stored"), KEY).select("scd_id", *KEY, "removed", "inserted", F.inline(pairs))
    one_missing = F.col("stored_value").isNull() != F.col("current_value").isNull()
    in_span = lambda c: F.col(c).isNotNull() & (F.col("start").isNull() | (F.col(c) >= F.col("start")))
    cause = F.when(in_span("removed"), "removed").when(in_span("inserted"), "inserted").otherwise("revised")
    return judged.where(one_missing | (F.abs(F.col("stored_value") - F.col("current_value")) > tolerance)).select(
        "scd_id", "indicator", *KEY, "stored_value", "current_value", cause.alias("cause")
    )


def history_integrity(history: DataFrame) -> DataFrame:
    """Broken version chains: ``many_open``, ``overlap`` and ``bad_interval`` per version.

    Intervals are ``[valid_from, valid_to)``, open-ended when ``valid_to`` is
    null. Overlaps are found without comparing pairs: with a key's non-empty
    intervals sorted by start, an interval overlaps an earlier one exactly
    when the greatest earlier end is after its start, and a later one exactly
    when the next start is before its end.
    """
    v = versions(history)
    end = F.coalesce(F.col("valid_to"), ntz(dt.datetime(9999, 12, 31)))
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    key_w = Window.partitionBy(*KEY)
    ordered = key_w.orderBy("valid_from", "_end", "scd_id")
    v = v.withColumn("_end", end).withColumn("_nonempty", nonempty)
    v = v.withColumn("_n_open", F.count(F.when(F.col("valid_to").isNull(), 1)).over(key_w))
    ne = v.where("_nonempty")
    ne = ne.withColumn("_prev_end", F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    ne = ne.withColumn("_next_start", F.lead("valid_from").over(ordered))
    overlap = ne.where(
        (F.col("_prev_end") > F.col("valid_from")) | (F.col("_next_start") < F.col("_end"))
    ).select("scd_id", *KEY, F.lit("overlap").alias("problem"))
    many_open = v.where(F.col("valid_to").isNull() & (F.col("_n_open") > 1)).select(
        "scd_id", *KEY, F.lit("many_open").alias("problem")
    )
    bad = v.where(~F.col("_nonempty")).select("scd_id", *KEY, F.lit("bad_interval").alias("problem"))
    return many_open.unionByName(overlap).unionByName(bad)


# Reference SQL (DuckDB) for the open versions of the history.
CURRENT_VERSIONS_SQL = """
SELECT DISTINCT scd_id, date, symbol, moving_avg_7d, rsi_14d, valid_from
FROM calc_history WHERE valid_to IS NULL
"""

# Reference SQL (DuckDB) for the versions current at 2026-05-10 12:00.
HISTORY_AS_OF_SQL = """
SELECT DISTINCT scd_id, date, symbol, moving_avg_7d, rsi_14d
FROM calc_history
WHERE valid_from <= TIMESTAMP '2026-05-10 12:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-05-10 12:00:00')
"""

# Reference SQL (DuckDB) for versions opened or closed in (2026-04-20, 2026-05-16 12:00].
HISTORY_CHANGES_BETWEEN_SQL = """
WITH v AS (SELECT DISTINCT * FROM calc_history)
SELECT scd_id, 'opened' AS event, date, symbol, valid_from AS at FROM v
WHERE valid_from > TIMESTAMP '2026-04-20 00:00:00' AND valid_from <= TIMESTAMP '2026-05-16 12:00:00'
UNION ALL
SELECT scd_id, 'closed' AS event, date, symbol, valid_to AS at FROM v
WHERE valid_to > TIMESTAMP '2026-04-20 00:00:00' AND valid_to <= TIMESTAMP '2026-05-16 12:00:00'
"""

# Reference SQL (DuckDB) for broken version chains, by direct pairwise comparison.
HISTORY_INTEGRITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM calc_history),
e AS (SELECT *, coalesce(valid_to, TIMESTAMP '9999-12-31') AS end_at,
             valid_to IS NULL OR valid_to > valid_from AS nonempty FROM v)
SELECT scd_id, date, symbol, 'many_open' AS problem FROM e a
WHERE valid_to IS NULL AND EXISTS (
  SELECT 1 FROM e b WHERE b.date = a.date AND b.symbol = a.symbol AND b.valid_to IS NULL AND b.scd_id <> a.scd_id)
UNION ALL
SELECT scd_id, date, symbol, 'overlap' FROM e a
WHERE nonempty AND EXISTS (
  SELECT 1 FROM e b WHERE b.date = a.date AND b.symbol = a.symbol AND b.scd_id <> a.scd_id AND b.nonempty
    AND a.valid_from < b.end_at AND b.valid_from < a.end_at)
UNION ALL
SELECT scd_id, date, symbol, 'bad_interval' FROM e WHERE NOT nonempty
"""


def _with_current(body: str) -> str:
    from quoteframe.operators.indicators import STOCK_INDICATORS_SQL

    return f"WITH cur AS ({STOCK_INDICATORS_SQL}), o AS (SELECT DISTINCT * FROM calc_history WHERE valid_to IS NULL) {body}"


# Reference SQL (DuckDB) for open versions whose key left the indicator table.
SNAPSHOT_HARD_DELETE_SQL = _with_current(
    "SELECT o.scd_id, o.date, o.symbol, TIMESTAMP '2026-06-01 02:15:00' AS valid_to FROM o "
    "WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.date = o.date AND cur.symbol = o.symbol)"
)

# Reference SQL (DuckDB) for open versions whose values differ from the indicators.
SNAPSHOT_CHANGE_SQL = _with_current(
    "SELECT o.scd_id, o.date, o.symbol, o.moving_avg_7d AS old_moving_avg_7d, o.rsi_14d AS old_rsi_14d, "
    "cur.moving_avg_7d AS new_moving_avg_7d, cur.rsi_14d AS new_rsi_14d "
    "FROM o JOIN cur ON cur.date = o.date AND cur.symbol = o.symbol "
    "WHERE o.moving_avg_7d IS DISTINCT FROM cur.moving_avg_7d OR o.rsi_14d IS DISTINCT FROM cur.rsi_14d"
)

# Reference SQL (DuckDB) for the versions a run at 2026-06-01 02:15 opens.
SNAPSHOT_INSERT_SQL = _with_current(
    "SELECT cur.date, cur.symbol, cur.moving_avg_7d, cur.rsi_14d, TIMESTAMP '2026-06-01 02:15:00' AS valid_from "
    "FROM cur WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.date = cur.date AND o.symbol = cur.symbol "
    "AND o.moving_avg_7d IS NOT DISTINCT FROM cur.moving_avg_7d AND o.rsi_14d IS NOT DISTINCT FROM cur.rsi_14d)"
)

# Reference SQL (DuckDB) for stored indicators that no longer match, by looking up each span's dates.
INDICATOR_DRIFT_SQL = _with_current(
    """, b AS (SELECT *, lag(date, 6) OVER w AS start_ma, lag(date, 14) OVER w AS start_rsi
           FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY date)),
    removed AS (SELECT symbol, date FROM o ANTI JOIN cur USING (symbol, date)),
    inserted AS (SELECT symbol, date FROM cur ANTI JOIN o USING (symbol, date)),
    d AS (SELECT scd_id, 'moving_avg_7d' AS indicator, o.date, o.symbol, o.moving_avg_7d AS stored_value,
                 b.moving_avg_7d AS current_value, coalesce(start_ma, DATE '0001-01-01') AS start
          FROM o JOIN b ON o.date = b.date AND o.symbol = b.symbol
          UNION ALL
          SELECT scd_id, 'rsi_14d', o.date, o.symbol, o.rsi_14d, b.rsi_14d, coalesce(start_rsi, DATE '0001-01-01')
          FROM o JOIN b ON o.date = b.date AND o.symbol = b.symbol)
    SELECT scd_id, indicator, date, symbol, stored_value, current_value,
           CASE WHEN EXISTS (SELECT 1 FROM removed r WHERE r.symbol = d.symbol AND r.date BETWEEN d.start AND d.date) THEN 'removed'
                WHEN EXISTS (SELECT 1 FROM inserted i WHERE i.symbol = d.symbol AND i.date BETWEEN d.start AND d.date) THEN 'inserted'
                ELSE 'revised' END AS cause
    FROM d WHERE (stored_value IS NULL) <> (current_value IS NULL) OR abs(stored_value - current_value) > 1e-6"""
)
