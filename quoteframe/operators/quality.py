"""Data-quality checks on the indicator table and the gate before history.

All not-null counts and the first uniqueness check come from one pass: rows are
grouped by the key, and each group carries its null counts.

The published view pairs every average of a key with every RSI of that key, so a
bar stored k times has k * k rows there. Its checks multiply grouped counts
instead of building those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteframe.operators.indicators import STOCK_INDICATORS_SQL, compute

INDICATOR_COLUMNS = ["date", "symbol", "moving_avg_7d", "rsi_14d"]

# The checks configured for the indicator table: not-null on each column and
# uniqueness of the declared key.
DEFAULT_CHECKS = [("not_null", [c]) for c in INDICATOR_COLUMNS] + [("unique", ["date", "symbol"])]


def check_not_null(df: DataFrame, columns: list[str] = INDICATOR_COLUMNS) -> DataFrame:
    """One row per column: how many rows hold null there; zero passes."""
    return _null_report(df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), columns)


def _null_report(counts: DataFrame, columns: list[str]) -> DataFrame:
    long = counts.unpivot([], columns, "column_name", "failures")
    return long.select("column_name", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))


def check_view_not_null(prices: DataFrame) -> DataFrame:
    """:func:`check_not_null` of the view that ``indicator_join`` makes of ``prices``."""
    calc = compute(prices.select("date", "symbol", "close").repartition("symbol"))
    keys = calc.groupBy("symbol", "date").agg(F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"no_{c}") for c in INDICATOR_COLUMNS])
    totals = [F.coalesce(F.sum(F.col("n") * F.col(f"no_{c}")), F.lit(0)).alias(c) for c in INDICATOR_COLUMNS]
    return _null_report(keys.agg(*totals), INDICATOR_COLUMNS)


def check_view_unique(prices: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`check_unique` of the view that ``indicator_join`` makes of ``prices``, on its key or a part of it."""
    keys = prices.groupBy("date", "symbol").agg(F.count("*").alias("n")).dropna(subset=columns)
    return keys.groupBy(*columns).agg(F.sum(F.col("n") * F.col("n")).alias("n_records")).where("n_records > 1")


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` (all non-null) that occur on more than one row, with their row count."""
    present = df.dropna(subset=columns)
    counts = present.groupBy(*columns).agg(F.count("*").alias("n_records"))
    return counts.where(F.col("n_records") > 1)


def quality_report(df: DataFrame, checks=DEFAULT_CHECKS) -> DataFrame:
    """Run ``checks`` and report ``check_name, column_names, failures, passed, gate_passed``.

    For not_null, failures counts null rows; for unique, repeated values
    (not rows). The gate passes only when every check passes.
    """
    unknown = {name for name, _ in checks} - {"not_null", "unique"}
    if unknown:
        raise ValueError(f"unknown checks {sorted(unknown)}")
    null_cols = [cols[0] for name, cols in checks if name == "not_null"]
    keys = [cols for name, cols in checks if name == "unique"]
    first = keys[0] if keys else []
    groups = df.groupBy(*first).agg(F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_no_{i}") for i, c in enumerate(null_cols)])
    result = lambda name, cols, failures: F.struct(
        F.lit(name).alias("check_name"), F.lit(",".join(cols)).alias("column_names"), F.coalesce(failures, F.lit(0)).cast("long").alias("failures")
    )
    results = [result("not_null", [c], F.sum(f"_no_{i}")) for i, c in enumerate(null_cols)]
    if keys:
        repeated = F.col("_n") > 1
        for c in first:
            repeated &= F.col(c).isNotNull()
        results.append(result("unique", first, F.count_if(repeated)))
    report = groups.agg(F.array(*results).alias("results")).select(F.inline("results"))
    for cols in keys[1:]:
        report = report.unionByName(check_unique(df, cols).agg(result("unique", cols, F.count("*")).alias("r")).select("r.*"))
    report = report.withColumn("passed", F.col("failures") == 0)
    # The report has one row per configured check, so a single window over
    # all of it is bounded.
    return report.withColumn("gate_passed", F.bool_and("passed").over(Window.partitionBy(F.lit(0))))


def price_key_check(prices: DataFrame) -> DataFrame:
    """Price keys stored more than once, with row and distinct-row counts (nulls equal)."""
    row = F.struct(*[F.col(c) for c in prices.columns])
    counts = prices.groupBy("date", "symbol").agg(
        F.count("*").alias("n_rows"), F.countDistinct(row).alias("n_distinct")
    )
    return counts.where(F.col("n_rows") > 1)



_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM v" for c in INDICATOR_COLUMNS
)
_REPEATED_PAIRS = (
    "SELECT date, symbol, count(*) AS n_records FROM v "
    "WHERE date IS NOT NULL AND symbol IS NOT NULL GROUP BY date, symbol HAVING count(*) > 1"
)

# Reference SQL (DuckDB) for the check report and gate over the indicator table.
QUALITY_GATE_SQL = (
    f"WITH v AS ({STOCK_INDICATORS_SQL}), checks AS ("
    f"SELECT 'not_null' AS check_name, column_name AS column_names, failures FROM ({_NULL_COUNTS}) "
    f"UNION ALL SELECT 'unique', 'date,symbol', count(*) FROM ({_REPEATED_PAIRS})) "
    "SELECT check_name, column_names, failures, failures = 0 AS passed, "
    "bool_and(failures = 0) OVER () AS gate_passed FROM checks"
)

# Reference SQL (DuckDB) for price keys stored more than once.
PRICE_KEY_CHECK_SQL = """
SELECT date, symbol, count(*) AS n_rows,
       count(DISTINCT [CAST(open AS VARCHAR), CAST(high AS VARCHAR), CAST(low AS VARCHAR), CAST(close AS VARCHAR),
                       CAST(volume AS VARCHAR), CAST(date AS VARCHAR), symbol]) AS n_distinct
FROM stock_prices GROUP BY date, symbol HAVING count(*) > 1
"""


def price_gaps(prices: DataFrame) -> DataFrame:
    """Per symbol, consecutive stored bars with weekdays missing between them.

    A missing weekday is a trading halt, a holiday or a load that never
    happened; the report lists ``prev_date``, ``date`` and the count of
    Monday-to-Friday dates strictly between them. It runs over the distinct
    bars with one window per symbol (a symbol holds at most one bar a day).
    """
    bars = prices.select("date", "symbol").dropDuplicates()
    prev = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    pairs = bars.withColumn("prev_date", prev).where(F.col("prev_date").isNotNull())
    between = F.expr(
        "CASE WHEN datediff(date, prev_date) > 1 THEN size(filter(sequence(date_add(prev_date, 1), "
        "date_sub(date, 1)), d -> dayofweek(d) BETWEEN 2 AND 6)) ELSE 0 END"
    )
    gaps = pairs.withColumn("missing_weekdays", between.cast("long"))
    return gaps.where(F.col("missing_weekdays") > 0).select("symbol", "prev_date", "date", "missing_weekdays")


def zero_filled_bars(prices: DataFrame) -> DataFrame:
    """Stored bars whose open, high, low and volume are all 0: the feed sent no such members."""
    rows = prices.dropDuplicates()
    zero = (F.col("open") == 0) & (F.col("high") == 0) & (F.col("low") == 0) & (F.col("volume") == 0)
    return rows.where(zero).select("date", "symbol", "close")


# Reference SQL (DuckDB) for missing weekdays between consecutive stored bars.
PRICE_GAPS_SQL = """
WITH bars AS (SELECT DISTINCT date, symbol FROM stock_prices),
pairs AS (SELECT symbol, LAG(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date, date FROM bars),
counted AS (
  SELECT symbol, prev_date, date,
         CASE WHEN date - prev_date > 1 THEN len(list_filter(
           generate_series(CAST(prev_date AS TIMESTAMP) + INTERVAL 1 DAY, CAST(date AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY),
           lambda d: dayofweek(d) BETWEEN 1 AND 5)) ELSE 0 END AS missing_weekdays
  FROM pairs WHERE prev_date IS NOT NULL
)
SELECT symbol, prev_date, date, CAST(missing_weekdays AS BIGINT) AS missing_weekdays FROM counted WHERE missing_weekdays > 0
"""

# Reference SQL (DuckDB) for stored bars with open, high, low and volume all 0.
ZERO_FILLED_BARS_SQL = """
SELECT DISTINCT date, symbol, close FROM (SELECT DISTINCT * FROM stock_prices)
WHERE open = 0 AND high = 0 AND low = 0 AND volume = 0
"""
