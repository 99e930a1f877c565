"""Keep a stored indicator table current after an upsert, touching only what changed.

A changed or inserted bar at row ``i`` of a symbol changes the moving
average of rows ``i..i+6`` and the RSI of rows ``i..i+14`` (its difference,
and the next row's, feed the 14-row sums). Only those rows are recomputed
and only the months holding them are rewritten. The windows run over the
histories of the touched symbols alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteframe import schemas
from quoteframe.operators import indicators as IND
from quoteframe.operators.joins import keep_keys
from quoteframe.plans import ingest as I
from quoteframe.sources.tables import MonthlyTable, upsert

INDICATOR_COLUMNS = [f.name for f in schemas.INDICATORS.fields]


def indicator_table(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, schemas.INDICATORS)


def changed_bars(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows that are new or differ from the stored row (set difference, nulls equal)."""
    cols = schemas.PRICE_COLUMNS
    return batch.select(*cols).subtract(target.select(*cols))


def affected_indicators(prices: DataFrame, changed: DataFrame) -> DataFrame:
    """Recomputed indicator rows for every row a changed bar can affect."""
    reach = max(IND.MA_ROWS - 1, IND.RSI_ROWS)
    rows = keep_keys(prices, changed, ["symbol"]).select(
        "date", "symbol", "close", F.lit(True).alias("_price"), F.lit(0).alias("_changed")
    )
    marks = changed.select(
        "date", "symbol", F.lit(None).cast("double").alias("close"), F.lit(False).alias("_price"), F.lit(1).alias("_changed")
    )
    # Marks and prices meet in one exchange by symbol; the per-key grouping and
    # every window below reuse that partitioning.
    both = rows.unionByName(marks).repartition("symbol")
    bars = both.groupBy("date", "symbol").agg(
        F.max_by("close", "_price").alias("close"), F.max("_changed").alias("_changed"), F.max("_price").alias("_price")
    ).where("_price")
    calc = IND.compute(bars)
    hit = F.max(F.coalesce(F.col("_changed"), F.lit(0))).over(IND.symbol_window().rowsBetween(-reach, Window.currentRow))
    return calc.withColumn("_hit", hit).where("_hit = 1").select(*INDICATOR_COLUMNS)


@dataclass
class IncrementalOutputs:
    prices: str
    indicators: str
    rewritten_rows: str


def refresh_indicators(
    spark: SparkSession,
    batch: DataFrame,
    prices_path: str,
    indicators_path: str,
    work: str,
) -> IncrementalOutputs:
    """Upsert ``batch`` into the price table and rewrite only the affected indicator rows.

    The indicators come first, computed from the prices as they will be: until
    the prices are written, a repeated run still finds the changed bars, so a
    stop between the two writes leaves nothing stale. Both tables must exist. The recomputed rows are also kept under ``work``.
    """
    out = IncrementalOutputs(prices_path, indicators_path, f"{work}/rewritten")
    prices = I.price_table(spark, prices_path)
    changed = changed_bars(prices.read(), batch)
    changed.write.mode("errorifexists").parquet(f"{work}/changed")
    changed = spark.read.parquet(f"{work}/changed")
    touched = keep_keys(prices.read(), changed, ["symbol"])
    fresh = affected_indicators(upsert(touched, changed, schemas.KEY), changed)
    fresh.write.mode("errorifexists").parquet(out.rewritten_rows)
    fresh = spark.read.parquet(out.rewritten_rows)
    indicator_table(spark, indicators_path).upsert(fresh, schemas.KEY, f"{work}/stage-indicators")
    prices.upsert(batch, schemas.KEY, f"{work}/stage-prices")
    return out


def build_indicator_table(spark: SparkSession, prices: DataFrame, indicators_path: str) -> MonthlyTable:
    """Create the stored indicator table from a price table when absent."""
    table = indicator_table(spark, indicators_path)
    table.create_if_absent(IND.stock_indicators(prices))
    return table
