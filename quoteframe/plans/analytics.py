"""The analytics run: build the views, test the indicators, snapshot their history.

Order: build, test, snapshot. The indicator table is computed once and
written to the run folder; the checks and the snapshot both read that copy.
Only the small check report reaches the driver, to decide the gate. When a
check fails no version is written and the history stays as it was.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteframe import schemas
from quoteframe.operators import history as H
from quoteframe.operators import indicators as IND
from quoteframe.operators import quality as Q
from quoteframe.sources.tables import MonthlyTable

STAGING_VIEW = "stg_stock_prices"
INDICATOR_VIEW = "stock_calcs"


def history_table(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, schemas.CALC_HISTORY)


def publish_views(spark: SparkSession, prices: DataFrame) -> DataFrame:
    """Publish the staging view of the seven price columns and the indicator view over it."""
    prices.select(*schemas.PRICE_COLUMNS).createOrReplaceTempView(STAGING_VIEW)
    indicators = IND.stock_indicators(spark.table(STAGING_VIEW))
    indicators.createOrReplaceTempView(INDICATOR_VIEW)
    return indicators


def record_history(
    spark: SparkSession, history_path: str, current: DataFrame, as_of: dt.datetime, staging: str
) -> MonthlyTable:
    """Apply one snapshot run to the stored history, rewriting only months with changes."""
    table = history_table(spark, history_path)
    H.require_unique_keys(current)
    changes = H.snapshot_changes(table.read(), current, as_of)

    def merge(old: DataFrame, batch: DataFrame) -> DataFrame:
        return old.join(batch.select("scd_id"), "scd_id", "left_anti").unionByName(batch)

    table.upsert(changes, ["scd_id"], staging, merge=merge)
    return table


def run_checks(spark: SparkSession, indicators: DataFrame, report_path: str) -> tuple[DataFrame, bool]:
    """Write the check report for ``indicators`` and return it with the gate verdict.

    The report has one row per configured check, so reading the verdict back
    to the driver is a bounded collect.
    """
    Q.quality_report(indicators).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    return report, bool(report.agg(F.bool_and("passed")).first()[0])


@dataclass
class AnalyticsOutputs:
    indicators: str
    report: str
    history: str
    gate_passed: bool


def analytics_build(
    spark: SparkSession,
    prices: DataFrame,
    history_path: str,
    as_of: dt.datetime,
    work: str,
    initial_history: DataFrame | None = None,
) -> AnalyticsOutputs:
    """Build, test and (when every check passes) snapshot the indicators."""
    out = AnalyticsOutputs(f"{work}/indicators", f"{work}/check_report", history_path, False)
    publish_views(spark, prices).write.mode("errorifexists").parquet(out.indicators)
    indicators = spark.read.parquet(out.indicators)
    _, out.gate_passed = run_checks(spark, indicators, out.report)
    table = history_table(spark, history_path)
    if initial_history is None:
        initial_history = spark.createDataFrame([], schemas.CALC_HISTORY)
    table.create_if_absent(initial_history.dropDuplicates(["scd_id"]))
    if out.gate_passed:
        record_history(spark, history_path, indicators, as_of, f"{work}/stage-history")
    return out
