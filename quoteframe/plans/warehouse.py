"""The warehouse by name: schemas, tables and views that analysts query with SQL.

``publish_warehouse`` stores prices, forecasts and indicator history as tables and
defines two views over the prices. Each table is written to a new folder and its
name is then pointed there, so a query never meets a half-written table. Views hold
SQL text, so they follow later changes of their tables.

Names live in the session's catalog. A shared metastore keeps them for all
sessions by itself. For sessions without one, the definitions are also stored in
the warehouse folder, and ``open_warehouse`` brings all names back from there.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteframe import schemas
from quoteframe.operators.indicators import indicators_sql
from quoteframe.operators.quality import quality_report

SCHEMAS = ["raw_data", "predicted_data", "analytics", "snapshot"]
PRICES, FORECASTS, HISTORY = "raw_data.stock_prices", "predicted_data.stock_prices", "snapshot.snapshot_stock_calcs"
PRICE_VIEW, INDICATOR_VIEW = "analytics.stock_prices", "analytics.stock_calcs"
VIEWS = {
    PRICE_VIEW: f"SELECT {', '.join(schemas.PRICE_COLUMNS)} FROM {PRICES}",
    INDICATOR_VIEW: indicators_sql(PRICE_VIEW),
}
TABLE_SCHEMAS = {PRICES: schemas.STOCK_PRICES, FORECASTS: schemas.PREDICTED_PRICES, HISTORY: schemas.CALC_HISTORY}
_DEFINITIONS = "published_at string, place int, name string, kind string, definition string"


def _define(spark: SparkSession, name: str, kind: str, definition: str) -> None:
    """Point ``name`` at a folder (table) or at SQL text (view), whether or not it exists."""
    if kind == "view":
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {definition}")
    elif spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{definition}'")
        spark.catalog.refreshTable(name)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name].fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{definition}'")


def _define_all(spark: SparkSession, definitions: list[tuple[str, str, str]]) -> None:
    for schema in SCHEMAS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, kind, definition in definitions:
        _define(spark, name, kind, definition)


def publish_warehouse(spark: SparkSession, prices: DataFrame, forecasts: DataFrame, history: DataFrame, root: str) -> None:
    """Store the three tables below ``root`` and make all five names usable.

    Prices are stored without repeated rows. Publishing again replaces what the names
    stand for; folders of earlier versions stay for queries that still read them.
    """
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    definitions = []
    for name, rows in ((PRICES, prices.dropDuplicates()), (FORECASTS, forecasts), (HISTORY, history)):
        path = f"{root.rstrip('/')}/{name}/{now}"
        rows.select(*TABLE_SCHEMAS[name].names).write.mode("errorifexists").parquet(path)
        definitions.append((name, "table", path))
    definitions += [(name, "view", sql) for name, sql in VIEWS.items()]
    rows = [(now, i, *definition) for i, definition in enumerate(definitions)]
    spark.createDataFrame(rows, _DEFINITIONS).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/definitions")
    _define_all(spark, definitions)


def open_warehouse(spark: SparkSession, root: str) -> None:
    """Make the names last published below ``root`` usable in this session."""
    stored = spark.read.schema(_DEFINITIONS).parquet(f"{root.rstrip('/')}/definitions")
    latest = stored.agg(F.max("published_at")).first()[0]
    # One row per published name.
    rows = stored.where(F.col("published_at") == latest).orderBy("place").collect()
    _define_all(spark, [(r["name"], r["kind"], r["definition"]) for r in rows])


def describe_warehouse(spark: SparkSession) -> DataFrame:
    """Per published name: kind, number of rows, first and last date, read by that name."""
    parts = []
    for name in [*TABLE_SCHEMAS, *VIEWS]:
        schema_name, object_name = name.split(".")
        found = spark.table(name).agg(F.count("*").alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        parts.append(found.select(F.lit(schema_name).alias("schema_name"), F.lit(object_name).alias("object_name"), F.lit("view" if name in VIEWS else "table").alias("kind"), "*"))
    return reduce(DataFrame.unionByName, parts)


def check_published_indicators(spark: SparkSession) -> DataFrame:
    """The configured checks on the published indicator view."""
    return quality_report(spark.table(INDICATOR_VIEW))
