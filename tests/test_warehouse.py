import datetime as dt
from quoteframe import schemas
from quoteframe.plans import warehouse as WH
from quoteframe.session import work_dir

NAMES = [*WH.TABLE_SCHEMAS, *WH.VIEWS]


def _forget_names(session):
    """Leave the catalog as a session without a metastore finds it; stored files stay."""
    for name in WH.SCHEMAS:
        session.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")


def test_names_follow_later_changes_and_reach_later_sessions(spark):
    bar = lambda day, close: (close, close, close, close, 1, dt.date(2026, 1, day), "AB")
    prices = lambda *bars: spark.createDataFrame(list(bars), schemas.STOCK_PRICES)
    nothing = spark.createDataFrame([], schemas.PREDICTED_PRICES), spark.createDataFrame([], schemas.CALC_HISTORY)
    root = work_dir(spark, "warehouse-test")
    WH.publish_warehouse(spark, prices(bar(1, 5.0), bar(1, 5.0)), *nothing, root)
    assert {(r.object_name, r.n_rows, r.first_date) for r in WH.describe_warehouse(spark).where("schema_name != 'analytics'").collect()} == {
        ("stock_prices", 1, dt.date(2026, 1, 1)), ("stock_prices", 0, None), ("snapshot_stock_calcs", 0, None)
    }
    prices(bar(2, 7.0)).write.insertInto("raw_data.stock_prices")
    assert [r.moving_avg_7d for r in spark.table("analytics.stock_calcs").orderBy("date").collect()] == [5.0, 6.0]
    WH.publish_warehouse(spark, prices(bar(3, 9.0)), *nothing, root)
    other = spark.newSession()
    assert [r.close for r in other.sql("SELECT close FROM analytics.stock_prices").collect()] == [9.0]
    _forget_names(other)
    WH.open_warehouse(other, root)
    assert all(other.catalog.tableExists(name) for name in NAMES)
    assert [r.rsi_14d for r in other.sql("SELECT rsi_14d FROM analytics.stock_calcs").collect()] == [100.0]
