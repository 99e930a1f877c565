"""Jobs that stop between two writes give the right tables when they run again."""

import datetime as dt

import pytest

from quoteframe import schemas
from quoteframe.session import work_dir
from quoteframe.sources import tables
from quoteframe.sources.tables import MonthlyTable

DAYS = [dt.date(2026, 1, d) for d in (5, 6, 7, 8)]


def _bars(spark, closes):
    return spark.createDataFrame([(c, c, c, c, 1, d, "X") for d, c in closes], schemas.STOCK_PRICES)


def _stop_at(monkeypatch, call):
    """Make the given upsert of a table fail, as if the job had been stopped there."""
    real, seen = MonthlyTable.upsert, []

    def upsert(self, *args, **kwargs):
        seen.append(self.path)
        if len(seen) == call:
            raise RuntimeError("stopped")
        return real(self, *args, **kwargs)

    monkeypatch.setattr(MonthlyTable, "upsert", upsert)


def test_interrupted_copy_is_read_through_and_finished(spark, monkeypatch):
    work = work_dir(spark, "test-copy")
    row = lambda month, close: (1.0, 1.0, 1.0, close, 1, dt.date(2024, month, 1), "AAA")
    table = tables.MonthlyTable(spark, f"{work}/prices", schemas.STOCK_PRICES)
    table.create_if_absent(spark.createDataFrame([row(1, 1.0), row(2, 1.0), row(3, 1.0)], schemas.STOCK_PRICES))
    closes = lambda: sorted((r.date.month, r.close) for r in table.read().collect())
    whole = tables.restore_from_staging

    def stops(target, staging):
        # Only January arrives before the stop.
        part = spark.read.schema(target._stored_schema()).parquet(staging).where("month = '2024-01'")
        target._write(part, target.path, mode="overwrite", dynamic=True)
        raise RuntimeError("made-up stop")

    monkeypatch.setattr(tables, "restore_from_staging", stops)
    with pytest.raises(RuntimeError):
        table.upsert(spark.createDataFrame([row(1, 2.0), row(2, 2.0)], schemas.STOCK_PRICES), ["date", "symbol"], f"{work}/one")
    assert closes() == [(1, 2.0), (2, 2.0), (3, 1.0)]
    monkeypatch.setattr(tables, "restore_from_staging", whole)
    table.upsert(spark.createDataFrame([row(3, 3.0)], schemas.STOCK_PRICES), ["date", "symbol"], f"{work}/two")
    assert closes() == [(1, 2.0), (2, 2.0), (3, 3.0)]
    assert table._pending_copy() is None
