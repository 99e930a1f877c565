"""A live quote source: fetch one response per symbol, spread over tasks.

``spark.read.format("quote_api")`` reads the symbols given in the ``symbols``
option (comma-separated), split into ``partitions`` input partitions so the
fetches run in parallel on the executors. The ``fetch`` option names a
function ``module:function`` taking a symbol and returning
``(http_status, body)``; it is imported on the executors, so a deployment
supplies its own HTTP client and keeps credentials and URLs out of the rows.
``pause`` is the number of seconds to wait between two fetches of a partition,
for feeds that limit their rate: with one partition, that is the whole rate.
A fetch that raises gives a row with null status and body, so one failure
never stops the read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from quoteframe import schemas


def _fetch_function(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class SymbolsPartition(InputPartition):
    def __init__(self, symbols: list[str]):
        super().__init__(symbols)
        self.symbols = symbols


class QuoteApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.symbols = [s for s in options.get("symbols", "").split(",") if s]
        self.parts = max(1, int(options.get("partitions", "8")))
        self.fetch = options["fetch"]
        self.pause = float(options.get("pause", "0"))

    def partitions(self):
        groups = [self.symbols[i :: self.parts] for i in range(self.parts)]
        return [SymbolsPartition(g) for g in groups if g]

    def read(self, partition: SymbolsPartition):
        fetch = _fetch_function(self.fetch)
        for i, symbol in enumerate(partition.symbols):
            if i and self.pause:
                time.sleep(self.pause)
            try:
                status, body = fetch(symbol)
            except Exception:
                status, body = None, None
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            digest = hashlib.blake2b(f"{symbol}|{now.isoformat()}".encode(), digest_size=8).digest()
            fetch_id = int.from_bytes(digest, "big") >> 1
            yield (fetch_id, symbol, now, now, status, body)


class QuoteApiSource(DataSource):
    """Data source ``quote_api``: one fetched response per requested symbol."""

    @classmethod
    def name(cls) -> str:
        return "quote_api"

    def schema(self) -> StructType:
        return schemas.QUOTE_PAYLOADS

    def reader(self, schema: StructType) -> QuoteApiReader:
        return QuoteApiReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("quote_api")`` available in this session."""
    spark.dataSource.register(QuoteApiSource)
