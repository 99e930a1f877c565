"""quoteframe: daily market price pipelines as Spark jobs.

The package turns raw JSON quote feeds into a typed daily price table,
keeps that table current with set-based upserts (batch or streaming),
computes the 7-row moving average and 14-row relative strength index per
symbol, fits an ARIMA(5,1,0) close forecast for every symbol in parallel,
checks the indicators, and records their type-2 history.

Layout:

* ``functions``  column expressions and small per-batch numeric helpers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read, combine and write tables
* ``sources``    table readers, landed-file and live quote sources, table writers
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``queries``    one ``(spark, base_dir) -> DataFrame`` function per named query
"""

__version__ = "0.1.0"
