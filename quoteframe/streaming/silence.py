"""Alerts for symbols whose feed has gone silent, kept while payloads stream in.

A symbol is silent when it has delivered nothing usable for some time, measured by
the landing times in the stream, not by the clock. Payloads can land in any order,
so a late delivery may also end a silence that was already reported; a state with
timers would have dropped it as too late. Instead each batch adds its deliveries to a
log and judges anew only those that it can affect: from one span before its first
row, or before the latest row seen so far. What changed is added to the alert log.

Both logs are written per batch and attempt. A batch that runs again after a stop
starts from what earlier batches logged, so it comes to the same alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteframe.operators.history import ntz
from quoteframe.operators.payloads import decode_fetches
from quoteframe.sources.tables import table_exists
from quoteframe.streaming.payload_stream import attempt_folder

SPAN = dt.timedelta(hours=48)
# A null symbol holds the latest landing time of a batch, whatever its rows' status.
_DELIVERIES = "symbol string, landed_at timestamp_ntz"
_ALERTS = "symbol string, silent_since timestamp_ntz, alert_at timestamp_ntz, holds boolean"


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All logged rows with their ``epoch``; an empty log before the first batch."""
    full = f"{schema}, epoch long, attempt string"
    empty = spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path) if table_exists(spark, path, empty.schema) else empty


def silences(deliveries: DataFrame, latest: dt.datetime, span: dt.timedelta = SPAN) -> DataFrame:
    """Deliveries (symbol, landed_at) that no other one follows within ``span``, if rows landed after it."""
    following = F.lead("landed_at").over(Window.partitionBy("symbol").orderBy("landed_at"))
    due = F.col("landed_at") + F.lit(span)
    found = deliveries.distinct().withColumn("next", following).where((F.col("next").isNull() | (F.col("next") > due)) & (due < ntz(latest)))
    return found.select("symbol", F.col("landed_at").alias("silent_since"), due.alias("alert_at"))


def _standing(alerts: DataFrame) -> DataFrame:
    """The alerts whose latest entry still holds."""
    last = alerts.groupBy("symbol", "silent_since").agg(F.max_by(F.struct("alert_at", "holds"), "epoch").alias("a"))
    return last.where("a.holds").select("symbol", "silent_since", "a.alert_at")


def start_silence_alerts(spark: SparkSession, stream: DataFrame, work: str, checkpoint: str, span: dt.timedelta = SPAN) -> StreamingQuery:
    """Log one alert under ``work`` whenever a symbol of the payload ``stream`` delivers nothing usable for ``span``."""

    def each_batch(batch: DataFrame, epoch: int) -> None:
        fetches = decode_fetches(batch).select("symbol", "landed_at", "status")
        landed = attempt_folder(f"{work}/landed", epoch)
        fetches.write.mode("errorifexists").parquet(landed)
        fetches = spark.read.parquet(landed)
        first, latest = fetches.agg(F.min("landed_at"), F.max("landed_at")).first()
        if first is None:
            return
        earlier = _log(spark, f"{work}/deliveries", _DELIVERIES).where(F.col("epoch") < epoch).select("symbol", "landed_at")
        seen = earlier.where("symbol IS NULL").agg(F.max("landed_at")).first()[0]
        new = fetches.where("status = 'ok'").select("symbol", "landed_at").distinct()
        clock = fetches.agg(F.max("landed_at").alias("landed_at")).select(F.lit(None).cast("string").alias("symbol"), "landed_at")
        new.unionByName(clock).write.mode("errorifexists").parquet(attempt_folder(f"{work}/deliveries", epoch))

        since = ntz(min(first, seen or first) - span)
        deliveries = earlier.where("symbol IS NOT NULL").unionByName(new).where(F.col("landed_at") >= since)
        now = silences(deliveries, max(latest, seen or latest), span)
        before = _standing(_log(spark, f"{work}/alerts", _ALERTS).where((F.col("epoch") < epoch) & (F.col("silent_since") >= since)))
        raised = now.join(before, ["symbol", "silent_since"], "left_anti").withColumn("holds", F.lit(True))
        ended = before.join(now, ["symbol", "silent_since"], "left_anti").withColumn("holds", F.lit(False))
        raised.unionByName(ended).write.mode("errorifexists").parquet(attempt_folder(f"{work}/alerts", epoch))

    return stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def silence_alerts(spark: SparkSession, work: str) -> DataFrame:
    """One row per silence found so far: symbol, silent_since and alert_at."""
    return _standing(_log(spark, f"{work}/alerts", _ALERTS))
