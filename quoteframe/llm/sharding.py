"""Balanced shards by vector bin packing.

Documents with equal texts form a group that stays in one shard. From the
largest down, each group goes to the shard where the dot product of its vector
of bytes, tokens and rows with what the shard still has room for is highest.
Groups that are small against a shard are placed in bundles by the hash of
their text, so the number of placements is bounded whatever the corpus holds.
Only a group that exceeds a whole shard's fair share is spread, in parts as
small as a bundle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quoteframe.llm.tables import saved, with_row_ids

ROW_OVERHEAD = 16


def pack_vectors(demands: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``demands`` (groups x measures) by the dot-product rule."""
    total = demands.sum(axis=0)
    share = demands / np.where(total > 0, total, 1)
    room = np.full((shards, demands.shape[1]), 1.0 / shards)
    shard = np.zeros(len(demands), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        shard[i] = best = int(np.argmax(room @ share[i]))
        room[best] -= share[i]
    return shard


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", bundles_per_shard: int = 256) -> DataFrame:
    """One row per document with its shard and its place there.

    ``size`` is the UTF-8 length of the text plus a fixed overhead; null texts
    have no bytes. Repeated and null ids are rows like any other. Slots run from
    0 without gaps in every shard. A group of equal texts is split only where it
    exceeds a shard's fair share of bytes or rows. Other columns of ``docs`` are not read.

    Returns doc_id, size, text_crc32, tokens, shard, slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_row_ids(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "row").select(
        "row", "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.size(F.split(text, r"\s+")).cast("long").alias("tokens"), F.xxhash64(text).alias("group"),
    )
    rows = saved(rows, "shard-rows")
    bundles = shards * bundles_per_shard
    total_bytes, total_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(1)), F.greatest(F.count("*"), F.lit(1))).first()
    # In bundles: what a group takes of all bytes or all rows. Those above one are fewer than twice the bundles.
    takes = F.greatest(F.sum("size") / total_bytes, F.count("*") / total_rows) * bundles
    large = rows.groupBy("group").agg(takes.alias("takes")).where("takes > 1")
    # A large group is cut into cells, so that no task numbers all of its rows; its cells are placed together.
    cell = F.when(F.col("takes").isNull(), F.pmod("group", F.lit(bundles))).otherwise(F.xxhash64("group", F.pmod(F.xxhash64("row"), F.ceil("takes"))))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("cell", cell)
    unit = F.when(F.col("takes") <= bundles_per_shard, F.col("group")).otherwise(F.col("cell"))
    stats = rows.groupBy("cell").agg(F.min(unit), F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("cell").collect()
    plan = np.array([list(r) for r in stats], dtype=np.int64).reshape(-1, 5)
    units, member = np.unique(plan[:, 1], return_inverse=True)
    demands = np.zeros((len(units), 3))
    np.add.at(demands, member, plan[:, 2:])
    filled, placed = [0] * shards, []
    for name, home, n in zip(plan[:, 0].tolist(), pack_vectors(demands, shards)[member].tolist(), plan[:, 4].tolist()):
        placed.append((name, home, filled[home]))
        filled[home] += n
    homes = docs.sparkSession.createDataFrame(placed, "cell long, shard int, start long")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("row")) - 1
    return rows.withColumn("place", place).join(F.broadcast(homes), "cell").select(
        "doc_id", "size", "text_crc32", "tokens", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot")
    )
