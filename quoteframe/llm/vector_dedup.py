"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated quickly (random signs and a Hadamard transform, three times
over), and the nearest signed axis is its hash. Two rotations make a bucket, and
more of them in tables with very many vectors, so that buckets grow far slower than
the table. For each of a few tables a vector enters the buckets of its two nearest axes
per rotation, so near vectors meet although one of them lies close to a border.
There are as many tables as it takes to miss a pair at the threshold less than once
in a million. Every pair that meets is verified by its cosine in double precision.

Equal vectors are one row with a weight. Members of a bucket meet in blocks of
bounded size: small buckets share a block, and a large bucket is cut into blocks
that are compared two at a time. The blocks only give counts and a spanning
forest of the links, never all pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteframe.functions.shipping import ship_package
from quoteframe.llm.components import components
from quoteframe.llm.tables import saved, with_row_ids

MISS_RATE = 1e-6
BLOCK = 512
BUCKET_ROWS = 2048
#: More rotations would put each vector into too many buckets; only vectors of very few dimensions would need them.
MOST_ROTATIONS = 4


def _hadamard(x: np.ndarray) -> np.ndarray:
    size, half = x.shape[1], 1
    while half < size:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def _padded_size(dims: int) -> int:
    return max(2, 1 << (dims - 1).bit_length())


def _nearest_axes(vectors: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """The two nearest signed axes of each vector (rows, filled up with zeros) after one rotation."""
    for flip in flips:
        vectors = _hadamard(vectors * flip)
    axes = np.argpartition(-np.abs(vectors), 1, axis=1)[:, :2]
    return 2 * axes + (np.take_along_axis(vectors, axes, axis=1) > 0)


@lru_cache
def _meeting_chance(dims: int, threshold: float, pairs: int = 2000) -> float:
    """How often two vectors at the threshold share one of their two nearest axes, from made pairs."""
    rng, size = np.random.default_rng(dims), _padded_size(dims)
    one, other = np.zeros((2, pairs, size))
    one[:, :dims], other[:, :dims] = rng.normal(size=(2, pairs, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    other = threshold * one + math.sqrt(max(0.0, 1 - threshold**2)) * other
    flips = rng.choice([-1.0, 1.0], (3, size))
    return (_nearest_axes(one, flips)[:, :, None] == _nearest_axes(other, flips)[:, None, :]).any(axis=(1, 2)).mean()


def hash_shape(dims: int, threshold: float, rows: int, bucket_rows: int = BUCKET_ROWS) -> tuple[int, int]:
    """Rotations per bucket and number of tables for ``rows`` vectors.

    An average bucket holds ``bucket_rows`` vectors at most, as far as
    ``MOST_ROTATIONS`` allows.
    """
    rotations = 2
    while rotations < MOST_ROTATIONS and rows > bucket_rows * _padded_size(dims) ** rotations:
        rotations += 1
    missed = 1 - min(_meeting_chance(dims, threshold) ** rotations, 1 - MISS_RATE)
    return rotations, math.ceil(math.log(MISS_RATE) / math.log(missed))


def bucket_keys(vectors: np.ndarray, rotations: int, tables: int) -> np.ndarray:
    """The buckets of each vector (rows) as integers: for each table, one per choice among the near axes."""
    size = _padded_size(vectors.shape[1])
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (tables, rotations, 3, size))
    keys = []
    for t in range(tables):
        own = np.full((len(vectors), 1), t, dtype=np.int64)
        for flips in signs[t]:
            own = (own[:, :, None] * 2 * size + _nearest_axes(padded, flips)[:, None, :]).reshape(len(vectors), -1)
        keys.append(own)
    return np.concatenate(keys, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest value first keeps tiny and huge vectors from under- or overflowing.
    x = vectors.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _bucketing(threshold: float, rows: int, bucket_rows: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def buckets(vectors: pa.Array) -> pa.Array:
        offsets = vectors.offsets.to_numpy()
        flat, starts, dims = vectors.values.to_numpy(), offsets[:-1], np.diff(offsets)
        out = [np.zeros(0, dtype=np.int64)] * len(dims)
        for d in np.unique(dims):
            of_size = np.nonzero(dims == d)[0]
            keys = bucket_keys(_unit(flat[starts[of_size][:, None] + np.arange(d)]), *hash_shape(int(d), threshold, rows, bucket_rows))
            for row, own in zip(of_size, keys):
                out[row] = own
        ends = np.cumsum([0, *map(len, out)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *out])))

    return buckets


def _reached(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows, the first row that the links a-b reach."""
    label = np.arange(size)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _comparison(threshold: float, rows: int, bucket_rows: int):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        """Links between the rows of one block or of two: for each vector its new links and a vector that they reach.

        Rows meet if they share label and bucket; rows of two blocks of a large
        bucket (sides 1 and 2) only meet across. A pair that shares several
        buckets is counted in the first.
        """
        x = _unit(np.stack(cell["vector"].to_numpy()))
        keys, at = bucket_keys(x, *hash_shape(x.shape[1], threshold, rows, bucket_rows)), cell["bucket"].to_numpy()
        node, side, weight = (cell[c].to_numpy() for c in ("node", "side", "weight"))
        group = cell.groupby(["label", "bucket"], sort=False).ngroup().to_numpy()
        near = (x @ x.T >= threshold) & (group[:, None] == group[None, :]) & ((side[:, None] == 0) | (side[:, None] != side[None, :]))
        a, b = np.nonzero(np.triu(near, 1))
        counted = np.zeros(len(a), dtype=bool)
        for i in range(0, len(a), 10_000):
            of_a, of_b = keys[a[i : i + 10_000]], keys[b[i : i + 10_000]]
            shared = (of_a[:, :, None] == of_b[:, None, :]).any(axis=2)
            counted[i : i + 10_000] = np.where(shared, of_a, np.iinfo(np.int64).max).min(axis=1) == at[a[i : i + 10_000]]
        a, b = a[counted], b[counted]
        links = np.bincount(a, weight[b], len(cell)) + np.bincount(b, weight[a], len(cell))
        found = np.nonzero(links)[0]
        return pd.DataFrame({"node": node[found], "links": links[found].astype(np.int64), "reaches": node[_reached(a, b, len(cell))[found]]})

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked if their labels are equal and their cosine is at least
    ``threshold``. Vectors that are null, empty or zero or hold null or
    non-finite values, and vectors without a label, link with nothing, nor do
    vectors of different length. ``n_links`` counts the other rows linked
    directly, repeated rows included; ``component_id`` is the smallest id that
    links reach; ``kept`` marks the row that stays. Other columns are not read.
    ``bucket_rows`` is how many vectors an average bucket may hold.
    """
    ship_package(vectors.sparkSession)
    rows = with_row_ids(
        vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("string").alias("label")), "row"
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = saved(rows.withColumn("vector", F.when(usable, F.col("vector"))).withColumn("digest", F.when(usable, F.sha2(F.to_json(F.struct("vector", "label")), 256))), "vectors")
    order = F.struct(F.col("vec_id").isNull().alias("no_id"), "vec_id", "row")
    nodes = saved(
        rows.where("vector IS NOT NULL").groupBy("digest").agg(
            F.min("row").alias("node"), F.min(order).alias("first"), F.count("*").alias("weight"), F.any_value("vector").alias("vector"), F.any_value("label").alias("label")
        ), "distinct-vectors",
    )
    hashing = (threshold, nodes.count(), bucket_rows)
    placed = saved(nodes.select("node", "label", F.size("vector").alias("dims"), F.explode(_bucketing(*hashing)("vector")).alias("bucket")), "vector-buckets")
    full = saved(placed.groupBy("label", "dims", "bucket").agg(F.count("*").alias("n")).where("n > 1"), "full-buckets")
    met = saved(placed.join(full, ["label", "dims", "bucket"]), "met-vectors")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = max(1, met.where(F.col("n") <= BLOCK).count() // BLOCK)
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    met = met.withColumn("own", own).withColumn("blocks", blocks).withColumn("other", other).select(
        "node", "label", "dims", "bucket",
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("label", "bucket"), F.lit(cells)))
        .otherwise(F.xxhash64("label", "bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("cell"),
    )
    filled = met.join(nodes.select("node", "weight", "vector"), "node")
    found = saved(filled.groupBy("dims", "cell").applyInPandas(_comparison(*hashing), "node long, links long, reaches long"), "vector-links")
    grouped = components(found.select(F.col("node").alias("a"), F.col("reaches").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.drop("vector").join(counts, "node", "left").join(grouped, "node", "left")
    parts = saved(joined.select("digest", "first", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("part")), "vector-groups")
    firsts = saved(parts.groupBy("part").agg(F.min("first").alias("stays")), "kept-vectors")
    named = saved(parts.join(firsts, "part").select("digest", "n_links", "stays"), "named-vectors")
    stays = F.coalesce("stays", order)
    return rows.join(named, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), stays["vec_id"].alias("component_id"), (stays["row"] == F.col("row")).alias("kept")
    )
