"""Near-duplicate documents by circulant MinHash.

Only two permutations make a signature. The first shuffles the shingles' places
on a circle of 2^32; the second, shifted by one more place for each coordinate,
ranks them, and the smallest rank is the coordinate. Bands of coordinates put
similar documents into common buckets, with as many bands as it takes to miss a
pair at the threshold less than once in a million. Every link is confirmed on
the full shingle sets.

Documents with equal sets are one class, so copies are never compared. Within a
bucket, members are compared with the most central one, not with each other: the
one whose buckets hold the most members. In a group of near copies that is the text
they come from, or one close to it. Where the other members then still belong to
several groups, those outside the largest group look for links by their rarest
shingles: whatever the order, two sets above the threshold share one of the first
few. So no link that joins two groups is left out, most near copies cost one
comparison each, and a member with many words of its own costs next to nothing.
Before full sets are read, a sketch with one bit for each coordinate rules out
pairs that are far below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteframe.functions.shipping import ship_package
from quoteframe.llm.components import components
from quoteframe.llm.shingles import mix, shingle_sets, word_hashes
from quoteframe.llm.tables import keep_rows, numbered_rows, numbered_texts, saved
from quoteframe.operators.joins import keep_keys

ROWS_PER_BAND = 5
MISS_RATE = 1e-6
SKETCH_BITS = 128
RARITY_CLASSES = 1 << 18
_CHUNK = 1 << 16


def bands_for(threshold: float) -> int:
    """Bands that miss a pair of this similarity with a probability below the miss rate."""
    return 1 if threshold >= 1 else math.ceil(math.log(MISS_RATE) / math.log(1 - threshold**ROWS_PER_BAND))


def most_different_bits(threshold: float, bits: int) -> int:
    """Bits in which two sketches may differ: a pair at the threshold exceeds this less often than the miss rate."""
    differ, tail, n = (1 - threshold) / 2, 1.0, 0
    while n < bits:
        tail -= math.comb(bits, n) * differ**n * (1 - differ) ** (bits - n)
        if tail < MISS_RATE / 10:
            break
        n += 1
    return n


def _rank(x: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Circulant MinHash coordinates (texts x ``size``) of non-empty shingle sets."""
    out = np.empty((len(sets), size), dtype=np.uint32)
    at = 0
    while at < len(sets):
        end, total = at, 0
        while end < len(sets) and (end == at or total + len(sets[end]) <= _CHUNK):
            total += len(sets[end])
            end += 1
        places = (mix(np.concatenate(sets[at:end])) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in sets[at : end - 1])])
        for k in range(size):
            out[at:end, k] = np.minimum.reduceat(_rank(places + np.uint32(k)), starts)
        at = end
    return out


def _band_keys(coordinates: np.ndarray) -> np.ndarray:
    grouped = coordinates.reshape(len(coordinates), -1, ROWS_PER_BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(grouped.shape[1], dtype=np.uint64), grouped.shape[:2])
    for j in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, j] + np.uint64(1))
    return keys.view(np.int64)


def _sketches(coordinates: np.ndarray) -> np.ndarray:
    """One bit for each of the first 128 coordinates, as two integers."""
    bits = (mix(coordinates[:, :SKETCH_BITS].astype(np.uint64)) >> np.uint64(63)).astype(np.uint8)
    padded = np.zeros((len(bits), SKETCH_BITS), dtype=np.uint8)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _sets_of(column: pa.ListArray, width: int) -> list[np.ndarray]:
    offsets = column.offsets.to_numpy()
    return shingle_sets(column.values.to_numpy()[offsets[0] : offsets[-1]].copy(), offsets[1:] - offsets[0], width)


def _signed(rows: DataFrame, width: int, bands: int) -> DataFrame:
    """row, doc_id, n_shingles, a 128-bit digest of the set, a sketch, and a key for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets_of(batch.column(2), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = np.zeros((len(sets), bands), dtype=np.int64)
            sketches = np.zeros((len(sets), 2), dtype=np.int64)
            if full:
                coordinates = signatures([sets[i] for i in full], bands * ROWS_PER_BAND)
                keys[full], sketches[full] = _band_keys(coordinates), _sketches(coordinates)
            digests = [np.array([mix(s + np.uint64(c)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64) for c in (1, 2)]
            columns = [*batch.columns[:2], pa.array([len(s) for s in sets], pa.int64()), *(pa.array(d.view(np.int64)) for d in digests), *map(pa.array, sketches.T.copy()), _lists(list(keys))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_shingles", "digest_a", "digest_b", "sketch_a", "sketch_b", "bands"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    words = rows.select("row", "doc_id", word_hashes(F.col("text")).alias("words"))
    return words.mapInArrow(sign, f"row long, doc_id {kind}, n_shingles long, digest_a long, digest_b long, sketch_a long, sketch_b long, bands array<long>")


def _full_sets(rows: DataFrame, width: int) -> DataFrame:
    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(_sets_of(batch.column(1), width))], ["row", "shingles"])

    return rows.select("row", word_hashes(F.col("text")).alias("words")).mapInArrow(list_sets, "row long, shingles array<long>")


def _rarest(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """``row, shingle, rest``: the rarest shingles of each set, as many as two linked sets must have one in common.

    Rarity is counted for a fixed number of shingle classes, so the table of
    counts has a bounded size; any common order gives right results. ``rest`` is
    how many shingles of the set are not rarer: the first common shingle of two
    sets is followed by all others that they share.
    """
    words = rows.select("row", word_hashes(F.col("text")).alias("words"))
    classes = np.uint64(RARITY_CLASSES - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CLASSES, dtype=np.int64)
        for batch in batches:
            for s in _sets_of(batch.column(1), width):
                np.add.at(total, s & classes, 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["class", "n"])

    counted = words.mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(RARITY_CLASSES, dtype=np.int64)
    often[counted["class"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets_of(batch.column(1), width)
            first = [s[np.lexsort((s, often[s & classes]))][: len(s) - -(-percent * len(s) // 100) + 1] for s in sets]
            flat = np.concatenate([np.zeros(0, np.uint64), *first]).view(np.int64)
            rest = np.concatenate([np.zeros(0, np.int64), *(len(s) - np.arange(len(f)) for s, f in zip(sets, first))])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), [len(s) for s in first])), pa.array(flat), pa.array(rest)], ["row", "shingle", "rest"])

    return words.mapInArrow(rarest, "row long, shingle long, rest long")


def _size_class(n: Column) -> Column:
    """Set sizes that differ by less than a twentieth share a class."""
    return F.floor(F.ln(n) / math.log(1.05))


def _partner_classes(n: Column, rest: Column, percent: int) -> Column:
    """The size classes of all sets that can link with a set of ``n`` shingles if at most ``rest`` of them are shared.

    Short texts that differ in a word or two have most shingles in common with
    all others of their kind; this keeps those that cannot link from meeting.
    """
    most = F.least(100 * n / percent, (100 + percent) * rest / percent - n)
    return F.sequence(_size_class(F.ceil(percent * n / 100)), _size_class(F.greatest(F.ceil(percent * n / 100), F.floor(most + 1e-6))))


def _confirmed(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    wanted = saved(pairs.select(F.col("a").alias("row")).union(pairs.select(F.col("b").alias("row"))).distinct(), "compared-rows")
    sets = saved(_full_sets(keep_keys(rows, wanted, ["row"]), width), "shingle-sets")
    first = pairs.join(sets.select(F.col("row").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = first.join(sets.select(F.col("row").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return saved(both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"), "confirmed-links")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` hundredths of the union; a group is everything that links
    reach. Null texts and texts without words have no shingles and link with
    nothing. Repeated rows are copies of each other. Null ids sort last. Other
    columns are not read. ``row_col`` names the stored row number of ``docs``, if
    it has one.

    Returns row, doc_id, n_shingles, component_id (smallest id of the group) and
    kept (the row that stays).
    """
    ship_package(docs.sparkSession)
    rows = numbered_texts(docs, id_col, text_col, row_col)
    signed = saved(_signed(rows, width, bands_for(percent / 100)), "signatures")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = saved(
        signed.where("n_shingles > 0").groupBy(*digest).agg(F.min(order).alias("first"), F.min("row").alias("node"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("sketch_a", "sketch_b", "bands"))), "set-classes"
    )
    about = classes.select("node", "n_shingles", "sketch_a", "sketch_b")
    placed = classes.select("node", "copies", F.explode("bands").alias("bucket"))
    sizes = saved(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    shared = saved(placed.join(sizes, "bucket"), "bucket-members")
    # Texts that differ little can be in the same buckets; the one that others come from has more copies.
    central = shared.groupBy("node").agg(F.struct(F.sum("n"), F.first("copies")).alias("met"))
    leads = saved(shared.join(central, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("lead")), "bucket-leads")
    bits = min(SKETCH_BITS, bands_for(percent / 100) * ROWS_PER_BAND)
    differ = lambda c: F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}")))
    may_link = (
        (100 * F.least("n_shingles", "other_n_shingles") >= percent * F.greatest("n_shingles", "other_n_shingles"))
        & (differ("sketch_a") + differ("sketch_b") <= most_different_bits(percent / 100, bits))
    )
    others = lambda df: df.select(*(F.col(c).alias(f"other_{c}") for c in df.columns))
    led = shared.join(leads, "bucket").where("node <> lead")
    met = led.select("node", F.col("lead").alias("other_node")).distinct()
    ordered = (F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"))
    stars = saved(met.join(about, "node").join(others(about), "other_node").where(may_link).select(*ordered).distinct(), "first-pairs")
    links = _confirmed(stars, rows, width, percent)
    grouped = components(links)
    members = saved(led.join(grouped, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("part")), "grouped-members")
    parts = members.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    mixed = saved(parts.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("most"), F.count("*").alias("parts")).where("parts > 1"), "mixed-buckets")
    loose = members.join(mixed, "bucket").groupBy("node", "part").agg(F.max(F.col("part") != F.col("most.part")).alias("outside"))
    loose = saved(loose.join(about, "node"), "loose-members")
    rare = saved(_rarest(keep_keys(rows, loose.select(F.col("node").alias("row")), ["row"]), width, percent).withColumnRenamed("row", "node").join(loose, "node"), "rare-shingles")
    outside = others(rare.where("outside").drop("outside")).withColumnRenamed("other_shingle", "shingle")
    outside = saved(outside.withColumn("size_class", F.explode(_partner_classes(F.col("other_n_shingles"), F.col("other_rest"), percent))), "outside-members")
    most = F.least("rest", "other_rest")
    enough = 100 * most >= percent * (F.col("n_shingles") + F.col("other_n_shingles") - most)
    meet = rare.withColumn("size_class", _size_class(F.col("n_shingles"))).join(outside, ["shingle", "size_class"])
    more = meet.where((F.col("part") != F.col("other_part")) & enough & may_link).select(*ordered).distinct()
    more = saved(more.join(stars, ["a", "b"], "left_anti"), "second-pairs")
    if not more.isEmpty():
        links = links.unionByName(_confirmed(more, rows, width, percent))
        grouped = components(links)
    classes = saved(classes.drop("bands", "copies", "sketch_a", "sketch_b").join(grouped, "node", "left").withColumn("part", F.coalesce("component", "node")), "classes")
    firsts = saved(classes.groupBy("part").agg(F.min("first").alias("stays")), "kept-documents")
    stays = saved(classes.join(firsts, "part").select(*digest, "stays"), "class-groups")
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    return signed.join(stays, digest, "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("stays", own)["doc_id"].alias("component_id"), (F.coalesce("stays", own)["row"] == F.col("row")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns kept."""
    rows, row_col = numbered_rows(docs)
    return keep_rows(rows, row_col, near_duplicates(rows, width, percent, id_col, text_col, row_col).where("kept"))
