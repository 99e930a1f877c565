"""Removal of byte passages that occur more than once in a collection.

Every window of a fixed number of bytes has an anchor, the gram in it with the
smallest hash, and equal windows have equal anchors. So texts are first reduced
to short segments, one for each anchor, and only segments whose anchor occurs
again are looked at. Where all of them are equal, every window repeats.

Where they differ, the segments with one anchor are a small collection of
aligned documents, which is ordered column by column: each round takes in one
more symbol of every document and splits the groups that had a common prefix so
far. Two windows are equal exactly if their documents are still together after
the window's symbols on both sides of the anchor. The number of rounds is
bounded by the window, not by the length of the texts.

A passage with very many different surroundings gives one anchor very many
segments. Those are not ordered in one place: their windows are hashed, and
Spark counts equal ones, which spreads a single anchor over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteframe.functions.shipping import ship_package
from quoteframe.llm.byte_windows import RangeHashes, anchored_runs
from quoteframe.llm.shingles import mix
from quoteframe.llm.tables import numbered_texts, saved

COLLECTION_ROWS = 20_000
#: An anchor with more segments than this is spread over tasks.
ANCHOR_ROWS = 5_000


def _segments(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """row, start, windows, anchor (hash of the gram), place (of the gram in the segment), digest (of the whole segment)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = np.frombuffer(body.as_buffer(), dtype=np.uint8)
                if len(body) >= window:
                    hashes = RangeHashes(body)
                    starts, windows, anchors = anchored_runs(hashes, len(body), window, gram)
                    found.append((np.full(len(starts), row), starts, windows, hashes.of(anchors, anchors + gram, 1).view(np.int64), anchors - starts, hashes.of(starts, starts + windows + window - 1).view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["row", "start", "windows", "anchor", "place", "digest"])

    return rows.mapInArrow(cut, "row long, start long, windows long, anchor long, place long, digest long")


def _sides(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """The bytes before (last first) and after the anchor of the segments that each row of ``rows`` lists."""
    most = window - gram

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, segments in zip(batch.column("body"), batch.column("segments")):
                body = body.as_py()
                for s in segments.as_py():
                    at = s["start"] + s["place"]
                    before, after = body[max(0, at - most) : at][::-1], body[at + gram : at + gram + most]
                    out.append((s["anchor"], s["digest"], s["windows"], s["place"], s["copies"], s["spread"], before.ljust(most, b"\0"), after.ljust(most, b"\0")))
            if out:
                kinds = [pa.int64()] * 5 + [pa.bool_()] + [pa.binary()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*out), kinds)], ["anchor", "digest", "windows", "place", "copies", "spread", "before", "after"])

    return rows.mapInArrow(read, "anchor long, digest long, windows long, place long, copies long, spread boolean, before binary, after binary")


def _prefix_groups(start: np.ndarray, symbols: np.ndarray) -> list[np.ndarray]:
    """Groups of documents with a common prefix, for each prefix length, one more symbol of every document a round."""
    groups = [start]
    for column in symbols.T:
        groups.append(np.unique(groups[-1].astype(np.int64) * 256 + column, return_inverse=True)[1])
    return groups


def _repeats(window: int, gram: int):
    most = window - gram

    def order(collection: pd.DataFrame) -> pd.DataFrame:
        """For each segment of a collection, the runs of its windows that occur again."""
        matrix = lambda c: np.frombuffer(b"".join(collection[c]), dtype=np.uint8).reshape(len(collection), most)
        anchors = np.unique(collection["anchor"], return_inverse=True)[1]
        left, right = _prefix_groups(anchors, matrix("before")), _prefix_groups(anchors, matrix("after"))
        windows, place, copies = (collection[c].to_numpy() for c in ("windows", "place", "copies"))
        again = np.zeros((len(collection), most + 2), dtype=np.int8)
        for before in range(most + 1):
            own = np.flatnonzero((before <= place) & (before > place - windows))
            if len(own):
                _, group = np.unique(left[before][own] * np.int64(len(collection)) + right[most - before][own], return_inverse=True)
                again[own, place[own] - before + 1] = np.bincount(group, copies[own])[group] > 1
        edges = np.diff(np.concatenate([again, np.zeros((len(collection), 1), np.int8)], axis=1), axis=1)
        rows, first = np.nonzero(edges == 1)
        _, last = np.nonzero(edges == -1)
        return pd.DataFrame({"anchor": collection["anchor"].to_numpy()[rows], "digest": collection["digest"].to_numpy()[rows], "first": first, "n": last - first})

    return order


def _spread_repeats(sides: DataFrame, window: int, gram: int) -> DataFrame:
    """What ``_repeats`` finds, by counting the hashes of all windows of the segments."""
    most = window - gram

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "digest", "windows", "place", "copies"]
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                found = []
                for *segment, before, after in zip(*(part.column(c).to_pylist() for c in [*names, "before", "after"])):
                    anchor, digest, windows, place, copies = segment
                    at = np.arange(windows)
                    # The anchor is equal in all of them, so a window is told by the bytes around it and its anchor's place.
                    first = most - place + at
                    around = RangeHashes(np.frombuffer(before[::-1] + after, dtype=np.uint8)).of(first, first + most)
                    key = mix(around + first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
                    found.append((np.full(windows, anchor), np.full(windows, digest), at, key, np.full(windows, copies)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "digest", "at", "key", "copies"])

    windows = sides.mapInArrow(cut, "anchor long, digest long, at long, key long, copies long")
    again = saved(windows.groupBy("anchor", "key").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "key"), "windows-found-again")
    places = windows.drop("copies").join(again, ["anchor", "key"]).groupBy("anchor", "digest").agg(F.collect_list("at").alias("at"))
    edge = lambda step: F.array_sort(F.array_except("at", F.transform("at", lambda a: a + step)))
    runs = places.select("anchor", "digest", F.explode(F.arrays_zip(edge(1).alias("first"), edge(-1).alias("last"))).alias("run"))
    return runs.select("anchor", "digest", "run.first", (F.col("run.last") - F.col("run.first") + 1).alias("n"))


def _without(rows: DataFrame, window: int, with_text: bool) -> DataFrame:
    """Cut the windows that ``repeats`` lists out of every body."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if with_text else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, repeats in zip(batch.column("body"), batch.column("repeats")):
                body, kept, spans = body.as_py(), [], 0
                end = -1
                for r in sorted(repeats.as_py() or [], key=lambda r: r["first"]):
                    if r["first"] > end:
                        kept.append(body[max(end, 0) : r["first"]])
                        spans += 1
                    end = max(end, r["first"] + r["n"] + window - 1)
                kept = b"".join([*kept, body[max(end, 0) :]])
                out.append((len(body), len(body) - len(kept), spans, hashlib.sha256(kept).hexdigest(), *([kept] if with_text else [])))
            if out:
                kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, type=k) for c, k in zip(zip(*out), kinds))], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else ""))


def remove_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """One row per document without the bytes that repeated passages cover.

    A byte goes if a string of ``window`` bytes covers it that starts anywhere
    else too, in the same document or another one; overlaps count, and all
    strings are judged on the whole input. Null texts are empty, texts shorter
    than the window stay whole, and repeated rows are copies of each other.
    Other columns are not read.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and,
    with ``with_text``, the remaining bytes as ``kept`` (a cut may fall inside a
    character).
    """
    ship_package(docs.sparkSession)
    gram = max(1, window * 2 // 5)
    texts = numbered_texts(docs, id_col, text_col).select("row", "doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("body"))
    segments = saved(_segments(texts.select("row", "body"), window, gram), "segments")
    anchors = segments.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")).where("n > 1")
    shared = saved(segments.join(saved(anchors, "shared-anchors"), "anchor"), "shared-segments")
    whole = shared.where("NOT mixed").select("row", F.col("start").alias("first"), F.col("windows").alias("n"))
    mixed = shared.where("mixed")
    fields = ["row", "start", "place", "windows"]
    kinds = mixed.groupBy("anchor", "digest").agg(F.min(F.struct(*fields)).alias("one"), F.count("*").alias("copies"), (F.first("n") > ANCHOR_ROWS).alias("spread"))
    listed = saved(kinds.groupBy("one.row").agg(F.collect_list(F.struct("one.start", "one.place", "one.windows", "anchor", "digest", "copies", "spread")).alias("segments")), "segments-to-read")
    sides = saved(_sides(texts.select("row", "body").join(listed, "row").select("body", "segments"), window, gram), "segment-sides")
    together, spread = sides.where("NOT spread").drop("spread"), sides.where("spread")
    collections = 1 + together.count() // COLLECTION_ROWS
    repeats = saved(
        together.withColumn("collection", F.pmod("anchor", F.lit(collections))).groupBy("collection").applyInPandas(_repeats(window, gram), "anchor long, digest long, first long, n long"),
        "repeated-windows",
    )
    if not spread.isEmpty():
        repeats = repeats.unionByName(saved(_spread_repeats(spread, window, gram), "repeated-windows"))
    parts = mixed.select("row", "start", "anchor", "digest").join(repeats, ["anchor", "digest"]).select("row", (F.col("start") + F.col("first")).alias("first"), "n")
    runs = saved(whole.unionByName(parts).groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("repeats")), "repeated-runs")
    return _without(texts.join(runs, "row", "left").select("doc_id", "body", "repeats"), window, with_text)
