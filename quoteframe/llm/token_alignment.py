"""Alignment of two tokenizers: which tokens of one overlap which tokens of the other.

A byte-level tokenizer (A) and a sentence-piece model (B) cut the same bytes in
different places. Tokens whose byte ranges overlap are linked. For every pair of
ids, the number of documents that hold it linked says how firmly the two belong
together; the best partners of an id are those with the highest count.

The work inside a task runs on whole Arrow columns, never on single tokens. A
block of documents is one byte string, so a token's end is the running sum of
token lengths, and it names its document too. An outer hash join of the ends of A
and B gives every place where either has a cut. Sorted by place, each row is one
link: its tokens are the next ones of A and of B to end. Places with both are
the limits of the groups that the cuts of A and B have in common.

Spark then adds up the pair counts of all blocks and hands each block the counts
of its own pairs. A block holds a bounded number of bytes (or one longer text),
so neither frequent pairs nor long tables grow what a task holds.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteframe.functions.shipping import ship_package
from quoteframe.llm.tables import saved
from quoteframe.llm.word_encoder import byte_letters

BLOCK_BYTES = 2 << 20
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# A pair of ids as one number: A's id above B's.
_B_BITS = 20
_SPACE = "▁"
# How byte-level BPE splits text into words before merging.
_BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space; a chunk of text starts at a space that follows any other character.
_OTHER_SPACES = "\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f" [ {_OTHER_SPACES}]*[^ {_OTHER_SPACES}]*(?:[{_OTHER_SPACES}][ {_OTHER_SPACES}]*[^ {_OTHER_SPACES}]*)*")
# Chunks that a task remembers with their tokens.
_MOST_CHUNKS = 300_000


class _Vocabulary:
    """The bytes of every token id, and the ids as decimal text with each separator that may follow."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pa.array(tokens, pa.binary())
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.texts = pa.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(len(tokens))], pa.binary())
        self.size = len(tokens)


def _joined(pool: pa.Array, ids: np.ndarray) -> memoryview:
    """The bytes of ``pool[id]`` for all ``ids``, as one piece of memory."""
    taken = pool.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int32)
    return memoryview(taken.buffers()[2] or b"").cast("B")[offsets[taken.offset] : offsets[taken.offset + len(taken)]]


def _sums_before(lengths: np.ndarray) -> np.ndarray:
    """Running sums with a leading 0: where each segment starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _as_lists(ids: list[list[int]]) -> pa.ListArray:
    ends = _sums_before(np.fromiter(map(len, ids), np.int64, len(ids)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(itertools.chain.from_iterable(ids), np.int32, ends[-1])))


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model = json.loads(byte_tokenizer)["model"]
        letters = {letter: byte for byte, letter in byte_letters().items()}
        special = {t["id"] for t in json.loads(byte_tokenizer)["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if i not in special}
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged != sorted(merged) or sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the byte-level tokenizer's ids don't follow the order of its merges")
        self.a = Encoding("bytes", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.vocab_a = _Vocabulary(sorted(ranks, key=ranks.get))
        b_bytes = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(_SPACE, " ").encode()
        self.vocab_b = _Vocabulary([b_bytes(i) for i in range(self.b.get_piece_size())])
        # Neither tokenizer merges across a space that follows another character; then chunks of a text can be encoded on their own.
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        apart = not any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        self.split = _CHUNK.findall if apart else lambda text: [text] if text else []
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict(lambda: len(self.known))
        self.pools = [pa.array([], pa.list_(pa.int32()))] * 2

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks that are new, and add their tokens to the pools."""
        # B puts a space before every text but an empty one.
        space = [self.b.piece_to_id(_SPACE)]
        new = list(map(self.a.encode_ordinary, chunks)), [ids or space for ids in self.b.encode([c[1:] for c in chunks], num_threads=1)]
        self.pools = [pa.concat_arrays([old, _as_lists(ids)]) for old, ids in zip(self.pools, new)]

    def _encode(self, texts: list[str | None]) -> list[pa.ListArray]:
        """Token ids of both per text; no ids where a text is empty or either tokenizer changes its bytes."""
        if len(self.known) > _MOST_CHUNKS:
            self._forget()
        spaced = [" " + t if t else "" for t in texts]
        chunks = [self.split(t) for t in spaced]
        before = len(self.known)
        at = pa.array(np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(chunks)), np.int32, sum(map(len, chunks))))
        if len(self.known) > before:
            self._learn(list(itertools.islice(self.known, before, None)))
        per_text = _sums_before(np.array([len(found) for found in chunks], np.int64))
        wanted = "".join(spaced).encode()
        ends = _sums_before(np.array([len(t.encode()) for t in spaced], np.int64))
        sides, good = [], np.ones(len(texts), bool)
        for pool, vocab in zip(self.pools, (self.vocab_a, self.vocab_b)):
            taken = pool.take(at)
            ids = taken.flatten()
            tokens = _sums_before(taken.value_lengths().to_numpy())[per_text]
            sides.append((ids, tokens))
            held = _joined(vocab.bytes, ids.to_numpy())
            if held != wanted:
                places = _sums_before(vocab.lengths[ids.to_numpy()])[tokens]
                good &= [held[places[i] : places[i + 1]] == wanted[ends[i] : ends[i + 1]] for i in range(len(texts))]
        lists = [pa.ListArray.from_arrays(pa.array(tokens, pa.int32()), ids) for ids, tokens in sides]
        return lists if good.all() else [pc.if_else(pa.array(good), side, pa.scalar([], side.type)) for side in lists]

    def block(self, texts: list[str | None]) -> dict:
        """What one block of texts gives: per text n_a, n_b, n_groups and groups_sha256; its pairs, how many texts hold each, and where."""
        lists_a, lists_b = self._encode(texts)
        ends = []
        for lists, vocab, name in ((lists_a, self.vocab_a, "a"), (lists_b, self.vocab_b, "b")):
            ids = lists.flatten()
            ends.append(pa.table({"end": np.cumsum(vocab.lengths[ids.to_numpy()]), name: ids}))
        cuts = ends[0].join(ends[1], "end", join_type="full outer", use_threads=False).sort_by("end")
        both = pc.and_(cuts["a"].is_valid(), cuts["b"].is_valid()).to_numpy()
        parents = [pc.list_parent_indices(lists).to_numpy() for lists in (lists_a, lists_b)]
        # The documents' ends lie in the ends of both; the cuts up to each belong to its document.
        filled = np.unique(parents[0])
        doc_ends = ends[0]["end"].to_numpy()[np.searchsorted(parents[0], filled, "right") - 1]
        doc = np.repeat(filled, np.diff(np.searchsorted(cuts["end"].to_numpy(), doc_ends, "right"), prepend=0))
        # All texts end in a cut of both, so the next token to end is never another text's.
        a, b = (pc.fill_null_backward(cuts[c].combine_chunks()).cast(pa.int64()) for c in "ab")
        links = pa.table({"doc": doc, "pair": pc.bit_wise_or(pc.shift_left(a, _B_BITS), b)})
        held = links.group_by(["doc", "pair"], use_threads=False).aggregate([("pair", "count")]).sort_by("doc")
        counts = held.group_by("pair", use_threads=False).aggregate([("doc", "count")]).sort_by("pair")
        n = len(texts)
        per_text = lambda column: np.bincount(column.to_numpy(), minlength=n)
        return {
            "n_a": lists_a.value_lengths(), "n_b": lists_b.value_lengths(),
            "n_groups": np.bincount(doc[both], minlength=n),
            "groups_sha256": self._digests(ends, parents, cuts["end"].to_numpy()[both], n),
            "pairs": counts["pair"], "n_docs": counts["doc_count"],
            "n_held": per_text(held["doc"]),
            "held": np.searchsorted(counts["pair"].to_numpy(), held["pair"].to_numpy()), "times": held["pair_count"],
        }

    def _digests(self, ends: list[pa.Table], parents: list[np.ndarray], limits: np.ndarray, n: int) -> list[str]:
        """SHA-256 of every text's groups, written as ``a1,a2|b1;a3|b2,b3``; groups end at ``limits``."""
        sides, vocabularies = [e["end"].to_numpy() for e in ends], (self.vocab_a, self.vocab_b)
        groups = [np.searchsorted(limits, side) for side in sides]
        # A token's place in the text: those of its side before it, and the other side's in earlier groups (for B: also in its own).
        per_group = [_sums_before(np.bincount(g, minlength=len(limits))) for g in groups]
        places = [np.arange(len(groups[0])) + per_group[1][groups[0]], np.arange(len(groups[1])) + per_group[0][groups[1] + 1]]
        order = np.zeros(sum(map(len, sides)), np.int64)
        lengths = np.zeros(len(order), np.int64)
        pool = pa.concat_arrays([v.texts for v in vocabularies])
        pool_lengths = np.diff(np.frombuffer(pool.buffers()[1], np.int32)[: len(pool) + 1])
        for k, (side, vocab, name) in enumerate(zip(sides, vocabularies, "ab")):
            last = side == limits[groups[k]]
            which = ends[k][name].to_numpy() + vocab.size * np.where(last, k + 1, 0) + (3 * self.vocab_a.size if k else 0)
            order[places[k]] = which
            lengths[places[k]] = pool_lengths[which]
        text, starts = _joined(pool, order), _sums_before(lengths)
        tokens = _sums_before(sum(np.bincount(p, minlength=n) for p in parents))
        bounds = starts[tokens]
        return [hashlib.sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds[:-1], bounds[1:])]


_PER_TEXT = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups_sha256": "string", "n_held": "int"}
_PER_BLOCK = {"pairs": "long", "n_docs": "int", "held": "int", "times": "int"}


def _blocks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` (id, text) in parts of at most ``most_bytes``, or one row if it is longer."""
    for batch in batches:
        sizes = _sums_before(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _aligned_blocks(docs: DataFrame, byte_tokenizer_file: str | None, piece_model_file: str | None, id_col: str, text_col: str) -> DataFrame:
    """One row per block of documents, with the columns of :meth:`Aligner.block` as lists."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer_file or os.path.join(folder, BYTE_TOKENIZER_FILE), encoding="utf-8") as f:
        byte_tokenizer = f.read()
    with open(piece_model_file or os.path.join(folder, PIECE_MODEL_FILE), "rb") as f:
        piece_model = f.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    kinds = _PER_TEXT | _PER_BLOCK
    schema = f"block long, doc_id array<{id_type}>, " + ", ".join(f"{c} array<{t}>" for c, t in kinds.items())
    arrow = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_tokenizer, piece_model)
        block = TaskContext.get().partitionId() << 33
        for part in _blocks(batches, BLOCK_BYTES):
            found = aligner.block(part.column(1).to_pylist())
            columns = [part.column(0)]
            for c, kind in kinds.items():
                values = found[c]
                values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values if isinstance(values, pa.Array) else pa.array(values)
                columns.append(values.cast(arrow[kind]))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *lists], ["block", "doc_id", *kinds])
            block += 1

    return rows.mapInArrow(align, schema)


def _pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, a, b, count, best`` over all blocks; ``best`` marks the highest count of an A id, ties included."""
    counts = blocks.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("count"))
    a = F.shiftright("pair", _B_BITS)
    # An A id has at most as many partners as B has ids.
    highest = F.max("count").over(Window.partitionBy(a))
    return counts.select("pair", a.cast("int").alias("a"), (F.col("pair") % (1 << _B_BITS)).cast("int").alias("b"), "count", (F.col("count") == highest).alias("best"))


def linked_pairs(docs: DataFrame, byte_tokenizer_file: str | None = None, piece_model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mapping between the vocabularies: ``a, b, count, best`` for every pair of ids linked in ``docs``."""
    blocks = saved(_aligned_blocks(docs, byte_tokenizer_file, piece_model_file, id_col, text_col), "aligned-blocks")
    return _pair_counts(blocks).drop("pair")


def align_documents(docs: DataFrame, byte_tokenizer_file: str | None = None, piece_model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizers on every document.

    Returns doc_id, n_a and n_b (tokens), n_groups (between common cuts), n_links,
    n_best (links whose count is the highest of their A id), count_sum (over links)
    and groups_sha256. Null and empty texts, and texts that a tokenizer does not keep
    byte by byte, have zeros and an empty groups_sha256. Repeated and null ids are
    rows like any other. Files default to those in ``TOKENIZER_DIR``.
    """
    ship_package(docs.sparkSession)
    blocks = saved(_aligned_blocks(docs, byte_tokenizer_file, piece_model_file, id_col, text_col), "aligned-blocks")
    counts = saved(_pair_counts(blocks), "pair-counts")
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    answers = asked.join(counts, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("c"))
    answers = answers.select("block", F.col("c.count").alias("counts"), F.col("c.best").alias("best"))
    per_text = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_held"]
    joined = blocks.select("block", *per_text, "held", "times").join(answers, "block", "left").select(*per_text, "held", "times", "counts", "best")
    id_type = docs.schema[id_col].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lists = {c: batch.column(c)[row].values for c in batch.schema.names}
                n = len(lists["doc_id"])
                text = np.repeat(np.arange(n), lists["n_held"].to_numpy())
                held, times = lists["held"].to_numpy(), lists["times"].to_numpy()
                sums = lambda values: np.add.reduceat(np.append(values, 0), bounds[:-1]) * (bounds[1:] > bounds[:-1])
                bounds = _sums_before(np.bincount(text, minlength=n))
                if len(held):
                    count = lists["counts"].to_numpy()[held] * times
                    best = lists["best"].to_numpy(zero_copy_only=False)[held] * times
                else:
                    count = best = held.astype(np.int64)
                columns = [lists["doc_id"], lists["n_a"], lists["n_b"], lists["n_groups"], *(pa.array(sums(v.astype(np.int64))) for v in (times, best, count)), lists["groups_sha256"]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return joined.mapInArrow(add_up, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
