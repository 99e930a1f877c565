"""Sampled sentence-piece segmentation and lossless decoding.

All ways to write a text as vocabulary pieces form a lattice. A forward pass
sums the probability of everything up to each place, and a backward pass then
draws one piece after the other from the end (forward filtering, backward
sampling). The draws come from a hash of the row's key, so a row has the same
segmentation on every run and every cluster layout.

A piece never reaches over the start of a run of spaces, so the lattice falls
apart into words. The forward pass runs once per distinct word and keeps, for
each place in it, the cumulative probabilities of the pieces that end there;
the backward pass draws for all words of many texts at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteframe.functions.shipping import ship_package
from quoteframe.llm.shingles import mix

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands for a space mark that is part of the text; no valid text holds a lone surrogate.
_LITERAL = "\udfff"
_MOST_PLACES = 2_000_000
_CHUNK_WORDS = 50_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_POWERS = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(255, _BASE)]))


def _symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


def load_pieces(model_file: str | None = None) -> tuple[dict[str, int], list[int], list[bytes]]:
    """Ids of the normal pieces, ids of the 256 byte pieces, and the bytes that each id stands for."""
    model = spm.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    normal, single, content = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = i
            content.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or SPACE in piece.lstrip(SPACE):
            content.append(b"")
        else:
            normal[piece] = i
            content.append(piece.replace(SPACE, " ").encode())
    return normal, single, content


class _Lattices:
    """The forward pass over every distinct word, kept as tables that grow with new words.

    A place is a distance from the start of a word, and a choice is a piece that
    ends there. The choices of a place lie together from ``first`` on, longest
    piece first, with their cumulative probabilities in ``reach``.
    """

    def __init__(self, normal: dict[str, int], single: list[int], temperature: float):
        # Pieces are ordered by merge rank; their frequency falls about as one over the rank (Zipf's law).
        lowest = min(normal.values(), default=0)
        self.rare = (len(normal) + 2.0) ** -temperature
        self.by_length = {}
        for length in sorted({len(p) for p in normal}):
            pieces = [p for p in normal if len(p) == length]
            keys = np.zeros(len(pieces), dtype=np.uint64)
            for column in _symbols("".join(pieces)).reshape(-1, length).T:
                keys = keys * _BASE + column
            keys, ids = mix(keys), np.array([normal[p] for p in pieces], dtype=np.int32)
            order = np.argsort(keys)
            seen = np.zeros(1 << 16, dtype=bool)
            seen[keys & np.uint64(0xFFFF)] = True
            self.by_length[length] = keys[order], ids[order], (ids[order] - lowest + 2.0) ** -temperature, seen
        self.empty()

    def empty(self) -> None:
        self.words: dict[str, int] = {}
        self.places = 0
        self.first, self.reach, self.piece, self.length = (np.zeros(0, d) for d in (np.int32, np.float32, np.int32, np.uint8))

    def add(self, words: list[str]) -> None:
        """Run the forward pass over new words, all at once."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        self.words.update(zip(words, (starts + self.places).tolist()))
        symbols = _symbols("".join(words))
        depth = np.arange(len(symbols)) - np.repeat(starts, sizes)
        ends, lengths, pieces, chances = [], [], [], []
        keys, at = symbols.copy(), np.arange(len(symbols))
        for length in range(1, max(self.by_length, default=0) + 1):
            at = at[depth[at] >= length - 1]
            if length > 1:
                keys[at] += symbols[at - length + 1] * _BASE_POWERS[length - 1]
            if length in self.by_length:
                table, ids, chance, seen = self.by_length[length]
                own = mix(keys[at])
                maybe = np.flatnonzero(seen[own & np.uint64(0xFFFF)])
                place = np.minimum(np.searchsorted(table, own[maybe]), len(table) - 1)
                hit = table[place] == own[maybe]
                ends.append(at[maybe[hit]])
                pieces.append(ids[place[hit]])
                chances.append(chance[place[hit]])
                lengths.append(np.full(len(ends[-1]), length, dtype=np.int32))
            if length == 1:
                # A character without a piece of its own is written as bytes: minus its code point, minus 1.
                have = np.zeros(len(symbols), dtype=bool)
                have[ends[0] if ends else []] = True
                bare = np.flatnonzero(~have)
                ends.append(bare)
                pieces.append(-symbols[bare].astype(np.int32) - 1)
                chances.append(np.full(len(bare), self.rare))
                lengths.append(np.ones(len(bare), dtype=np.int32))
        end, length, piece, chance = (np.concatenate(x[::-1]) for x in (ends, lengths, pieces, chances))
        order = np.argsort(end, kind="stable")
        end, length, piece, chance = end[order], length[order], piece[order], chance[order]
        reach = self._forward(end, length, chance, depth)
        first = np.searchsorted(end, np.arange(len(symbols))) + len(self.reach)
        for name, more in (("first", first), ("reach", reach), ("piece", piece), ("length", length)):
            held = getattr(self, name)
            setattr(self, name, np.concatenate([held, more.astype(held.dtype)]))
        self.places += len(symbols)

    @staticmethod
    def _forward(end: np.ndarray, length: np.ndarray, chance: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Cumulative probabilities of the choices of each place, given all ways to reach their starts."""
        ahead = np.zeros(len(depth) + 1)  # logarithm of the sum over all ways to the place before each symbol's end
        share, by_depth = np.empty(len(end)), np.argsort(depth[end], kind="stable")
        bounds = np.searchsorted(depth[end][by_depth], np.arange(depth.max(initial=-1) + 2))
        for d, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = by_depth[a:b]
            places, start = end[own], end[own] - length[own]
            before = ahead[places - 1] if d else np.zeros(len(own))
            weight = np.exp(np.where(length[own] == d + 1, 0.0, ahead[start]) - before) * chance[own]
            heads = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
            total = np.add.reduceat(weight, heads)
            ahead[places[heads]] = before[heads] + np.log(total)
            sums = np.cumsum(weight)
            counts = np.diff(np.concatenate([heads, [len(own)]]))
            share[own] = (sums - np.repeat(sums[heads] - weight[heads], counts)) / np.repeat(total, counts)
            share[own[heads + counts - 1]] = 2.0
        return share


def _words(text: str) -> list[str]:
    text = text.replace(SPACE, _LITERAL)
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [w.replace(" ", SPACE) for w in re.findall(r" +[^ ]*", " " + text)]
    return [SPACE + w for w in text.split(" ")]


def _draw(lattices: _Lattices, words: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all words in order, and how many each word has. ``seeds`` has a number for each word."""
    if new := list(set(words).difference(lattices.words)):
        lattices.add(new)
    base = np.fromiter(map(lattices.words.__getitem__, words), dtype=np.int64, count=len(words))
    left = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    active, steps, count = np.arange(len(words)), [], np.zeros(len(words), dtype=np.int64)
    while len(active):
        chance = (mix(seeds[active] + np.uint64(len(steps) + 1)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        choice = lattices.first[base[active] + left[active] - 1]
        beyond = np.flatnonzero(chance >= lattices.reach[choice])
        while len(beyond):
            choice[beyond] += 1
            beyond = beyond[chance[beyond] >= lattices.reach[choice[beyond]]]
        left[active] -= lattices.length[choice]
        count[active] += 1
        steps.append((active, lattices.piece[choice]))
        active = active[left[active] > 0]
    ends, out = np.cumsum(count), np.empty(int(count.sum()), dtype=np.int32)
    for step, (rows, pieces) in enumerate(steps):
        out[ends[rows] - 1 - step] = pieces
    return out, count


def _as_bytes(pieces: np.ndarray, single: list[int]) -> np.ndarray:
    """Byte pieces in place of characters that have no piece."""
    out = []
    for p in pieces.tolist():
        out.extend([p] if p >= 0 else [single[b] for b in (SPACE if chr(-p - 1) == _LITERAL else chr(-p - 1)).encode()])
    return np.array(out, dtype=np.int32)


def encode_sampled(docs: DataFrame, model_file: str | None = None, temperature: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, pieces``: one sampled segmentation per row.

    ``temperature`` above 1 prefers frequent pieces more strongly. Rows with
    equal ids draw the same numbers; null ids share a key. Null texts have null
    pieces, empty texts have none. Other columns are not read. The model file
    defaults to the one in ``TOKENIZER_DIR``.
    """
    ship_package(docs.sparkSession)
    normal, single, _ = load_pieces(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _Lattices(normal, single, temperature)

        def flush(batch: pa.RecordBatch, start: int, lists: list[list[str]], missing: list[bool]) -> pa.RecordBatch:
            if lattices.places > _MOST_PLACES:
                lattices.empty()
            part = batch.slice(start, len(lists))
            sizes = np.array([len(x) for x in lists], dtype=np.int64)
            firsts = np.cumsum(sizes) - sizes
            keys = part.column(2).to_numpy().view(np.uint64)
            inner = (np.arange(sizes.sum()) - np.repeat(firsts, sizes)).astype(np.uint64)
            pieces, count = _draw(lattices, [w for x in lists for w in x], mix(np.repeat(keys, sizes) + (inner << np.uint64(20))))
            ends = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(sizes)])]
            if (pieces < 0).any():
                texts = [_as_bytes(pieces[a:b], single) for a, b in zip(ends[:-1], ends[1:])]
                pieces, ends = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
            out = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pieces), mask=pa.array(missing))
            return pa.RecordBatch.from_arrays([part.column(0), part.column(1), out], ["doc_id", "text", "pieces"])

        for batch in batches:
            start, lists, missing, held = 0, [], [], 0
            for text in batch.column(1):
                text = text.as_py()
                lists.append(_words(text) if text else [])
                missing.append(text is None)
                held += len(lists[-1])
                if held >= _CHUNK_WORDS:
                    yield flush(batch, start, lists, missing)
                    start, lists, missing, held = start + len(lists), [], [], 0
            if lists:
                yield flush(batch, start, lists, missing)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(F.lit(seed), id_col).alias("key"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, pieces array<int>")


def decode_pieces(pieces, model_file: str | None = None):
    """A column with the texts that a column of piece ids stands for; null stays null."""
    content = load_pieces(model_file)[2]

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        texts = (None if x is None else b"".join(map(content.__getitem__, x.tolist()))[1:].decode() for x in _arrays(lists))
        return pa.array(texts, type=pa.string())

    return decode(pieces)


def _arrays(lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    for start, end, valid in zip(offsets[:-1], offsets[1:], lists.is_valid().to_numpy(zero_copy_only=False)):
        yield values[start:end] if valid else None
