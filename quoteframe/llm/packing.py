"""Packing token sequences by vector bin packing.

Training sequences have three limits: tokens, segments (pieces of different
examples) and tokens that bear loss. Every piece is a vector of these three
demands. It goes to the open sequence where the dot product with the room that
is left is highest. If it fits into none as a whole, it is cut so that the
sequence with the most room is filled to the end, and the rest goes on.

The work streams over the rows of each input split: nothing is shuffled, and a
task holds one batch of texts and a fixed number of open sequences. When the
split ends, the open sequences are joined, so at most the last one is short.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteframe.functions.shipping import ship_package
from quoteframe.llm.word_encoder import WordEncoder

OPEN_SEQUENCES = 32
END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


class _Packer:
    """Places pieces (document, start, ids, first loss-bearing position) into sequences."""

    def __init__(self, limits: tuple[int, int, int], first_sequence: int):
        self.limits = np.array(limits, dtype=np.int64)
        self.room = np.tile(self.limits, (OPEN_SEQUENCES, 1))
        self.pieces: list[list[tuple]] = [[] for _ in range(OPEN_SEQUENCES)]
        self.next = first_sequence
        self.closed: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.closed.append((piece, self.next, offset))
            offset += len(piece[2]) // 4
        self.next += 1

    @staticmethod
    def _loss(piece: tuple, length: int) -> int:
        """Loss-bearing tokens among the first ``length`` of the piece."""
        return max(0, piece[1] + length - max(piece[1], piece[3]))

    def _longest(self, piece: tuple, room: np.ndarray) -> int:
        """How many tokens of the piece a sequence with this room can take."""
        if room[1] < 1:
            return 0
        free = max(0, piece[3] - piece[1])
        return int(min(len(piece[2]) // 4, room[0], free + room[2]))

    def add(self, piece: tuple) -> None:
        while piece[2]:
            length = len(piece[2]) // 4
            need = np.array([length, 1, self._loss(piece, length)])
            fits = (self.room >= need).all(axis=1)
            if fits.any():
                at = int(np.argmax(np.where(fits, (self.room / self.limits) @ (need / self.limits), -1.0)))
                taken = length
            else:
                takes = [self._longest(piece, room) for room in self.room]
                at = int(np.argmax(takes))
                taken = takes[at]
            if taken:
                head = (piece[0], piece[1], piece[2][: 4 * taken], *piece[3:])
                self.pieces[at].append(head)
                self.room[at] -= [taken, 1, self._loss(piece, taken)]
                piece = (piece[0], piece[1] + taken, piece[2][4 * taken :], *piece[3:])
            if not taken or not self.room[at].all():
                self._close(self.pieces[at])
                self.pieces[at], self.room[at] = [], self.limits

    def finish(self) -> None:
        """Join what the open sequences hold into as few as the limits allow."""
        pieces, room = [], self.limits.copy()
        for piece in [p for held in self.pieces for p in held]:
            while piece[2]:
                taken = self._longest(piece, room)
                if taken:
                    pieces.append((piece[0], piece[1], piece[2][: 4 * taken], *piece[3:]))
                    room -= [taken, 1, self._loss(piece, taken)]
                    piece = (piece[0], piece[1] + taken, piece[2][4 * taken :], *piece[3:])
                if not taken or not room.all():
                    self._close(pieces)
                    pieces, room = [], self.limits.copy()
        if pieces:
            self._close(pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    max_segments: int = 512,
    max_loss_tokens: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``max_tokens``.

    An example is the prompt (if ``prompt_col`` is given; its tokens bear no
    loss), the text and an end token. Null texts count as empty, so every row
    has at least the end token; repeated and null ids are rows like any other.
    ``tokenizer_file`` defaults to the word tokenizer in ``TOKENIZER_DIR``.

    Returns one row per piece: doc_id, start (tokens of its example before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (in the sequence) and,
    with ``with_ids``, input_ids. Every token lies in exactly one piece.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer_json = f.read()
    limits = (max_tokens, max_segments, max_tokens if max_loss_tokens is None else max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    rows = docs.select(F.col(id_col).alias("doc_id"), prompt.cast("string").alias("prompt"), F.col(text_col).cast("string").alias("text"))
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names) + (", input_ids array<int>" if with_ids else "")

    def out(packer: _Packer, id_arrow: pa.DataType) -> pa.RecordBatch:
        closed, packer.closed = packer.closed, []
        columns = [
            pa.array([p[0] for p, _, _ in closed], type=id_arrow),
            *(pa.array(values, type=pa.int64()) for values in (
                [p[1] for p, _, _ in closed], [len(p[2]) // 4 for p, _, _ in closed], [zlib.crc32(p[2]) for p, _, _ in closed],
                [p[4] for p, _, _ in closed], [s for _, s, _ in closed], [o for _, _, o in closed])),
        ]
        if with_ids:
            offsets = np.cumsum([0, *(len(p[2]) // 4 for p, _, _ in closed)]).astype(np.int32)
            ids = np.frombuffer(b"".join(p[2] for p, _, _ in closed), dtype="<i4")
            columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *names, *(["input_ids"] if with_ids else [])])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        packer = _Packer(limits, TaskContext.get().partitionId() << 33)
        kind = pa.int64()
        for batch in batches:
            ids, prompts, texts = batch.columns
            kind = ids.type
            for doc_id, prompt_text, text in zip(ids, prompts, texts):
                before = encoder.encode(prompt_text.as_py() or "")
                tokens = before + encoder.encode(text.as_py() or "") + end
                # A view: cutting a long example copies nothing.
                packer.add((doc_id.as_py(), 0, memoryview(tokens), len(before) // 4, len(tokens) // 4))
                if len(packer.closed) >= 20_000:
                    yield out(packer, kind)
        packer.finish()
        if packer.closed:
            yield out(packer, kind)

    return rows.mapInArrow(pack, schema)
