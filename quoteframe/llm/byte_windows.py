"""Hashes of byte ranges of a text, and its division into runs of windows with a common anchor."""

from __future__ import annotations

import numpy as np

from quoteframe.llm.shingles import mix

_PLACE = np.uint64(2**24 - 1)
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
_SYMBOLS = np.random.default_rng(7).integers(0, 2**64, (2, 256), dtype=np.uint64)
_powers: list[tuple[np.ndarray, np.ndarray]] = []


def _grow_powers(size: int) -> None:
    if not _powers or len(_powers[0][0]) < size:
        size = max(size, 1 << 16)
        inverses = [np.uint64(pow(int(b), -1, 2**64)) for b in _BASES]
        chain = lambda b: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, b)]))
        _powers[:] = [(chain(b), chain(i)) for b, i in zip(_BASES, inverses)]


class RangeHashes:
    """Hashes of any range of ``body`` (unsigned bytes) from two running sums."""

    def __init__(self, body: np.ndarray):
        _grow_powers(len(body) + 1)
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(s[body] * p[: len(body)], dtype=np.uint64)]) for s, (p, _) in zip(_SYMBOLS, _powers)]

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice, which: int = 0) -> np.ndarray:
        """The hash of each range; equal ranges have equal hashes wherever they lie."""
        back = _powers[which][1]
        places = back[: len(self.sums[which])][starts]
        return mix((self.sums[which][ends] - self.sums[which][starts]) * places)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(hashes: RangeHashes, size: int, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with a common anchor: first window, number of windows, place of the anchor.

    A window's anchor is the gram in it with the smallest hash, the first one if
    several are equal. Equal windows have equal anchors at the same distance,
    wherever they lie.
    """
    parts, step = [], int(_PLACE) - window
    for base in range(0, size - window + 1, step):
        last = min(size, base + step + window - 1)
        grams = hashes.of(slice(base, last - gram + 1), slice(base + gram, last + 1))
        marked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        parts.append((_sliding_min(marked, window - gram + 1) & _PLACE).astype(np.int64) + base)
    anchors = np.concatenate(parts)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    return starts, np.diff(np.concatenate([starts, [len(anchors)]])), anchors[starts]
