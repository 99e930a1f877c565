"""Trees as balanced parentheses: one opening and one closing bit per node, in depth-first order."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """A forest given by its bits (true opens a node), with block minima to find where nodes close.

    The excess at a bit is how many nodes are open after it. A node closes at the
    first later bit whose excess is lower than at its opening. Blocks of 64 bits keep
    their lowest excess, and a tree of minima over the blocks skips those that lie
    above the wanted excess.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.excess = np.cumsum(np.where(bits, 1, -1)).astype(np.int64)
        size = max(1, -(-len(bits) // BLOCK))
        size = 1 << (size - 1).bit_length()
        lowest = np.full(size * BLOCK, np.iinfo(np.int64).max)
        lowest[: len(bits)] = self.excess
        self.minima = [lowest.reshape(size, BLOCK).min(axis=1)]
        while len(self.minima[-1]) > 1:
            self.minima.append(self.minima[-1].reshape(-1, 2).min(axis=1))

    def _scan(self, at: np.ndarray, wanted: np.ndarray, found: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Look from ``at`` to the end of its block; fill ``found`` and return which queries are still open."""
        at = at.copy()
        limit = np.minimum((at // BLOCK + 1) * BLOCK, len(self.bits))
        active = np.arange(len(at))
        still_open = []
        while len(active):
            out = at[active] >= limit[active]
            still_open.append(active[out])
            active = active[~out]
            hit = self.excess[at[active]] <= wanted[active]
            found[which[active[hit]]] = at[active[hit]]
            active = active[~hit]
            at[active] += 1
        return np.sort(np.concatenate(still_open)) if still_open else active

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing bit of each of the nodes that open at ``opens``."""
        found = np.full(len(opens), -1, np.int64)
        wanted = self.excess[opens] - 1
        left = self._scan(opens + 1, wanted, found, np.arange(len(opens)))
        # Climb from the next block until a range holds the wanted excess, then descend to its first such block.
        block, level, target = opens[left] // BLOCK + 1, np.zeros(len(left), np.int64), wanted[left]
        climbing = np.arange(len(left))
        height = 0
        while len(climbing):
            here = self.minima[height][block[climbing]] <= target[climbing]
            level[climbing[here]] = height
            climbing = climbing[~here]
            # The next range up starts behind this one, or also covers it, which has just been ruled out.
            block[climbing] = (block[climbing] + 1) // 2
            height += 1
        for height in range(len(self.minima) - 1, 0, -1):
            down = np.flatnonzero(level == height)
            first = block[down] * 2
            block[down] = first + (self.minima[height - 1][first] > target[down])
            level[down] = height - 1
        self._scan(block * BLOCK, target, found, left)
        return found
