"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in order, A-Z lower-cased; words are divided by ASCII white space."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>"))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(words: np.ndarray, ends: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    ``words`` holds the word hashes of all texts one after the other and
    ``ends`` where each text ends. A text with fewer than ``width`` words has
    its whole sequence as one shingle, an empty text has none.
    """
    words, sets, start = words.view(np.uint64), [], 0
    for end in ends.tolist():
        own = words[start:end]
        start = end
        n = max(len(own) - width + 1, min(len(own), 1))
        hashes = np.full(n, len(own) if len(own) < width else width, dtype=np.uint64)
        for j in range(min(width, len(own))):
            hashes = mix(hashes * _ODD[0] + own[j : j + n] * _ODD[1] + _ODD[2])
        sets.append(np.unique(hashes))
    return sets
