"""Fast, exact encoding with a tokenizer that never merges across white space."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

# Latin letters with trailing ASCII punctuation: the tokenizer splits such a word into the letters
# and the run of punctuation, and lower-cases the letters one by one. İ becomes two characters, so it is left out.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)").fullmatch
_MOST_WORDS = 600_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: printable Latin-1 stands for itself, the rest follows from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class WordEncoder(dict):
    """Maps a word to its token ids as little-endian 32-bit integers, computed on first use.

    The ids of a text are those of its words in turn. Plain Latin words go
    straight to the merge model; any other word goes through the full tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.parts: dict[str, bytes] = {}

    def _part(self, letters: str) -> bytes:
        ids = self.parts.get(letters)
        if ids is None:
            symbols = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[letters] = np.array([t.id for t in self.merge(symbols)], dtype="<u4").tobytes()
        return ids

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN(word):
            ids = self._part(plain[1].lower()) + (self._part(plain[2]) if plain[2] else b"")
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of the whole text."""
        if len(self) > _MOST_WORDS or len(self.parts) > _MOST_WORDS:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
