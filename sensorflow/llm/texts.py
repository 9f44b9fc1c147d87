"""Words of whole texts, as bytes, and numbers for them; used inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_FOLD = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def spaced_words(text: str | None) -> list[bytes]:
    """What stands between ASCII white space; a null text has no words."""
    return text.encode().split() if text else []


def folded_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits with A-Z lower-cased; every character beyond
    ASCII counts as a letter."""
    return text.encode().translate(_FOLD).split() if text else []


class Remembered(dict):
    """Results of ``make`` by word, forgotten once they take ``limit`` bytes, so that a
    task's memory stays bounded whatever the vocabulary and however long its words."""

    def __init__(self, make, limit: int = 16_000_000):
        super().__init__()
        self.make, self.limit, self.held = make, limit, 0

    def __missing__(self, word: bytes):
        value = self.make(word)
        size = 200 + 5 * len(word)  # about what entry, word and value take
        self.held += size
        if self.held > self.limit:
            self.clear()
            self.held = size
        self[word] = value
        return value


def word_hashes() -> Remembered:
    """64-bit hashes that are the same on every machine."""
    return Remembered(xxhash.xxh3_64_intdigest)


def numbers(known: Remembered, words: list[bytes], kind=np.uint64) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), kind, len(words))
