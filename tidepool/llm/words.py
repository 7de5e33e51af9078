"""Word hashes of texts, the input of shingles and n-grams."""

from __future__ import annotations

import numpy as np

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import worker_state

ship_by_value(__name__)

WORDS_KEPT, WORD_BYTES = 100_000, 64


class WordHashes(dict):
    """64-bit hash of each word, filled on demand."""

    def __init__(self):
        super().__init__()
        import xxhash
        self.hash = xxhash.xxh3_64_intdigest

    def __missing__(self, word: bytes) -> int:
        value = self.hash(word)
        if len(word) <= WORD_BYTES:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = value
        return value


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case.

    Bytes are lower-cased and split on ASCII white space only.
    """
    words = text.lower().split()
    known = worker_state("word hashes", WordHashes)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def planes(numbers: np.ndarray) -> bytes:
    """Numbers as one run of bytes per digit of base 256; slowly changing high digits compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
