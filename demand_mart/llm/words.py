"""Words as numbers: fast to compare, few bytes to move."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each byte in lower case if words are made of it, else zero. Bytes of letters beyond ASCII belong to words.
LETTERS = np.zeros(256, np.uint8)
LETTERS[128:] = np.arange(128, 256)
for _first, _last, _to in (("0", "9", "0"), ("a", "z", "a"), ("A", "Z", "a")):
    LETTERS[ord(_first) : ord(_last) + 1] = np.arange(ord(_to), ord(_to) + ord(_last) - ord(_first) + 1)
_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
_places = _random.integers(1, 1 << 63, 1 << 10, np.uint64) | np.uint64(1)


def _place_values(longest: int) -> np.ndarray:
    global _places
    while len(_places) < longest:
        _places = np.concatenate([_places, _places * np.uint64(0x9E3779B97F4A7C15 + 2 * len(_places))])
    return _places


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit number for each word of the text, equal for equal words."""
    return hashes_and_starts(LETTERS[np.frombuffer((text or "").encode(), np.uint8)])[0]


def hashes_and_starts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each run of bytes other than zero, equal for equal runs, and where the runs start."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters != 0, [False]])))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.int64), starts
    letters = letters[letters != 0]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    out = np.add.reduceat(BYTE_VALUES[letters] * _place_values(int(lengths.max()))[place], firsts)
    out = (out ^ out >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (out ^ out >> np.uint64(32)).view(np.int64), starts


class TermSet:
    """Which terms are wanted, as bits of fixed number: a few others pass, and a later join drops them."""

    def __init__(self, terms: DataFrame, size: int = 1 << 24) -> None:
        self.size = size  # a power of two
        bit = F.pmod("term", F.lit(size)) + 1  # buckets and their bits are numbered from 1
        buckets = terms.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        self.bits = np.zeros(size // 8, np.uint8)
        for row in buckets.collect():  # at most size / 32768 rows of 4 KB
            self.bits[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)

    def has(self, terms: np.ndarray) -> np.ndarray:
        bit = terms & (self.size - 1)
        return (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
