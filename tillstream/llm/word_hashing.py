"""Vectorised 64-bit hashes of the words of many texts at once, for use inside Arrow functions.

Words are cut and hashed on UTF-8 bytes with numpy, a window of text at a time, so memory stays bounded
by the window (or by the longest single word) and not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time.
WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = 0x0A


def ascii_lower() -> np.ndarray:
    """A byte table that lower-cases A-Z and leaves every other byte alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def non_space_bytes() -> np.ndarray:
    """Which bytes belong to words when words are runs of anything but space and TAB to CR."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that any bits of the result may serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def word_windows(texts: pa.Array, word_bytes: np.ndarray, lower: np.ndarray) -> Iterator[tuple[np.ndarray, Words]]:
    """The words of all texts in order: (index of each word's text, the words), a window at a time. Null is empty."""
    data = [b"" if text is None else text for text in texts.cast(pa.large_binary()).to_pylist()]
    ends = np.cumsum([len(text) + 1 for text in data], dtype=np.int64)
    joined = np.frombuffer(b"\n".join([*data, b""]), dtype=np.uint8)
    del data
    begin = 0
    while begin < len(joined):
        end = min(begin + WINDOW, len(joined))
        size = WINDOW
        while end < len(joined) and (gap := np.flatnonzero(~word_bytes[joined[begin:end]])).size == 0:
            size *= 2
            end = min(begin + size, len(joined))
        if end < len(joined):
            end = begin + int(gap[-1]) + 1
        words = Words(lower[joined[begin:end]], word_bytes)
        yield np.searchsorted(ends, words.starts + begin, side="right"), words
        begin = end


class Words:
    """The words of one window of bytes, with hashes of whole words or of their first bytes."""

    def __init__(self, data: np.ndarray, word_bytes: np.ndarray) -> None:
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = word_bytes[data]
        steps = np.diff(inside)
        self.starts = np.flatnonzero(steps == 1)
        self.ends = np.flatnonzero(steps == -1)
        size = max(WINDOW, 1 << int(len(data)).bit_length())
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_codes()[data] * _powers(size, _BASE)[: len(data)], out=self._sums[1:])
        self._inverse = _powers(size, pow(_BASE, -1, 1 << 64))

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """One hash for each word, or for its first bytes where it is longer than `longest`."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._inverse[self.starts] + (ends - self.starts).astype(np.uint64))
