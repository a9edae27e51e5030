"""Hashing the words of many texts at once, for use inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_SPACE = 0x20
# Entry n keeps the first n bytes of a little-endian 64-bit number.
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Texts are hashed in bundles of this size, so that the working arrays stay in the CPU's cache.
_BATCH_BYTES = 1 << 17


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map under which similar numbers look unrelated."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """For every position that has them, the next eight bytes as one number. Nothing is copied."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, for every i, in one array."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before * step, counts) + np.arange(counts.sum()) * step


def make_normalization_table(separators: bytes) -> bytes:
    """A translation table that lower-cases A-Z and turns the ``separators`` into spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


def batch_texts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts, whole and in order, in lists of a size that is hashed efficiently."""
    bundle, size = [], 0
    for text in texts:
        bundle.append(text)
        size += len(text) + 1
        if size >= _BATCH_BYTES:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle


class Words(NamedTuple):
    """The words of several texts. Those of text i are ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], fold: bytes) -> "Words":
        data = b" ".join([b"", *texts, b" " * 8]).translate(fold)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_starts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, however long it is."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        chunks = (self.lengths + 7) >> 3
        positions = concat_ranges(self.starts, chunks, step=8)
        left = np.repeat(self.starts + self.lengths, chunks) - positions
        values = (
            sliding_uint64_view(self.data)[positions]
            & _BYTE_PREFIX_MASKS[np.minimum(left, 8)]
        )
        placed = mix64(mix64(values) + left.astype(np.uint64))
        return np.add.reduceat(placed, np.cumsum(chunks) - chunks)

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words that have ``size`` bytes (at most 8), and their first bytes as a number."""
        which = np.flatnonzero(self.lengths >= size)
        return (
            which,
            sliding_uint64_view(self.data)[self.starts[which]]
            & _BYTE_PREFIX_MASKS[size],
        )
