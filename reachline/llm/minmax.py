"""Word shingling, min-max hash signatures, and exact clustering within a small block of texts.

Min-max hashing (Ji et al., 2013) keeps both the minimum and the maximum under each permutation.
For either value, the collision probability of two sets equals their Jaccard similarity, so a
signature needs half as many permutations as standard MinHash and gives an estimate with slightly
lower variance.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reachline.llm.hashing import (
    Words,
    batch_texts,
    distinct,
    make_normalization_table,
    concat_ranges,
    mix64,
)

_NORMALIZATION_TABLE = make_normalization_table(b" \t\n\v\f\r")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Permute shingles in batches of this size to bound memory usage on long texts.
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinMaxHasher:
    """Matches texts with at least ``percent`` % Jaccard similarity on ``shingle_words``-grams.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared as 64-bit
    hashes. A text shorter than ``shingle_words`` has one shingle; a text with no words has none.
    """

    percent: int = 80
    shingle_words: int = 5
    band_size: int = 6
    miss_chance: float = 2e-6

    @cached_property
    def bands(self) -> int:
        """The LSH band count that limits false negatives at the threshold to ``miss_chance``."""
        band_miss_prob = max(
            1 - (self.percent / 100) ** self.band_size, self.miss_chance
        )
        return 2 * int(np.ceil(np.log(self.miss_chance) / np.log(band_miss_prob) / 2))

    def shingle_sets(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        powers = _HASH_BASE ** np.arange(self.shingle_words, dtype=np.uint64)
        for batch in batch_texts(texts):
            words = Words.of(batch, _NORMALIZATION_TABLE)
            hashes = words.hashes()
            count = max(len(hashes) - self.shingle_words + 1, 0)
            shingles = sum(
                hashes[i : i + count] * power for i, power in enumerate(powers)
            )
            bounds = words.bounds.tolist()
            for start, end in zip(bounds, bounds[1:]):
                if end - start >= self.shingle_words:
                    yield distinct(shingles[start : end - self.shingle_words + 1])
                else:
                    yield np.cumsum(hashes[start:end] * powers[: end - start])[-1:]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty set, followed by the maxima."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        mins, maxes = np.uint32(0xFFFFFFFF), np.uint32(0)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = self._multipliers * values[start : start + _SHINGLES_PER_BATCH]
            mins = np.minimum(mins, permuted.min(1))
            maxes = np.maximum(maxes, permuted.max(1))
        return np.concatenate([mins, maxes])

    def band_keys(self, sets: Iterable[np.ndarray]) -> np.ndarray:
        """Return one row of LSH band keys per non-empty set.

        No band contains both the minimum and the maximum of the same permutation.
        """
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = np.arange(self.bands, dtype=np.uint64) * _HASH_BASE
        for values in np.moveaxis(
            signatures.reshape(-1, self.bands, self.band_size), 2, 0
        ):
            keys = mix64(keys + values)
        return keys.view(np.int64)

    def components(self, sets: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Merge the ``labels`` of similar non-empty sets, keeping each component's minimum label.

        The result is exact. An inverted index counts a set's intersections with all others at once.
        Any pair with different labels has a set outside the largest component, so only those sets
        need to probe the index.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        shingles, set_ids = (
            shingles[order],
            np.repeat(np.arange(len(sets)), sizes)[order],
        )
        labels = labels.copy()
        probed = np.zeros(len(sets), bool)
        while len(pending := np.flatnonzero(~probed)):
            pending = pending[labels[pending] != np.bincount(labels[pending]).argmax()]
            if not len(pending):
                break
            probe = pending[0]
            probed[probe] = True
            start, end = (
                np.searchsorted(shingles, sets[probe], side)
                for side in ("left", "right")
            )
            overlap = np.bincount(
                set_ids[concat_ranges(start, end - start)], minlength=len(sets)
            )
            matched_labels = labels[
                100 * overlap >= self.percent * (sizes + sizes[probe] - overlap)
            ]
            labels[np.isin(labels, matched_labels, kind="table")] = matched_labels.min()
        return labels

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        seeds = np.arange(1, self.bands * self.band_size // 2 + 1, dtype=np.uint64)
        return (mix64(seeds).astype(np.uint32) | np.uint32(1))[:, None]
