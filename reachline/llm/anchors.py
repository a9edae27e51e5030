"""Anchors: content-defined keys for grouping all occurrences of a byte string.

A *window* is a fixed-length byte string, and its anchor is the minimum hash of its short
substrings (a minimizer; Roberts et al., 2004). Identical windows have the same anchor, and adjacent
windows usually do too. If an anchor occurs in only one text, its windows are therefore unique to
that text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reachline.llm.hashing import distinct, sliding_uint64_view, run_starts, mix64

# Each chunk of texts emits an occurrence record per anchor and receives a route per shared anchor.
# An anchor's upper 32 bits are its bucket ID, so only the lower 32 bits ("mark") are shuffled.
OCCURRENCE_DTYPE = np.dtype(
    [("mark", "<u4"), ("bytes", "<u4"), ("page", "<u2"), ("is_shared", "?")]
)
ROUTE_DTYPE = np.dtype([("mark", "<u4"), ("group", "<i8")])

_PAGE_BYTES = 1024
_MAX_RUN_LENGTH = 1024
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of consecutive windows with the same anchor, over the texts concatenated in ``data``.

    A run covers the byte range ``[start, end)``; its text begins at ``text_starts[text]``.
    """

    data: bytes
    text_starts: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], window_size: int, buckets: int) -> "Runs":
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        change_offsets = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
            batch_minimizers = _compute_minimizers(
                data[offset : offset + _WINDOWS_PER_BATCH + window_size - 1],
                window_size,
            )
            change_offsets.append(offset + (starts := run_starts(batch_minimizers)))
            minimizers.append(batch_minimizers[starts])
        change_offsets = np.concatenate(change_offsets)
        minimizers = np.concatenate(minimizers)
        start_limits = np.maximum(text_starts[1:] - window_size + 1, text_starts[:-1])
        fixed_splits = np.arange(0, len(data), _MAX_RUN_LENGTH)
        bounds = distinct(
            np.concatenate([change_offsets, text_starts, start_limits, fixed_splits])
        )
        text_idx = np.searchsorted(text_starts, bounds[:-1], "right") - 1
        is_valid = bounds[:-1] < start_limits[text_idx]
        start = bounds[:-1][is_valid]
        end = bounds[1:][is_valid] + window_size - 1
        hashes = mix64(minimizers[np.searchsorted(change_offsets, start, "right") - 1])
        anchor = (hashes % np.uint64(buckets << 32)).view(np.int64)
        return cls(data, text_starts, text_idx[is_valid], start, end, anchor)

    def sightings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct anchor's bucket and `OCCURRENCE_DTYPE` record, sorted by anchor."""
        order = np.argsort(self.anchor)
        starts = run_starts(self.anchor[order])
        first_run, last_run = (
            ufunc.reduceat(order, starts) for ufunc in (np.minimum, np.maximum)
        )
        occurrences = np.empty(len(starts), OCCURRENCE_DTYPE)
        occurrences["mark"] = self.anchor[first_run] & 0xFFFFFFFF
        occurrences["bytes"] = np.add.reduceat(
            (self.end - self.start)[order], starts
        ).clip(max=0xFFFFFFFF)
        occurrences["page"] = self.start[first_run] // _PAGE_BYTES & 0xFFFF
        occurrences["is_shared"] = self.text[first_run] != self.text[last_run]
        return self.anchor[first_run] >> 32, occurrences

    def passages(
        self, anchors: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge adjacent runs matching the sorted ``anchors``; return (group, text, start, end)."""
        anchor_idx = np.searchsorted(anchors[:-1], self.anchor)
        run_idx = np.flatnonzero(anchors[anchor_idx] == self.anchor)
        group = groups[anchor_idx[run_idx]]
        text = self.text[run_idx]
        is_boundary = (
            (np.diff(run_idx) > 1) | (group[1:] != group[:-1]) | (text[1:] != text[:-1])
        )
        is_first = np.append(True, is_boundary)[: len(run_idx)]
        is_last = np.append(is_boundary, True)[: len(run_idx)]
        return (
            group[is_first],
            text[is_first],
            self.start[run_idx[is_first]],
            self.end[run_idx[is_last]],
        )


def route_shared_anchors(
    bucket: int, chunk_ids: np.ndarray, occurrences: np.ndarray, group_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk IDs and `ROUTE_DTYPE` records for the shared anchors in a bucket.

    The input must contain all occurrences in the bucket, sorted by chunk ID. A rare anchor is
    grouped by the page of its first occurrence, so duplicated passages stay contiguous. A frequent
    anchor gets its own group. One that exceeds ``group_bytes`` is salted across several groups,
    which have negative IDs.
    """
    # Sorting keys packed with their indices equals a stable argsort, but is several times faster.
    packed_keys = np.sort(
        occurrences["mark"].astype(np.uint64) << np.uint64(32)
        | np.arange(len(occurrences), dtype="u8")
    )
    order = (packed_keys & np.uint64(0xFFFFFFFF)).view(np.int64)
    counts = np.diff(run_starts(packed_keys >> np.uint64(32)), append=len(order))
    order = order[np.repeat(counts > 1, counts) | occurrences["is_shared"][order]]
    anchor_keys = occurrences["mark"][order]
    starts = run_starts(occurrences["mark"][order])
    counts = np.diff(starts, append=len(order))
    total_bytes = np.repeat(
        np.add.reduceat(occurrences["bytes"][order].astype(np.int64), starts), counts
    )
    page_group = np.repeat(
        chunk_ids[order[starts]] << 16 | occurrences["page"][order[starts]], counts
    )
    salt = chunk_ids[order] % -(-total_bytes // group_bytes)
    anchor_group = mix64(
        mix64(anchor_keys | np.uint64(bucket << 32)) + salt.view(np.uint64)
    )
    anchor_group = (anchor_group >> np.uint64(1)).view(np.int64)
    routes = np.empty(len(order), ROUTE_DTYPE)
    routes["mark"] = anchor_keys
    routes["group"] = np.select(
        [total_bytes <= group_bytes // 16, total_bytes <= group_bytes],
        [page_group, anchor_group],
        ~anchor_group,
    )
    input_order = np.argsort(order)
    return chunk_ids[order[input_order]], routes[input_order]


def _compute_minimizers(data: bytes, window_size: int) -> np.ndarray:
    """Compute each window's minimum hash over substrings of about half the window size."""
    words = np.array(sliding_uint64_view(data))
    words_per_hash = max(window_size // 16, 1)
    num_hashes = len(words) - 8 * (words_per_hash - 1)
    hashes = words[:num_hashes] * _HASH_MULTIPLIER
    for i in range(1, words_per_hash):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[8 * i : 8 * i + num_hashes]
        hashes *= _HASH_MULTIPLIER
    covered = 1
    hashes_per_window = window_size - 8 * words_per_hash + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
