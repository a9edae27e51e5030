"""Non-recursive, linear-time suffix array construction.

Implements Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array
Construction" (2016). The *Lyndon prefix* of a suffix extends to the start of the next smaller
suffix. Suffixes are first partitioned into ordered groups by Lyndon prefix, then sorted within each
group.
"""

from typing import NamedTuple

import numpy as np


class LyndonGroups(NamedTuple):
    """The group and nearest smaller suffixes of each position, and the first rank of each group."""

    group: list[int]
    previous_smaller: list[int]
    next_smaller: list[int]
    first_rank: list[int]


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic suffix order."""
    group_ids, previous_smaller, next_smaller, next_free_rank = build_lyndon_groups(
        data
    )
    # Suffixes in a group differ only after their Lyndon prefix. Scan suffixes in ascending order,
    # and give each position whose prefix ends at the current suffix its group's next free rank.
    # That rank is always ahead of the scan, which starts at the empty suffix.
    suffix_array = [len(data)] * (len(data) + 1)
    for suffix in suffix_array:
        position = suffix - 1
        while next_smaller[position] == suffix:
            group_id = group_ids[position]
            rank = next_free_rank[group_id]
            next_free_rank[group_id] = rank + 1
            suffix_array[rank] = position
            position = previous_smaller[position]
    return np.array(suffix_array, np.int64)[1:]


def build_lyndon_groups(data: bytes) -> LyndonGroups:
    """Group suffixes by first byte, then finalize the groups in descending order.

    The prefixes in the highest unprocessed group cannot be extended. Each is appended to the
    prefix of its previous smaller suffix, which then moves to a new group directly above its old
    one. Groups form a doubly linked list. Position -1 is a start-of-text sentinel in group 0.
    """
    size = len(data)
    symbols = np.frombuffer(data, np.uint8)
    sorted_positions = np.argsort(symbols, kind="stable").tolist()
    bucket_ends = np.cumsum(np.bincount(symbols, minlength=256)).tolist()
    members = [
        [],
        *(
            sorted_positions[start:end]
            for start, end in zip([0, *bucket_ends], bucket_ends)
        ),
        [],
    ]
    tail, padding = len(members) - 1, [0] * size
    previous_group = [*range(-1, tail), *padding]
    next_group = [*range(1, tail + 2), *padding]
    split_by = [0] * len(previous_group)
    first_rank = [0] * len(previous_group)
    group_ids = [*(symbols + np.int16(1)).tolist(), 0]
    positions = list(range(-1, size + 2))
    previous_smaller = positions[:-2]
    next_smaller = positions[2:]

    current_group = previous_group[tail]
    max_group_id = tail
    rank = size + 1
    while rank > 1:
        for position in members[current_group]:
            if group_ids[position] != current_group:
                continue
            rank -= 1
            parent, end = previous_smaller[position], next_smaller[position]
            next_smaller[parent], previous_smaller[end] = end, parent
            old_group = group_ids[parent]
            if split_by[old_group] == current_group:
                group_ids[parent] = new_group = next_group[old_group]
                members[new_group].append(parent)
            else:
                split_by[old_group] = current_group
                max_group_id += 1
                next_group[max_group_id] = successor = next_group[old_group]
                previous_group[max_group_id] = old_group
                group_ids[parent] = next_group[old_group] = previous_group[
                    successor
                ] = max_group_id
                members.append([parent])
        members[current_group] = None
        first_rank[current_group] = rank
        current_group = previous_group[current_group]
    next_smaller[-1] = -1
    return LyndonGroups(group_ids, previous_smaller, next_smaller, first_rank)
