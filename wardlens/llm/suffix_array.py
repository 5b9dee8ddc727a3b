"""Suffix array construction by grouping, based on Baier, "Linear-time Suffix Sorting" (2016).

A suffix's Lyndon prefix extends to the next smaller suffix. The first phase sorts suffixes into groups with equal
Lyndon prefixes, and the second sorts within each group, without renaming or recursion. Both phases are
sequential, so NumPy operations are vectorized across many short texts processed in lockstep.
"""

import numpy as np

from wardlens.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    stable_argsort,
    segments_from_breaks,
)


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts delimited by ``offsets``, as positions in ``data``."""
    lengths = np.diff(offsets)
    text_ids = np.arange(len(lengths))
    # The sentinel before each text sorts below all of its suffixes and also terminates the previous text.
    bounds = sizes_to_offsets(lengths + 1)
    groups = _SuffixGroups(
        (text_ids << 9).repeat(lengths + 1)
        | np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    )
    next_smaller = _refine_to_lyndon_prefixes(groups, bounds)
    order = _emit_groups(groups.of, next_smaller, bounds)
    return np.delete(order, bounds[:-1]) - (text_ids + 1).repeat(lengths)


class _SuffixGroups:
    """Ordered groups of suffixes. A group's id is the first slot of its interval in the suffix array.

    Members are stored by position in an append-only log. Moving a member leaves a stale entry, which reads skip.
    """

    def __init__(self, symbols: np.ndarray):
        n_suffixes = len(symbols)
        self.of = np.empty(n_suffixes, np.int32)
        self._size, self._listed, self._list_start, self._ending_at = np.empty(
            (n_suffixes, 4), np.int32
        ).T
        self._log = np.empty(2 * n_suffixes, np.int32)
        self._logged = 0
        order = stable_argsort(symbols)
        starts, sizes = find_runs(symbols[order])
        self._open(starts, starts, sizes, order)

    def take(self, last_slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and members of the groups that end at the given slots."""
        group_ids = self._ending_at[last_slots].astype(np.intp)
        entry_counts = self._listed[group_ids]
        members = self._log[
            concat_ranges(self._list_start[group_ids], entry_counts)
        ].astype(np.intp)
        return group_ids, members[self.of[members] == group_ids.repeat(entry_counts)]

    def promote(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move suffixes into new groups directly above their current ones, in ascending order of ``run_lengths``."""
        old_ids = self.of[suffixes].astype(np.intp)
        keys = old_ids * (run_lengths.max() + 1) + run_lengths
        order = keys.argsort(kind="stable")
        starts, sizes = find_runs(keys[order])
        parent_ids = old_ids[order[starts]]
        first_children, child_counts = find_runs(parent_ids)
        last_children = first_children + child_counts - 1
        offsets_from_end = (starts[last_children] + sizes[last_children]).repeat(
            child_counts
        ) - starts
        new_ids = parent_ids + self._size[parent_ids] - offsets_from_end
        split_ids = parent_ids[first_children]
        remaining_sizes = (new_ids - parent_ids)[first_children]
        self._size[split_ids] = remaining_sizes
        self._ending_at[split_ids + np.maximum(remaining_sizes - 1, 0)] = split_ids
        self._open(new_ids, starts, sizes, suffixes[order])

    def _open(
        self,
        group_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
    ) -> None:
        self.of[members] = group_ids.repeat(sizes)
        self._size[group_ids] = self._listed[group_ids] = sizes
        self._list_start[group_ids] = self._logged + starts
        self._ending_at[group_ids + sizes - 1] = group_ids
        self._log[self._logged : self._logged + len(members)] = members
        self._logged += len(members)


def _refine_to_lyndon_prefixes(groups: _SuffixGroups, bounds: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order and return each suffix's next smaller suffix.

    Unprocessed suffixes form a linked list ordered by position. When a group is processed, all larger suffixes have
    been unlinked, so the predecessor of a run of its members is their previous smaller suffix. That suffix's prefix is
    extended by the prefixes in the run, which promotes it above the rest of its own group.
    """
    prev_links, next_links = (
        np.arange(bounds[-1] + 1, dtype=np.int32)[:, None] + np.array([-1, 1], np.int32)
    ).T
    first_slots = bounds[:-1]
    last_slots = bounds[1:] - 1
    while (is_active := last_slots > first_slots).any():
        first_slots = first_slots[is_active]
        group_ids, members = groups.take(last_slots[is_active])
        predecessors = prev_links[members].astype(np.intp)
        starts, lengths = segments_from_breaks(predecessors[1:] != members[:-1])
        previous_smaller = predecessors[starts]
        successors = next_links[members[starts + lengths - 1]]
        next_links[previous_smaller], prev_links[successors] = (
            successors,
            previous_smaller,
        )
        groups.promote(previous_smaller, lengths)
        last_slots = group_ids - 1
    return next_links[:-1]


def _emit_groups(
    suffix_to_group: np.ndarray, next_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Build the suffix arrays. Group members share a Lyndon prefix, so they are sorted by next smaller suffix."""
    dependents = stable_argsort(next_smaller)
    dependent_offsets = sizes_to_offsets(
        np.bincount(next_smaller, minlength=len(suffix_to_group) + 1)
    )
    order = np.empty(len(suffix_to_group), np.intp)
    free_slot = np.arange(len(suffix_to_group), dtype=np.int32)
    longest_first = np.argsort(-np.diff(bounds))
    slots = bounds[:-1][longest_first]
    ends = bounds[1:][longest_first]
    current_suffixes = ends
    while len(current_suffixes):
        starts = dependent_offsets[current_suffixes]
        suffixes = dependents[
            concat_ranges(starts, dependent_offsets[current_suffixes + 1] - starts)
        ]
        group_ids = suffix_to_group[suffixes].astype(np.intp)
        target_slots = free_slot[group_ids]
        order[target_slots], free_slot[group_ids] = suffixes, target_slots + 1
        slots = slots + 1
        slots = slots[: np.count_nonzero(slots < ends[: len(slots)])]
        current_suffixes = order[slots]
    return order
