"""Suffix array of a sequence in linear time, by grouping.

Every suffix starts with a longest Lyndon word, its Lyndon prefix, which ends where the next
smaller suffix begins. Sorting by Lyndon prefix, then by the rank of that next suffix, gives
the suffix order. The first pass finds groups of suffixes with the same prefix: it visits
the groups in descending order and appends each to the prefixes that it follows. The
second pass walks the finished order and places every suffix as soon as its successor is known.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix the first rank of its group, and the start of the suffix before it that is smaller.

    The second list holds -1 where no earlier suffix is smaller.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    ordered = symbols[by_symbol]
    first = np.searchsorted(ordered, ordered, side="left")
    group_of = np.empty(n, np.int64)
    group_of[by_symbol] = first
    rank_of = np.empty(n, np.int64)
    rank_of[by_symbol] = np.arange(n)
    order, group, rank = by_symbol.tolist(), group_of.tolist(), rank_of.tolist()
    size = np.bincount(first, minlength=n).tolist()
    smaller = list(range(-1, n - 1))

    def split(old: int, leaving: list[int]) -> None:
        """Make ``leaving`` a group of their own at the upper end of the group ``old``."""
        new = old + size[old]
        for j in leaving:
            new -= 1
            other, at = order[new], rank[j]
            order[at], rank[other] = other, at
            order[new], rank[j] = j, new
        for j in leaving:
            group[j] = new
        size[new], size[old] = len(leaving), size[old] - len(leaving)

    end = n
    while end:
        start = group[order[end - 1]]
        members = order[start:end]
        end = start
        if len(members) == 1:
            i = members[0]
            j = smaller[i]
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0 and size[group[j]] > 1:
                split(group[j], [j])
            continue
        members.sort()
        followed: dict[int, int] = {}
        for i in members:
            j = smaller[i]
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                followed[j] = followed.get(j, 0) + 1
        # A prefix that this group follows more often is larger, so it moves further back in its own group.
        levels = sorted(set(followed.values()), reverse=True)
        for times in levels:
            moved = followed if len(levels) == 1 else [j for j, k in followed.items() if k == times]
            left: dict[int, list[int]] = {}
            for j in moved:
                old = group[j]
                if size[old] > 1:
                    left.setdefault(old, []).append(j)
            for old, leaving in left.items():
                if len(leaving) < size[old]:
                    split(old, leaving)
    return group, smaller


def suffix_array(symbols: Sequence[int] | np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of ``symbols`` in ascending order; a shorter suffix precedes its extensions."""
    group, smaller = _lyndon_groups(np.asarray(symbols, np.int64))
    n = len(group)
    order, free = [0] * n, list(range(n))
    for rank in range(-1, n):
        after = order[rank] if rank >= 0 else n
        stop = smaller[after] if rank >= 0 else -1
        i = after - 1
        while i != stop:
            head = group[i]
            order[free[head]] = i
            free[head] += 1
            i = smaller[i]
    return np.array(order, np.int64)
