"""Suffix sorting by grouping, in time linear in the text.

First, suffixes are grouped by the Lyndon word they begin with, the longest one.  Groups are taken in falling
order; each suffix of a group extends the word of the nearest suffix to its left that lies in a lower group,
and lower groups are split by how often that happened.  Then the order within the groups follows from that of
the suffixes behind the words, which is read off while the array is written, from the smallest suffix up.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (any integers) in lexicographic order."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    order = np.argsort(text, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(text[order]) != 0])
    members = [part.tolist() for part in np.split(order, starts[1:])]
    first = np.empty(n, np.int64)
    first[order] = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))
    group: list[int] = first.tolist()
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    done = bytearray(len(members))
    smaller = [-1] * n  # for each suffix, the nearest smaller one to its left
    finished: list[int] = []
    now = len(members) - 1
    while now >= 0:
        done[now] = 1
        finished.append(now)
        own = members[now] = [i for i in members[now] if group[i] == now]
        times: dict[int, int] = {}
        for i in own:
            left = i - 1
            while left >= 0 and done[group[left]]:
                left = smaller[left]
            smaller[i] = left
            if left >= 0:
                times[left] = times.get(left, 0) + 1
        # A suffix whose word goes on with this one more often is larger; the others stay behind.
        split: dict[tuple[int, int], list[int]] = {}
        for left, count in times.items():
            split.setdefault((group[left], count), []).append(left)
        last, under = -1, -1
        for old, count in sorted(split):
            if old != last:
                last = under = old
            new, over = len(members), above[under]
            members.append(split[old, count])
            for left in split[old, count]:
                group[left] = new
            done.append(0)
            below.append(under)
            above.append(over)
            above[under] = new
            below[over] = new  # the group being read is above all others, so there is one
            under = new
        now = below[now]
    free, at = [0] * len(members), 0
    for k in reversed(finished):
        free[k] = at
        at += len(members[k])
    out = [0] * n
    behind, stop = n, -1
    for k in range(n + 1):
        left = behind - 1
        while left != stop:  # all suffixes whose word ends where this suffix begins
            g = group[left]
            out[free[g]] = left
            free[g] += 1
            left = smaller[left]
        if k < n:
            behind = out[k]
            stop = smaller[behind]
    return np.array(out)
