"""Suffix arrays by induced sorting, and permuted common prefixes, in NumPy.

Suffixes are classed by whether they sort before or after their right neighbour.
The substrings between leftmost smaller suffixes are sorted first, then the
suffixes that start there, and all others are induced from them in two passes
over the alphabet.  Each pass handles a whole bucket of equal first bytes at a
time, so the work is linear and runs in array operations.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one to its right; the last does not."""
    ends = np.flatnonzero(text[1:] != text[:-1])
    lengths = np.diff(np.concatenate(([-1], ends, [len(text) - 1])))
    return np.repeat(np.append(text[ends] < text[ends + 1], False), lengths)


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    With seeds in any order, the result sorts the leftmost smaller substrings."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts, heads, tails = ends - counts, ends - counts, ends.copy()
    out = np.empty(len(text), np.int32)

    def grouped(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        chars = text[found]
        order = np.argsort(chars, kind="stable")
        chars, own = chars[order], np.bincount(chars, minlength=256)
        return found[order], chars, np.arange(len(found)) - (np.cumsum(own) - own)[chars], own

    def push_front(found: np.ndarray) -> None:
        found, chars, place, own = grouped(found)
        out[heads[chars] + place] = found
        heads[:] += own

    def push_back(found: np.ndarray) -> None:
        found, chars, place, own = grouped(found)
        out[tails[chars] - 1 - place] = found
        tails[:] -= own

    by_char = seeds[np.argsort(text[seeds], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=256))
    alphabet = np.flatnonzero(counts)
    push_front(np.array([len(text) - 1], np.int32))
    for c in alphabet:
        done = starts[c]
        while done < heads[c]:
            batch, done = out[done:heads[c]], heads[c]
            before = batch[batch > 0] - 1
            push_front(before[~smaller[before]])
        push_front(by_char[seed_ends[c - 1] if c else 0:seed_ends[c]] - 1)
    for c in alphabet[::-1]:
        done = ends[c]
        while done > tails[c]:
            batch, done = out[tails[c]:done][::-1], tails[c]
            before = batch[batch > 0] - 1
            push_back(before[smaller[before]])
        batch = out[starts[c]:heads[c]][::-1]
        before = batch[batch > 0] - 1
        push_back(before[smaller[before]])
    return out


def substring_names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of each leftmost smaller substring, equal ones alike, in text order."""
    following = np.empty(len(text), np.int32)
    following[leftmost] = np.append(leftmost[1:], len(text) + len(text))
    a, b = order[:-1], order[1:]
    length = following[a] - a
    same = length == following[b] - b
    live, k = np.flatnonzero(same), 0
    while len(live):
        live = live[length[live] >= k]
        equal = text[a[live] + k] == text[b[live] + k]
        same[live[~equal]] = False
        live, k = live[equal], k + 1
    names = np.empty(len(text), np.int32)
    names[order] = np.append(0, np.cumsum(~same))
    return names[leftmost]


def sort_by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffix order of a string over a large alphabet, by doubling the sorted prefix.

    The first prefixes are as many names as fit one integer."""
    n, bits = len(names), int(names.max() + 1).bit_length()
    rank, step = np.zeros(n, np.int64), max(1, 62 // bits)
    for k in range(step):
        rank <<= bits
        rank[:max(0, n - k)] += names[k:] + 1
    order = np.argsort(rank)
    slots, key = np.arange(n), rank[order]
    while True:
        # A group's rank is the place of its first member, so suffixes that are alone keep theirs.
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(slots)))
        rank[order[slots]] = np.repeat(slots[first], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order
        tied = order[slots]
        after = tied + step
        key = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        place = np.argsort(key)
        order[slots], key = tied[place], key[place]
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a byte array in order.

    The reduced string of substring names has an alphabet nearly as large as
    itself, where inducing bucket by bucket does not pay, so the recursion ends
    there by doubling.
    """
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    smaller = smaller_than_next(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        flag = np.zeros(len(text), bool)
        flag[leftmost] = True
        first = induce(text, smaller, leftmost)
        order = first[flag[first]]
        names = substring_names(text, leftmost, order)
        if names.max() < len(names) - 1:
            order = leftmost[sort_by_doubling(names)]
        leftmost = order
    return induce(text, smaller, leftmost)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``order``.

    Where both suffixes follow the same byte, the value is one less than that of
    the position to the left; only the others are compared byte by byte.
    """
    n = len(text)
    before = np.empty(n, np.int32)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    at = np.arange(n, dtype=np.int32)
    fresh = before <= 0
    fresh[0] = True
    rest = np.flatnonzero(~fresh)
    fresh[rest] = text[rest - 1] != text[before[rest] - 1]
    start = np.flatnonzero(fresh & (before >= 0))
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.ndarray((n + 1,), "<u8", padded.data, strides=(1,))
    shared = np.zeros(n, np.int32)
    live = start
    a, b = live, before[live]
    while len(live):
        differ = words[a] ^ words[b]
        # The lowest differing bit, as a power of two, tells the first differing byte.
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        equal = np.where(differ == 0, 8, np.frexp(lowest)[1] - 1 >> 3)
        shared[live] += equal
        on = (equal == 8) & (np.maximum(a, b) + 8 < n)
        live, a, b = live[on], a[on] + 8, b[on] + 8
    shared[start] = np.minimum(shared[start], n - np.maximum(start, before[start]))
    source = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.maximum(shared[source] - (at - source), 0)
