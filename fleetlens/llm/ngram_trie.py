"""A compact trie level: contexts, and under each its successors with a quantised probability.

Pointers from contexts to successors only grow, so Elias-Fano coding stores them in a few bits
each: the low bits as they are, the high ones as gaps in a bit string.  All arrays lie in one
temporary file and are memory-mapped.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Probabilities are kept as steps of a logarithm with this many steps for a factor of ten.
STEPS = 24
# Taken from each count, and left to successors that were not seen.
DISCOUNT = 0.75
BLOCK = 256


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """``arrays`` written to one temporary file, which goes with them, and memory-mapped."""
    file = tempfile.TemporaryFile()
    found = []
    for array in arrays:
        offset = file.tell()
        file.write(np.ascontiguousarray(array).tobytes())
        file.write(bytes(-file.tell() % 8))
        file.flush()
        found.append(np.memmap(file, array.dtype, "r", offset, array.shape) if array.size else array)
    return found


class GrowingNumbers:
    """Elias-Fano coded numbers that never fall."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        place = (values >> self.low_bits) + np.arange(n)
        bits = np.zeros(-(-(int(place[-1]) + 1) // BLOCK) * BLOCK, np.uint8)
        bits[place] = 1
        before = np.cumsum(bits.reshape(-1, BLOCK).sum(axis=1, dtype=np.int64))
        planes = [np.packbits((values >> k & 1).astype(np.uint8)) for k in range(self.low_bits)]
        self.bits, self.before, *self.planes = mapped([np.packbits(bits).reshape(-1, BLOCK // 8), np.append(0, before[:-1]), *planes])

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, index, "right") - 1
        seen = np.cumsum(np.unpackbits(self.bits[block], axis=1), axis=1, dtype=np.int16)
        place = (seen <= (index - self.before[block])[:, None]).sum(axis=1)
        values = block * BLOCK + place - index
        for plane in reversed(self.planes):
            values = values << 1 | (plane[index >> 3] >> (7 - (index & 7)) & 1)
        return values


class Successors:
    """Trie level of ``(context, successor, count)`` rows; rows can repeat."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray):
        seen = counts > 0
        names, place = np.unique(contexts[seen], return_inverse=True)
        pairs, first = np.unique(place.astype(np.uint64) << np.uint64(32) | successors[seen], return_inverse=True)
        n = np.bincount(first, counts[seen], len(pairs))
        owner = (pairs >> np.uint64(32)).astype(np.int64)
        totals = np.bincount(owner, n, len(names))
        starts = np.searchsorted(owner, np.arange(len(names) + 1))
        code = 1 + np.minimum(np.rint(-STEPS * np.log10((n - DISCOUNT) / totals[owner])), 254)
        self.starts = GrowingNumbers(starts)
        self.names, self.totals, self.successors, self.codes = mapped(
            [names, totals.astype(np.int64), pairs.astype(np.uint32), code.astype(np.uint8)])

    def look_up(self, contexts: np.ndarray, degrees: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each context's total count and number of successors, and the codes (0: not seen) of the
        ``degrees`` successors asked for under each."""
        if not len(self.names):
            nothing = np.zeros(len(contexts), np.int64)
            return nothing, nothing, np.zeros(len(successors), np.uint8)
        at = np.minimum(np.searchsorted(self.names, contexts), len(self.names) - 1)
        known = self.names[at] == contexts
        low, high = self.starts[at], self.starts[at + 1]
        left, end = np.repeat(low, degrees), np.repeat(np.where(known, high, low), degrees)
        right, last = end.copy(), len(self.successors) - 1
        while (open_ := left < right).any():
            middle = (left + right) >> 1
            below = self.successors[np.minimum(middle, last)] < successors
            left, right = np.where(open_ & below, middle + 1, left), np.where(open_ & ~below, middle, right)
        spot = np.minimum(left, last)
        found = (left < end) & (self.successors[spot] == successors)
        return np.where(known, self.totals[at], 0), np.where(known, high - low, 0), np.where(found, self.codes[spot], 0).astype(np.uint8)


def probabilities(codes: np.ndarray) -> np.ndarray:
    """The probabilities that ``codes`` stand for."""
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / STEPS), 0.0)
