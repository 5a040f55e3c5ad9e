"""Many Hamming distances at once on bit-sliced fingerprints.

Plane p holds bit p of 64 fingerprints per machine word. One exclusive-or per plane says which of 64 pairs differ
there, and a carry-save counter of a few words adds that to all 64 distances together. Words in which every pair is
already beyond the radius are abandoned.
"""

from __future__ import annotations

import numpy as np

FULL = np.uint64(2**64 - 1)
_STEP = 8
_BLOCK = 1 << 16


def planes_of(fingerprints: np.ndarray) -> np.ndarray:
    """64 planes of words for some unsigned 64-bit fingerprints; the last word is filled up with zeros."""
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, "<u8")
    padded[:len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within(left: np.ndarray, at_left: np.ndarray, right: np.ndarray, at_right: np.ndarray, radius: int) -> np.ndarray:
    """Per pair of words, a word whose set bits mark pairs at ``radius`` or fewer differing bits."""
    result = np.zeros(len(at_left), np.uint64)
    alive = np.arange(len(at_left))
    # Counters start so high that the first bit beyond the radius carries out of the top one.
    spare = (1 << radius.bit_length()) - 1 - radius
    counters = [np.full(len(alive), FULL if spare >> b & 1 else 0, np.uint64) for b in range(radius.bit_length())]
    beyond = np.zeros(len(alive), np.uint64)
    for plane in range(64):
        carry = left[plane, at_left] ^ right[plane, at_right]
        for counter in counters:
            over = counter & carry
            counter ^= carry
            carry = over
        beyond |= carry
        if plane % _STEP == _STEP - 1:
            on = np.flatnonzero(beyond != FULL)
            if len(on) < 0.75 * len(alive):
                alive, at_left, at_right, beyond = alive[on], at_left[on], at_right[on], beyond[on]
                counters = [c[on] for c in counters]
                if not len(alive):
                    break
    result[alive] = ~beyond
    return result


def _unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the word and of the bit for every set bit."""
    some = np.flatnonzero(words)
    word, bit = np.nonzero(np.unpackbits(words[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return some[word], bit


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(parent, up := parent[parent]):
        parent = up
    return parent


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; every entry of the result is its set's smallest index."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent[np.maximum(x, y)] = np.minimum(x, y)
        parent = _roots(parent)


def group_components(groups: np.ndarray, fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Smallest index linked to each row by pairs within ``radius``, rows of a group being neighbours in order."""
    n = len(fingerprints)
    parent = np.arange(n)
    if n < 2:
        return parent
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(starts, n))
    planes = planes_of(fingerprints)
    # Small groups: compare every row with the one d places on, for all groups at once.
    for d in range(1, min(int(sizes.max()), 64)):
        same = np.zeros(planes.shape[1] * 64, np.uint8)
        same[:n - d] = groups[d:] == groups[:-d]
        mask = np.packbits(same, bitorder="little").view("<u8")
        words = np.flatnonzero(mask)
        moved = planes >> np.uint64(d)
        moved[:, :-1] |= planes[:, 1:] << np.uint64(64 - d)
        word, bit = _unpack(within(planes, words, moved, words, radius) & mask[words])
        first = words[word] * 64 + bit
        parent = unite(parent, first, first + d)
    # Large groups: the rest of the pairs, a block of rows against all words of the group.
    for start, size in zip(starts[sizes > 64].tolist(), sizes[sizes > 64].tolist()):
        own = planes_of(fingerprints[start:start + size])
        width, step = own.shape[1], max(1, _BLOCK // own.shape[1])
        for at in range(0, size, step):
            rows = fingerprints[start + at:min(start + at + step, start + size)]
            probes = (rows[None, :] >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1)) * FULL
            row = np.repeat(np.arange(len(rows)), width)
            word, bit = _unpack(within(own, np.tile(np.arange(width), len(rows)), probes, row, radius))
            a, b = at + row[word], (word % width) * 64 + bit
            real = (b < size) & (b > a)
            parent = unite(parent, start + a[real], start + b[real])
    return parent
