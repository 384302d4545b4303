"""Word shingles and SuperMinHash signatures, for many texts at once."""

from __future__ import annotations

from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct shingles, flat, and how many each text has.

    Words are parted by ASCII white space and A-Z is lower-cased. A text with
    fewer words than `size` has its whole sequence as one shingle, a text without
    words has none.
    """
    words = [t.lower().split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    if not counts.sum():
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    # Missing words of short texts hash like no word.
    padded = [w + [b""] * (size - len(w)) if 0 < len(w) < size else w for w in words]
    lengths = np.where(counts > 0, np.maximum(counts, size), 0)
    hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(padded)), np.uint64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(texts)), lengths)
    n = len(hashes) - size + 1
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = mixed(value * GOLDEN + hashes[k : k + n])
    inside = owner[:n] == owner[size - 1 :]
    value, owner = value[inside], owner[:n][inside]
    stops = np.cumsum(np.bincount(owner, minlength=len(texts))).tolist()
    for start, stop in zip([0, *stops], stops):
        value[start:stop].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(texts))


def super_minhash(values: np.ndarray, lengths: np.ndarray, slots: int) -> np.ndarray:
    """A signature of `slots` numbers for each set; equal slots estimate the sets' similarity.

    Each element visits the slots in its own random order and brings rank j plus a
    fraction to the j-th slot it visits. Since ranks differ between an element's
    slots, estimates vary less than with independent hashes. A set is done as soon
    as every slot holds less than the next rank, after one or two steps for most.
    """
    signature = np.full((len(lengths), slots), np.inf)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    swaps: list[np.ndarray] = []
    for j in range(slots):
        if not len(values):
            break
        draw = mixed(values + np.uint64((int(GOLDEN) * (2 * j + 1)) % (1 << 64)))
        swap = j + (draw % np.uint64(slots - j)).astype(np.int64)
        # Follow the element's earlier swaps back to the slot that now stands at this place.
        slot = swap.copy()
        for i in range(j - 1, -1, -1):
            slot = np.where(slot == swaps[i], i, slot)
        swaps.append(swap)
        fraction = (mixed(draw) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        np.minimum.at(signature, (owner, slot), j + fraction)
        going = (signature.max(axis=1) > j + 1)[owner]
        values, owner = values[going], owner[going]
        swaps = [s[going] for s in swaps]
    return signature


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 times the intersection of two sorted sets is at least `percent` times their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)
