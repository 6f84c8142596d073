"""Word-shingle sets of texts, and signatures that similar sets share."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, floor

import numpy as np
import pyarrow as pa

from meteoflow.llm.bytestrings import Hashes, mix, pieces, words

WORDS = 5
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
#: What an unselective signature costs, against the cost 1 of any signature.
UNSELECTIVE_COST = 20


def shingle_sets(texts: pa.Array | pa.ChunkedArray, length: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `length` words, A-Z read as a-z.

    A text with fewer words has one element, its whole sequence of words; one
    without words has none.
    """
    for _, data, offsets in pieces(texts):
        hashes = Hashes(data, fold_case=True)
        starts, ends, firsts = words(data, offsets)
        own = hashes.of(starts, ends)
        runs = own.copy()
        for k in range(1, length):
            runs[:len(runs) - k] = runs[:len(runs) - k] * _STEP + own[k:]
        runs = mix(runs)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= length:
                yield np.unique(runs[a:b - length + 1])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for word in own[a:b]:
                    whole = mix(whole * _STEP + word)
                yield whole
            else:
                yield np.empty(0, np.uint64)


class Band:
    """How sets of up to `largest` elements are cut into segments of the token universe.

    Two sets of the band that are similar enough differ in at most `differ`
    elements. Either there are more segments than that, so that some segment
    is equal in both; or there are half as many, and some segment is equal up
    to one deletion. Whichever costs less is taken. Segments beyond the number
    needed are slack: a set may leave out as many empty ones.
    """

    def __init__(self, number: int, largest: int, percent: int) -> None:
        self.number, self.largest = number, largest
        self.differ = floor((100 - percent) * 2 * largest / (100 + percent))
        self.slack = ceil(self.differ * 0.1) if self.differ > 4 else 0
        exact, halved = self.differ + 1 + self.slack, ceil((self.differ + 1) / 2)
        rare = np.exp(-largest / exact) * exact * UNSELECTIVE_COST * 4
        self.deletions = self.differ > 0 and largest + halved < exact + rare
        self.segments = halved if self.deletions else exact
        if self.deletions:
            self.slack = 0

    def signatures(self, elements: np.ndarray) -> tuple[np.ndarray, bool]:
        """The signatures of the segments that hold elements, and whether more are empty than may be left out."""
        place = ((elements >> np.uint64(20)) % np.uint64(self.segments)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place, elements = place[order], mix(elements[order] + np.uint64(self.number))
        firsts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        used, sums = place[firsts], np.add.reduceat(elements, firsts)
        salt = np.uint64(self.number << 32)
        found = [mix(sums + mix(used.astype(np.uint64) + salt))]
        if self.deletions:
            rest = np.repeat(sums, np.diff(np.r_[firsts, len(place)])) - elements
            found.append(mix(rest[rest > 0] + mix(place[rest > 0].astype(np.uint64) + salt)))
        return np.concatenate(found), self.segments - len(used) > self.slack or self.deletions and len(elements) < 2 * self.segments


@lru_cache(maxsize=None)
def bands(percent: int) -> tuple[Band, ...]:
    """Bands of sizes; sets of enough similarity lie in one band or in neighbouring ones."""
    out, largest = [], 1
    while largest < 1 << 31:
        out.append(Band(len(out), largest, percent))
        largest = max(largest + 1, floor(largest * 100 / percent))
    return tuple(out)


def signatures(elements: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Signatures of a set such that any two sets with that much Jaccard similarity share one.

    Frequent elements, a sorted array, are left out of the segments: what two
    sets differ in among the others is no more than before. A set that this
    leaves with too many empty segments also gives single elements, rare ones
    first: so many that two such sets have one in common.
    """
    if not len(elements):
        return np.empty(0, np.uint64)
    at = np.searchsorted(frequent, elements)
    common = frequent[np.minimum(at, len(frequent) - 1)] == elements if len(frequent) else np.zeros(len(elements), bool)
    rare = elements[~common]
    known = bands(percent)
    own = next(i for i, band in enumerate(known) if len(elements) <= band.largest)
    found, bare = [], not len(rare)
    for band in known[own:own + 1 + (floor(len(elements) * 100 / percent) > known[own].largest)]:
        if len(rare):
            signs, sparse = band.signatures(rare)
            found.append(signs)
            bare |= sparse
    if bare:
        first = len(elements) - ceil(len(elements) * percent / 100) + 1
        found.append(mix(np.concatenate([rare, elements[common]])[:first] + np.uint64(7)))
    return np.unique(np.concatenate(found))
