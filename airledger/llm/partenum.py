"""Shingling, PartEnum signatures, and exact Jaccard verification for a bounded number of sets.

PartEnum (Arasu, Ganti and Kaushik, 2006) converts a Jaccard threshold into a bound on the Hamming
distance between two shingle sets in a size band. It partitions the hash space into enough groups
that at least one contains at most one differing shingle, then splits each group into three parts.
Two parts of that group must be identical in both sets, so hashing every pair of parts in every
group guarantees that similar sets share a signature.
"""

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_PARTS = 3
_PARTS_PER_SIGNATURE = 2
_SUBSETS = np.array(list(itertools.combinations(range(_PARTS), _PARTS_PER_SIGNATURE)))

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = [math.ceil(8 * 1.5**band) for band in range(50)]

# Extra groups make similar sets share several signatures, so very frequent signatures can be
# dropped without missing a match.
_GROUP_COUNT_FACTOR = 1.15

_SKETCH_BITS_PER_SHINGLE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Signatures(NamedTuple):
    """A set's signatures in one band. Any similar set shares more than ``spare`` of them."""

    band: int
    spare: int
    values: np.ndarray


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``width`` words produces one shingle, and text with no words produces none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = np.zeros(num_shingles, np.uint64)
    for start in range(min(width, len(word_hashes))):
        hashes += word_hashes[start : start + num_shingles]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes *= _HASH_MULTIPLIER
    hashes.sort()
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


class PartEnum:
    """Signature scheme for a Jaccard threshold. Pairs are matched in the smaller set's band."""

    def __init__(self, threshold: Fraction) -> None:
        self.threshold = threshold
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def signatures(self, shingles: np.ndarray) -> Iterator[Signatures]:
        """Yield a sorted set's signatures for its own band and those of smaller similar sets."""
        size = len(shingles)
        if not size:
            return
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles)))
        min_band = bisect.bisect_left(
            _BAND_UPPER_BOUNDS, math.ceil(size * self.threshold)
        )
        for band in range(min_band, bisect.bisect_left(_BAND_UPPER_BOUNDS, size) + 1):
            part_starts, salts = self._layout(band)
            boundary_sums = prefix_sums[
                np.append(np.searchsorted(shingles, part_starts), size)
            ]
            part_sums = (boundary_sums[1:] - boundary_sums[:-1]).reshape(-1, _PARTS)
            values = part_sums[:, _SUBSETS].sum(axis=2).ravel() + salts
            max_distance = self._most_differences(min(size, _BAND_UPPER_BOUNDS[band]))
            yield Signatures(
                band, _min_shared_signatures(len(part_sums), max_distance) - 1, values
            )

    def _most_differences(self, smaller_size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_size * (denominator - numerator) // numerator

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each part's lower bound in the hash space and a salt for each signature."""
        if band not in self._layouts:
            min_groups = (self._most_differences(_BAND_UPPER_BOUNDS[band]) + 1) / (
                _PARTS - _PARTS_PER_SIGNATURE + 1
            )
            num_groups = math.ceil(min_groups * _GROUP_COUNT_FACTOR) + 1
            num_parts = num_groups * _PARTS
            part_starts = np.arange(num_parts, dtype=np.uint64) * np.uint64(
                2**64 // num_parts
            )
            salts = np.random.PCG64(band).random_raw(num_groups * len(_SUBSETS))
            self._layouts[band] = part_starts, salts
        return self._layouts[band]


def _min_shared_signatures(num_groups: int, distance: int) -> int:
    """Count the shared signatures in the worst case, where differences are spread evenly."""
    per_group, remainder = divmod(distance, num_groups)
    shared = [
        math.comb(_PARTS - n, _PARTS_PER_SIGNATURE) for n in (per_group, per_group + 1)
    ]
    return (num_groups - remainder) * shared[0] + remainder * shared[1]


def find_similar_sets(
    sets: Sequence[np.ndarray], threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(i, j, similarity)`` for index pairs that meet the Jaccard threshold.

    With ``spanning``, skip comparisons between sets that are already connected, so the pairs form
    a spanning forest with the same connected components.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = _parity_sketches(sets)
    unvisited, stack = np.arange(len(sets)), []
    while len(unvisited):
        i, unvisited = (
            (stack.pop(), unvisited) if stack else (unvisited[0], unvisited[1:])
        )
        distances = np.bitwise_count(sketches[unvisited] ^ sketches[i]).sum(
            axis=1, dtype=int
        )
        limits = (sizes[unvisited] + sizes[i]) * float(
            (1 - threshold) / (1 + threshold)
        ) + 0.5
        is_match = np.zeros(len(unvisited), bool)
        for position in np.flatnonzero(distances <= limits):
            j = unvisited[position]
            intersection_size = len(
                np.intersect1d(sets[i], sets[j], assume_unique=True)
            )
            union_size = int(sizes[i] + sizes[j]) - intersection_size
            if intersection_size * denominator >= union_size * numerator:
                is_match[position] = True
                yield i, j, intersection_size / union_size
        if spanning:
            stack.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]


def _parity_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Flip one bit per shingle to build sketches whose Hamming distance never exceeds the sets'."""
    sizes = [len(shingles) for shingles in sets]
    width = max(sum(sizes) * _SKETCH_BITS_PER_SHINGLE // (64 * len(sets)), 1)
    word_idx, bit_idx = np.divmod(
        np.concatenate(sets).view(np.uint64) % np.uint64(64 * width), 64
    )
    sketches = np.zeros(len(sets) * width, np.uint64)
    row_starts = np.repeat(np.arange(len(sets)) * width, sizes)
    np.bitwise_xor.at(
        sketches, row_starts + word_idx.astype(int), np.uint64(1) << bit_idx
    )
    return sketches.reshape(len(sets), width)
