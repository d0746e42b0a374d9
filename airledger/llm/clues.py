"""Exact lookup of positions where a text shares enough words or n-grams with a benchmark item."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airledger.llm.batches import list_lengths, lengths_to_offsets

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A lookup table keyed on the low hash bits filters out most positions before sorting.
_LOW_BITS_MASK = np.uint32(2**22 - 1)

_HITS_PER_CHUNK = 200_000


class NgramFilter(NamedTuple):
    """Requires ``needed`` hits within ``span`` words on the item n-grams starting at ``places``."""

    item: int
    places: Sequence[int]
    needed: int = 1
    span: int = 1


class NgramIndex:
    """Hash index over the item n-grams of ``length`` words selected by the given filters."""

    def __init__(
        self, items: pa.ListArray, filters: Sequence[NgramFilter], length: int
    ) -> None:
        self._length = length
        filter_params = np.array(
            [(spec.item, spec.needed, spec.span) for spec in filters], int
        )
        self._item, self._needed, self._span = filter_params.reshape(-1, 3).T
        sizes = np.array([len(spec.places) for spec in filters], int)
        self._edges = lengths_to_offsets(sizes)
        self._clue = np.repeat(np.arange(len(filters)), sizes)
        self._place = np.fromiter(
            (position for spec in filters for position in spec.places), int
        )
        item_starts = lengths_to_offsets(list_lengths(items))[self._item[self._clue]]
        self._hashes = _hash_ngrams(items, length)[item_starts + self._place]
        self._is_wanted = np.zeros(_LOW_BITS_MASK + 1, bool)
        self._is_wanted[self._hashes & _LOW_BITS_MASK] = True

    def find(self, texts: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text, text position, item, item position) arrays of hits that pass a filter."""
        offsets = lengths_to_offsets(list_lengths(texts))
        for entry_ids, positions in self._hits(_hash_ngrams(texts, self._length)):
            filter_ids = self._clue[entry_ids]
            text_ids = np.searchsorted(offsets, positions, "right") - 1
            is_valid = self._in_company(filter_ids, text_ids, positions)
            is_valid &= positions + self._length <= offsets[text_ids + 1]
            columns = (
                text_ids,
                positions - offsets[text_ids],
                self._item[filter_ids],
                self._place[entry_ids],
            )
            yield tuple(column[is_valid] for column in columns)

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (entry, position) pairs with equal hashes, chunked on filter boundaries."""
        positions = np.flatnonzero(self._is_wanted[hashes & _LOW_BITS_MASK])
        positions = positions[np.argsort(hashes[positions])]
        match_starts = np.searchsorted(hashes[positions], self._hashes)
        hit_counts = (
            np.searchsorted(hashes[positions], self._hashes, "right") - match_starts
        )
        hit_offsets = lengths_to_offsets(hit_counts)
        chunk_ids = hit_offsets[self._edges[self._clue]] // _HITS_PER_CHUNK
        for chunk in np.split(
            np.arange(len(chunk_ids)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            if len(entry_ids := np.repeat(chunk, hit_counts[chunk])):
                hit_ranks = (
                    hit_offsets[entry_ids[0]]
                    + np.arange(len(entry_ids))
                    - hit_offsets[entry_ids]
                )
                yield entry_ids, positions[match_starts[entry_ids] + hit_ranks]

    def _in_company(
        self, filter_ids: np.ndarray, text_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Flag hits in groups that reach their filter's minimum count within one text and span."""
        _, unique_idx, inverse = np.unique(
            filter_ids << 32 | positions, return_index=True, return_inverse=True
        )
        filter_ids = filter_ids[unique_idx]
        text_ids = text_ids[unique_idx]
        positions = positions[unique_idx]
        first = np.arange(len(unique_idx))
        last = np.minimum(first + self._needed[filter_ids], len(first)) - 1
        is_match = (last - first + 1 == self._needed[filter_ids]) & (
            filter_ids[last] == filter_ids
        )
        is_match &= (text_ids[last] == text_ids) & (
            positions[last] - positions < self._span[filter_ids]
        )
        return (np.maximum.accumulate(np.where(is_match, last, -1)) >= first)[inverse]


def _hash_ngrams(texts: pa.ListArray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each position of the concatenated texts."""
    words = texts.flatten().to_numpy().view(np.uint32)
    hashes = words[: max(len(words) - length + 1, 0)].copy()
    for offset in range(1, length):
        hashes *= _HASH_MULTIPLIER
        hashes += words[offset : offset + len(hashes)]
    return hashes
