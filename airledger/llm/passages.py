"""Represent texts as word hash sequences and as a sparse matrix of overlapping passages."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.batches import (
    Batches,
    list_lengths,
    lengths_to_offsets,
    rebatch,
    to_bytes,
    decode_int_list_column,
)

# Passages are sliding windows that are two strides long and advance by one stride.
STRIDE = 16

# Number of hash buckets for words. An extra zero-weight term pads incomplete strides.
NUM_TERMS = 2**15
PADDING_TERM = NUM_TERMS

_ASCII_PUNCTUATION_TO_SPACES = re.sub(
    rb"[^0-9A-Za-z\x80-\xff]", b" ", bytes(range(256))
)

_WORDS_PER_BATCH = 500_000

# Sum in small chunks so the operands stay in the CPU cache.
_ROWS_PER_CHUNK = 64
_TERMS_PER_CHUNK = 1_024


def word_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's 32-bit word hashes as bytes, ignoring case and punctuation.

    A word is a run of letters and digits, or a single character in scripts written without spaces.
    """
    texts = pc.utf8_lower(texts.fill_null(""))
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    cleaned = (
        text.as_py().translate(_ASCII_PUNCTUATION_TO_SPACES)
        for text in texts.cast(pa.binary())
    )
    return to_bytes(
        np.fromiter(map(zlib.crc32, text.split()), np.uint32) for text in cleaned
    )


def rebatch_by_passage_count(batches: Batches) -> Batches:
    """Decode ``words`` to lists and rebatch to limit the number of passages per batch."""
    return rebatch(decode_int_list_column(batches, "words"), "words", _WORDS_PER_BATCH)


def hashes_to_term_ids(words: np.ndarray) -> np.ndarray:
    """Map each word hash to its term id."""
    return words % NUM_TERMS


class Passages:
    """Sparse term count matrix for a batch of texts, with a row per passage and a column per term.

    ``text`` holds each passage's source text index and ``start`` its word offset. Adjacent passages
    overlap by one stride, so products are computed per stride and then summed. Terms are
    deduplicated within each stride so that a heavily repeated word cannot dominate.
    """

    def __init__(self, words: pa.ListArray) -> None:
        lengths = list_lengths(words)
        stride_counts = np.where(lengths > 0, np.maximum(-(-lengths // STRIDE), 2), 0)
        self._strides = _pad_to_rows(
            hashes_to_term_ids(words.flatten().to_numpy()),
            lengths,
            stride_counts,
            PADDING_TERM,
        )
        self._strides.sort(axis=1)
        self._strides[:, 1:][
            self._strides[:, 1:] == self._strides[:, :-1]
        ] = PADDING_TERM
        text_idx = np.repeat(np.arange(len(lengths)), stride_counts)
        self._first_stride = np.flatnonzero(text_idx[:-1] == text_idx[1:])
        self.text = text_idx[self._first_stride]
        self.start = (
            self._first_stride - lengths_to_offsets(stride_counts)[self.text]
        ) * STRIDE

    def __len__(self) -> int:
        return len(self.text)

    def holding(self, text_idx: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each (text index, word offset) pair."""
        first = np.searchsorted(self.text, text_idx)
        end = np.searchsorted(self.text, text_idx, "right")
        return np.minimum(first + word_offsets // STRIDE, end - 1)

    def term_frequencies(self) -> np.ndarray:
        """Count the passages that contain each term."""
        terms = self._sorted_terms()
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = PADDING_TERM
        return np.bincount(terms.ravel(), minlength=NUM_TERMS + 1)

    def squared_norms(self, weights: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each row after applying the term weights."""
        terms = self._sorted_terms()
        squares = np.square(weights)[terms]
        # A term in both strides has count 2, so its two entries must contribute 2**2 = 1 + 3.
        squares[:, 1:][terms[:, 1:] == terms[:, :-1]] *= 3
        return squares.sum(axis=1)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by ``matrix``, which has one row per term and a zero row for padding."""
        by_stride = _sum_selected_rows(matrix, self._strides)
        by_stride = by_stride[:-1] + by_stride[1:]
        return by_stride[self._first_stride]

    def add_transposed_times(self, matrix: np.ndarray, out: np.ndarray) -> None:
        """Multiply the transpose by ``matrix`` (one row per passage), accumulating into ``out``."""
        by_stride = np.zeros((len(self._strides) + 1, matrix.shape[1]), matrix.dtype)
        by_stride[self._first_stride] = matrix
        by_stride[self._first_stride + 1] += matrix

        terms = self._strides.ravel().astype(np.uint16)
        counts = np.bincount(terms, minlength=NUM_TERMS + 1)
        row_counts = np.maximum(-(-counts // STRIDE), 1)
        indices = _pad_to_rows(
            np.argsort(terms, kind="stable") // STRIDE, counts, row_counts, -1
        )
        row_offsets = lengths_to_offsets(row_counts)
        for start in range(0, NUM_TERMS + 1, _TERMS_PER_CHUNK):
            offsets = row_offsets[start : start + _TERMS_PER_CHUNK + 1]
            sums = _sum_selected_rows(by_stride, indices[offsets[0] : offsets[-1]])
            out[start : start + _TERMS_PER_CHUNK] += _sum_segments(
                sums, offsets - offsets[0]
            )

    def _sorted_terms(self) -> np.ndarray:
        halves = (
            self._strides[self._first_stride],
            self._strides[self._first_stride + 1],
        )
        return np.sort(np.hstack(halves), axis=1)


def _pad_to_rows(
    values: np.ndarray, lengths: np.ndarray, row_counts: np.ndarray, fill_value: int
) -> np.ndarray:
    """Pad each consecutive segment of ``values`` to its given number of ``STRIDE``-wide rows."""
    padded = np.full(row_counts.sum() * STRIDE, fill_value, np.int32)
    run_lengths = np.column_stack((lengths, row_counts * STRIDE - lengths)).ravel()
    padded[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = values
    return padded.reshape(-1, STRIDE)


def _sum_segments(matrix: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets. Most segments have one row; none may be empty."""
    sums = matrix[offsets[:-1]]
    for segment in np.flatnonzero(np.diff(offsets) > 1):
        sums[segment] = matrix[offsets[segment] : offsets[segment + 1]].sum(axis=0)
    return sums


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the matrix rows selected by each row of ``indices``."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        matrix.take(indices[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums
