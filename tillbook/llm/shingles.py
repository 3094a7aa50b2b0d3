"""Compute word shingle sets for a batch of texts.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
width produces a single shingle of all its words, and a text with no words produces none.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm import hashing, ragged

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordBatch:
    """A batch of texts split into words, with whitespace removed."""

    def __init__(self, texts: pa.Array):
        data, offsets = ragged.flatten_bytes(texts)
        in_word = ~ragged.is_white_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        inclusive_ends = np.flatnonzero(is_boundary[1:] & in_word)
        self._letters = _LOWERCASE_TABLE[data[in_word]]
        self._word_offsets = ragged.lengths_to_offsets(inclusive_ends - starts + 1)
        self._text_offsets = np.searchsorted(starts, offsets)

    def digests(self) -> list[bytes]:
        """Return a SHA-256 digest of each text's word sequence."""
        digests = []
        for start, stop in pairwise(self._text_offsets):
            word_offsets = self._word_offsets[start : stop + 1]
            content_digest = hashlib.sha256(
                self._letters[word_offsets[0] : word_offsets[-1]]
            ).digest()
            digests.append(
                hashlib.sha256(
                    content_digest
                    + (word_offsets - word_offsets[0]).astype("<u4").tobytes()
                ).digest()
            )
        return digests

    def hashed_shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        windows, starts, offsets = self._windows(self._word_hashes(), width)
        hashes = windows[:, 0]
        for i in range(1, width):
            hashes = hashing.combine(hashes, windows[:, i])
        return _distinct_per_row(hashes[starts], offsets)

    def numbered_shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as collision-free dictionary ids, with per-text offsets."""
        windows, starts, offsets = self._windows(
            _dictionary_encode(self._letters, self._word_offsets) + 1, width
        )
        word_ids = np.ascontiguousarray(windows[starts])
        shingle_ids = _dictionary_encode(
            word_ids.view(np.uint8),
            np.arange(len(starts) + 1) * width * word_ids.itemsize,
        )
        return _distinct_per_row(shingle_ids.copy(), offsets)

    def _word_hashes(self) -> np.ndarray:
        lengths = np.diff(self._word_offsets)
        uint64_windows = ragged.sliding_uint64(self._letters)
        prefixes = (
            uint64_windows[self._word_offsets[:-1]]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        hashes = hashing.combine(hashing.mix64(prefixes), lengths.view(np.uint64))

        # For longer words, add a position-dependent hash of each additional 8-byte chunk.
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        chunk_offsets = 8 * ragged.concat_ranges(1, n_chunks)
        remaining = lengths[word_indices] - chunk_offsets
        chunks = (
            uint64_windows[self._word_offsets[word_indices] + chunk_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            hashing.combine(hashing.mix64(chunks), remaining.view(np.uint64)),
        )
        return hashes

    def _windows(
        self, words: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sliding windows over the zero-padded texts, the indices of valid shingles, and per-text offsets."""
        n_words = np.diff(self._text_offsets)
        padded = np.insert(words, np.repeat(self._text_offsets[1:], width), 0)
        n_shingles = np.where(n_words > 0, np.maximum(1, n_words - width + 1), 0)
        starts = ragged.concat_ranges(
            ragged.lengths_to_offsets(n_words + width)[:-1], n_shingles
        )
        return (
            sliding_window_view(padded, width),
            starts,
            ragged.lengths_to_offsets(n_shingles),
        )


def _dictionary_encode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (
        ragged.to_binary_array(data.ravel(), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets):
        values[start:stop].sort()
    is_first_occurrence = np.append(ragged.run_start_mask(values), True)
    is_first_occurrence[offsets] = True
    return (
        values[is_first_occurrence[:-1]],
        ragged.lengths_to_offsets(is_first_occurrence)[offsets],
    )
