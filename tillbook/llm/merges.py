"""Vectorised byte-pair merges over a batch of words.

The symbols of all words are stored in one flat array. Each pass looks up the rank of every adjacent pair by
binary search over the sorted pair keys, merges the lowest-ranked pairs of every word, and removes
finished words from the active set.
"""

import numpy as np

from tillbook.llm import ragged

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules ``(left, right, merged)`` in rank order, for tokens of at most ``longest_token`` symbols."""

    def __init__(self, rules: np.ndarray, longest_token: int):
        left, right, self._merged = rules.astype(np.int32).reshape(-1, 3).T
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

        # If every token is created before it is used, a merge depends only on symbols within one token length.
        # Distant parts of a very long word can then be merged in the same pass.
        ranks = np.arange(len(keys))
        creation_ranks = np.full(int(rules.max(initial=0)) + 1, -1)
        np.maximum.at(creation_ranks, self._merged, ranks)
        created_before_use = (
            np.maximum(creation_ranks[left], creation_ranks[right]) < ranks
        ).all()
        self._reach = longest_token if created_before_use else _NO_MERGE

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to each word and return the resulting tokens and word offsets."""
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, word_ids, positions = (
            symbols.astype(np.int32),
            ragged.row_indices(offsets),
            np.arange(len(symbols)),
        )
        while len(symbols):
            is_word_start = ragged.run_start_mask(word_ids)
            ranks = self._pair_ranks(symbols, is_word_start)
            merge_indices = self._due(ranks, is_word_start)
            symbols[merge_indices] = self._merged[ranks[merge_indices]]

            changed = np.zeros(len(offsets), bool)
            changed[word_ids[merge_indices]] = True
            active = changed[word_ids]
            tokens[positions[~active]] = symbols[~active]
            active[merge_indices + 1] = False
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
        return tokens[tokens >= 0], ragged.lengths_to_offsets(tokens >= 0)[offsets]

    def _pair_ranks(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each symbol paired with the next symbol in the same word."""
        pairs = np.flatnonzero(~is_word_start[1:])
        keys = _pair_keys(symbols[pairs], symbols[pairs + 1])
        slots = np.searchsorted(self._keys, keys)
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        ranks[pairs] = np.where(
            self._keys[slots] == keys, self._ranks[slots], _NO_MERGE
        )
        return ranks

    def _due(self, ranks: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the indices of pairs to merge: the lowest-ranked across their own and adjacent blocks of a word."""
        block_starts = np.flatnonzero(
            ragged.index_in_run(is_word_start) % self._reach == 0
        )
        block_min = np.minimum.reduceat(ranks, block_starts)
        window_min = block_min.copy()
        continuations = np.flatnonzero(~is_word_start[block_starts])
        window_min[continuations] = np.minimum(
            window_min[continuations], block_min[continuations - 1]
        )
        window_min[continuations - 1] = np.minimum(
            window_min[continuations - 1], block_min[continuations]
        )
        is_lowest = (
            ranks == np.repeat(window_min, np.diff(block_starts, append=len(ranks)))
        ) & (ranks != _NO_MERGE)

        # Consecutive identical pairs overlap, as in "aaaa", so merge every other pair starting with the first.
        pairs = np.flatnonzero(is_lowest)
        run_offsets = ragged.index_in_run(ragged.run_start_mask(ranks))[pairs]
        return pairs[(run_offsets % 2 == 0) & is_lowest[pairs - run_offsets]]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
