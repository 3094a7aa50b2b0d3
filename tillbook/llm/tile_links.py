"""Find near-duplicate links within tiles: bounded groups of candidates processed by a single task.

Candidate pairs exist only as index ranges inside the task. They are prefiltered by sketch, verified
against their full shingle sets, and emitted as a spanning forest with at most one link per row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm import hyperminhash, ragged
from tillbook.llm.shingles import WordBatch
from tillbook.llm.workers import Columns

ANY_BAND = -1

# Skip verification when a pair's Jaccard estimate is more than this many standard errors below the threshold.
_SCREENING_MARGIN = 6
_PAIRS_PER_CHUNK = 2**12


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: minimum Jaccard similarity in ``percent``, over shingles of ``shingle_words`` words."""

    percent: int = 80
    shingle_words: int = 5

    @property
    def band_width(self) -> int:
        return hyperminhash.band_width(self.percent / 100)


def links_in_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield label pairs that connect all near-duplicates within each tile.

    A tile's rows must be sorted by ``block`` and ``label``. If ``within_block`` is set, rows with different
    labels are compared; otherwise, rows from different blocks are. Pairs that match on an LSH band before
    the tile's ``band`` are skipped, because a tile for that earlier band handles them.
    """
    left, right = _find_candidate_pairs(batch, tiles, similarity)
    if len(left):
        rows, inverse_indices = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        shingles = WordBatch(batch["text"].take(rows)).numbered_shingles(
            similarity.shingle_words
        )
        labels = batch["label"].to_numpy()[rows]
        merged_labels = _merge_verified_pairs(
            labels, *np.split(inverse_indices, 2), *shingles, similarity.percent
        )
        yield np.unique(
            np.stack([labels, merged_labels])[:, labels != merged_labels], axis=1
        )


def _find_candidate_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the row pairs that pass the size and sketch filters, ordered by left row index."""
    block, label, band, sizes = (
        batch[name].to_numpy() for name in ("block", "label", "band", "n_shingles")
    )
    registers = (
        ragged.flatten_bytes(batch["registers"])[0]
        .view(np.uint16)
        .reshape(-1, hyperminhash.N_REGISTERS)
    )
    threshold = similarity.percent / 100
    band_width = similarity.band_width

    tile_indices = ragged.row_indices(tiles)
    group_keys = np.where(
        batch["within_block"].to_numpy(zero_copy_only=False), label, block
    )
    first_candidate = ragged.run_ends(ragged.run_start_mask(tile_indices, group_keys))
    n_candidates = tiles[tile_indices + 1] - first_candidate

    filtered_pairs = []
    for rows in ragged.chunk_slices(
        ragged.lengths_to_offsets(n_candidates), _PAIRS_PER_CHUNK
    ):
        left = np.repeat(np.arange(rows.start, rows.stop), n_candidates[rows])
        pairs = np.stack(
            [left, ragged.concat_ranges(first_candidate[rows], n_candidates[rows])]
        )
        passes_size_filter = 100 * sizes[pairs].min(
            axis=0
        ) >= similarity.percent * sizes[pairs].max(axis=0)
        pairs = pairs[:, passes_size_filter & np.not_equal(*label[pairs])]

        tile_band = band[pairs[0]]
        first_band = hyperminhash.first_shared_band(*registers[pairs], band_width)
        pairs = pairs[:, (tile_band == ANY_BAND) | (tile_band == first_band)]

        estimate, n_buckets = hyperminhash.estimate_jaccard(
            *registers[pairs], *sizes[pairs]
        )
        std_error = np.sqrt(threshold * (1 - threshold) / n_buckets)
        filtered_pairs.append(
            pairs[:, estimate >= threshold - _SCREENING_MARGIN * std_error].astype(
                np.int32
            )
        )
    return np.concatenate(filtered_pairs, axis=1)


def _merge_verified_pairs(
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return the minimum label in each row's connected component. Already connected pairs are not compared."""
    labels, sizes = labels.copy(), np.diff(offsets)
    in_row = np.zeros(shingles.max() + 1, bool)
    for start, stop in pairwise(
        [*np.flatnonzero(ragged.run_start_mask(left)), len(left)]
    ):
        row, candidates = left[start], right[start:stop]
        if not len(candidates := candidates[labels[candidates] != labels[row]]):
            continue
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_row[row_shingles] = True
        is_shared = in_row[
            shingles[ragged.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_row[row_shingles] = False
        n_shared = np.add.reduceat(
            is_shared, ragged.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * n_shared
            >= threshold_pct * (sizes[row] + sizes[candidates] - n_shared)
        ]
        if len(matches):
            labels_to_merge = labels[np.append(matches, row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
