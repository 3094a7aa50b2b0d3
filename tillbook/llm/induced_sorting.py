"""Per-shard construction of suffix arrays by induced sorting (SA-IS) and longest common prefix (LCP) arrays.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (DCC 2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (CPM 2009).
"""

import numpy as np

from tillbook.llm import ragged

_EMPTY = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order."""
    terminated = np.zeros(len(data) + 1, np.uint16)
    terminated[:-1] = data.astype(np.uint16) + 1
    return _sort_suffixes(terminated)[1:] if len(data) else np.zeros(0, np.int64)


def permuted_lcp(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in the suffix array ``sa``."""
    size = len(data)
    previous = np.full(size, size)
    previous[sa[1:]] = sa[:-1]
    # A reducible LCP value is one less than the previous position's, so only irreducible ones need a comparison.
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data[previous[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must have at least two symbols and end in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) positions in any order sorts the LMS substrings.
    initial_sa = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = np.cumsum(is_lms).take(initial_sa.compress(is_lms.take(initial_sa))) - 1
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() < len(names) - 1:
        lms_order = _sort_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). Runs of equal symbols take their last one's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced string by replacing each LMS substring with its rank."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    differs = ragged.run_start_mask(lengths)
    ties = np.flatnonzero(~differs)
    if len(ties):
        current, previous = (
            text[ragged.concat_ranges(starts[rows], lengths[ties])]
            for rows in (ties, ties - 1)
        )
        differs[ties] = np.logical_or.reduceat(
            current != previous, ragged.lengths_to_offsets(lengths[ties])[:-1]
        )
    ranks = np.cumsum(differs) - 1
    names = np.empty(len(ranks), np.min_scalar_type(ranks[-1]))
    names[lms_order] = ranks
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort all suffixes by inducing L-types from the seeds in a forward pass, then S-types in a backward pass."""
    forward = _induce_pass(text, ~is_s_type, seeds)
    l_suffixes = forward.compress(~is_s_type.take(forward))
    backward = _induce_pass(
        text.max() - text, np.append(is_s_type[:-1], False), l_suffixes[::-1]
    )
    return np.append(len(text) - 1, backward[::-1])


def _induce_pass(
    buckets: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Run one induction pass over a queue where each bucket holds its ``induce_mask`` suffixes, then its seeds.

    Each scanned suffix inserts the preceding suffix, if in the mask, into the next free slot of that suffix's bucket.
    All slots before the first empty one are final, so they are processed in one vectorised step.
    """
    n_buckets = int(buckets.max()) + 1
    n_induced = np.bincount(buckets.compress(induce_mask), minlength=n_buckets)
    seed_buckets = buckets.take(seeds)
    next_free = ragged.lengths_to_offsets(
        n_induced + np.bincount(seed_buckets, minlength=n_buckets)
    )
    queue = np.full(next_free[-1], _EMPTY)
    queue[np.arange(len(seeds)) + np.cumsum(n_induced).take(seed_buckets)] = seeds
    induces = np.roll(induce_mask, 1)
    previous_bucket = np.roll(buckets, 1)
    indices = np.arange(len(queue))

    cursor, look_ahead = 0, 256
    while cursor < len(queue):
        batch = queue[cursor : cursor + look_ahead]
        if batch[gap := batch.argmin()] == _EMPTY:
            batch = batch[:gap]
        cursor = cursor + len(batch)
        look_ahead = (look_ahead + 3 * len(batch)) // 2 + 128
        if len(inducing := batch.compress(induces.take(batch))):
            targets = previous_bucket.take(inducing)
            bucket_order = targets.argsort(kind="stable")
            targets = targets.take(bucket_order).astype(np.intp)
            # Advance each bucket's free pointer past its new suffixes, then place them by offset back from it.
            np.add.at(next_free, targets, 1)
            back_offsets = (
                targets.searchsorted(targets, "right") - indices[: len(targets)]
            )
            queue[next_free.take(targets) - back_offsets] = (
                inducing.take(bucket_order) - 1
            )
    return queue


def _match_lengths(
    data: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, comparing eight bytes at a time."""
    words = ragged.sliding_uint64(data)
    max_lengths = len(data) - np.maximum(first, second)
    lengths = np.zeros(len(first), np.int64)
    active = np.arange(len(first))
    for offset in range(0, len(data) + 1, 8):
        diff_bits = words[first[active] + offset] ^ words[second[active] + offset]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        active = active[diff_bits == 0]
        if not len(active := active[max_lengths[active] > offset + 8]):
            break
    return np.minimum(lengths, max_lengths)
