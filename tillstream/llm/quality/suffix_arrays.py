"""Suffix array construction and repeat detection for a chunk of texts.

The texts are concatenated into one array of integer symbols. Each is terminated by a unique
sentinel, so no common prefix can cross a text boundary.
"""

import numpy as np

from tillstream.llm.arrays import is_run_start


def find_maximal_repeats(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the repeated spans in the texts that are not contained in a longer repeated span.

    Each text is the slice of non-negative `symbols` between consecutive `offsets`. Returns each
    span's text index and its start and end in `symbols`. Starts and ends are both ascending.

    Suffixes that begin with a repeat of length n form an interval of the suffix array in which
    adjacent entries have a longest common prefix (LCP) of at least n. The innermost such interval
    around a suffix gives the longest repeat starting there, whose length is the larger of the
    LCPs with its two neighbours. That repeat is maximal unless the repeat starting one symbol
    earlier ends at the same position.
    """
    text_indices = np.arange(len(offsets) - 1)
    terminated = np.insert(symbols.astype(np.int64), offsets[1:], -1 - text_indices)
    suffix_array = build_suffix_array(terminated)
    lcp = build_lcp_array(terminated, suffix_array)
    ends = np.empty_like(suffix_array)
    ends[suffix_array] = suffix_array + np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(is_run_start(ends) & (ends > np.arange(len(terminated))))
    span_text_indices = np.searchsorted(offsets[1:] + text_indices, starts)
    return (
        span_text_indices,
        starts - span_text_indices,
        ends[starts] - span_text_indices,
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start of each suffix in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied
    (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    suffixes, keys, prefix_length = tied, symbols, 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_array` and its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. Every other match ends where
    the match starting one symbol earlier does (Karkkainen, Manzini and Puglisi, CPM 2009).
    """
    irreducible = np.flatnonzero(is_run_start(symbols[suffix_array - 1]))[1:]
    ends = np.arange(len(symbols))
    ends[suffix_array[irreducible]] += _match_lengths(
        symbols, suffix_array[irreducible - 1], suffix_array[irreducible]
    )
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing windows of doubling width."""
    lengths = (symbols[left] == symbols[right]).astype(np.int64)
    active, width = np.flatnonzero(lengths), 2
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left_symbols = symbols.take(left[active, None] + offsets, mode="clip")
        is_equal = left_symbols == symbols.take(
            right[active, None] + offsets, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        lengths[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
        active, width = active[all_equal], 2 * width
    return lengths
