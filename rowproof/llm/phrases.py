"""Prefix-free parsing, and the suffix ordering of text positions derived from it.

Follows Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A string whose rolling
hash is below a threshold is a *trigger*, and a *phrase* extends from one trigger through the next.
No phrase suffix is then a prefix of another, so two positions compare by the ranks of their phrase
suffixes in the suffix array of the *dictionary* of distinct phrases. Ties are broken by the suffix
array of the *parse*, that is, by the phrases that follow. A phrase that occurs a million times has
its suffixes sorted only once.

Only the first ``window`` bytes at each position matter here, and both suffix arrays are sorted to
that depth. Equal windows contain the same first trigger, so each trigger's phrases can be sorted
independently. Inside a long phrase some windows contain no trigger. They are ordered by the
dictionary alone, and their minimum hash replaces the trigger as the grouping key.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rowproof.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    find_run_starts,
    iter_slices,
    rolling_hashes,
    rolling_min,
)

STRIP_SIZE = 1 << 15
POSITION_BITS = 24
POSITION_MASK = (1 << POSITION_BITS) - 1


class Parse(NamedTuple):
    """Runs of consecutive windows whose phrase ends at the same trigger; one entry per run."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    phrase_length: np.ndarray
    trigger: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Parse":
        return Parse(*(column[indexer] for column in self))


def trigger_length(window: int) -> int:
    """Return a trigger length long enough to rarely recur by chance, yet short enough that most windows contain one."""
    return max(2 * window // 5, 1)


def max_run_bytes(window: int) -> int:
    """Return the maximum number of bytes that the windows of one run can cover."""
    return 2 * window - trigger_length(window)


def parse(data: np.ndarray, offsets: np.ndarray, window: int) -> Parse:
    """Split the windows of a batch of texts into runs. No window crosses a text boundary."""
    if len(data) < window:
        return Parse(*np.zeros((4, 0), np.int64), np.zeros(0, np.uint64))
    strip_runs = [
        _find_strip_runs(data, strip, window)
        for strip in iter_slices(len(data) - window + 1, STRIP_SIZE)
    ]
    starts, phrase_ends, hashes = map(np.concatenate, zip(*strip_runs))

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.column_stack([offsets[:-1], window_ends]).ravel()
    insert_at = np.searchsorted(starts, boundaries, "right")
    splits = np.insert(starts, insert_at, boundaries)
    run_idx = np.insert(np.arange(len(starts)), insert_at, insert_at - 1)
    counts = np.diff(splits, append=splits[-1])
    text_idx = parent_indices(
        np.diff(np.searchsorted(splits, offsets[:-1]), append=len(splits))
    )
    valid_idx = np.flatnonzero((counts > 0) & (splits < window_ends[text_idx]))
    splits = splits[valid_idx]
    counts = counts[valid_idx]
    run_idx = run_idx[valid_idx]
    return Parse(
        text_idx[valid_idx],
        splits,
        counts,
        np.minimum(phrase_ends[run_idx] - splits, counts + window - 1),
        mix64(hashes[run_idx]),
    )


def _find_strip_runs(
    data: np.ndarray, strip: slice, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, phrase end and trigger hash of each run of windows starting in the strip."""
    length = trigger_length(window)
    trigger_threshold = (2**64 - 1) // length
    hashes = rolling_hashes(
        data[strip.start : strip.stop + window - 1].astype(np.uint64), length
    )
    # All triggers share the lowest rank; ties are broken by earliest position.
    rank_keys = (hashes | POSITION_MASK) - POSITION_MASK
    rank_keys *= hashes > trigger_threshold
    rank_keys |= np.arange(len(hashes), dtype=np.uint64)
    min_keys = rolling_min(rank_keys, window - length + 1)
    starts = find_run_starts(min_keys)
    positions = (min_keys[starts] & POSITION_MASK).view(np.int64)
    phrase_ends = np.where(
        hashes[positions] <= trigger_threshold,
        strip.start + positions + length,
        len(data),
    )
    return strip.start + starts, phrase_ends, hashes[positions]


def extract_padded_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return substrings as rows zero-padded to ``width`` bytes, with the length appended to preserve sort order."""
    rows = sliding_window_view(np.pad(data.ravel(), (0, width + 2)), width + 2)[starts]
    rows *= np.tri(width + 1, width + 2, -1, np.uint8).take(lengths, axis=0)
    rows[:, -2], rows[:, -1] = lengths >> 8, lengths & 255
    return rows


def to_binary_keys(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]),
        len(rows),
        [None, pa.py_buffer(np.ascontiguousarray(rows))],
    )


def sort_windows(
    rows: np.ndarray, n_windows: np.ndarray, phrase_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows of the runs whose bytes are given in ``rows``. Windows are indexed across all runs.

    Returns the window indices in sorted order, and the positions in that order where each distinct string begins.
    """
    row_starts = np.arange(len(rows)) * rows.shape[1]
    phrase_ids = _dense_ranks(
        extract_padded_substrings(
            rows, row_starts, phrase_lengths, max_run_bytes(window)
        )
    )

    representative_rows, n_suffixes = np.zeros((2, phrase_ids.max() + 1), np.int64)
    representative_rows[phrase_ids] = np.arange(len(rows))
    np.maximum.at(n_suffixes, phrase_ids, n_windows)
    source_rows = np.repeat(representative_rows, n_suffixes)
    suffix_offsets = concat_ranges(0, n_suffixes)
    suffix_lengths = np.minimum(phrase_lengths[source_rows] - suffix_offsets, window)
    dictionary_ranks = _dense_ranks(
        extract_padded_substrings(
            rows, row_starts[source_rows] + suffix_offsets, suffix_lengths, window
        )
    )

    trailing_bytes = extract_padded_substrings(
        rows,
        row_starts + phrase_lengths,
        n_windows + window - 1 - phrase_lengths,
        window,
    )
    parse_ranks = _dense_ranks(trailing_bytes)

    run_idx = parent_indices(n_windows)
    suffix_idx = concat_ranges(lengths_to_offsets(n_suffixes)[phrase_ids], n_windows)
    keys = dictionary_ranks[suffix_idx] << 32 | np.repeat(parse_ranks, n_windows)
    order = np.argsort(keys)

    # Adjacent windows with the same phrase suffix are still equal if their trailing bytes differ only beyond the window.
    key_changes = find_run_starts(keys[order])[1:]
    previous = order[key_changes - 1]
    current = order[key_changes]
    is_new = (keys[previous] ^ keys[current]) >> 32 != 0
    previous = previous[~is_new]
    current = current[~is_new]
    common_prefix_lengths = (
        trailing_bytes[run_idx[previous]] != trailing_bytes[run_idx[current]]
    ).argmax(axis=1)
    is_new[~is_new] = (
        suffix_lengths[suffix_idx[current]] + common_prefix_lengths < window
    )
    return order, np.append(0, key_changes[is_new])


def _dense_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row. For suffixes, this is the inverse suffix array."""
    return (
        pc.rank(to_binary_keys(rows), tiebreaker="dense").to_numpy().astype(np.int64)
        - 1
    )
