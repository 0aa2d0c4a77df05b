"""Per-task routines for finding duplicate windows: minimizer selection and suffix radix sort."""

import numpy as np

from countinghouse.llm.arrays import (
    split_by_size,
    mix64,
    find_row_indices,
    runs,
    is_run_start,
)

# Hash positions and sort suffixes in blocks of about this size so that they fit in the CPU cache.
BLOCK_SIZE = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_by_minimizer(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split windows into runs that share an anchor, and return their starts, byte sizes and anchors.

    A window's anchor is its minimizer: the smallest hash among its substrings of about half its
    length. It depends only on the window's bytes, so equal windows have equal anchors, as do most
    adjacent windows.
    """
    num_windows = len(data) - length + 1
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[window_ends] = True
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for block_start in range(0, num_windows, BLOCK_SIZE):
        minimizers = _compute_minimizers(
            data[block_start : block_start + BLOCK_SIZE + length - 1], length
        )
        run_starts = np.flatnonzero(
            is_run_start(minimizers)
            | is_boundary[block_start : block_start + len(minimizers)]
        )
        starts.append(run_starts + block_start)
        anchors.append(mix64(minimizers[run_starts]))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    sizes = np.diff(starts, append=num_windows) + length - 1
    is_within_text = starts < window_ends[find_row_indices(offsets, starts)]
    return starts[is_within_text], sizes[is_within_text], anchors[is_within_text]


def flag_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` that equal a window with a smaller document id."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data), ">u8", padded, strides=(1,))
    # The first pass partitions suffixes by two-byte prefix into ranges that are sorted independently.
    prefixes = padded[starts].astype(np.uint16) << 8 | padded[starts + 1]
    order = np.argsort(prefixes, kind="stable")
    _, bounds = runs(prefixes[order])

    is_duplicate = np.zeros(len(starts), bool)
    for block in split_by_size(np.diff(bounds), BLOCK_SIZE):
        indices = order[bounds[block.start] : bounds[block.stop]]
        tied, group_ids = _group_equal_windows(words, starts[indices], length)
        _, offsets = runs(group_ids)
        tied_doc_ids = doc_ids[indices[tied]]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(tied_doc_ids, offsets[:-1]), np.diff(offsets)
        )
        is_duplicate[indices[tied]] = tied_doc_ids > min_doc_ids
    return is_duplicate


def _group_equal_windows(
    words: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``length`` bytes with an MSD radix sort and return the ties.

    Each pass sorts every group by its next digit, which is as wide as fits in a 64-bit key with the
    group id, and drops singleton groups. The result is the index of each remaining suffix, in sorted
    order, and its group id.
    """
    tied = np.arange(len(starts))
    group_ids = np.ones(len(starts), np.uint64)
    depth = 0
    while depth < length and len(tied):
        digit_bits = 8 * min(
            (64 - int(group_ids[-1]).bit_length()) // 8, length - depth
        )
        keys = group_ids << digit_bits | words[starts[tied] + depth] >> 64 - digit_bits
        order = np.argsort(keys, kind="stable")
        is_first = is_run_start(keys[order])
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[order[is_tied]]
        group_ids = np.cumsum(is_first[is_tied], dtype=np.uint64)
        depth += digit_bits // 8
    return tied, group_ids


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    anchor_bytes = 8 * max(length // 16, 1)
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    covered = 1
    hashes_per_window = length - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
