"""NumPy routines for finding repeated windows: minimizer bucketing and a depth-limited radix sort."""

from typing import NamedTuple

import numpy as np

from callgram.llm.buffers import concat_ranges

WORD_HASH_DTYPE = np.dtype("<u4")

_DIGIT_BYTES = 8

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
_WORD_HASH_BASE = 0x9E3779B97F4A7C15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer, which is used as their ``bucket``."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    bucket: np.ndarray
    recurs: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace, and return the word hashes and each text's offset into them.

    The polynomial hash is vectorised: all bytes are weighted by increasing powers of the base in one pass, and each
    word's sum is then divided by the power at its start.
    """
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    starts = np.flatnonzero(in_word & ~follows_word[:-1])
    powers = np.cumprod(np.full(len(data), _WORD_HASH_BASE, np.uint64))
    sums = np.add.reduceat(powers * ((data.astype(np.uint16) + 1) * in_word), starts)
    hashes = (
        sums * powers[::-1][starts] * np.uint64(pow(_WORD_HASH_BASE, -len(data), 2**64))
    )
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(
        _WORD_HASH_BASE
    ) >> np.uint64(32)
    return hashes.astype(WORD_HASH_DTYPE), np.searchsorted(starts, offsets)


def minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int, seed: int
) -> MinimizerRuns:
    """Assign each window a bucket that depends only on its bytes, and group consecutive windows into runs.

    The bucket is the minimum hash of the window's ``anchor``-byte substrings, so identical windows share a bucket,
    as do most adjacent ones. ``recurs`` flags every run that may repeat internally, and can have false positives.
    """
    if len(data) < window:
        return MinimizerRuns(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
    hashes = _hash_strings(data, anchor, seed)
    anchors_per_window = window - anchor + 1
    minimizers = _sliding_window_reduce(np.minimum, hashes, anchors_per_window)

    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.unique(
        np.concatenate(
            [np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, offsets, ends]
        )
    )
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < ends[text_indices]
    text_indices = text_indices[in_bounds]
    run_starts = bounds[:-1][in_bounds]
    n_windows = np.diff(bounds)[in_bounds]

    selected_hashes = np.sort(
        hashes[
            _sliding_window_reduce(
                np.maximum,
                np.pad(minimizers, anchors_per_window - 1),
                anchors_per_window,
            )
            == hashes
        ]
    )
    bucket = minimizers[run_starts]
    recurs = (
        np.searchsorted(selected_hashes, bucket, "right")
        - np.searchsorted(selected_hashes, bucket)
        > 1
    )
    return MinimizerRuns(
        text_indices,
        run_starts - offsets[text_indices],
        n_windows,
        bucket.view(np.int64),
        recurs,
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes using a stable MSD radix sort.

    Returns the sorted start positions and a mask of the suffixes that tie with their predecessor.
    Each pass reads the next eight-byte digit and reorders only the groups in which that digit differs.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digits = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    order = starts.copy()
    tied = np.arange(len(order)) > 0
    for offset in range(0, depth, _DIGIT_BYTES):
        digit = digits[offset:].take(order)
        if depth - offset < _DIGIT_BYTES:
            digit >>= np.uint64(8 * (offset + _DIGIT_BYTES - depth))
        mismatches = np.flatnonzero((digit[1:] != digit[:-1]) & tied[1:])
        if not len(mismatches):
            continue
        group_offsets = np.flatnonzero(np.append(~tied, True))
        groups = np.searchsorted(group_offsets, mismatches, "right") - 1
        groups = groups[np.diff(groups, prepend=-1) > 0]
        sizes = group_offsets[groups + 1] - group_offsets[groups]
        indices = concat_ranges(group_offsets[groups], sizes)
        sorted_indices = indices[np.lexsort((digit[indices], np.repeat(groups, sizes)))]
        order[indices] = order[sorted_indices]
        tied[indices[1:]] &= np.diff(digit[sorted_indices]) == 0
    return order, tied


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``width``, at most doubling it at each step."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    for shift in _doubling_shifts(width):
        values = reducer(values[:-shift], values[shift:])
    return values


def _hash_strings(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    shifts = _doubling_shifts(length)
    random_table = np.random.default_rng(seed).integers(
        0, 2**64, 256 + len(shifts), np.uint64
    )
    hashes = random_table.take(data)
    for shift, factor in zip(shifts, random_table[256:] | np.uint64(1)):
        scaled = hashes[:-shift] * factor
        hashes = np.add(scaled, hashes[shift:], out=scaled)
    return hashes
