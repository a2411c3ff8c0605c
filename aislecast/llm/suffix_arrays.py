"""NumPy routines for ``repeated_spans``: anchors, suffix arrays and longest previous factors.

A window is a fixed-length byte substring, identified by its start offset.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MIN_LENGTH = 8
MAX_LENGTH = 2**15
_POSITION_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, flagged if the anchor repeats in the run."""

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    recurs: np.ndarray


def anchor_gram_sizes(length: int) -> list[int]:
    """Return increasing anchor n-gram sizes ending at ``length``, each giving 8x shorter runs."""
    gram_sizes = [max(MIN_LENGTH, 1 << (length // 3).bit_length() - 1)]
    while gram_sizes[-1] < length:
        gram_sizes.append(length - (length - gram_sizes[-1]) // 8)
    return gram_sizes


def find_anchor_runs(text: bytes, length: int, gram: int) -> Iterator[AnchorRuns]:
    """Group windows by anchor (minimizer): the minimum hash of a window's ``gram``-byte n-grams.

    An anchor depends only on the window's bytes, so identical windows have the same anchor.
    """
    for offset in range(0, len(text) - length + 1, MAX_LENGTH):
        hashes = _gram_hashes(text[offset : offset + MAX_LENGTH + length - 1], gram)
        packed = (hashes & (-1 << _POSITION_BITS)) | np.arange(len(hashes))
        minimizers = _sliding_minimum(packed, length - gram + 1)
        anchors = minimizers >> _POSITION_BITS
        boundaries = np.flatnonzero(
            np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        has_repeat = minimizers[starts] != minimizers[ends - 1]
        yield AnchorRuns(anchors[starts], starts + offset, ends - starts, has_repeat)


def build_suffix_array(
    text: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Returns the suffix array, as indices into
    ``starts``, and each entry's longest common prefix (LCP) length with the previous entry.
    """
    prefixes = sliding_window_view(np.frombuffer(text, np.uint8), depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix array entry's longest match at an earlier text position.

    That match is at the previous or next smaller position in suffix order. Matches shorter than
    ``min_length`` are pruned and reported as 0.
    """
    prev_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    next_lengths = _match_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(prev_lengths, next_lengths[::-1])


def find_run_bounds(
    values: np.ndarray, max_step: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Split ascending values at gaps above ``max_step``; return each run's first and last value."""
    if not len(values):
        return values, values
    gaps = values[1:] - values[:-1] > max_step
    return (
        values[np.concatenate(([True], gaps))],
        values[np.concatenate((gaps, [True]))],
    )


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each entry's LCP with its previous smaller position by vectorized pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= min_length)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] >= min_length]
    return np.where(lcp >= min_length, lcp, 0)


def _gram_hashes(text: bytes, gram: int) -> np.ndarray:
    """Hash every byte n-gram, starting from 8-byte hashes and doubling the width up to ``gram``."""
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * np.uint64(
        _HASH_MULTIPLIER
    )
    hashes ^= hashes >> np.uint64(29)
    width = 8
    while width < gram:
        step = min(width, gram - width)
        hashes = (
            hashes[:-step] * np.uint64(_HASH_MULTIPLIER * (2 * width + 1) % 2**64)
            + hashes[step:]
        )
        width += step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
