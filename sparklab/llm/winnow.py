"""Winnowed fingerprints of word sequences, shared by the operators that look for copied passages.

Every window of ``length`` words is represented by one of its ``k``-word sequences, the
one with the smallest hash (the leftmost of equal ones). The choice depends on nothing
outside the window, so two texts that share a window also share its representative,
here called its anchor. Neighbouring windows mostly have the same anchor, which leaves
far fewer anchors than windows to look up.
"""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= _FACTOR
        out += hashes[i:i + n]
    out ^= out >> np.uint64(29)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out.view(np.int64)


def window_anchors(hashes: np.ndarray, length: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows of ``length`` words in order: each distinct anchor's hash, the first
    window that it represents, and the hashes of all windows.

    Anchor ``i`` represents the windows from ``first[i]`` up to ``first[i + 1]``.
    """
    windows = sequence_hashes(hashes, length)
    if not len(windows):
        return windows, np.empty(0, np.int64), windows
    grams = sequence_hashes(hashes, k)
    at = np.empty(len(windows), np.int64)
    for i in range(0, len(windows), 65536):
        part = grams[i:i + 65536 + length - k]
        at[i:i + 65536] = i + _leftmost_minimum(part, length - k + 1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[first]], first, windows


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    view = np.lib.stride_tricks.sliding_window_view(values, width)
    return view.argmin(1) + np.arange(len(view))
