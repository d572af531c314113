"""Split texts into short overlapping segments such that identical windows get the same key.

A window's anchor is the minimum hash of its fixed-length substrings (a minimiser; Roberts et al., 2004),
so it depends only on the window's content. A segment is a run of consecutive windows with the same anchor,
so every window of a text belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rookery.llm.texts import flatten_bytes, expand_run_lengths

_BLOCK_WINDOWS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays holding each segment's source text index, byte offset, byte length and anchor."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_segments(texts: pa.Array, window: int, anchor_bytes: int) -> Segments:
    """Split each text into segments. Texts shorter than ``window`` produce none."""
    data, offsets = flatten_bytes(texts)
    num_windows = max(len(data) - window + 1, 0)
    hashes_per_window = window - anchor_bytes + 1
    change_positions = [np.zeros(0, np.int64)]
    anchor_values = [np.zeros(0, np.uint64)]
    for start in range(0, num_windows, _BLOCK_WINDOWS):
        # Blocks overlap by one window to detect anchor changes at block boundaries.
        anchors = _compute_anchor_hashes(
            data[start : start + _BLOCK_WINDOWS + window],
            anchor_bytes,
            hashes_per_window,
        )
        change_idx = np.flatnonzero(
            np.concatenate([[start == 0], anchors[1:] != anchors[:-1]])
        )
        change_positions.append(start + change_idx)
        anchor_values.append(anchors[change_idx])
    change_positions = np.concatenate(change_positions)
    anchor_values = np.concatenate(anchor_values)

    # Runs also end at text boundaries, and windows that cross into the next text are excluded.
    boundaries = np.sort(
        np.concatenate([change_positions, offsets, offsets[1:] - window + 1]).clip(
            0, num_windows
        )
    )
    text_idx = np.searchsorted(offsets[1:-1], boundaries[:-1], side="right")
    window_counts = np.diff(boundaries) * (
        boundaries[:-1] + window <= offsets[text_idx + 1]
    )
    # Periodic text can keep the same anchor indefinitely, so split its runs at the maximum length of a non-periodic run.
    run_idx, part_idx = expand_run_lengths(-(-window_counts // hashes_per_window))
    starts = boundaries[run_idx] + part_idx * hashes_per_window
    lengths = (
        np.minimum(
            window_counts[run_idx] - part_idx * hashes_per_window, hashes_per_window
        )
        + window
        - 1
    )
    anchors = anchor_values[np.searchsorted(change_positions, starts, side="right") - 1]
    return Segments(
        text_idx[run_idx],
        starts - offsets[text_idx[run_idx]],
        lengths,
        anchors.view(np.int64),
    )


def may_have_internal_repeat(
    texts: pa.Array, segments: Segments, window: int, anchor_bytes: int
) -> np.ndarray:
    """Flag segments that contain two identical windows, with few false positives and no false negatives.

    Such a segment is periodic at the start of its last window, so that window's prefix also starts an earlier one.
    """
    data, offsets = flatten_bytes(texts)
    words = sliding_byte_words(data, "<u8")
    mask = _prefix_mask(anchor_bytes)
    order = np.argsort(segments.lengths)
    max_periods = segments.lengths[order] - window
    last_window_starts = (offsets[segments.owners] + segments.starts)[
        order
    ] + max_periods
    prefixes = words[last_window_starts] & mask
    may_repeat = np.zeros(len(order), bool)
    for period in range(1, window - anchor_bytes + 1):
        candidates = slice(np.searchsorted(max_periods, period), None)
        may_repeat[
            order[candidates][
                words[last_window_starts[candidates] - period] & mask
                == prefixes[candidates]
            ]
        ] = True
    return may_repeat


def sliding_byte_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 8-byte word at each offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def _prefix_mask(num_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * min(num_bytes, 8)) - 1)


def _compute_anchor_hashes(
    data: np.ndarray, anchor_bytes: int, hashes_per_window: int
) -> np.ndarray:
    words = sliding_byte_words(data, "<u8") & _prefix_mask(anchor_bytes)
    hashes = np.full(len(data) - anchor_bytes + 1, anchor_bytes, np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    width = 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes
