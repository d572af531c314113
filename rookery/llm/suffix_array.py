"""Find maximal repeats using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004. A range of
sorted suffixes sharing a longest common prefix (LCP) is a node of the LCP interval tree, and that prefix is
right-maximal. It is a maximal repeat if it is also left-diverse, meaning the preceding bytes are not all equal.
"""

import numpy as np

from rookery.llm.segments import sliding_byte_words

# Each sort key packs a suffix's group id, its next bytes and the number of those bytes that are valid.
_STEP_BYTES = 5
_COUNT_BITS = 3
_GROUP_SHIFT = 8 * _STEP_BYTES + _COUNT_BITS
MAX_SUFFIXES = 1 << (64 - _GROUP_SHIFT)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes ``data[start:end]`` and each suffix's LCP length with its predecessor.

    ``buckets`` must ascend from 0, and suffixes are compared only within a bucket. Each pass sorts the
    remaining tied suffixes by their next few bytes and records the LCP of adjacent pairs that no longer tie.
    """
    if len(starts) > MAX_SUFFIXES:
        raise ValueError(f"at most {MAX_SUFFIXES} suffixes can be sorted at once")
    words = sliding_byte_words(data, ">u8")
    masks = [
        (1 << _GROUP_SHIFT) - (1 << (_GROUP_SHIFT - 8 * count))
        for count in range(_STEP_BYTES + 1)
    ]
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    groups = buckets.astype(np.uint64)
    depth = 0
    while len(tied):
        suffixes = order[tied]
        positions = starts[suffixes] + depth
        counts = np.minimum(ends[suffixes] - positions, _STEP_BYTES)
        next_bytes = (words[positions] >> (64 - _GROUP_SHIFT)) & np.array(
            masks, np.uint64
        )[counts]
        keys = (groups << _GROUP_SHIFT) | next_bytes | counts.view(np.uint64)
        permutation = np.argsort(keys, kind="stable")
        keys, counts, order[tied] = (
            keys[permutation],
            counts[permutation],
            suffixes[permutation],
        )

        diff_bits = keys[1:] ^ keys[:-1]
        still_tied = (diff_bits == 0) & (counts[1:] == _STEP_BYTES)
        resolved = np.flatnonzero(~still_tied & (groups[1:] == groups[:-1]))
        equal_bytes = (
            _GROUP_SHIFT - np.frexp(diff_bits[resolved].astype(float))[1]
        ) // 8
        lcp[tied[resolved + 1]] = depth + np.minimum(
            equal_bytes, np.minimum(counts[resolved], counts[resolved + 1])
        )

        ties_prev = np.append(False, still_tied)
        unresolved = ties_prev | np.append(still_tied, False)
        tied = tied[unresolved]
        groups = np.cumsum(~ties_prev[unresolved], dtype=np.uint64)
        depth = depth + _STEP_BYTES
    return order, lcp


def find_maximal_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a (length, first suffix, last suffix) row for each maximal repeat of at least ``min_length`` bytes.

    ``lcp`` is the LCP array of the sorted suffixes. ``prev_bytes`` holds the byte preceding each suffix, or
    a negative sentinel if there is none. A sentinel is treated as distinct from every value, including itself.
    """
    depths = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    # An interval is left-diverse if this count increases within it.
    change_counts = np.cumsum(
        np.append(False, (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] < 0))
    )
    boundaries = np.flatnonzero(depths[1:] != depths[:-1]) + 1

    flat_intervals, stack = [], [(0, 0)]
    for position, depth in zip(boundaries.tolist(), depths[boundaries].tolist()):
        first = position - 1
        while stack[-1][0] > depth:
            length, first = stack.pop()
            flat_intervals += length, first, position - 1
        if stack[-1][0] < depth:
            stack.append((depth, first))
    intervals = np.array(flat_intervals, np.int64).reshape(-1, 3)
    return intervals[change_counts[intervals[:, 2]] > change_counts[intervals[:, 1]]]
