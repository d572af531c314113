"""Utilities for processing whole texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split a batch into row slices of roughly ``limit`` bytes. Texts longer than the limit are kept whole."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // limit, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(texts)])
    ]


def apply_to_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    limit: int = SLICE_BYTES
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF, passing the texts as bytes one slice at a time."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch.field(0), limit):
                yield func(*batch[row_slice].flatten())

    # The UDF is deterministic, but is marked otherwise so Spark does not duplicate it in every filter on its result.
    return apply_to_slices.asNondeterministic()(F.struct(text_bytes(text), *extra_cols))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets (each start, then the final end)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the byte ``offsets`` into a binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the run lengths ``counts`` into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(counts)[run_indices],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (words, text_indices)
        if is_word.all()
        else (words.filter(is_word), text_indices[is_word])
    )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.bincount(split_words(texts)[1], minlength=len(texts)))

    return apply_to_texts(count_words, "bigint", text)


class WordCache:
    """Applies ``compute`` once per distinct word in a batch and caches the results within a task.

    The cache retains the first ``capacity`` bytes of distinct words seen, which include the frequent ones.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 6 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = sum(map(len, self._words))
        encoded = pa.concat_arrays([*self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [*self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        num_retained = int(
            np.searchsorted(
                np.cumsum(pc.binary_length(encoded.dictionary)), self._capacity
            )
        )
        self._words, self._results = [encoded.dictionary[:num_retained]], [
            results[:num_retained]
        ]
        return results.take(encoded.indices[num_cached:])
