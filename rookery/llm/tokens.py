"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from rookery.llm.texts import (
    WordCache,
    split_at_offsets,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
    text_bytes,
    expand_run_lengths,
)

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_SLICE_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 64 << 10
_JOINED_WORDS = 128


def get_vocabulary_path(filename: str) -> str:
    """Return the path of ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs: DataFrame, max_length: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row's full ``text``, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    A document's first piece holds the remainder, and all later pieces are full length. ``start`` is the
    piece's token offset within the document, and ``ids`` holds little-endian uint32 values. A null or empty
    text yields only ``eos_id``. The tokenizer is serialized with the tasks, so executors do not need its file.
    """
    encoder = _CachingEncoder(
        Tokenizer.from_file(tokenizer_file or get_vocabulary_path("byte_bpe_50k.json"))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                num_full_pieces, remainder = np.divmod(np.diff(offsets), max_length)
                doc_index, piece_index = expand_run_lengths(num_full_pieces + 1)
                length = np.where(
                    piece_index == 0, remainder[doc_index] + 1, max_length
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": remainder[doc_index]
                        + 1
                        + piece_index * max_length
                        - length,
                        "length": length,
                        "ids": split_at_offsets(
                            np.insert(ids, offsets[1:], eos_id),
                            4 * lengths_to_offsets(length),
                        ),
                    }
                )

    texts = docs.select(
        docs["doc_id"].cast("bigint"),
        text_bytes(F.make_valid_utf8("text")).alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, PIECES_SCHEMA)


class _CachingEncoder:
    """Wraps a tokenizer and caches token ids per word when doing so does not change the output.

    A byte-level tokenizer never merges an ASCII letter with a following ASCII non-letter, or a printable
    ASCII character with following whitespace, so texts are split into words at those boundaries. All other
    tokenizers receive the full text.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._tokenizer, self._memo = tokenizer, WordCache(self._word_ids)
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int32)

        self._is_seam = np.zeros((256, 256), bool)
        letters = list(string.ascii_letters.encode())
        self._is_seam[np.ix_(letters, np.setdiff1d(range(0x80), letters))] = True
        self._is_seam[0x21:0x7F, list(b" \t\r\n")] = True
        for pair in (
            pair
            for token in added_tokens.values()
            for pair in pairwise(token.content.encode())
        ):
            self._is_seam[pair] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return self._ask(texts)
        data, offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1], is_split[offsets] = self._is_seam[data[:-1], data[1:]], True
        word_offsets = np.flatnonzero(is_split)
        ids = self._memo(split_at_offsets(data, word_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Per-call overhead exceeds the cost of encoding a word, so adjacent words are concatenated wherever
        tokens cannot merge across them. The resulting ids are then split back into words by byte length.
        """
        data, offsets = flatten_bytes(words)
        boundaries = offsets[1:-1]
        is_split = np.ones(len(offsets), bool)
        is_split[1:-1], is_split[::_JOINED_WORDS] = (
            ~self._is_seam[data[boundaries - 1], data[boundaries]],
            True,
        )
        ids, _ = self._ask(split_at_offsets(data, offsets[is_split]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for row_slice in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            strings = texts[row_slice].cast(pa.string()).to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.asarray(ids, "<u4"), np.array(offsets)
