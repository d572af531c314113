import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rookery.llm import packing
from rookery.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_dataframe,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import values


def reference_chunks(texts, max_length, vocabulary_name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary_name))
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        stops = range(
            (len(token_ids) - 1) % max_length + 1, len(token_ids) + 1, max_length
        )
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def sequence_lengths(packed_df, max_length):
    lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id] and offset + length <= max_length
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_sample_documents_into_near_minimal_sequence_count(spark, small_data):
    packed_df = packing.query_packed_pieces(spark, small_data)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    expected = reference_chunks(
        read_column_by_key(small_data, "documents", "text").items(), 2048
    )
    assert values(packed_df, *packed_df.columns[:5]) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    lengths = sequence_lengths(packed_df, 2048)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\u0085",
        "'s",
        "'",
        "a",
        "The",
        "é",
        "7",
        "?!",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)
    ]
    chunks_df = tokenize_into_pieces(
        documents(spark, texts), 7, get_vocabulary_path(name)
    )
    assert values(chunks_df) == list(reference_chunks(enumerate(texts), 7, name))


def test_each_placement_minimises_sum_of_squared_gap_counts():
    rng, capacity, gaps = random.Random(2), 20, {}
    lengths = [rng.choice([2, 3, 5, 11, 13, 14, 20]) for _ in range(300)]

    def compute_cost(bin_id, length):
        counts = Counter((gaps | {bin_id: gaps[bin_id] - length}).values())
        return sum(count**2 for gap, count in counts.items() if gap)

    for length, bin_id, offset in zip(
        lengths, *packing.pack_by_sum_of_squares(lengths, capacity)
    ):
        costs = {
            candidate: compute_cost(candidate, length)
            for candidate, gap in gaps.items()
            if gap >= length
        }
        assert costs[bin_id] == min(costs.values()) if costs else bin_id not in gaps
        assert offset == capacity - gaps.get(bin_id, capacity)
        gaps[bin_id] = capacity - offset - length


@pytest.mark.usefixtures("cluster_like")
def test_packs_groups_independently_without_sharing_sequences(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 64) for _ in range(3000)]
    packed_df = packing.pack_pieces(
        create_dataframe(spark, "length bigint", zip(lengths)), 64, group_pieces=500
    )
    packed_lengths = sequence_lengths(packed_df, 64)
    assert sum(packed_lengths) == sum(lengths) >= 0.96 * 64 * len(packed_lengths)


def test_sequences_preserve_token_ids_of_edge_case_duplicate_and_long_documents(spark):
    boundary_texts = [" a" * 2047, " a" * 2048]
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, random_text(4, 40_000)]),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    packed_df = packing.pack_documents(
        with_conflicting_columns(documents(spark, texts))
    )
    sequence_lengths(packed_df, 2048)
    actual = Counter(
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 2048]
        )
    )
    assert actual == Counter(
        (chunk[0], chunk[4]) for chunk in reference_chunks(texts, 2048)
    )


def test_rejects_chunk_longer_than_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_by_sum_of_squares([9], 8)


def test_empty_table_returns_no_rows(spark):
    assert packing.pack_documents(documents(spark, [])).collect() == []
