import random

import numpy as np
import pytest
import xxhash

from rookery.llm import simhash
from rookery.llm.hamming_join import spanning_forest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_dataframe,
    read_column_by_key,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def reference_fingerprint(text, shingle_size=3):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints, is_edge=lambda diff_bits: diff_bits.bit_count() <= 3
):
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        while stack:
            current = fingerprints[stack.pop()]
            neighbours = [
                node_id
                for node_id, candidate in fingerprints.items()
                if node_id not in components and is_edge(current ^ candidate)
            ]
            components |= dict.fromkeys(neighbours, root_id)
            stack += neighbours
    return components


def generate_similar_fingerprints(seed, count):
    """Generate chains and clusters of fingerprints by flipping up to five bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


def test_sample_near_duplicates_match_brute_force(spark, small_data):
    expected = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_column_by_key(small_data, "documents", "text").items()
    }
    components = reference_components(expected)
    result_df = simhash.query_near_duplicates(spark, small_data)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert values(result_df) == [
        (doc_id, f"{expected[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(expected)
    ]
    assert len(set(components.values())) < len(components)


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d",
        "a\tB\nc  D ",
        "É b c",
        random_text(1, 200_000),
        "x " + " " * 1_200_000 + "y",
    ]
    result_df = documents(spark, texts).select(
        "doc_id", simhash.fingerprint("text", size)
    )
    assert [value % 2**64 for _, value in values(result_df)] == [
        reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_subtrie_links_exactly_the_pairs_within_hamming_budget(budget):
    keys = np.unique(np.array(generate_similar_fingerprints(budget, 500), np.uint64))
    expected = reference_components(
        {key: key for key in keys.tolist()},
        lambda diff_bits: diff_bits.bit_count() <= budget
        and (diff_bits >> 32).bit_count() <= budget // 2,
    )
    actual = dict(
        zip(*(endpoints.tolist() for endpoints in spanning_forest(keys, keys, budget)))
    )
    assert actual == {key: root for key, root in expected.items() if key != root}


@pytest.mark.usefixtures("cluster_like")
def test_components_match_reference_across_subtries_with_many_duplicates(spark):
    fingerprints = dict(enumerate(generate_similar_fingerprints(7, 600) + [5] * 300))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_dataframe(
        spark, "doc_id bigint, fingerprint bigint", enumerate(signed_fingerprints)
    )
    result_df = simhash.cluster_fingerprints(fingerprints_df, subtrie_leaves=30)
    assert dict(values(result_df, "doc_id", "component_id")) == reference_components(
        fingerprints
    )


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = random_text(2, 3000)
    other_text = random_text(3, 50)
    texts = [
        (9, text),
        (4, text.upper()),
        (6, text + " more"),
        (7, other_text),
        (7, other_text),
        (1, None),
        (2, ""),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "fingerprint") == [
        (1, "extra"),
        (4, "extra"),
        (7, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_near_duplicates(documents(spark, [])).collect() == []
