import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from rookery.llm import repeats
from rookery.llm.segments import split_segments
from rookery.llm.suffix_array import find_maximal_intervals, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import values


def reference_remove_repeats(texts, window):
    """Return the removed spans and remaining bytes per document id, using a brute-force set of all windows seen."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(data[start : start + window])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        result[doc_id] = spans, np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
    return result


def cut(docs_df, *args):
    rows = repeats.remove_repeated_spans(docs_df, *args).collect()
    return {
        row.document.doc_id: ([list(span) for span in row.removed], row.kept)
        for row in rows
    }


def generate_overlapping_texts(seed, count):
    rng = random.Random(seed)
    fragments = [random_text(i, 4, "abé") for i in range(6)] + [
        "ab" * 20,
        "\x00" * 30,
        "c",
        "d",
        "e",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(count)]


@pytest.mark.parametrize("seed", range(12))
def test_interval_scan_finds_exactly_the_maximal_repeats(seed):
    rng = random.Random(seed)
    text = bytes(rng.choices([0, 255, 97][: seed % 3 + 1], k=90))
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    suffix_array, lcp = sort_suffixes(
        data, starts, np.full(len(text), len(text)), np.zeros(len(text), int)
    )
    suffixes = sorted(text[start:] for start in starts)
    assert [text[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]

    occurrences = defaultdict(set)
    for start in starts:
        for stop in range(start + 3, len(text) + 1):
            occurrences[text[start:stop]].add(start)
    expected = {
        repeat: positions
        for repeat, positions in occurrences.items()
        if len({text[:pos][-1:] for pos in positions}) > 1
        and len({text[pos + len(repeat) :][:1] for pos in positions}) > 1
    }
    intervals = find_maximal_intervals(lcp, np.append(-1, data[:-1])[suffix_array], 3)
    assert {
        suffixes[first][:length]: set(suffix_array[first : last + 1])
        for length, first, last in intervals
    } == expected


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(1, 1), (12, 4), (20, 20), (100, 32)]
)
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    window, anchor_bytes
):
    texts = [
        text.encode()
        for text in [
            *generate_overlapping_texts(1, 40),
            "".join(generate_overlapping_texts(2, 900)),
        ]
    ]
    anchors, covered = {}, []
    for doc_index, start, length, anchor in zip(
        *split_segments(pa.array(texts), window, anchor_bytes)
    ):
        assert window <= length < 2 * window
        for pos in range(start, start + length - window + 1):
            assert (
                anchors.setdefault(texts[doc_index][pos : pos + window], anchor)
                == anchor
            )
            covered.append((doc_index, pos))
    assert covered == [
        (doc_index, pos)
        for doc_index, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_sample_documents_match_reference_implementation(spark, small_data):
    texts = read_column_by_key(small_data, "documents", "text")
    expected = []
    for doc_id, (spans, kept_bytes) in reference_remove_repeats(texts, 100).items():
        num_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(texts[doc_id].encode()),
                num_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    result_df = repeats.query_repeated_bytes(spark, small_data)
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert values(result_df) == expected


@pytest.mark.usefixtures("cluster_like")
def test_splits_skewed_anchors_without_missing_repeats(spark):
    texts = generate_overlapping_texts(3, 200) + [
        f"{random_text(n, 2)} a line that all of these share {random_text(-n, 2)}"
        for n in range(100)
    ]
    assert cut(documents(spark, texts), 25, 40) == reference_remove_repeats(
        dict(enumerate(texts)), 25
    )


def test_handles_edge_case_rows_window_boundaries_and_long_texts(spark):
    passage = random_text(4, 40)
    long_text = random_text(5, 60_000)
    boundary_texts = [
        f"<{passage[:100]}>",
        f"[{passage[:100]}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:100],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        long_text + long_text[1000:200_000],
        "ab" * 50_000,
        passage[:100],
        passage[:100],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (9, texts[9]), (None, passage)])
    )
    actual = cut(docs_df)
    assert actual == reference_remove_repeats(dict(enumerate(texts)), 100)
    assert [actual[doc_id][1] for doc_id in (8, 10, 15)] == [b"a", b"[]", b"ab"]


def test_repeat_group_lists_all_occurrences(spark):
    passage = random_text(6, 40)[:100]
    groups_df = repeats.find_repeat_groups(
        documents(spark, [f"1{passage}2", f"33{passage}4{passage}", f"1{passage}2"])
    )
    occurrences = defaultdict(list)
    for *group, doc_id, start in values(groups_df):
        occurrences[tuple(group)].append((doc_id, start))
    assert occurrences[0, 1, 100] == [(0, 1), (1, 2), (1, 103), (2, 1)]
    assert all(
        positions[0] == group[:2] and len(positions) > 1
        for group, positions in occurrences.items()
    )


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    long_text = random_text(8, 900)
    short_text = random_text(9, 70)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        f"1{long_text}2{short_text}3",
        f"44{long_text}5{long_text}",
        f"6{long_text}7{short_text}8",
    ]
    passages_df = repeats.find_repeated_passages(
        with_conflicting_columns(documents(spark, texts))
    )
    assert passages_df.columns == [
        "first_doc_id",
        "first_start",
        "length",
        "doc_id",
        "start",
        "occurrences",
    ]
    expected = [
        (8, 1, len(long_text), *position, 4)
        for position in [(8, 1), (9, 2), (9, len(long_text) + 3), (10, 1)]
    ]
    expected += [
        (8, len(long_text) + 2, len(short_text), doc_id, len(long_text) + 2, 2)
        for doc_id in (8, 10)
    ]
    assert values(passages_df) == expected


@pytest.mark.usefixtures("cluster_like")
def test_passage_occurrences_are_identical_and_cover_all_repeated_bytes(spark):
    texts = generate_overlapping_texts(4, 60) + [
        f"{random_text(10, 30)}{edit}{random_text(11, 30)}" for edit in "XY"
    ]
    data = [text.encode() for text in texts]
    removed_masks = [np.zeros(len(text), bool) for text in data]
    for first_doc_id, first_start, length, doc_id, start, _ in values(
        repeats.find_repeated_passages(documents(spark, texts), 25)
    ):
        assert (
            length >= 25
            and data[doc_id][start : start + length]
            == data[first_doc_id][first_start : first_start + length]
        )
        removed_masks[doc_id][start : start + length] |= (doc_id, start) != (
            first_doc_id,
            first_start,
        )
    actual = [
        np.frombuffer(text, np.uint8)[~mask].tobytes()
        for text, mask in zip(data, removed_masks)
    ]
    assert actual == [
        kept_bytes
        for _, kept_bytes in reference_remove_repeats(
            dict(enumerate(texts)), 25
        ).values()
    ]


def test_dropping_passages_preserves_valid_utf8_and_all_columns(spark):
    passage = random_text(7, 60)
    docs_df = with_conflicting_columns(
        documents(
            spark, [f"é{passage}é", f"own ©{passage}è end", passage, None, "clean"]
        )
    )
    deduplicated_df = repeats.drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and set(
        values(deduplicated_df, "kept")
    ) == {"extra"}
    expected = [
        (0, f"é{passage}é", len(passage) + 2),
        (1, "own  end", 8),
        (3, None, None),
        (4, "clean", 5),
    ]
    assert values(deduplicated_df, "doc_id", "text", "n_chars") == expected


def test_empty_table_returns_no_rows(spark):
    assert repeats.drop_repeated_passages(documents(spark, [])).collect() == []
    assert repeats.find_repeated_passages(documents(spark, [])).collect() == []
