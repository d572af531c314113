import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rookery.llm import language
from rookery.llm.lattice import Lattice, Vocabulary
from tests.llm.support import (
    documents,
    random_text,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import values

PIECES = sorted(
    {bytes([byte]) for byte in range(256)}
    | {b"ab", b"ba", b"aba", b"abab", b" a", b"bbb"}
)
WORDS = [b"a", b"ababab", b" abba", b"abbbb", "é".encode()]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    vocabulary = Vocabulary(PIECES)
    lattice = Lattice(vocabulary, pa.array(WORDS))
    weights = vocabulary.scaled(probabilities)
    likelihoods = np.array(
        [
            sum(
                probabilities[piece_ids].prod(axis=0)
                for piece_ids in enumerate_segmentations(word)
            )
            for word in WORDS
        ]
    )
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))

    counts = np.arange(1, 6)
    expected = np.zeros(len(PIECES))
    for word, count, likelihood in zip(WORDS, counts, likelihoods[:, 0]):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(
                expected,
                piece_ids,
                count * probabilities[piece_ids, 0].prod() / likelihood,
            )
    assert lattice.expected_counts(weights[:, 0], counts) == pytest.approx(expected)


def test_longest_least_likely_word_does_not_underflow():
    vocabulary = Vocabulary([])
    weights = vocabulary.scaled(np.tile([0.0, 1.0], (256, 1)))
    log_likelihoods = Lattice(vocabulary, pa.array([b"x" * 64])).log_likelihoods(
        weights
    )
    assert log_likelihoods[0] == pytest.approx([64 * math.log(1e-9), 0], abs=1e-9)


def test_identifies_language_of_held_out_documents(spark, small_data):
    predictions_df = language.query_languages(spark, small_data)
    labels = read_column_by_key(small_data, "documents", "lang")
    assert predictions_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = predictions_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_identify_handles_edge_case_rows(spark):
    alphabets = {"latin": "abcde", "greek": "αβγδε", None: "vwxyz"}
    languages = list(alphabets)
    texts = [
        random_text(seed, 30, alphabets[languages[seed % 3]]) for seed in range(30)
    ] + [None, ""]
    docs_df = documents(spark, texts, lang=lambda doc_id: languages[doc_id % 3])
    model = language.LanguageModel.fit(docs_df, documents_per_language=6)
    assert model.languages == ["greek", "latin"]

    cases = {
        None: "und",
        "": "und",
        "12 !? 😀": "und",
        "ΑΒΓ": "greek",
        "CAB": "latin",
        "αβ" * 300_000: "greek",
    }
    cases["abc " * 1000 + "γδε " * 500_000] = "greek"
    predictions_df = model.identify(
        with_conflicting_columns(documents(spark, [*cases, (3, "ΑΒΓ"), (None, "CAB")]))
    )
    rows = predictions_df.select("lang_pred", "score").collect()
    assert [row.lang_pred for row in rows] == [*cases.values(), "greek", "latin"]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(spark, [None, None], lang=lambda doc_id: "ba"[doc_id])
    model = language.LanguageModel.fit(docs_df, Vocabulary([]), passes=1)
    assert values(model.identify(documents(spark, ["text"])), "lang_pred", "score") == [
        ("a", 0.5)
    ]


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = language.LanguageModel.fit(documents(spark, []), Vocabulary([]))
    assert values(model.identify(documents(spark, ["text"])), "lang_pred", "score") == [
        ("und", 0.0)
    ]
    assert model.identify(documents(spark, [])).collect() == []
