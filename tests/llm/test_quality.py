import zlib
from itertools import combinations

import numpy as np
import pytest

from rookery.llm import quality
from rookery.llm.corpus import LABELS_SCHEMA
from rookery.llm.factorisation import FactorisationMachine, SparseRows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_dataframe,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import values


def to_sparse_rows(dense):
    return SparseRows(
        np.append(0, np.cumsum((dense != 0).sum(axis=1))),
        np.nonzero(dense)[1],
        dense[dense != 0],
    )


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(6, 7)) * (rng.random((6, 7)) < 0.7)
    return (
        FactorisationMachine(
            np.array([0.2]), rng.normal(size=7), rng.normal(0, 0.5, (3, 7))
        ),
        dense,
    )


def test_linear_time_score_matches_pairwise_sum(machine_and_rows):
    model, dense = machine_and_rows
    pair_weights = model.factors.T @ model.factors
    interactions = [
        sum(pair_weights[i, j] * row[i] * row[j] for i, j in combinations(range(7), 2))
        for row in dense
    ]
    expected = 1 / (1 + np.exp(-(model.bias + dense @ model.weights + interactions)))
    assert model.probabilities(to_sparse_rows(dense)) == pytest.approx(expected)


def test_gradients_match_finite_differences(machine_and_rows):
    model, dense = machine_and_rows
    features = to_sparse_rows(dense)
    labels = np.array([1, 0, 1, 1, 0, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(features))).mean()

    gradients = model.gradients(features, labels, np.zeros(7))
    for parameters, gradient in zip(
        (model.bias, model.weights, model.factors), gradients
    ):
        for index in np.ndindex(parameters.shape):
            baseline_loss = compute_loss()
            parameters[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_nonlinear_feature_interaction():
    dense = np.array([[1, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]], float)
    labels = np.array([1.0, 0, 0, 1])
    model = FactorisationMachine.fit(
        lambda indices: to_sparse_rows(dense[indices]),
        labels,
        np.zeros(4),
        rank=2,
        steps=300,
        seed=0,
    )
    assert model.probabilities(to_sparse_rows(dense)) == pytest.approx(labels, abs=0.05)


def test_classifies_held_out_documents_accurately(spark, small_data):
    scored_df = quality.query_quality_scores(spark, small_data)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scored_df.collect()
    labels = read_column_by_key(small_data, "labels", "quality")
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_key(small_data, "documents", "text")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.92


def test_filters_low_quality_documents_and_scores_edge_case_rows(spark):
    # Every third text is a synthetic low-quality document.
    texts = [
        (
            random_text(seed, 60)
            if seed % 3
            else random_text(seed, 60).replace(" ", "### ")
        )
        for seed in range(120)
    ]
    labels = [(seed, int(seed % 3 > 0), 0) for seed in range(90)]
    labels += [(1, 1, 0), (91, None, None), (None, 0, 0), (999, 0, 0)]
    docs_df = with_conflicting_columns(documents(spark, texts))
    model = quality.QualityModel.fit(
        docs_df, create_dataframe(spark, LABELS_SCHEMA, labels)
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        seed for seed in range(120) if seed % 3
    ]

    edge_case_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            random_text(1, 500_000),
            (None, texts[1]),
            (50, texts[1]),
            (50, texts[1]),
        ],
    )
    scores = [row[0] for row in edge_case_df.select(model.score()).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[-1] == scores[-2] == scores[-3] > 0.5 < scores[-4]
    )


def test_scores_are_independent_of_held_out_labels_and_other_columns(spark, tmp_path):
    texts = [random_text(seed, 20) for seed in range(40)]
    results = []
    for variant in (0, 1):
        labels = [
            (
                doc_id,
                variant if zlib.crc32(b"%d" % doc_id) % 5 == 0 else doc_id % 2,
                variant,
            )
            for doc_id in range(40)
        ]
        create_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{tmp_path}/{variant}/labels.parquet"
        )
        docs_df = documents(spark, texts, *[str] * 2 * variant)
        docs_df.repartition(1 + variant).write.parquet(
            f"{tmp_path}/{variant}/documents.parquet"
        )
        results.append(
            values(quality.query_quality_scores(spark, f"{tmp_path}/{variant}"))
        )
    assert results[0] == results[1]


def test_model_fit_without_labels_returns_neutral_scores(spark):
    model = quality.QualityModel.fit(
        documents(spark, []), create_dataframe(spark, LABELS_SCHEMA, []), metadata=()
    )
    assert set(values(documents(spark, EDGE_CASE_TEXTS).select(model.score()))) == {
        (0.5,)
    }
    assert model.keep_good(documents(spark, [])).collect() == []
