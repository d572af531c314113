import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.llm import pivot_search, polytope_search, vectors
from rookery.llm.polytope_hash import PolytopeHash
from tests.llm.support import embeddings, read_column_by_key, with_conflicting_columns
from tests.support import assert_same_rows, values

INVALID_VECTORS = [
    (1000, None),
    (1050, [1.0, None]),
    (1100, [math.nan, 1.0]),
    (1150, [-math.inf, 1.0]),
    (None, [1.0]),
]


def product(one, other):
    dot_product = sum(
        math.floor(256 * x) * math.floor(256 * y) for x, y in zip(one, other)
    )
    return min(max(dot_product, -(2**63)), 2**63 - 1)


def cosine(one, other):
    return (
        sum(x * y for x, y in zip(one, other)) / math.hypot(*one) / math.hypot(*other)
    )


def brute_force_search(points, score_fn, query_stride=50):
    rows = []
    for query_id in sorted(vec_id for vec_id in points if vec_id % query_stride == 0):
        top_k = sorted(
            (-score_fn(points[query_id], point), vec_id)
            for vec_id, point in points.items()
            if vec_id != query_id
        )[:5]
        rows += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def generate_clustered_vectors(count, dimension=12):
    """Generate tight clusters with varying norms, where a third of the vectors are identical."""
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(12, dimension))
    points = centres[rng.integers(12, size=count)] + rng.normal(
        0, 0.05, (count, dimension)
    )
    points[::3] = points[0]
    return dict(enumerate(points.astype(np.float32).tolist()))


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture
def small_tasks(monkeypatch, cluster_like):
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 150)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 30)


def exact_search(embeddings_df, query_stride=1, **options):
    quantised_df = pivot_search.quantise_vectors(embeddings_df)
    return values(
        pivot_search.PivotIndex.build(quantised_df, **options).search(
            quantised_df.filter(F.col("vec_id") % query_stride == 0)
        )
    )


def test_sample_top_inner_products_match_brute_force(spark, small_data):
    result_df = pivot_search.query_top_inner_products(spark, small_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert values(result_df) == brute_force_search(
        read_column_by_key(small_data, "embeddings", "embedding"), product
    )


@pytest.mark.usefixtures("small_tasks")
def test_bounds_prune_most_cells_without_missing_matches(spark, monkeypatch):
    points = generate_clustered_vectors(900)
    probe_counts = []

    def spy_search_cells(index_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return vectors.search_cells(index_df, probes_df, *args)

    monkeypatch.setattr(pivot_search, "search_cells", spy_search_cells)
    assert exact_search(
        embeddings(spark, points.items()), 5, cell_vectors=45
    ) == brute_force_search(points, product, 5)
    assert sum(probe_counts) < 0.4 * (900 / 5) * (900 / 45)


def test_exact_search_handles_invalid_ragged_and_large_magnitude_vectors(spark):
    large_value = 2.0**22
    valid_vectors = [[0.0, 0.0], [], [-0.001953125], [1.0, -1.0, 0.5], [-1.0, 2.0]]
    valid_vectors += [
        [large_value + 1, 0.5],
        [large_value + 1, 0.75],
        [large_value**2, 1.0],
    ]
    points = dict(enumerate(valid_vectors))
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*points.items(), (3, points[3]), *INVALID_VECTORS])
    )
    assert exact_search(embeddings_df) == brute_force_search(points, product, 1)


def test_sample_nearest_neighbours_meet_recall_target_with_exact_scores(
    spark, large_data
):
    points = read_column_by_key(large_data, "embeddings", "embedding")
    result_df = polytope_search.query_nearest_neighbours(spark, large_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = values(result_df)
    expected = brute_force_search(points, cosine)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.93
    assert all(
        abs(score - cosine(points[query_id], points[vec_id])) < 1e-14
        for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


@pytest.mark.usefixtures("small_tasks")
def test_clustered_vectors_need_few_probes_and_ties_break_by_id(spark):
    points = generate_clustered_vectors(600)
    embeddings_df = embeddings(spark, points.items())
    index = polytope_search.PolytopeIndex.build(
        embeddings_df, tables=3, bucket_vectors=4
    )
    actual = values(index.search(embeddings_df.filter("vec_id % 10 = 0")))
    expected = brute_force_search(points, cosine, 10)
    assert (
        index.probes <= 3 and index.recall >= 0.98 and recall(actual, expected) >= 0.9
    )
    assert_same_rows(
        *([row for row in rows if row[0] % 3 == 0] for rows in (actual, expected))
    )


def test_duplicate_vectors_avoid_all_pairs_comparison(spark, monkeypatch):
    points = {
        vec_id: [0.5, 2.0] if vec_id % 100 else [1.0, vec_id / 256]
        for vec_id in range(400)
    }
    candidate_sets = []
    embeddings_df = embeddings(spark, points.items())

    def spy_search_cells(index_df, *args):
        candidate_sets.append(set(values(index_df, "vec_id")))
        return vectors.search_cells(index_df, *args)

    for module in (pivot_search, polytope_search):
        monkeypatch.setattr(module, "search_cells", spy_search_cells)
    assert exact_search(embeddings_df) == brute_force_search(points, product, 1)
    index = polytope_search.PolytopeIndex.build(
        embeddings_df, target_recall=1, sample_vectors=400
    )
    assert_same_rows(
        values(index.search(embeddings_df)), brute_force_search(points, cosine, 1)
    )
    assert index.entries.count() == 400
    assert all(
        candidate_ids == {0, 100, 200, 300, 1, 2, 3, 4, 5, 6}
        for candidate_ids in candidate_sets
    )


def test_query_with_too_few_candidates_probes_more_buckets(spark):
    points = dict(
        enumerate([[1.0, 0.0], [-1.0, 0.25], [0.5], [2.0**100, -(2.0**100), 2.0**99]])
    )
    embeddings_df = with_conflicting_columns(
        embeddings(
            spark,
            [
                *points.items(),
                (0, points[0]),
                (8, [0.0, -0.0]),
                (9, []),
                *INVALID_VECTORS,
            ],
        )
    )
    index = polytope_search.PolytopeIndex.build(
        embeddings_df, target_recall=0, tables=1, bucket_vectors=1
    )
    assert index.probes == 1
    assert_same_rows(
        values(index.search(embeddings_df)), brute_force_search(points, cosine, 1)
    )


def test_rotations_preserve_angles_and_probes_are_ordered_by_distance():
    hash_family = PolytopeHash(dimension=6, bits=7, tables=2, seed=1)
    points = np.random.default_rng(2).normal(size=(5, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    first, last = hash_family.rotate(points)[:, :, 0]
    assert first @ first.T == pytest.approx(points @ points.T, abs=1e-5)
    similarities = (
        np.hstack([first, -first])[:, :, None]
        + np.hstack([last[:, :4], -last[:, :4]])[:, None]
    )
    distances = -similarities.reshape(5, 128)
    for num_probes in (1, 9, 128):
        buckets = hash_family.buckets(points, num_probes)[:, 0]
        assert all(len(set(row)) == num_probes for row in buckets)
        assert (
            np.take_along_axis(distances, buckets, axis=1)
            == np.sort(distances)[:, :num_probes]
        ).all()


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0]), *INVALID_VECTORS]], ids=["empty", "one vector"]
)
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert (
        exact_search(embeddings_df)
        == values(
            polytope_search.PolytopeIndex.build(embeddings_df).search(embeddings_df)
        )
        == []
    )
