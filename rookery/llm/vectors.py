"""Shared utilities for vector indexes: input filtering, per-cell search and top-k ranking."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet, deduplicate_by_key
from rookery.operators.keyed import top_per_key

NEIGHBOURS = 5

# Approximate upper bounds on the number of indexed vectors and queries per task.
SHARD_VECTORS = 32_768
BLOCK_QUERIES = 4_096


class Matches(NamedTuple):
    """Scored (query, indexed vector) pairs, stored as parallel arrays."""

    queries: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls, score_type: type) -> Self:
        """Return an empty set of matches."""
        return cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type)
        )

    @classmethod
    def best_of(
        cls, scores: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, k: int
    ) -> Self:
        """Select the top ``k`` per row of ``scores``. Columns must be sorted by id; ties go to the smaller id."""
        kth = max(len(vec_ids) - k, 0)
        threshold = np.partition(scores, kth, axis=1)[:, kth, None]
        above = scores > threshold
        tied = scores == threshold
        rows, columns = np.nonzero(
            above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
        )
        return cls(queries[rows], vec_ids[columns], scores[rows, columns])

    @classmethod
    def merged(cls, partial_matches: list[Self], k: int) -> Self:
        """Merge and deduplicate matches, keeping the top ``k`` per query, sorted by query and then worst to best."""
        queries, vec_ids, scores = map(np.concatenate, zip(*partial_matches))
        order = np.lexsort((~vec_ids, scores, queries))
        order = np.delete(
            order,
            np.flatnonzero(
                (np.diff(queries[order]) == 0) & (np.diff(vec_ids[order]) == 0)
            ),
        )
        order = np.delete(
            order, np.flatnonzero(queries[order][k:] == queries[order][:-k])
        )
        return cls(queries[order], vec_ids[order], scores[order])

    def to_table(self, query_ids: np.ndarray) -> pa.Table:
        """Convert the matches to an Arrow table, treating ``queries`` as indices into ``query_ids``."""
        return pa.table(
            {
                "query_id": query_ids[self.queries],
                "vec_id": self.vec_ids,
                "score": self.scores,
            }
        )


def is_query() -> Column:
    """Return a predicate selecting the query vectors used by the named queries: ids divisible by 50."""
    return F.col("vec_id") % 50 == 0


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, deduplicated by id.

    Null vectors and vectors with a null or non-finite component are dropped first.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    finite_vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        is_finite
    )
    return deduplicate_by_key(finite_vectors, "vec_id", "embedding")


def limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` rows with the smallest ids for each distinct ``embedding``.

    Identical vectors tie for every query and ties go to the smaller id, so further duplicates can never
    rank in the top ``max_copies``. Dropping them avoids all-pairs comparisons within large duplicate groups.
    """
    return checkpoint_to_parquet(
        top_per_key(vectors, ["embedding"], ["vec_id"], max_copies).drop("place"),
        "candidates",
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padded or truncated to ``dimension``.

    Missing components count as zero, so components beyond ``dimension`` do not contribute to a dot product.
    """
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    width = max(dimension, lengths.max(initial=0))
    matrix = np.zeros((len(embeddings), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix[:, :dimension]


def split_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``rows`` rows."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, batch.num_rows, rows)
    )


def search_cells(
    vectors: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Cogroup indexed vectors and query probes by ``cell`` and run ``search`` on each group.

    To handle skew, an oversized cell is split into a grid of tasks: vectors are hash-partitioned into shards
    and queries into blocks, and every block is searched against every shard. This bounds task size without
    losing candidates. Both inputs are read twice.
    """
    cell_members = vectors.select("cell", F.lit(True).alias("is_stored")).union(
        probes.select("cell", F.lit(False))
    )
    grid_sizes = cell_members.groupBy("cell").agg(
        F.expr(f"count_if(is_stored) div {SHARD_VECTORS} + 1").alias("shards"),
        F.expr(f"count_if(NOT is_stored) div {BLOCK_QUERIES} + 1").alias("blocks"),
    )
    skewed_cells = checkpoint_to_parquet(
        grid_sizes.filter("shards > 1 OR blocks > 1"), "grids"
    )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str):
        with_grid_sizes = rows.join(skewed_cells, "cell", "left").fillna(
            1, ["shards", "blocks"]
        )
        salted = with_grid_sizes.withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id", "cell"), F.col(f"{salt_col}s"))
        )
        salted = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return salted.drop("shards", "blocks").groupBy("cell", "shard", "block")

    cogrouped = salt_and_group(vectors, "shard", "block").cogroup(
        salt_and_group(probes, "block", "shard")
    )
    return cogrouped.applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query by score, excluding self-matches.

    ``rank`` starts at 1, and ties go to the smaller id.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    candidates = matches.filter("query_id != vec_id")
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
