"""Exact top-k inner product search using a pivot-distance index (based on Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Vectors with adjacent keys form an
annulus. By the triangle inequality, a query is at least as far from any member as from the annulus, which gives
an upper bound on their inner product. Each query scans annuli in descending order of that bound and stops once it
falls below the k-th best score. Applying the same bound to a pivot's shell (the annulus covering all of its
vectors) determines which index cells the query probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet, table
from rookery.llm.ranking import seeded_sample
from rookery.llm.texts import lengths_to_offsets, expand_run_lengths
from rookery.llm.vectors import (
    NEIGHBOURS,
    Matches,
    filter_finite_vectors,
    split_batches,
    is_query,
    limit_duplicate_vectors,
    to_matrix,
    ranked,
    search_cells,
)

SAMPLE_VECTORS = 16_384
MAX_PIVOTS = 1_024
CELL_VECTORS = 8_192

_ANNULUS_VECTORS = 128
_CHUNK_VECTORS = 512
_LONG = np.iinfo(np.int64)


class _Annuli(NamedTuple):
    """Groups of vectors between an ``inner`` and ``outer`` radius from a pivot, with norms of at most ``longest``."""

    centres: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each (query, annulus) pair."""
        queries = queries.astype(float)
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        distances = _pairwise_distances(queries, self.centres)
        min_distances = np.maximum(
            np.maximum(distances - self.outer, self.inner - distances), 0
        )
        distance_bound = (norms**2 + self.longest**2 - min_distances**2) / 2
        radius_bound = queries @ self.centres.T + norms * self.outer
        tolerance = 1e-6 * (norms + self.longest + self.outer) ** 2
        return np.maximum(
            np.minimum(distance_bound, radius_bound) + tolerance, _LONG.min
        )


@dataclass(frozen=True)
class PivotIndex:
    """Index of keyed integer vectors, with a bounding shell and approximate distinct vector count per pivot.

    Pivots occupy consecutive position ranges, which are partitioned into cells of size ``cell_vectors``. Pivots
    with few vectors share a cell, while a pivot with many vectors spans several.
    """

    entries: DataFrame
    shells: _Annuli
    sizes: np.ndarray
    cell_vectors: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_vectors: int = SAMPLE_VECTORS,
        cell_vectors: int = CELL_VECTORS,
    ) -> Self:
        """Index every row from ``quantise_vectors``. Only pivot selection uses a sample, of ``sample_vectors`` rows."""
        count, dimension = vectors.select(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample = to_matrix(
            seeded_sample(vectors, "vec_id", sample_vectors).toArrow()["embedding"],
            dimension or 0,
        )
        pivots = _choose_pivots(
            sample.astype(float), min(math.isqrt(count) // 2 + 1, MAX_PIVOTS)
        )
        entries = checkpoint_to_parquet(_assign_pivots(vectors, pivots), "index")
        distinct_count = F.approx_count_distinct(F.xxhash64("embedding"))
        aggregates = (
            distinct_count,
            F.min("distance"),
            F.max("distance"),
            F.max("length"),
        )
        stats = np.zeros((len(pivots), len(aggregates)))
        for pivot, *values in entries.groupBy("pivot").agg(*aggregates).collect():
            stats[pivot] = values
        return cls(
            entries,
            _Annuli(pivots, *stats.T[1:]),
            stats[:, 0].astype(np.int64).clip(1),
            cell_vectors,
        )

    def search(self, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
        """Return the top ``k`` inner products per quantised query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Rows with the query's own id are excluded, and ties are broken by the smallest id. Vectors of different
        dimensions are zero-padded, and scores are clamped to the signed 64-bit range.
        """
        entries = limit_duplicate_vectors(self.entries, k + 1).withColumn(
            "cell", self._cell()
        )
        searcher = _make_cell_searcher(self.shells.centres, k + 1)
        probes = _assign_pivots(queries, self.shells.centres).select(
            "vec_id", "embedding", self._cell().alias("cell")
        )
        probes = checkpoint_to_parquet(probes, "queries")
        initial_matches = ranked(
            search_cells(
                entries,
                probes.withColumn("floor", F.lit(-math.inf)),
                searcher,
                "bigint",
            ),
            k,
        )
        initial_matches = checkpoint_to_parquet(initial_matches, "nearest")

        thresholds = initial_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "double(score) AS floor"
        )
        with_thresholds = probes.join(thresholds, "vec_id", "left").fillna(
            {"floor": -math.inf}
        )
        extra_matches = search_cells(
            entries,
            checkpoint_to_parquet(self._onward_probes(with_thresholds), "probes"),
            searcher,
            "bigint",
        )
        return ranked(extra_matches.unionByName(initial_matches.drop("rank")), k)

    def _cell(self) -> Column:
        offset, size = (
            F.get(F.lit(values), "pivot")
            for values in (lengths_to_offsets(self.sizes), self.sizes)
        )
        return F.floor(
            (offset + F.pmod(F.xxhash64("vec_id"), size)) / self.cell_vectors
        )

    def _onward_probes(self, queries: DataFrame) -> DataFrame:
        """Route each query to the cells of pivots whose bound is at least its ``floor``, skipping its initial cell."""
        shells = self.shells
        offsets = lengths_to_offsets(self.sizes)
        first_cell = offsets[:-1] // self.cell_vectors
        last_cell = (offsets[1:] - 1) // self.cell_vectors

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _CHUNK_VECTORS):
                bounds = shells.bounds(
                    to_matrix(batch["embedding"], shells.centres.shape[1])
                )
                cells = []
                for is_candidate, initial_cell in zip(
                    bounds >= batch["floor"].to_numpy()[:, None],
                    batch["cell"].to_numpy(),
                ):
                    pivot, cell_offset = expand_run_lengths(
                        (last_cell - first_cell + 1) * is_candidate
                    )
                    cells.append(
                        np.setdiff1d(first_cell[pivot] + cell_offset, initial_cell)
                    )
                yield batch.append_column(
                    "cells", pa.array(cells, pa.list_(pa.int64()))
                )

        routed = queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cells array<bigint>"
        )
        return routed.withColumn("cell", F.explode("cells")).drop("cells")


def quantise_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component x quantised to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Rows are deduplicated by id, and other columns are ignored.
    """
    quantised = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return checkpoint_to_parquet(
        filter_finite_vectors(vectors).withColumn("embedding", quantised), "vectors"
    )


def query_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for every fiftieth embedding, excluding self-matches."""
    vectors = quantise_vectors(table(spark, data_dir, "embeddings"))
    return PivotIndex.build(vectors).search(vectors.filter(is_query()))


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1, keepdims=True)
        + (centres**2).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _choose_pivots(sample: np.ndarray, num_pivots: int, passes: int = 4) -> np.ndarray:
    """Return k-means centroids of the sample. Results are exact for any pivots, but good ones give tighter bounds."""
    pivots = sample[:num_pivots] if len(sample) else np.zeros((1, sample.shape[1]))
    for _ in range(passes if len(sample) else 0):
        nearest = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_VECTORS):
            points = to_matrix(batch["embedding"], pivots.shape[1]).astype(float)
            pivot = _pairwise_distances(points, pivots).argmin(axis=1)
            distance, norm = (
                np.linalg.norm(rows, axis=1)
                for rows in (points - pivots[pivot], points)
            )
            keys = {
                "pivot": pivot.astype(np.int32),
                "distance": distance,
                "length": norm,
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "embedding": batch["embedding"]} | keys
            )

    return vectors.mapInArrow(
        add_index_keys,
        "vec_id bigint, embedding array<bigint>, pivot int, distance double, length double",
    )


def _make_cell_searcher(pivots: np.ndarray, k: int):
    def search_cell(entries: pa.Table, probes: pa.Table) -> pa.Table:
        matches = Matches.none(np.int64)
        query_ids = probes["vec_id"].to_numpy()
        if not entries.num_rows or not probes.num_rows:
            return matches.to_table(query_ids)
        entries = entries.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        ids, pivot, distance, norm = (
            entries[name].to_numpy()
            for name in ("vec_id", "pivot", "distance", "length")
        )
        points, queries = (
            to_matrix(rows["embedding"], pivots.shape[1]) for rows in (entries, probes)
        )
        starts = np.flatnonzero(
            expand_run_lengths(np.bincount(pivot))[1] % _ANNULUS_VECTORS == 0
        )
        stops = np.append(starts[1:], len(ids))
        max_norms = np.maximum.reduceat(norm, starts)
        annuli = _Annuli(
            pivots[pivot[starts]], distance[starts], distance[stops - 1], max_norms
        )

        bounds = annuli.bounds(queries)
        thresholds = probes["floor"].to_numpy().copy()
        # Scan annuli best-first in rounds of increasing size, batching each round's queries into one matmul per annulus.
        rounds = np.log2(1 + np.argsort(np.argsort(-bounds, axis=1), axis=1)) // 2
        for round_idx in range(int(rounds.max()) + 1):
            should_scan = (rounds == round_idx) & (bounds >= thresholds[:, None])
            candidates = [matches]
            for annulus in np.flatnonzero(should_scan.any(axis=0)):
                query_idx = np.flatnonzero(should_scan[:, annulus])
                members = starts[annulus] + np.argsort(
                    ids[starts[annulus] : stops[annulus]]
                )
                candidates.append(
                    Matches.best_of(
                        _exact_inner_products(queries[query_idx], points[members]),
                        query_idx,
                        ids[members],
                        k,
                    )
                )
            if len(candidates) == 1:
                break
            matches = Matches.merged(candidates, k)
            matched_queries, worst_idx, counts = np.unique(
                matches.queries, return_index=True, return_counts=True
            )
            np.maximum.at(
                thresholds,
                matched_queries[counts == k],
                matches.scores[worst_idx[counts == k]],
            )
        return matches.to_table(query_ids)

    return search_cell


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products clamped to int64, falling back to Python integers where floats could round."""
    left = queries.astype(float)
    right = points.astype(float)
    may_round = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)) >= 2.0**52
    )
    products = np.where(may_round, 0, left @ right.T).astype(np.int64)
    for row, column in np.argwhere(may_round):
        exact = math.sumprod(queries[row].tolist(), points[column].tolist())
        products[row, column] = min(max(exact, _LONG.min), _LONG.max)
    return products
