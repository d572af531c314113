"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH and exact reranking."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet, table
from rookery.llm.polytope_hash import PolytopeHash
from rookery.llm.ranking import seeded_sample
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

log = logging.getLogger(__name__)

TABLES = 8
BUCKET_VECTORS = 32
TARGET_RECALL = 0.98
SAMPLE_VECTORS = 256

# Adjacent buckets are grouped into cells, so a query is shuffled once per cell rather than once per probed bucket.
_CELL_BUCKETS = 256
_CHUNK_VECTORS = 1_024
_CHUNK_PROBES = 1 << 17


@dataclass(frozen=True)
class PolytopeIndex:
    """LSH index holding each vector with its bucket per table, the ``probes`` per table, and the measured ``recall``."""

    entries: DataFrame
    family: PolytopeHash
    k: int
    probes: int
    recall: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = NEIGHBOURS,
        target_recall: float = TARGET_RECALL,
        tables: int = TABLES,
        bucket_vectors: int = BUCKET_VECTORS,
        sample_vectors: int = SAMPLE_VECTORS,
        seed: int = 0,
    ) -> Self:
        """Index every valid ``embedding`` for top-``k`` search, with about ``bucket_vectors`` vectors per bucket.

        Exact neighbours are computed by brute force for at most ``sample_vectors`` rows. The index uses the
        fewest probes that reach ``target_recall`` on that sample, so well-clustered data is cheap to search.

        Vectors that are null, zero or contain a null or non-finite component are dropped, as are rows with
        a null id. Rows are deduplicated by id, shorter vectors are zero-padded, and other columns
        are ignored.
        """
        vectors = _filter_nonzero_vectors(vectors)
        count, dimension = vectors.select(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        family = PolytopeHash(
            dimension or 0,
            round(math.log2(max(count / bucket_vectors, 2))),
            tables,
            seed,
        )

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _CHUNK_VECTORS):
                buckets = family.buckets(
                    _to_scaled_matrix(batch["embedding"], family.dimension)
                ).ravel()
                offsets = np.arange(batch.num_rows + 1) * tables
                yield batch.append_column(
                    "buckets", pa.ListArray.from_arrays(offsets, buckets)
                )

        entries = checkpoint_to_parquet(
            vectors.mapInArrow(
                assign_buckets, f"{vectors.schema.toDDL()}, buckets array<bigint>"
            ),
            "index",
        )
        num_probes, recall = (
            _calibrate_probes(entries, family, k, target_recall, sample_vectors)
            if count > 1
            else (1, 1.0)
        )
        log.info(
            "%d probes in each of %d tables of %d bits give a recall of %.3f",
            num_probes,
            tables,
            family.bits,
            recall,
        )
        return cls(entries, family, k, num_probes, recall)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the top ``k`` candidates per valid query: ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

        The row with the query's own id is excluded, and ties go to the smaller id. Queries with fewer than
        ``k`` candidates are retried with more probes until they have enough or every bucket has been probed.
        """
        candidates = limit_duplicate_vectors(self.entries, self.k + 1)
        bucket_entries = candidates.select(
            "vec_id", "embedding", F.explode("buckets").alias("bucket")
        )
        bucket_entries = bucket_entries.withColumn(
            "cell", F.expr(f"bucket div {_CELL_BUCKETS}")
        )
        rerank = _make_reranker(self.family.dimension, self.k + 1)
        queries = _filter_nonzero_vectors(queries)
        num_probes = self.probes
        results = []
        while True:
            matches = search_cells(
                bucket_entries,
                checkpoint_to_parquet(
                    _generate_probes(queries, self.family, num_probes), "probes"
                ),
                rerank,
                "double",
            )
            distinct_matches = matches.groupBy("query_id", "vec_id").agg(
                F.max("score").alias("score")
            )
            top_k = checkpoint_to_parquet(ranked(distinct_matches, self.k), "nearest")
            completed_ids = top_k.filter(F.col("rank") == self.k).select("query_id")
            queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            if num_probes >= 1 << self.family.bits or queries.isEmpty():
                return reduce(DataFrame.union, results, top_k)
            results.append(top_k.join(completed_ids, "query_id", "left_semi"))
            num_probes *= 8


def find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, dimension: int, k: int
) -> DataFrame:
    """Find the exact neighbours of a bounded query table in a single scan, as ground truth for recall."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries["embedding"], dimension)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = Matches.none(float)
        for batch in split_batches(batches, _CHUNK_VECTORS):
            batch = batch.sort_by("vec_id")
            scores = _cosine_similarities(
                query_vectors, _to_scaled_matrix(batch["embedding"], dimension)
            )
            batch_matches = Matches.best_of(
                scores, np.arange(len(query_vectors)), batch["vec_id"].to_numpy(), k + 1
            )
            top_matches = Matches.merged([top_matches, batch_matches], k + 1)
        yield from top_matches.to_table(query_ids).to_batches()

    return ranked(
        vectors.select("vec_id", "embedding").mapInArrow(
            scan_partition, "query_id long, vec_id long, score double"
        ),
        k,
    )


def query_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of every fiftieth embedding, by cosine similarity."""
    index = PolytopeIndex.build(table(spark, data_dir, "embeddings"))
    return index.search(index.entries.filter(is_query()))


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_finite_vectors(
        vectors.filter(F.exists("embedding", lambda value: value != 0))
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and keeps squared norms from overflowing or underflowing.
    """
    points = to_matrix(embeddings, dimension).astype(float)
    return np.ldexp(
        points, -np.frexp(np.abs(points).max(axis=1, keepdims=True, initial=0))[1]
    )


def _cosine_similarities(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this sums every pair in the same order, so equal vectors tie exactly.
    dot_products = np.einsum("qd,pd->qp", queries, points)
    norm_products = np.outer(
        *(
            np.sqrt(np.einsum("vd,vd->v", matrix, matrix))
            for matrix in (queries, points)
        )
    )
    return dot_products / norm_products.clip(np.finfo(float).tiny)


def _calibrate_probes(
    entries: DataFrame, family: PolytopeHash, k: int, target: float, size: int
) -> tuple[int, float]:
    """Return the minimum probe count that reaches ``target`` recall on a sample, and the recall it achieves."""
    sample = seeded_sample(entries, "vec_id", size).toArrow().sort_by("vec_id")
    ground_truth = find_exact_neighbours(entries, sample, family.dimension, k)
    # Safe to broadcast and collect: there are at most k rows per sampled vector.
    neighbour_buckets = (
        entries.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id")
        .agg(F.collect_list("buckets"))
        .collect()
    )
    calibration_pairs = list(
        zip(
            _to_scaled_matrix(sample["embedding"], family.dimension),
            (np.array(row[1]) for row in sorted(neighbour_buckets)),
        )
    )
    max_probes = 16
    while True:
        hits = [
            (family.buckets(point[None], max_probes) == buckets[..., None]).any(axis=1)
            for point, buckets in calibration_pairs
        ]
        recalls = np.maximum.accumulate(np.concatenate(hits), axis=1).mean(axis=0)
        if recalls[-1] >= min(target, 1):
            probe_idx = int(np.searchsorted(recalls, min(target, 1)))
            return probe_idx + 1, float(recalls[probe_idx])
        max_probes *= 4


def _generate_probes(
    queries: DataFrame, family: PolytopeHash, num_probes: int
) -> DataFrame:
    """Return one row per query and ``cell``, with the ``buckets`` to probe in that cell."""

    def assign_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches,
            min(_CHUNK_PROBES // (num_probes * family.tables) + 1, _CHUNK_VECTORS),
        ):
            buckets = family.buckets(
                _to_scaled_matrix(batch["embedding"], family.dimension), num_probes
            )
            buckets = np.sort(buckets.reshape(batch.num_rows, -1), axis=1)
            cell_starts = np.flatnonzero(
                np.diff(buckets // _CELL_BUCKETS, axis=1, prepend=-1)
            )
            probe_rows = batch.take(cell_starts // buckets.shape[1])
            probe_rows = probe_rows.append_column(
                "cell", pa.array(buckets.flat[cell_starts] // _CELL_BUCKETS)
            )
            yield probe_rows.append_column(
                "buckets",
                pa.ListArray.from_arrays([*cell_starts, buckets.size], buckets.ravel()),
            )

    return queries.mapInArrow(
        assign_probes, f"{queries.schema.toDDL()}, cell bigint, buckets array<bigint>"
    )


def _make_reranker(dimension: int, k: int):
    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        entries = entries.sort_by([("bucket", "ascending"), ("vec_id", "ascending")])
        vec_ids = entries["vec_id"].to_numpy()
        entry_buckets = entries["bucket"].to_numpy()
        points, queries = (
            _to_scaled_matrix(rows["embedding"], dimension)
            for rows in (entries, probes)
        )
        bucket_lists = probes["buckets"].combine_chunks()
        order = np.argsort(bucket_lists.flatten())
        probed_buckets = bucket_lists.flatten().to_numpy()[order]
        query_idx = bucket_lists.value_parent_indices().to_numpy()[order]

        partial_matches = [Matches.none(float)]
        for bucket in np.intersect1d(entry_buckets, probed_buckets):
            entry_slice = slice(*np.searchsorted(entry_buckets, [bucket, bucket + 1]))
            bucket_query_idx = query_idx[
                slice(*np.searchsorted(probed_buckets, [bucket, bucket + 1]))
            ]
            for query_chunk in np.array_split(
                bucket_query_idx,
                len(bucket_query_idx) * len(vec_ids[entry_slice]) // _CHUNK_PROBES + 1,
            ):
                partial_matches.append(
                    Matches.best_of(
                        _cosine_similarities(queries[query_chunk], points[entry_slice]),
                        query_chunk,
                        vec_ids[entry_slice],
                        k,
                    )
                )
        return Matches.merged(partial_matches, k).to_table(probes["vec_id"].to_numpy())

    return rerank
