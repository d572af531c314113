"""Hamming-distance similarity join on 64-bit fingerprints, implemented as a binary trie self-join.

Node pairs are traversed from the root. The number of bits known to differ between two nodes grows with
depth, and a pair is pruned as soon as it exceeds the maximum distance. Spark expands pairs until both nodes
fit in one task, and that task continues the traversal down to the leaves.

By the pigeonhole principle, matching fingerprints have at most half of their differing bits in one of their
two halves. The join therefore uses two tries, one starting with each half, and each allows only half the
maximum distance in its top 32 levels. This loses no matches and prunes far more pairs in the dense upper levels.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet

SUBTRIE_LEAVES = 32_768

# Trie levels traversed per Spark pass, and the maximum number of node pairs a task expands per batch.
_STRIDE = 4
_FRONTIER_PAIRS = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = SUBTRIE_LEAVES
) -> DataFrame:
    """Return edges (``source``, ``target``) spanning the connected components of matching fingerprints.

    Two fingerprints match if they differ in at most ``max_distance`` bits. The ``fingerprint`` column must be
    unique. Each task reduces its matches to a spanning forest to avoid emitting every pair in a dense cluster.
    """
    leaves = fingerprints.withColumn("trie", F.explode(F.lit([0, 1])))
    leaves = leaves.select("trie", _to_trie_key("fingerprint").alias("key"))
    pairs, subtries = _find_candidate_node_pairs(leaves, max_distance, max_leaves)

    # Join the larger subtrie last, so it is shuffled only once regardless of how many pairs it appears in.
    sized_nodes = [
        F.struct(f"{side}.leaves", f"{side}.node") for side in ("left", "right")
    ]
    candidates = pairs.select(
        F.least(*sized_nodes)["node"].alias("small"),
        F.greatest(*sized_nodes)["node"].alias("large"),
    )
    for side in ("small", "large"):
        candidates = candidates.join(subtries.toDF(side, f"{side}_keys"), side)

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, *key_lists in zip(*batch.columns):
                endpoints = spanning_forest(
                    *(keys.values.to_numpy().view(np.uint64) for keys in key_lists),
                    max_distance,
                )
                trie_ids = pa.repeat(trie, len(endpoints[0]))
                yield pa.record_batch(
                    [trie_ids, *(keys.view(np.int64) for keys in endpoints)],
                    ["trie", "source", "target"],
                )

    candidates = candidates.select("small.trie", "small_keys", "large_keys")
    edges = candidates.mapInArrow(
        build_forests, "trie int, source bigint, target bigint"
    )
    return edges.select(
        *(_to_trie_key(col_name).alias(col_name) for col_name in ("source", "target"))
    )


def spanning_forest(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest of the matches between two subtries, or within a single subtrie.

    Returns the non-root keys and their roots, where a root is the smallest key in its connected component.
    """
    keys = np.union1d(left, right)
    roots = np.arange(len(keys))
    # Subtries do not overlap, so each is a contiguous range of the sorted keys.
    node_ranges = sorted(
        np.searchsorted(keys, [side.min(), side.max()]).tolist()
        for side in (left, right)
    )
    for src, dst in _iter_matching_leaf_pairs(
        keys, np.reshape(node_ranges, (2, 2, 1)), max_distance
    ):
        while (needs_merge := roots[src] != roots[dst]).any():
            src = roots[src[needs_merge]]
            dst = roots[dst[needs_merge]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    has_parent = roots != np.arange(len(keys))
    return keys[has_parent], keys[roots[has_parent]]


def _to_trie_key(col_name: str) -> Column:
    """Swap a fingerprint's 32-bit halves for the second trie. Applying this twice restores the fingerprint."""
    swapped = F.shiftleft(col_name, 32).bitwiseOR(F.shiftrightunsigned(col_name, 32))
    return F.when(F.col("trie") == 0, F.col(col_name)).otherwise(swapped)


def _trie_node(depth: int) -> Column:
    prefix = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    return F.struct("trie", F.lit(depth).alias("depth"), prefix.alias("prefix"))


def _find_candidate_node_pairs(
    leaves: DataFrame, max_distance: int, max_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Return the unpruned pairs (``left``, ``right``) of nodes that fit in a task, and the keys under each node."""
    pairs, assigned_leaves = None, []
    for depth in itertools.count(0, _STRIDE):
        leaves = leaves.withColumn("node", _trie_node(depth))
        node_stats = leaves.groupBy(
            "node", _trie_node(max(depth - _STRIDE, 0)).alias("parent")
        ).agg(
            F.count("*").alias("leaves"),
            F.bit_and("key").alias("ones"),
            F.bitwise_not(F.bit_or("key")).alias("zeros"),
        )
        nodes = checkpoint_to_parquet(node_stats, "nodes")
        children = nodes.select(
            "parent", F.struct("node", "leaves", "ones", "zeros").alias("child")
        )
        if pairs is None:
            pairs = children.select(
                F.col("child").alias("left"), F.col("child").alias("right")
            )
        else:
            pairs = checkpoint_to_parquet(
                _expand_child_pairs(pairs, children).filter(
                    _is_within_distance(max_distance)
                ),
                "pairs",
            )

        oversized = nodes.filter(F.col("leaves") > max_leaves).select("node")
        if oversized.isEmpty():
            return pairs, reduce(
                DataFrame.unionByName, assigned_leaves, leaves
            ).groupBy("node").agg(F.collect_list("key"))
        assigned_leaves.append(leaves.join(oversized, "node", "left_anti"))
        leaves = (
            checkpoint_to_parquet(leaves.join(oversized, "node", "left_semi"), "leaves")
            if depth
            else leaves
        )


def _expand_child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Replace each split node with its children. A self-pair produces each unordered child pair only once."""
    pairs = pairs.withColumn("is_one_node", F.col("left.node") == F.col("right.node"))
    for side in ("left", "right"):
        joined = pairs.withColumn("parent", F.col(f"{side}.node")).join(
            children, "parent", "left"
        )
        pairs = joined.withColumn(side, F.coalesce("child", side)).drop(
            "parent", "child"
        )
    return pairs.filter(
        ~F.col("is_one_node") | (F.col("left.node") <= F.col("right.node"))
    ).select("left", "right")


def _is_within_distance(max_distance: int) -> Column:
    diff_bits = F.expr("(`left`.ones & `right`.zeros) | (`left`.zeros & `right`.ones)")
    return (F.bit_count(diff_bits) <= max_distance) & (
        F.bit_count(F.shiftrightunsigned(diff_bits, 32)) <= max_distance // 2
    )


def _iter_matching_leaf_pairs(
    keys: np.ndarray, root_pair: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of leaf pairs within ``max_distance``, traversing depth-first to bound memory usage.

    A node of the path-compressed trie is represented by its first and last index in the sorted ``keys``.
    Pairs are stored in arrays indexed by (side, first or last, pair).
    """
    stack = [root_pair]
    while stack:
        pairs = stack.pop()
        min_keys = keys[pairs[:, 0]]
        max_keys = keys[pairs[:, 1]]
        suffix_masks = min_keys ^ max_keys
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        diff_bits = (min_keys[0] ^ min_keys[1]) & ~(suffix_masks[0] | suffix_masks[1])
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            np.bitwise_count(diff_bits >> 32) <= max_distance // 2
        )
        is_candidate &= pairs[0, 0] < pairs[1, 1]
        is_leaf_pair = ~suffix_masks.any(axis=0)
        yield pairs[:, 0, is_candidate & is_leaf_pair]

        # Split the shallower node at the first bit after its common prefix.
        to_split = np.flatnonzero(is_candidate & ~is_leaf_pair)
        side = (suffix_masks[1, to_split] > suffix_masks[0, to_split]).astype(np.intp)
        pair_idx = np.arange(len(to_split))
        split_idx = np.searchsorted(
            keys, max_keys[side, to_split] & ~(suffix_masks[side, to_split] >> 1)
        )
        children = np.repeat(pairs[:, :, to_split], 2, axis=2)
        children[side, 1, 2 * pair_idx], children[side, 0, 2 * pair_idx + 1] = (
            split_idx - 1,
            split_idx,
        )
        stack += [
            children[:, :, i : i + _FRONTIER_PAIRS]
            for i in range(0, 2 * len(to_split), _FRONTIER_PAIRS)
        ]
