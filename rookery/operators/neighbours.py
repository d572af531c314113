"""Approximate nearest-neighbour search over sets, without an all-pairs comparison.

Similar sets tend to be adjacent when sorted by MinHash signature. Each set is compared with its two adjacent
sets by exact Jaccard similarity in many such sort orders. The cost is linear in the number of sets, even if a
third of them are identical. Sort orders are added until they stop finding significantly better neighbours.
"""

import itertools
import logging
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.graphs import (
    symmetrize_edges,
    detect_hubs,
    canonicalize_edge,
    with_endpoint_values,
)
from rookery.operators.ordered import OrderedRows
from rookery.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

ORDERS_PER_PASS = 48
HASHES_PER_PASS = 96
HASHES_PER_ORDER = 16

# The search stops when the second half of all sort orders improves on the first half by more than
# SIGNIFICANT_GAIN for at most MAX_UNCONVERGED_FRACTION of the sets.
SIGNIFICANT_GAIN = 0.1
MAX_UNCONVERGED_FRACTION = 0.015


def find_nearest_by_jaccard(sets: DataFrame) -> DataFrame:
    """Return an approximate nearest ``neighbour`` and its exact ``similarity`` for each ``node``.

    ``sets`` must be materialized and have an ``items`` column. A node is omitted only if there is no other set.
    """
    all_matches = None
    for pass_index in itertools.count():
        # Keep each set's best match per half pass; the convergence check needs them all to compare early and late matches.
        matches = (
            symmetrize_edges(
                _compute_pair_similarity(
                    _generate_candidate_pairs(sets, pass_index), sets
                )
            )
            .groupBy(F.col("source").alias("node"), "half")
            .agg(
                F.max(F.struct("similarity", F.col("target").alias("neighbour"))).alias(
                    "match"
                )
            )
        )
        previous = all_matches
        all_matches = materialize(
            matches if all_matches is None else matches.unionByName(all_matches),
            "matches",
        )
        if previous is not None:
            delete_materialized(previous)

        first_half_best = F.max(
            F.when(F.col("half") <= pass_index, F.col("match.similarity"))
        )
        best_matches, metrics = materialize_with_metrics(
            all_matches.groupBy("node").agg(
                F.max("match").alias("match"), first_half_best.alias("early")
            ),
            "neighbours",
            sets=F.count("*"),
            unsettled=F.count_if(
                F.col("match.similarity") - F.col("early") > SIGNIFICANT_GAIN
            ),
        )
        log.info("%(unsettled)d of %(sets)d sets are unsettled", metrics)
        if metrics["unsettled"] <= MAX_UNCONVERGED_FRACTION * metrics["sets"]:
            return best_matches.select("node", "match.neighbour", "match.similarity")


def _generate_candidate_pairs(sets: DataFrame, pass_index: int) -> DataFrame:
    """Return the pairs adjacent in any sort order of this pass, with the first ``half`` pass they appear in."""
    seeds = range(pass_index * HASHES_PER_PASS, (pass_index + 1) * HASHES_PER_PASS)
    minhashes = materialize(
        sets.select("node", F.explode("items").alias("item"))
        .groupBy("node")
        .agg(
            *(
                F.expr(f"smallint(min(hash(item, {seed})) & 32767) AS hash_{seed}")
                for seed in seeds
            )
        ),
        "minima",
    )
    rng = random.Random(pass_index)
    sort_orders = (
        ", ".join(rng.sample(minhashes.columns[1:], HASHES_PER_ORDER))
        for _ in range(ORDERS_PER_PASS)
    )
    signatures = F.expr(
        f"array({', '.join(f'array({order})' for order in sort_orders)})"
    )
    signatures_df = minhashes.select(
        "node", F.posexplode(signatures).alias("order", "signature")
    )
    return (
        OrderedRows.of(signatures_df, ["order"], ["signature", "node"])
        .with_preceding(maxima={"previous": F.struct("signature", "node")})
        .rows.filter(F.isnotnull("previous"))
        .groupBy(*canonicalize_edge("node", "previous.node"))
        .agg(
            (2 * pass_index + F.floor(2 * F.min("order") / ORDERS_PER_PASS)).alias(
                "half"
            )
        )
    )


def _compute_pair_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    intersection_size = F.size(F.array_intersect("source_items", "target_items"))
    similarity = intersection_size / (
        F.size("source_items") + F.size("target_items") - intersection_size
    )
    with_items = with_endpoint_values(
        pairs, sets, "items", detect_hubs(pairs, most_edges=2 * ORDERS_PER_PASS)
    )
    return with_items.select("source", "target", "half", similarity.alias("similarity"))
