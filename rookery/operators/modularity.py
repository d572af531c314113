"""Parallel Louvain community detection for weighted graphs (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Once gains are small, each
community is contracted to one node and the process repeats on the smaller graph until modularity converges.
"""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.graphs import compose_labels, detect_hubs, contract_edges
from rookery.operators.keyed import join_on_keys
from rookery.operators.links import PartitionedEdges
from rookery.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Modularity is at most 1. A level ends when two passes, one in each direction, gain less than MIN_PASS_GAIN
# combined. The algorithm stops when a whole level gains less than MIN_LEVEL_GAIN.
MIN_PASS_GAIN = 2e-3
MIN_LEVEL_GAIN = 1e-4


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a deterministic community ``label`` to each ``node``, given symmetric ``edges`` with a ``weight``."""
    volumes = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("volume")
    )
    nodes, metrics = materialize_with_metrics(
        volumes, "volumes", volume=F.sum("volume")
    )
    levels = []
    while True:
        with PartitionedEdges(_with_self_loops_and_volumes(edges, nodes)) as graph:
            labels, gain = _optimize_level(graph, nodes, metrics["volume"] or 1)
            levels.append(labels.select("node", "label"))
            log.info("level %d raised modularity by %.5f", len(levels), gain)
            if gain < MIN_LEVEL_GAIN:
                return compose_labels(levels)
            contracted = contract_edges(
                graph.edges, labels, detect_hubs(graph.edges)
            ).groupBy("source", "target")
            edges = materialize(
                contracted.agg(F.sum("weight").alias("weight")), "edges"
            )
            nodes = labels.groupBy(F.col("label").alias("node")).agg(
                F.sum("volume").alias("volume")
            )


def _with_self_loops_and_volumes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add zero-weight self-loops and target volumes, so each node also receives its own community and volume."""
    self_loops = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0).alias("weight"),
    )
    return edges.unionByName(self_loops).join(
        nodes.withColumnRenamed("node", "target"), "target"
    )


def _optimize_level(
    graph: PartitionedEdges, nodes: DataFrame, total_volume: int
) -> tuple[DataFrame, float]:
    """Return the best labels found in one level and their modularity gain over singleton communities."""
    labels = nodes.withColumn("label", F.col("node"))
    states = []
    modularities = []
    for pass_index in itertools.count():
        states.append(
            materialize(
                _move_nodes(
                    graph, labels, total_volume, towards_larger=pass_index % 2 == 0
                ),
                "communities",
            )
        )
        modularities.append(round(states[-1].agg(F.sum("share")).first()[0] or 0, 10))
        # Simultaneous moves can reduce modularity, so the latest labels are not necessarily the best.
        if (
            pass_index >= 2
            and max(modularities) - max(modularities[:-2]) < MIN_PASS_GAIN
        ):
            best = states.pop(modularities.index(max(modularities)))
            delete_materialized(*states)
            return best, max(modularities) - modularities[0]
        labels = states[-1].withColumn("label", F.col("next_label"))


def _move_nodes(
    graph: PartitionedEdges, labels: DataFrame, total_volume: int, towards_larger: bool
) -> DataFrame:
    """Return each node's current ``label``, current modularity contribution (``share``) and ``next_label``.

    All nodes move simultaneously, but in one direction only, so that neighbours do not keep swapping communities.
    """
    community_volumes = labels.groupBy("label").agg(F.sum("volume").alias("size"))
    candidates = (
        graph.send(
            join_on_keys(labels.select("node", "label"), community_volumes, ["label"])
        )
        .groupBy("node", "volume", "label", "size")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.col("source") == F.col("node")).alias("is_own"),
        )
    )
    # Break ties by hash. If they were broken by name, all nodes of a chain would move the same way and never merge.
    community = F.struct("size", F.xxhash64("label"), "label").alias("community")
    volume_without_node = F.col("size") - F.when(
        F.col("is_own"), F.col("volume")
    ).otherwise(0)
    gain = F.col("weight") - F.col("volume") / total_volume * volume_without_node
    best = F.max(F.struct(gain, "is_own", community))["community"]
    current = F.max(F.when(F.col("is_own"), community))
    should_move = best > current if towards_larger else best < current
    return candidates.groupBy("node", "volume").agg(
        current["label"].alias("label"),
        (F.max(F.when(F.col("is_own"), gain)) / total_volume).alias("share"),
        F.when(should_move, best).otherwise(current)["label"].alias("next_label"),
    )
