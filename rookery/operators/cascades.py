"""Shortest paths and k-core peeling in few iterations, even on graphs with long chains.

Edge-by-edge propagation costs one Spark iteration per hop. Here neighbouring nodes are merged into
blocks of bounded size, which grow about threefold per iteration, and each iteration propagates updates
to completion within each block. Edges that can no longer affect the result are pruned along the way.
"""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.graphs import ENDPOINT_COLUMNS, symmetrize_edges, detect_hubs
from rookery.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

# Maximum number of edge endpoints in a multi-node block. A hub remains a single-node block.
BLOCK_ENDS = 200_000

_BLOCK_COLUMNS = [f"{endpoint}_block" for endpoint in ENDPOINT_COLUMNS]

AdjacencyList = dict[str, list[str]]


def find_shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes`` with its shortest ``distance``.

    ``via`` is the predecessor on a shortest path; ties go to the smallest node. A later iteration may improve
    a path found within a block, so a node is finalized only when no closer node has an update to propagate.
    """
    graph = _BlockPartitionedGraph(edges)
    finalized = []
    frontier = start_nodes.select(
        "node", F.lit(0).alias("distance"), F.lit(None).cast("string").alias("via")
    )
    tentative, min_distance = frontier, 0
    while min_distance is not None:
        finalized.append(tentative.filter(F.col("distance") <= min_distance))
        graph.advance(finalized[-1], ["target"])
        candidate = F.struct(
            (F.col("distance") + 1).alias("distance"), F.col("source").alias("via")
        )
        incoming = (
            graph.leaving(frontier)
            .groupBy("target_block", "target")
            .agg(F.min(candidate).alias("offer"))
        )
        by_block = incoming.groupBy("target_block").agg(
            F.collect_list(F.struct("offer.*", "target")).alias("starts")
        )
        block_paths = graph.inside_blocks(
            by_block,
            _find_block_shortest_paths,
            "node: string, distance: int, via: string",
        )

        paths = tentative.filter(F.col("distance") > min_distance).withColumn(
            "before", F.col("distance")
        )
        paths = paths.unionByName(block_paths, allowMissingColumns=True)
        is_improved = ~F.min("distance").eqNullSafe(F.min("before"))
        best = paths.groupBy("node").agg(
            F.min(F.struct("distance", "via")).alias("best"),
            is_improved.alias("is_fresh"),
        )
        min_frontier_distance = F.min(F.when(F.col("is_fresh"), F.col("best.distance")))
        best, metrics = materialize_with_metrics(
            best, "paths", nearest=min_frontier_distance
        )
        tentative, frontier = (
            df.select("node", "best.*") for df in (best, best.filter("is_fresh"))
        )
        min_distance = metrics["nearest"]
    delete_materialized(graph.edges)
    return reduce(DataFrame.union, finalized, tentative)


def compute_k_core_degrees(edges: DataFrame, k: int) -> DataFrame:
    """Return the ``degree`` and ``core_degree`` (neighbours in the k-core) of each ``node`` in a symmetric graph.

    The k-core is the subgraph that remains after repeatedly removing all nodes with fewer than ``k``
    neighbours.
    """
    graph = _BlockPartitionedGraph(edges)
    while True:
        nodes = graph.edges.groupBy("target_block", "target").agg(
            (F.count("*") - k).alias("spare")
        )
        block_inputs = F.collect_list(F.struct("target", "spare")).alias("starts")
        by_block = (
            nodes.groupBy("target_block")
            .agg(block_inputs, F.min("spare").alias("spare"))
            .filter("spare < 0")
        )
        peeled = graph.inside_blocks(by_block, _peel_block, "node: string")
        peeled, metrics = materialize_with_metrics(peeled, "peeled", nodes=F.count("*"))
        if not metrics["nodes"]:
            break
        graph.advance(peeled, ENDPOINT_COLUMNS)
        delete_materialized(peeled)
    core = graph.edges.select("target", F.lit(True).alias("in_core")).distinct()
    flagged = graph.hubs.join(
        edges, core, ["target"], ENDPOINT_COLUMNS, "left"
    ).withColumnRenamed("source", "node")
    return flagged.groupBy("node").agg(
        F.count("*").alias("degree"), F.count("in_core").alias("core_degree")
    )


class _BlockPartitionedGraph:
    """The active ``edges`` of a graph with the block of each endpoint. Every node starts in its own block."""

    def __init__(self, edges: DataFrame):
        block_edges = edges.select(*ENDPOINT_COLUMNS, *ENDPOINT_COLUMNS).toDF(
            *ENDPOINT_COLUMNS, *_BLOCK_COLUMNS
        )
        self.edges, metrics = materialize_with_metrics(
            block_edges, "edges", edges=F.count("*")
        )
        self.hubs = detect_hubs(self.edges, metrics["edges"])
        self._passes = itertools.count()

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of each ``node``, joined with that node's columns."""
        return self.hubs.join(
            self.edges,
            nodes.withColumnRenamed("node", "source"),
            ["source"],
            ENDPOINT_COLUMNS,
        )

    def inside_blocks(
        self,
        blocks: DataFrame,
        func: Callable[[list, AdjacencyList], Iterable],
        columns: str,
    ) -> DataFrame:
        """Apply ``func`` to the ``starts`` and internal edges of each ``target_block`` and return its output rows."""

        @F.arrow_udf(f"array<struct<{columns}>>")
        def process_blocks(inputs: pa.Array, inner_edges: pa.Array) -> pa.Array:
            results = []
            for block_inputs, block_edges in zip(inputs, inner_edges):
                targets = defaultdict(list)
                for edge in block_edges.as_py() or ():
                    targets[edge["source"]].append(edge["target"])
                results.append(
                    list(
                        func(
                            [tuple(row.values()) for row in block_inputs.as_py()],
                            targets,
                        )
                    )
                )
            return pa.array(results)

        edges_by_block = self.edges.filter("source_block = target_block").groupBy(
            "target_block"
        )
        edges_by_block = edges_by_block.agg(
            F.collect_list(F.struct(*ENDPOINT_COLUMNS)).alias("inner_edges")
        )
        results = blocks.join(edges_by_block, "target_block", "left").select(
            process_blocks("starts", "inner_edges").alias("found")
        )
        return results.select(F.inline_outer("found"))

    def advance(self, finalized: DataFrame, endpoints: Iterable[str]) -> None:
        """Prune edges with a finalized ``node`` at any of ``endpoints``, then merge neighbouring blocks."""
        edges = previous_edges = self.edges
        for endpoint in endpoints:
            edges = self.hubs.join(
                edges,
                finalized.select("node").toDF(endpoint),
                [endpoint],
                ENDPOINT_COLUMNS,
                "left_anti",
            )

        # Point each block to the lowest-hash block among itself and its neighbours, then follow the pointers.
        seed = F.lit([next(self._passes)])
        parent = F.min(
            F.least(
                *(
                    F.struct(F.xxhash64(endpoint, seed), F.col(endpoint).alias("name"))
                    for endpoint in ENDPOINT_COLUMNS
                )
            )
        )["name"]
        neighbours = symmetrize_edges(
            edges.select(*_BLOCK_COLUMNS).toDF(*ENDPOINT_COLUMNS)
        ).groupBy(F.col("source").alias("block"))
        pointers = neighbours.agg(
            parent.alias("host"), F.count("*").alias("ends")
        ).filter(F.col("ends") <= BLOCK_ENDS)
        merges = pointers = materialize(pointers, "blocks")
        for _ in range(2):
            next_hop = pointers.select("block", "host").toDF("host", "onward")
            merges = merges.join(next_hop, "host").select(
                "block", "ends", F.col("onward").alias("host")
            )
        within_limit = (
            merges.groupBy("host")
            .agg(F.sum("ends").alias("ends"))
            .filter(F.col("ends") <= BLOCK_ENDS)
        )
        merges = materialize(
            merges.join(within_limit, "host", "left_semi").select("block", "host"),
            "moves",
        )

        for block_col in _BLOCK_COLUMNS:
            edges = self.hubs.join(
                edges,
                merges.toDF(block_col, "host"),
                [block_col],
                ENDPOINT_COLUMNS,
                "left",
            )
            edges = edges.withColumn(block_col, F.coalesce("host", block_col)).drop(
                "host"
            )
        self.edges = materialize(edges, "edges")
        delete_materialized(previous_edges, pointers, merges)


def _find_block_shortest_paths(
    offers: list[tuple[int, str, str]], targets: AdjacencyList
) -> Iterable[dict]:
    """Run Dijkstra's algorithm within a block, starting from the (distance, via, node) candidates in ``offers``."""
    heapq.heapify(offers)
    visited = {}
    while offers:
        distance, predecessor, node = heapq.heappop(offers)
        if node not in visited:
            visited[node] = {"node": node, "distance": distance, "via": predecessor}
            for target in targets[node]:
                heapq.heappush(offers, (distance + 1, node, target))
    return visited.values()


def _peel_block(nodes: list[tuple[str, int]], targets: AdjacencyList) -> Iterable[dict]:
    """Yield the nodes that k-core peeling removes from a block, given (node, degree - k) pairs."""
    excess_degrees = dict(nodes)
    to_remove = [node for node, excess in nodes if excess < 0]
    while to_remove:
        node = to_remove.pop()
        yield {"node": node}
        for target in targets[node]:
            excess_degrees[target] -= 1
            if excess_degrees[target] == -1:
                to_remove.append(target)
