"""Graph algorithms implemented with joins and aggregations.

Every iteration is materialized, so lineage stays short and a lost executor costs at most one iteration.
Each algorithm runs to completion, with no iteration limit.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.links import EDGES_PER_PARTITION
from rookery.operators.skew import SkewProfile
from rookery.session import settings
from rookery.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

ENDPOINT_COLUMNS = ("source", "target")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with ``source`` and ``target`` swapped."""
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    attribute_cols = [name for name in edges.columns if name not in ENDPOINT_COLUMNS]
    return edges.select(
        F.inline(F.array(F.struct(*ENDPOINT_COLUMNS), reversed_edge)), *attribute_cols
    )


def canonicalize_edge(left_col: str, right_col: str) -> list[Column]:
    """Return the smaller endpoint as ``source`` and the larger as ``target``."""
    return [
        F.least(left_col, right_col).alias("source"),
        F.greatest(left_col, right_col).alias("target"),
    ]


def detect_hubs(edges: DataFrame, most_edges: float = math.inf) -> SkewProfile:
    """Find nodes with too many edges for one task. ``most_edges`` is a known upper bound on node degree."""
    return SkewProfile.of(symmetrize_edges(edges), ["source"], most_edges)


def with_endpoint_values(
    edges: DataFrame, nodes: DataFrame, column: str, hubs: SkewProfile
) -> DataFrame:
    """Look up ``column`` by ``node`` for both endpoints, as ``source_<column>`` and ``target_<column>``."""
    for endpoint in ENDPOINT_COLUMNS:
        edges = hubs.join(
            edges,
            nodes.select("node", column).toDF(endpoint, f"{endpoint}_{column}"),
            [endpoint],
            ENDPOINT_COLUMNS,
        )
    return edges


def contract_edges(edges: DataFrame, labels: DataFrame, hubs: SkewProfile) -> DataFrame:
    """Replace each endpoint with the ``label`` of that ``node`` and drop the resulting self-loops."""
    labelled = with_endpoint_values(edges, labels, "label", hubs).drop(
        *ENDPOINT_COLUMNS
    )
    return labelled.withColumnsRenamed(
        {f"{endpoint}_label": endpoint for endpoint in ENDPOINT_COLUMNS}
    ).filter("source != target")


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Compose the ``node`` to ``label`` mappings of all contraction levels. Unmapped labels are left unchanged."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        next_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("onward")
        )
        labels = level.join(next_labels, "label", "left").select(
            "node", F.coalesce("onward", "label").alias("label")
        )
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of an undirected graph a ``label`` that identifies its connected component.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This removes
    a constant fraction of the nodes, so even a long chain takes only O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    levels = []
    for level in itertools.count():
        node_rank, neighbour_rank = (
            F.struct(F.xxhash64(endpoint, F.lit(level)), F.col(endpoint).alias("name"))
            for endpoint in ENDPOINT_COLUMNS
        )
        label = F.min(F.least(node_rank, neighbour_rank))["name"]
        if level % 2:
            # Merge all leaves of a hub at once. Odd levels only, because an isolated pair would just swap labels.
            label = F.when(F.count("*") == 1, F.min("target")).otherwise(label)
        nodes = symmetrize_edges(edges).groupBy(F.col("source").alias("node"))
        labels = nodes.agg(label.alias("label"), F.count("*").alias("edges"))
        labels, degree_metrics = materialize_with_metrics(
            labels, "labels", edges=F.max("edges")
        )
        levels.append(labels.drop("edges"))

        contracted = (
            contract_edges(
                edges, labels, detect_hubs(edges, degree_metrics["edges"] or 0)
            )
            .select(*canonicalize_edge(*ENDPOINT_COLUMNS))
            .distinct()
        )
        previous_edges = edges
        edges, edge_metrics = materialize_with_metrics(
            contracted, "edges", edges=F.count("*")
        )
        if level:
            delete_materialized(previous_edges)
        if not edge_metrics["edges"]:
            return compose_labels(levels)


def triangles(edges: DataFrame) -> DataFrame:
    """List each triangle of an undirected graph with numeric node IDs once, as ``first``, ``second`` and ``third``.

    Edges are oriented from lower to higher degree, which limits adjacency lists to sqrt(2 * edge count)
    entries and leaves those of hubs nearly empty. An edge's triangles are the intersection of its endpoints'
    adjacency lists. Each list is shuffled once to every partition that holds one of its nodes.
    """
    degrees = symmetrize_edges(edges).groupBy(F.col("source").alias("node")).count()
    degrees, degree_metrics = materialize_with_metrics(
        degrees, "degrees", total=F.sum("count"), most=F.max("count")
    )
    ranks = degrees.withColumn("rank", F.struct("count", "node"))
    ranked = with_endpoint_values(
        edges, ranks, "rank", detect_hubs(edges, degree_metrics["most"] or 0)
    )
    lower, higher = (
        func("source_rank", "target_rank")["node"] for func in (F.least, F.greatest)
    )
    adjacency = materialize(
        ranked.groupBy(lower.alias("node")).agg(F.collect_list(higher).alias("onward")),
        "neighbours",
    )

    spark = edges.sparkSession
    num_partitions = max(
        math.ceil((degree_metrics["total"] or 0) / EDGES_PER_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    build_side = adjacency.toDF("second", "from_second").withColumn(
        "part", F.expr(f"pmod(hash(second), {num_partitions})")
    )
    probe_side = (
        adjacency.filter(F.size("onward") > 1)
        .withColumn(
            "part",
            F.expr(
                f"explode(array_distinct(transform(onward, id -> pmod(hash(id), {num_partitions}))))"
            ),
        )
        .repartition(num_partitions, "part")
        .withColumn(
            "second",
            F.expr(
                f"explode(filter(onward, id -> pmod(hash(id), {num_partitions}) = part))"
            ),
        )
    )
    joined = probe_side.join(
        build_side.repartition(num_partitions, "part").hint("shuffle_hash"),
        ["part", "second"],
    )
    triangles_df = joined.select(
        "node", "second", F.explode(F.array_intersect("onward", "from_second"))
    )
    # Prevent Spark from reshuffling both sides on the full set of join keys.
    with settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        triangles_df = materialize(
            triangles_df.toDF("first", "second", "third"), "triangles"
        )
    delete_materialized(degrees, adjacency)
    return triangles_df
