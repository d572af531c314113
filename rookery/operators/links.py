"""Directed edges, partitioned and cached for iterative message passing."""

import math
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.sources.scratch import delete_materialized, materialize_with_metrics

# If a node's out-degree exceeds this, its edges are split into shards of about this size.
EDGES_PER_SHARD = 50_000
EDGES_PER_PARTITION = 2_000_000


class PartitionedEdges:
    """An edge list with ``source`` and ``target`` columns, partitioned once by source.

    Edges far outnumber nodes, so each ``send`` shuffles only the nodes. A hub's edges are split across
    shards, and its value is replicated to each shard. The partitioned edges are cached on top of a
    materialized copy, from which a lost executor's partitions are recomputed. Use this as a context
    manager, and materialize any results that are needed after it exits.
    """

    def __init__(self, edges: DataFrame, shard_edges: int = EDGES_PER_SHARD):
        self.edges, edge_metrics = materialize_with_metrics(
            edges, "edges", rows=F.count("*")
        )
        shard_counts = self.edges.groupBy("source").agg(
            F.ceil(F.count("*") / shard_edges).alias("shards")
        )
        self._hubs, hub_metrics = materialize_with_metrics(
            shard_counts.filter("shards > 1"), "hubs", rows=F.count("*")
        )
        self._keys = ["source", "shard"] if hub_metrics["rows"] else ["source"]

        num_partitions = max(
            math.ceil(edge_metrics["rows"] / EDGES_PER_PARTITION),
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        sharded = self._with_shard(
            self.edges, F.pmod(F.xxhash64("target"), F.col("shards"))
        )
        self._layout = (
            sharded.repartition(num_partitions, *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: Any) -> None:
        self._layout.unpersist()
        delete_materialized(self.edges, self._hubs)

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each row of ``messages`` along all outgoing edges of its ``node``.

        In the result, ``node`` is the receiver and ``source`` the sender. Edge attributes are included.
        """
        all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        senders = self._with_shard(
            messages.withColumnRenamed("node", "source"), all_shards
        )
        return (
            self._layout.join(senders, self._keys)
            .drop("shard")
            .withColumnRenamed("target", "node")
        )

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        if "shard" not in self._keys:
            return df
        return (
            df.join(self._hubs, "source", "left")
            .fillna({"shards": 1})
            .withColumn("shard", shard)
            .drop("shards")
        )
