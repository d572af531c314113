"""Base classes and helpers for streaming jobs: file sources, checkpointing and recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import datetime
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rookery.plans.warehouse import Warehouse
from rookery.sources.scratch import delete_materialized, materialize

# A backlog is processed in micro-batches of about this size, with a checkpoint after each.
MAX_MICRO_BATCH_BYTES = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving anywhere under ``folder`` as a stream.

    By default Spark ignores files a week older than the newest; ``maxFileAge`` is raised to include them.
    """
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": MAX_MICRO_BATCH_BYTES,
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Streaming deduplication shuffles all copies of a row to one task. To limit skew, every task first
    deduplicates each of its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint in a warehouse and resumes from it on restart.

    No job sets a watermark: archives are refetched months later, and late data must never be dropped.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[StructType, ...]]

    def __init__(self, warehouse: Warehouse, run_time: datetime | None = None):
        """``run_time`` pins the job's processing time, which defaults to the time of each micro-batch."""
        self.spark = warehouse.spark
        self.run_time = run_time
        self.folder = f"{warehouse.root}/streams/{self.name}"

    def start(self, *folders: str, every: str | None = None) -> StreamingQuery:
        """Start the query with one folder per feed.

        ``every`` is a trigger interval such as ``"5 minutes"``; by default the ``availableNow`` trigger is used.
        """
        streams = (
            read_parquet_stream(self.spark, folder, schema)
            for folder, schema in zip(folders, self.feeds, strict=True)
        )
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class MergingJob(StreamJob):
    """A job that merges each micro-batch into a table.

    Spark may replay the last micro-batch after a restart, so ``_merge`` must be idempotent.
    """

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the merge."""

    @abstractmethod
    def _merge(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        """Merge one micro-batch of ``_prepare`` output into the target table."""

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self._prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_delivery)
        )

    def _on_delivery(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        # Adaptive execution is disabled in the stream's own session, and the merge needs it to handle skew.
        materialized = materialize(micro_batch, self.name, spark=self.spark)
        self._merge(materialized, micro_batch_id)
        delete_materialized(materialized)
