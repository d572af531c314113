"""Incrementally load bronze, the cleaned games and silver from inputs that may arrive out of order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rookery import schemas
from rookery.functions.times import clock
from rookery.operators.archives import (
    decode_responses,
    failed_responses,
    filter_fetched_games,
)
from rookery.operators.bronze import describe_documents
from rookery.operators.cleaning import (
    parse_and_validate_documents,
    rejected_documents,
    select_valid_games,
    with_default_keys,
)
from rookery.operators.keyed import get_latest_per_key
from rookery.operators.silver import broken_rules, conform
from rookery.plans.ingest import merge_games
from rookery.plans.warehouse import Warehouse
from rookery.schemas import LONG, TEXT
from rookery.sources.scratch import delete_materialized
from rookery.sources.tables import Table
from rookery.streaming.base import MergingJob, StreamJob
from rookery.threads import run_concurrently


class BronzeStream(MergingJob):
    """Merge archive responses into bronze and route failed responses to ``failures``.

    Each document tracks the source version of every field, so a late response can
    add fields but never overwrites newer ones.
    """

    name = "bronze"
    feeds = (schemas.RESPONSES_SCHEMA,)

    def __init__(self, warehouse: Warehouse, run_time: datetime | None = None):
        super().__init__(warehouse, run_time)
        self.bronze = warehouse.bronze
        self.failures = Table(
            self.spark, f"{self.folder}/failed_responses", key=["fetch_id"]
        )

    def result(self) -> DataFrame:
        return describe_documents(self.bronze.read())

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return decode_responses(stream)

    def _merge(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: merge_games(self.bronze, filter_fetched_games(micro_batch)),
            lambda: self.failures.upsert(failed_responses(micro_batch)),
        )


class CleaningStream(StreamJob):
    """Parse bronze documents into clean games and quarantine the invalid ones.

    The two outputs are partitions of one file sink, so each document is parsed once and lands in exactly
    one of them.
    """

    name = "cleaning"
    feeds = (schemas.BRONZE_SCHEMA,)

    _JUDGED = schemas.build_schema(
        schemas.CLEAN_SCHEMA, doc_id=LONG, payload=TEXT, error=TEXT, sink=TEXT
    )
    _SHOWN = (
        "white_username",
        "black_username",
        "end_time",
        "rating_diff",
        "outcome",
        "duration_minutes",
    )

    def clean_games(self) -> DataFrame:
        """Return the valid games written so far."""
        return select_valid_games(self._judged().filter(F.col("sink") == "clean"))

    def quarantine(self) -> DataFrame:
        """Return the documents rejected so far, with their full payloads and errors."""
        return rejected_documents(self._judged().filter(F.col("sink") == "quarantine"))

    def result(self) -> DataFrame:
        rejected = self.quarantine().select(
            "doc_id", F.lit("quarantine").alias("sink"), "error"
        )
        valid = self.clean_games().select(
            "doc_id", F.lit("clean").alias("sink"), *self._SHOWN
        )
        return rejected.unionByName(valid, allowMissingColumns=True)

    def _judged(self) -> DataFrame:
        return self.spark.read.schema(self._JUDGED).parquet(f"{self.folder}/documents")

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        sink = F.when(F.isnull("error"), "clean").otherwise("quarantine")
        validated = with_default_keys(
            parse_and_validate_documents(*streams, self.run_time), F.isnull("error")
        ).withColumn("sink", sink)
        return (
            validated.writeStream.format("parquet")
            .partitionBy("sink")
            .option("path", f"{self.folder}/documents")
        )


class SilverStream(MergingJob):
    """Upsert staged games into silver; rows that violate a constraint are routed individually to ``quarantine``.

    Each row is stored with its ``batch_id``, so a late-arriving older version does not overwrite it.
    """

    name = "silver"
    feeds = (schemas.STAGED_SCHEMA,)

    _PRECEDENCE = ("batch_id", "url")
    _batches: Observation

    def __init__(self, warehouse: Warehouse, run_time: datetime | None = None):
        super().__init__(warehouse, run_time)
        self.silver = warehouse.silver
        self.quarantine = Table(
            self.spark, f"{self.folder}/quarantine", key=self._PRECEDENCE
        )

    def result(self) -> DataFrame:
        return self.silver.read_stored()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("broken_rules", broken_rules())

    def _on_delivery(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        # Observe the oldest ``batch_id`` of the valid rows while materializing the micro-batch. Null counts as oldest.
        no_null_batch_ids = (
            F.count_if(_passes_constraints() & F.isnull("batch_id")) == 0
        )
        min_batch_id = F.when(
            no_null_batch_ids, F.min(F.when(_passes_constraints(), F.col("batch_id")))
        )
        self._batches = Observation()
        super()._on_delivery(
            micro_batch.observe(self._batches, min_batch_id.alias("oldest")),
            micro_batch_id,
        )

    def _merge(self, micro_batch: DataFrame, micro_batch_id: int) -> None:
        is_valid = _passes_constraints()
        run_concurrently(
            self.spark,
            lambda: self._load(
                conform(micro_batch.filter(is_valid)), self._batches.get["oldest"]
            ),
            lambda: self.quarantine.upsert(micro_batch.filter(~is_valid).distinct()),
        )

    def _load(self, valid_games: DataFrame, min_batch_id: int | None) -> None:
        matched = self.silver.lookup(valid_games.select("game_id").distinct())
        # Stored rows older than every incoming row are always replaced; predicate pushdown skips files with only such rows.
        candidates = (
            matched.rows
            if min_batch_id is None
            else matched.rows.filter(F.col("batch_id") >= min_batch_id)
        )
        # Ties favor the stored row, so replaying a micro-batch changes nothing, including ``updated_at``.
        incoming = valid_games.withColumns(
            {"updated_at": clock(self.run_time), "is_stored": F.lit(False)}
        )
        versions = candidates.withColumn("is_stored", F.lit(True)).unionByName(
            incoming.drop("broken_rules")
        )
        self.silver.swap(
            matched,
            get_latest_per_key(versions, ["game_id"], [*self._PRECEDENCE, "is_stored"]),
        )
        delete_materialized(matched.keys)


def _passes_constraints() -> Column:
    return F.size("broken_rules") == 0
