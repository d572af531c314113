"""Bronze to staging: validate documents and stage the valid games for loading."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.operators.cleaning import (
    parse_and_validate_documents,
    rejected_documents,
    select_valid_games,
    with_default_keys,
)
from rookery.operators.keyed import semi_join_on_keys
from rookery.operators.requests import normalize_requests, get_requested_months
from rookery.plans.warehouse import Run, Warehouse
from rookery.schemas import CLEAN_SCHEMA, PLAYER_MONTH_KEYS
from rookery.sources import inputs
from rookery.sources.scratch import (
    delete_materialized,
    materialize_with_metrics,
    use_concurrent_writers,
)
from rookery.sources.tables import Table
from rookery.threads import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class ValidationResult:
    """The result of document validation. ``judged`` is materialized scratch data that the caller must delete."""

    judged: DataFrame
    valid_count: int
    invalid_count: int

    @property
    def valid(self) -> DataFrame:
        """The cleaned games that passed validation."""
        return select_valid_games(self.judged.filter("kind != 'rejected'"))

    @property
    def by_soundness(self) -> tuple[DataFrame, DataFrame]:
        """The valid games, split into (unflagged, flagged) by the ``is_unsound`` data quality check."""
        return select_valid_games(
            self.judged.filter("kind = 'sound'")
        ), select_valid_games(self.judged.filter("kind = 'unsound'"))

    @property
    def counts(self) -> DataFrame:
        """The ``validated_count`` and ``invalid_count`` of each player-month."""
        return self.judged.groupBy(*PLAYER_MONTH_KEYS).agg(
            F.count_if(F.isnull("error")).alias("validated_count"),
            F.count("error").alias("invalid_count"),
        )

    def quarantine(self, run: Run) -> None:
        """Save the full rejected documents and their errors as the ``rejected_documents`` run record."""
        run.keep(
            "rejected_documents",
            rejected_documents(self.judged.filter("kind = 'rejected'")),
        )


def read_bronze_months(warehouse: Warehouse, player_months: DataFrame) -> DataFrame:
    """Read the bronze documents for the given player-months, pruning the partitions of other months."""
    return _read_player_months(warehouse.bronze, player_months)


def read_staged_games(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Read the staged games for the requested player-months only. Other staged games may be older than silver's."""
    return _read_player_months(
        warehouse.staging, get_requested_months(normalize_requests(requests))
    )


def validate_documents(
    run: Run, documents: DataFrame, is_unsound: Column | bool = False
) -> ValidationResult:
    """Validate each document once, as of the run time, and count the valid and invalid documents.

    Invalid documents and valid games matching ``is_unsound`` are each written to separate files, so
    they can be read without scanning the rest.
    """
    kind = (
        F.when(F.isnotnull("error"), "rejected")
        .when(F.lit(is_unsound), "unsound")
        .otherwise("sound")
    )
    with use_concurrent_writers(run.spark):
        validated, counts = materialize_with_metrics(
            with_default_keys(
                parse_and_validate_documents(documents, run.time), F.isnull("error")
            ).withColumn("kind", kind),
            "documents",
            split_by=["kind"],
            valid_count=F.count_if(F.col("error").isNull()),
            invalid_count=F.count("error"),
        )
    log.info("%(valid_count)d valid and %(invalid_count)d invalid documents", counts)
    return ValidationResult(validated, **counts)


def stage_games(
    warehouse: Warehouse, run: Run, documents: DataFrame
) -> ValidationResult:
    """Validate ``documents`` and overwrite the staged rows of each player-month that has valid games.

    Saves the ``rejected_documents`` and ``validation_counts`` run records.
    """
    validation = validate_documents(run, documents)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.upsert(validation.valid),
        lambda: validation.quarantine(run),
        lambda: run.keep("validation_counts", validation.counts),
    )
    return validation


def restage_requested_months(
    warehouse: Warehouse, run: Run, requests: DataFrame
) -> DataFrame:
    """Restage the requested player-months and report what is available to load.

    Returns one row per requested or staged player-month. Its ``state`` is ``written`` if this
    run staged it, ``kept`` if earlier rows remain and ``file_not_found`` if nothing is staged.
    """
    player_months = get_requested_months(normalize_requests(requests))
    written_games = stage_games(
        warehouse, run, read_bronze_months(warehouse, player_months)
    ).valid
    combined = (
        warehouse.staging.read()
        .select(*PLAYER_MONTH_KEYS, "end_time", F.lit(True).alias("staged"))
        .unionByName(
            written_games.select(*PLAYER_MONTH_KEYS, F.lit(True).alias("written")),
            allowMissingColumns=True,
        )
        .unionByName(player_months, allowMissingColumns=True)
    )
    state = (
        F.when(F.bool_or("written"), "written")
        .when(F.bool_or("staged"), "kept")
        .otherwise("file_not_found")
    )
    return combined.groupBy(*PLAYER_MONTH_KEYS).agg(
        state.alias("state"),
        F.count("staged").alias("games"),
        F.max("end_time").alias("last_end_time"),
    )


def _read_player_months(table: Table, player_months: DataFrame) -> DataFrame:
    return semi_join_on_keys(
        table.read(table.parts_of(player_months)), player_months, PLAYER_MONTH_KEYS
    )


def query_clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stage every bronze document, and return the staged games."""
    warehouse = Warehouse.in_scratch(spark)
    documents = inputs.spread(inputs.raw_games(spark, data_dir))
    delete_materialized(
        stage_games(warehouse, warehouse.run(defaults.RUN_TIME), documents).judged
    )
    return warehouse.staging.read().select("doc_id", *CLEAN_SCHEMA.names)


def query_game_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze documents that fail validation, and list each with its first error."""
    run = Warehouse.in_scratch(spark).run(defaults.RUN_TIME)
    validated = parse_and_validate_documents(
        inputs.spread(inputs.raw_games(spark, data_dir)), run.time
    )
    return run.keep("rejected_documents", rejected_documents(validated)).select(
        "doc_id", "game_id", "error"
    )
