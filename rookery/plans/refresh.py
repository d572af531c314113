"""End-to-end refresh: requested archives to bronze, bronze to silver, silver to gold."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.exact import cast_decimals_to_double
from rookery.functions.times import timestamp_literal
from rookery.operators.archives import (
    decode_responses,
    filter_fetched_games,
    add_lineage,
)
from rookery.operators.keyed import semi_join_on_keys
from rookery.operators.requests import normalize_requests, get_requested_months
from rookery.operators.silver import PLAYER_MONTH_BATCH, broken_rules
from rookery.plans.ingest import ingest_bronze, merge_games
from rookery.plans.loading import check_batches, store_accepted
from rookery.plans.staging import (
    ValidationResult,
    read_bronze_months,
    validate_documents,
)
from rookery.plans.statistics import refresh_gold
from rookery.plans.warehouse import Run, Warehouse
from rookery.schemas import PLAYER_MONTH_KEYS, REQUESTS_SCHEMA
from rookery.sources import inputs
from rookery.sources.archive_files import as_responses, read_archive_files
from rookery.sources.scratch import delete_materialized, materialize
from rookery.sources.service import GameService, download_archives
from rookery.threads import run_concurrently

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")


def refresh_layers(
    warehouse: Warehouse,
    run: Run,
    requests: DataFrame,
    responses: DataFrame,
    until: str = "gold",
) -> None:
    """Refresh the layers for all requested player-months at once, up to and including the stage ``until``.

    Invalid requests, failed responses, rejected documents and refused batches are saved as run records
    and do not block other data. The ``summary`` record has one row per player-month.

    Calling this again with the same run resumes after its last completed stage, using only persisted
    state. All stages are idempotent, so an interrupted stage is simply rerun.
    """
    steps = {
        "bronze": lambda: _ingest_requested(warehouse, run, requests, responses),
        "silver": lambda: _load_ingested(warehouse, run),
        "gold": lambda: refresh_gold(warehouse, run),
    }
    for stage in STAGES[: STAGES.index(until) + 1]:
        if not run.is_finished(stage):
            steps[stage]()
            run.finish(stage)
            log.info("finished the %s stage of %s", stage, run.folder)


def refresh_player_month(
    warehouse: Warehouse,
    run: Run,
    responses: DataFrame,
    username: str = defaults.USERNAME,
    year: str = defaults.YEAR,
    month: str = defaults.MONTH,
) -> DataFrame:
    """Refresh all layers for one player and month and return the run's one-row summary."""
    request = _build_single_request(run, 0, username, year, month)
    refresh_layers(
        warehouse,
        run,
        request,
        responses.filter((F.col("username") == username) & (F.col("year") == year)),
    )
    return run.record("summary")


def fetch_player_month(
    warehouse: Warehouse,
    run: Run,
    service: GameService,
    username: str,
    year: str,
    month: str,
) -> DataFrame:
    """Log the request, download its archive, then run ``refresh_player_month``."""
    if not run.is_finished("request"):
        request = _build_single_request(
            run, warehouse.requests.next_id("request_id"), username, year, month
        )
        run.keep("request", warehouse.requests.append(request))
        run.finish("request")
    responses = download_with_resume(warehouse, run, run.record("request"), service)
    return refresh_player_month(warehouse, run, responses, username, year, month)


def download_with_resume(
    warehouse: Warehouse, run: Run, requests: DataFrame, service: GameService
) -> DataFrame:
    """Download and return the responses to ``requests``, reusing those from earlier attempts of this run."""
    responses = warehouse.responses
    first_id = run.remember("first_fetch_id", lambda: responses.next_id("fetch_id"))

    def download() -> int:
        download_archives(requests, service, responses, first_id)
        return responses.next_id("fetch_id") - 1

    last_id = run.remember("last_fetch_id", download)
    return responses.read().filter(F.col("fetch_id").between(first_id, last_id))


def import_archives(warehouse: Warehouse, run: Run, archive_dir: str) -> None:
    """Refresh all layers from a folder tree of saved archives, each of which counts as requested."""
    responses = materialize(
        as_responses(read_archive_files(warehouse.spark, archive_dir)), "archives"
    )
    refresh_layers(warehouse, run, requests=responses, responses=responses)
    delete_materialized(responses)


def bootstrap_layers(
    warehouse: Warehouse, run: Run, documents: DataFrame, games: DataFrame
) -> None:
    """Seed a new warehouse with bronze documents and silver games from another store, then build gold."""
    if warehouse.bronze.snapshot().version or warehouse.silver.snapshot().version:
        raise FileExistsError(f"{warehouse.root} already holds games")
    empty_games = filter_fetched_games(
        decode_responses(warehouse.responses.read().limit(0))
    )
    merge_games(replace(warehouse.bronze, initial=documents), empty_games)
    warehouse.silver.replace(games)
    refresh_gold(warehouse, run)


def _build_single_request(
    run: Run, request_id: int, username: str, year: str, month: str
) -> DataFrame:
    if not (username and year and month):
        raise ValueError("username, year and month must not be empty")
    values = [
        *map(F.lit, (request_id, username, year, month)),
        timestamp_literal(run.time),
    ]
    return (
        run.spark.range(1, numPartitions=1).select(*values).toDF(*REQUESTS_SCHEMA.names)
    )


def _ingest_requested(
    warehouse: Warehouse, run: Run, requests: DataFrame, responses: DataFrame
) -> None:
    normalized_requests = normalize_requests(requests)
    player_months = run.keep("requested", get_requested_months(normalized_requests))
    run_concurrently(
        warehouse.spark,
        lambda: ingest_bronze(
            warehouse,
            run,
            semi_join_on_keys(add_lineage(responses), player_months, PLAYER_MONTH_KEYS),
        ),
        lambda: run.keep(
            "invalid_requests", normalized_requests.filter(~F.col("valid"))
        ),
    )


def _load_ingested(warehouse: Warehouse, run: Run) -> None:
    documents = read_bronze_months(warehouse, run.record("ingested"))
    validation = validate_documents(
        run, documents, is_unsound=F.size(broken_rules()) > 0
    )
    accepted = check_batches(
        run, validation.valid, PLAYER_MONTH_BATCH, validation.by_soundness
    )
    run_concurrently(
        warehouse.spark,
        lambda: store_accepted(warehouse, run, accepted, PLAYER_MONTH_BATCH),
        lambda: validation.quarantine(run),
        lambda: run.keep("summary", _build_run_summary(run, validation)),
    )
    delete_materialized(validation.judged)


def _build_run_summary(run: Run, validation: ValidationResult) -> DataFrame:
    """Return counts and statuses for each requested player-month.

    A month with no valid games has nothing to load. Its load status is ``error``, but the run does
    not fail, because a player may simply have been inactive that month.
    """
    refused_batches = run.record("refused_batches").select(
        *PLAYER_MONTH_KEYS, "bad_rows"
    )
    combined = run.record("requested")
    for counts in (run.record("ingested"), validation.counts, refused_batches):
        combined = combined.unionByName(counts, allowMissingColumns=True)

    totals = {
        name: F.zeroifnull(F.sum(name))
        for name in ("inserted_count", "validated_count", "invalid_count")
    }
    load_status = (
        F.when(F.count("inserted_count") == 0, "not_run")
        .when(totals["validated_count"] == 0, "error")
        .when(F.count("bad_rows") > 0, "refused")
        .otherwise("success")
    )
    return combined.groupBy(
        F.col("source_username").alias("username"),
        F.col("source_period").alias("period"),
    ).agg(
        F.when(load_status.isin("not_run", "refused"), "failed")
        .otherwise("success")
        .alias("status"),
        *(total.alias(name) for name, total in totals.items()),
        load_status.alias("load_status"),
        F.when(load_status == "success", totals["validated_count"])
        .otherwise(0)
        .alias("inserted"),
    )


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.in_scratch(
        spark,
        raw_games=inputs.raw_games(spark, data_dir),
        silver_games=inputs.silver_games(spark, data_dir),
    )


def query_refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored layers for every request and return the resulting gold table."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    responses = inputs.spread(inputs.archive_responses(spark, data_dir))
    refresh_layers(
        warehouse,
        warehouse.run(defaults.RUN_TIME),
        inputs.archive_requests(spark, data_dir),
        responses,
    )
    return cast_decimals_to_double(warehouse.gold.read())


def query_refresh_player_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh January for the default player and year, and return that player-month's silver games."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    run = warehouse.run(defaults.RUN_TIME)
    summary = refresh_player_month(
        warehouse, run, inputs.archive_responses(spark, data_dir), month="1"
    ).first()
    is_refreshed = (F.col("source_username") == summary.username) & (
        F.col("source_period") == summary.period
    )
    return cast_decimals_to_double(warehouse.silver.read().filter(is_refreshed))


def query_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and load every request, and report counts and statuses per player-month."""
    warehouse = Warehouse.in_scratch(spark, raw_games=inputs.raw_games(spark, data_dir))
    run = warehouse.run(defaults.RUN_TIME)
    responses = inputs.spread(inputs.archive_responses(spark, data_dir))
    refresh_layers(
        warehouse,
        run,
        inputs.archive_requests(spark, data_dir),
        responses,
        until="silver",
    )
    return run.record("summary")
