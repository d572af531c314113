"""Reprocess quarantined documents with a later run time or relaxed validation rules."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.exact import cast_decimals_to_double
from rookery.operators.cleaning import (
    parse_and_validate_documents,
    rejected_documents,
    select_valid_games,
)
from rookery.operators.silver import PLAYER_MONTH_BATCH
from rookery.operators.skew import salted_join
from rookery.plans.loading import check_batches, store_accepted
from rookery.plans.warehouse import Run, Warehouse
from rookery.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from rookery.sources import inputs
from rookery.sources.scratch import delete_materialized, materialize
from rookery.sources.tables import Table

# Error code for a valid document that stays in quarantine because the silver load refused its batch.
REFUSED_BATCH = "refused_batch"


def reprocess_rejects(
    warehouse: Warehouse, run: Run, quarantine: Table, waived: Collection[str] = ()
) -> DataFrame:
    """Revalidate the documents in ``quarantine`` as of the run time and load the valid ones by player-month.

    A field that violates a ``waived`` rule is treated as missing. Loaded documents leave quarantine after silver
    is written; the rest remain with their current ``error``. Bronze is not modified. Saves and returns the
    ``readmissions`` run record, in which each document's ``state`` is ``rejected``, ``refused`` or ``loaded``.
    """
    quarantined = quarantine.read()
    first_error = F.col(
        "first_error" if "first_error" in quarantined.columns else "error"
    )
    quarantined = quarantined.select(
        *BRONZE_SCHEMA.names, first_error.alias("first_error")
    )
    validated = materialize(
        parse_and_validate_documents(quarantined, run.time, waived), "documents"
    )
    accepted = check_batches(run, select_valid_games(validated), PLAYER_MONTH_BATCH)
    if not accepted.isEmpty():
        store_accepted(warehouse, run, accepted, PLAYER_MONTH_BATCH)

    state = (
        F.when(F.isnotnull("error"), "rejected")
        .when(F.isnull("game_id"), "refused")
        .otherwise("loaded")
    )
    results = validated.drop("game_id").join(
        accepted.select("doc_id", "game_id"), "doc_id", "left"
    )
    results = run.keep(
        "readmissions",
        results.select(
            "doc_id", "first_error", "error", state.alias("state"), "game_id"
        ),
    )
    remaining_rejects = (
        results.filter("state != 'loaded'")
        .select("doc_id", "error")
        .fillna(REFUSED_BATCH)
    )
    quarantine.replace(quarantined.join(remaining_rejects, "doc_id"))
    delete_materialized(validated)
    return results


def query_readmit_rejects(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.REPROCESS_TIME,
    waived: Collection[str] = defaults.WAIVED_RULES,
) -> DataFrame:
    """Quarantine and reprocess the invalid documents, returning each result with its silver row if loaded."""
    warehouse = Warehouse.in_scratch(
        spark, silver_games=inputs.silver_games(spark, data_dir)
    )
    quarantine = warehouse.run(defaults.RUN_TIME).table("rejected_documents")
    documents = inputs.spread(inputs.raw_games(spark, data_dir))
    quarantine.replace(
        rejected_documents(parse_and_validate_documents(documents, defaults.RUN_TIME))
    )
    results = reprocess_rejects(warehouse, warehouse.run(run_time), quarantine, waived)
    results_with_games = salted_join(
        results, warehouse.silver.read(), ["game_id"], ["doc_id"], "left"
    )
    return cast_decimals_to_double(
        results_with_games.select(*results.columns[:-1], *SILVER_SCHEMA.names)
    )
