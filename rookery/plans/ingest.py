"""Ingest archive responses into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.operators.archives import (
    decode_responses,
    failed_responses,
    filter_fetched_games,
)
from rookery.operators.bronze import (
    describe_documents,
    drop_superseded,
    merge_versions,
    union_versions,
)
from rookery.operators.keyed import semi_join_on_keys, anti_join_on_keys
from rookery.plans.warehouse import Run, Warehouse
from rookery.schemas import PLAYER_MONTH_KEYS
from rookery.sources import inputs
from rookery.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
    use_concurrent_writers,
)
from rookery.sources.tables import Table
from rookery.threads import run_concurrently

# If a URL has more versions than this in one run, superseded versions are dropped before the rest are collected.
MAX_COLLECTED_VERSIONS = 100


def ingest_bronze(warehouse: Warehouse, run: Run, responses: DataFrame) -> None:
    """Merge the games in ``responses`` into bronze. The merge is idempotent.

    Saves two run records: ``failed_responses``, with the failure reasons, and ``ingested``, with the
    game count for each player-month that had a successful response.
    """
    flagged = decode_responses(responses).withColumn("is_failed", F.isnotnull("error"))
    with use_concurrent_writers(warehouse.spark):
        decoded = materialize(flagged, "responses", split_by=["is_failed"])
    successful = decoded.filter("NOT is_failed")
    failed = decoded.filter("is_failed")
    run_concurrently(
        warehouse.spark,
        lambda: merge_games(warehouse.bronze, filter_fetched_games(successful)),
        lambda: run.keep("failed_responses", failed_responses(failed)),
        lambda: run.keep("ingested", _count_ingested_games(successful)),
    )
    delete_materialized(decoded)


def merge_games(
    bronze: Table, games: DataFrame, max_versions: int = MAX_COLLECTED_VERSIONS
) -> None:
    """Upsert fetched games into bronze by URL, without parsing unaffected documents."""
    url_occurrences = games.select("url", F.lit(True).alias("is_fetched"))
    is_initial_load = bronze.initial is not None and not bronze.snapshot().version
    if is_initial_load:
        # Documents imported from another store may have duplicate URLs, which must also be merged.
        url_occurrences = url_occurrences.union(
            bronze.read().select("url", F.lit(False))
        )
    is_skewed = F.col("versions") > max_versions
    url_counts, metrics = materialize_with_metrics(
        url_occurrences.groupBy("url")
        .agg(F.count("*").alias("versions"), F.count_if("is_fetched").alias("fetches"))
        .filter("fetches > 0 OR versions > 1"),
        "urls",
        crowded=F.count_if(is_skewed),
    )
    # On the initial load, the counts already identify which URLs exist in bronze.
    lookup_keys = (
        materialize(url_counts.filter("versions > fetches").select("url"), "keys")
        if is_initial_load
        else url_counts
    )
    existing = bronze.lookup(lookup_keys, match_keys=not is_initial_load)
    versions = union_versions(existing.rows, games)
    if metrics["crowded"]:
        skewed_urls = materialize(url_counts.filter(is_skewed), "crowded-urls")
        pruned_versions = drop_superseded(
            semi_join_on_keys(versions, skewed_urls, ["url"])
        )
        versions = anti_join_on_keys(versions, skewed_urls, ["url"]).unionByName(
            pruned_versions
        )
    bronze.swap(existing, merge_versions(versions))
    delete_materialized(url_counts, existing.keys)


def _count_ingested_games(decoded: DataFrame) -> DataFrame:
    successful = decoded.filter(F.col("error").isNull())
    games_per_response = successful.groupBy(*PLAYER_MONTH_KEYS, "fetch_id").agg(
        F.zeroifnull(F.max("position") + 1).alias("games")
    )
    return games_per_response.groupBy(*PLAYER_MONTH_KEYS).agg(
        F.sum("games").alias("inserted_count")
    )


def query_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all saved responses into the stored documents and describe the resulting bronze table."""
    warehouse = Warehouse.in_scratch(spark, raw_games=inputs.raw_games(spark, data_dir))
    responses = inputs.spread(inputs.archive_responses(spark, data_dir))
    ingest_bronze(warehouse, warehouse.run(defaults.RUN_TIME), responses)
    return describe_documents(warehouse.bronze.read())
