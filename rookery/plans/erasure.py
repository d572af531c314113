"""Erase closed accounts and their games from all layers."""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.exact import cast_decimals_to_double
from rookery.functions.json_values import (
    allow_duplicate_keys,
    let,
    parse_object,
    string_value,
)
from rookery.operators.gold import player_totals, stats_from_totals
from rookery.operators.keyed import semi_join_on_keys
from rookery.plans.loading import expose_layers
from rookery.plans.statistics import stamped
from rookery.plans.warehouse import Run, Warehouse
from rookery.schemas import PLAYER_MONTH_KEYS
from rookery.sources import catalog, inputs
from rookery.sources.scratch import delete_materialized, materialize
from rookery.sources.tables import Table
from rookery.threads import run_concurrently

_USERNAMES_SCHEMA = (
    "struct<white: struct<username: variant>, black: struct<username: variant>>"
)


def erase_players(warehouse: Warehouse, run: Run, players: Sequence[str]) -> DataFrame:
    """Delete every game played or fetched by any of ``players``, and recompute their opponents' gold rows.

    Username matching ignores case and surrounding spaces. Saves and returns the ``erasures`` run record, with
    the removed and remaining game counts for each affected ``layer`` and ``row_key``. Erasure is idempotent.

    Only files containing erased rows are rewritten. No job deletes stored files, so erasure from a persisted
    warehouse is complete only after ``obsolete_files(kept_versions=1)`` are deleted. Saved responses and
    the records of earlier runs are not layers and are left unchanged.
    """
    allow_duplicate_keys(warehouse.spark)
    usernames = [player.strip(" ").lower() for player in players]

    def matches_any_player(*columns: Column | str) -> Column:
        return reduce(
            operator.or_,
            (F.lower(F.trim(column)).isin(usernames) for column in columns),
        ).eqNullSafe(True)

    def has_matching_player(document: Column) -> Column:
        return matches_any_player(
            *(
                string_value(document[colour]["username"])
                for colour in ("white", "black")
            )
        )

    game_filter = matches_any_player(
        "white_username", "black_username", "source_username"
    )
    document_filter = matches_any_player("source_username") | let(
        parse_object(F.col("payload"), _USERNAMES_SCHEMA), has_matching_player
    )
    batch_key = F.coalesce(
        F.col("batch_id").cast("string"), F.concat_ws("/", *PLAYER_MONTH_KEYS)
    )

    # Update gold first: if the job is interrupted, silver still identifies whose statistics need recomputing.
    gold_report = _apply_erasure_to_gold(
        warehouse, run, game_filter, matches_any_player("username")
    )
    layer_reports = run_concurrently(
        warehouse.spark,
        partial(
            _erase_from_layer,
            "bronze",
            warehouse.bronze,
            document_filter,
            F.col("doc_id").cast("string"),
        ),
        partial(
            _erase_from_layer, "staging", warehouse.staging, game_filter, batch_key
        ),
        partial(
            _erase_from_layer, "silver", warehouse.silver, game_filter, F.col("game_id")
        ),
    )
    if catalog.is_published(warehouse.silver):
        expose_layers(warehouse)
    return run.keep(
        "erasures",
        reduce(DataFrame.union, layer_reports).unionByName(
            gold_report, allowMissingColumns=True
        ),
    )


def _erase_from_layer(
    layer: str, table: Table, is_erased: Column, row_key: Column
) -> DataFrame:
    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(row_key.alias("row_key")).agg(F.count("*").alias(count_col))

    removed_counts = materialize(
        count_by_key(table.read_stored().filter(is_erased), "games_removed"), "erased"
    )
    table.delete(is_erased)
    return _build_erasure_report(
        layer, removed_counts, count_by_key(table.read_stored(), "games_left")
    )


def _apply_erasure_to_gold(
    warehouse: Warehouse, run: Run, is_erased: Column, is_closed_account: Column
) -> DataFrame:
    games = warehouse.silver.read()
    gold = warehouse.gold
    removed_counts = materialize(
        player_totals(games.filter(is_erased)).select("username", "total_games"),
        "erased",
    )
    remaining_totals = player_totals(games.filter(~is_erased))
    if not gold.snapshot().version:
        gold.replace(stamped(stats_from_totals(remaining_totals), run.time))
    elif not removed_counts.isEmpty():
        existing = gold.lookup(removed_counts)
        gold.swap(
            existing,
            stamped(
                stats_from_totals(
                    semi_join_on_keys(remaining_totals, removed_counts, ["username"])
                ),
                run.time,
            ),
        )
        delete_materialized(existing.keys)
    for table in (gold, warehouse.player_totals):
        table.delete(is_closed_account)
    remaining_stats = gold.read().selectExpr(
        "username AS row_key", "total_games AS games_left", "avg_rating", "win_rate"
    )
    return _build_erasure_report(
        "gold", removed_counts.toDF("row_key", "games_removed"), remaining_stats
    )


def _build_erasure_report(
    layer: str, removed_counts: DataFrame, remaining_stats: DataFrame
) -> DataFrame:
    return (
        removed_counts.join(remaining_stats, "row_key", "left")
        .fillna({"games_left": 0})
        .select(F.lit(layer).alias("layer"), "*")
    )


def query_erase_players(
    spark: SparkSession,
    data_dir: str,
    players: Sequence[str] = defaults.CLOSED_ACCOUNTS,
) -> DataFrame:
    """Write the layers without the closed accounts and their games, and return the erasure report."""
    warehouse = Warehouse.in_scratch(
        spark,
        raw_games=inputs.raw_games(spark, data_dir),
        staged_games=inputs.staged_games(spark, data_dir),
        silver_games=inputs.silver_games(spark, data_dir),
    )
    return cast_decimals_to_double(
        erase_players(warehouse, warehouse.run(defaults.RUN_TIME), players)
    )
