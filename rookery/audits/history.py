"""Per-URL change history that bronze upserts overwrite: field corrections and ownership changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.json_values import VARIANT_MAP_TYPE, canonicalise_json
from rookery.operators.archives import (
    decode_responses,
    filter_fetched_games,
    extract_game_occurrences,
)
from rookery.operators.bronze import fetched_version, stored_version, union_versions
from rookery.operators.keyed import join_on_keys
from rookery.operators.ordered import OrderedRows
from rookery.operators.projection import with_object
from rookery.sources import inputs
from rookery.sources.scratch import delete_materialized, materialize, new_scratch_path
from rookery.sources.tables import Table

_DIGEST_BYTES = 32


def detect_refetch_changes(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the top-level fields ``added`` or ``changed`` by each refetch of a known game.

    Each field is compared, as a JSON value, with the most recent prior version that contains it. Payloads
    are only parsed into fields for URLs with multiple versions.
    """
    games = materialize(filter_fetched_games(decode_responses(responses)), "games")
    versions = union_versions(documents, games).filter(F.isnotnull("url"))
    refetched_urls = materialize(
        versions.groupBy("url")
        .agg(F.min("version").alias("first"), F.max("version").alias("last"))
        .filter((F.col("first") != F.col("last")) & F.isnotnull("last.fetched_at"))
        .drop("last"),
        "refetched",
    )
    # Compare long values (mainly PGN text) by digest to reduce shuffle size.
    content = F.when(
        F.octet_length("text") < _DIGEST_BYTES, F.col("text").cast("binary")
    ).otherwise(F.unhex(F.sha2("text", 8 * _DIGEST_BYTES)))
    is_refetch = (F.col("version") != F.col("first")) & F.isnotnull(
        "version.fetched_at"
    )
    field_values = materialize(
        with_object(
            join_on_keys(versions, refetched_urls, ["url"]),
            "fields",
            F.col("payload"),
            VARIANT_MAP_TYPE,
        )
        .select(
            "url",
            "version",
            is_refetch.alias("is_refetch"),
            F.explode("fields").alias("field", "value"),
        )
        .withColumn("text", F.to_json("value"))
        .withColumn("text", canonicalise_json(F.col("text")))
        .select("url", "field", "version", "is_refetch", content.alias("content"))
        .withColumn("copy", F.monotonically_increasing_id()),
        "values",
    )
    delete_materialized(games, refetched_urls)

    # Duplicate responses sort consecutively and have equal values, so only the first can register a change.
    previous_content = F.col("earlier.content")
    return (
        OrderedRows.of(field_values, ["url", "field"], ["version", "copy"])
        .with_preceding(maxima={"earlier": F.struct("version", "content")})
        .rows.filter(
            F.col("is_refetch") & ~F.col("content").eqNullSafe(previous_content)
        )
        .select(
            F.col("version.id").alias("fetch_id"),
            "version.position",
            "field",
            "url",
            F.when(previous_content.isNull(), "added")
            .otherwise("changed")
            .alias("change"),
        )
    )


def ownership_history(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of which player's archive owned each game.

    A game appears in both players' archives, but bronze only records the one it was last fetched from.
    """
    columns = ["url", "source_username", "extraction_timestamp"]
    stored = documents.select(*columns, stored_version().alias("version"))
    fetched = extract_game_occurrences(responses).select(
        *columns, fetched_version().alias("version")
    )
    occurrences = materialize(
        stored.unionByName(fetched).filter(F.isnotnull("url")), "sightings"
    )

    is_same_owner = F.isnotnull("previous") & F.col(
        "previous.source_username"
    ).eqNullSafe(F.col("source_username"))
    owner_change_flag = (~is_same_owner).cast("int")
    with_interval_ids = (
        OrderedRows.of(occurrences, ["url"], ["version"])
        .with_preceding(maxima={"previous": F.struct("version", "source_username")})
        .with_preceding(sums={"earlier_spells": owner_change_flag})
        .rows.withColumns(
            {
                "opens": ~is_same_owner,
                "own_spell": F.col("earlier_spells") + owner_change_flag,
            }
        )
    )
    # A row that starts an ownership interval is also assigned to the previous interval to supply its valid_to.
    interval_ids = F.sequence(F.greatest("earlier_spells", F.lit(1)), "own_spell").cast(
        "array<int>"
    )
    is_in_interval = F.col("spell") == F.col("own_spell")
    seen_at = F.col("extraction_timestamp")
    return (
        with_interval_ids.withColumn("spell", F.explode(interval_ids))
        .groupBy("url", "spell")
        .agg(
            F.max(F.when(is_in_interval, F.col("source_username"))).alias(
                "source_username"
            ),
            F.max(F.when(is_in_interval & F.col("opens"), seen_at)).alias("valid_from"),
            F.max(F.when(~is_in_interval, seen_at)).alias("valid_to"),
            F.count_if(is_in_interval).alias("sightings"),
        )
    )


def query_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of known games that were added or changed by the stored responses."""
    responses = inputs.spread(inputs.archive_responses(spark, data_dir))
    return detect_refetch_changes(inputs.raw_games(spark, data_dir), responses)


def query_ownership_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the game ownership history table and return its contents."""
    responses = inputs.spread(inputs.archive_responses(spark, data_dir))
    history_table = Table(
        spark, output_dir or new_scratch_path(spark, "ownership-history")
    )
    history_table.replace(
        ownership_history(inputs.raw_games(spark, data_dir), responses)
    )
    return history_table.read()
