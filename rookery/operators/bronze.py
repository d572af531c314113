"""The bronze layer: one document per url, merged field by field from all its versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rookery.functions.json_values import (
    VARIANT_MAP_TYPE,
    allow_duplicate_keys,
    is_object,
    number_value,
    parse_object,
    quote_numbers,
    string_value,
    unquote_numbers,
)
from rookery.operators.keyed import get_latest_per_key, semi_join_on_keys
from rookery.operators.projection import with_object
from rookery.schemas import (
    BRONZE_SCHEMA,
    INT,
    LINEAGE_COLUMNS,
    LONG,
    TEXT,
    TIME,
    build_schema,
)

# Sort key for the versions of a url. A stored document has no fetch time, so it sorts before every fetch.
VERSION_SCHEMA = build_schema(fetched_at=TIME, id=LONG, position=INT)

# A document with its ``version`` and, if it was merged from several versions, all contributors in ``sources``.
# This allows further versions to be merged in any order.
_SOURCE_SCHEMA = build_schema(version=VERSION_SCHEMA, game_id=TEXT, payload=TEXT)
VERSIONED_BRONZE_SCHEMA = build_schema(
    BRONZE_SCHEMA, version=VERSION_SCHEMA, sources=ArrayType(_SOURCE_SCHEMA)
)

_DOCUMENT_SUMMARY_SCHEMA = "struct<pgn: variant, white: struct<username: variant, rating: variant>, black: struct<rating: variant>>"


def stored_version() -> Column:
    """Build the default ``VERSION_SCHEMA`` struct for an unversioned bronze document."""
    return F.struct(F.lit(None), "doc_id", F.lit(0)).cast(VERSION_SCHEMA)


def fetched_version() -> Column:
    """Build the ``VERSION_SCHEMA`` struct for a game in a response."""
    return F.struct("extraction_timestamp", "fetch_id", "position").cast(VERSION_SCHEMA)


def union_versions(documents: DataFrame, games: DataFrame) -> DataFrame:
    """Union bronze documents and fetched games into bronze rows with a ``version``.

    Every output payload is a JSON object; stored payloads that are not objects are replaced with an empty one.
    """
    # Versioned documents come from a merge and are known to be objects, so they need not be parsed.
    payload = F.when(
        F.isnotnull("version") | is_object(F.col("payload")), F.col("payload")
    ).otherwise("{}")
    stored = (
        documents.to(VERSIONED_BRONZE_SCHEMA)
        .withColumn("source", F.explode_outer("sources"))
        .withColumns(
            {
                "version": F.coalesce("source.version", "version", stored_version()),
                "game_id": F.when(F.isnull("source"), F.col("game_id")).otherwise(
                    F.col("source.game_id")
                ),
                "payload": F.coalesce("source.payload", payload),
            }
        )
    )
    schema = build_schema(BRONZE_SCHEMA, version=VERSION_SCHEMA)
    return stored.to(schema).union(
        games.withColumn("version", fetched_version()).to(schema)
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge each url's versions into one ``VERSIONED_BRONZE_SCHEMA`` row. All null urls form a single group.

    A later top-level field fully overwrites the earlier one, even with JSON null, and omitted fields are
    preserved. Lineage comes from the latest version and ``game_id`` is the latest non-null value. A new
    document gets a hash of its url as ``doc_id``, for reference only: bronze is keyed by url.

    All versions of a url are collected into one row, so pre-filter hot keys with ``drop_superseded``.
    """
    allow_duplicate_keys(versions.sparkSession)
    grouped = versions.groupBy("url").agg(
        F.max("doc_id").alias("doc_id"),
        F.sort_array(
            F.collect_list(F.struct(*_SOURCE_SCHEMA.names, *LINEAGE_COLUMNS)), asc=False
        ).alias("newest_first"),
    )
    field_sets = F.col("claims")
    sources = F.col("sources")

    def contributes_to_merge(_: Column, index: Column) -> Column:
        return (index == 0) | (
            F.size(
                F.array_except(
                    field_sets[index], F.flatten(F.slice(field_sets, 1, index))
                )
            )
            > 0
        )

    # Usually the latest version has every field of the earlier ones, so its payload is kept unchanged.
    needs_merge = F.size(sources) > 1
    return (
        grouped.withColumn(
            "claims",
            F.when(
                F.size("newest_first") > 1,
                F.transform("newest_first", _provided_fields),
            ),
        )
        .withColumn("sources", F.filter("newest_first", contributes_to_merge))
        .select(
            F.coalesce("doc_id", F.xxhash64("url")).alias("doc_id"),
            "url",
            F.get(F.array_compact("sources.game_id"), 0).alias("game_id"),
            *(sources[0][name].alias(name) for name in (*LINEAGE_COLUMNS, "version")),
            F.when(needs_merge, _merge_json_payloads(sources["payload"]))
            .otherwise(sources[0]["payload"])
            .alias("payload"),
            F.when(
                needs_merge,
                F.transform(
                    sources, lambda source: source.dropFields(*LINEAGE_COLUMNS)
                ),
            ).alias("sources"),
        )
    )


def drop_superseded(versions: DataFrame) -> DataFrame:
    """Keep only the versions that supply a field, game id, lineage or ``doc_id`` to their url's merged document.

    Merging them gives the same result as merging all versions. They are selected by partial aggregation,
    so the work is distributed across all tasks even for a heavily skewed url.
    """
    metadata_fields = F.array(F.lit("lineage"), F.when(F.isnotnull("doc_id"), "doc_id"))
    fields = F.concat(_provided_fields(F.struct("game_id", "payload")), metadata_fields)
    # Most versions provide the same fields, so keep only the latest per field list before exploding it.
    latest_per_field = (
        versions.groupBy("url", fields.alias("claims"))
        .agg(F.max("version").alias("version"))
        .select("url", "version", F.explode_outer("claims").alias("claim"))
        .groupBy("url", "claim")
        .agg(F.max("version").alias("version"))
    )
    return get_latest_per_key(
        semi_join_on_keys(versions, latest_per_field, ["url", "version"]),
        ["url", "version"],
        ["doc_id"],
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return a flat view of bronze with each document's lineage, field names and selected raw values."""
    document = F.col("document")
    field_names = F.when(
        document.isNotNull(),
        F.array_except(
            F.json_object_keys("payload"), F.lit(["game_id", *LINEAGE_COLUMNS])
        ),
    )
    return with_object(
        documents, "document", F.col("payload"), _DOCUMENT_SUMMARY_SCHEMA
    ).select(
        "url",
        "game_id",
        *LINEAGE_COLUMNS,
        F.concat_ws(",", F.sort_array(field_names)).alias("field_names"),
        string_value(document["pgn"]).alias("pgn"),
        string_value(document["white"]["username"]).alias("white_username"),
        number_value(document["white"]["rating"]).alias("white_rating"),
        number_value(document["black"]["rating"]).alias("black_rating"),
    )


def _provided_fields(version: Column) -> Column:
    """List the fields a version provides: each top-level payload field as ``.name``, plus ``game_id`` if non-null."""
    fields = F.transform(
        F.json_object_keys(version["payload"]), lambda name: F.concat(F.lit("."), name)
    )
    return F.concat(
        fields,
        F.when(version["game_id"].isNull(), F.array()).otherwise(F.lit(["game_id"])),
    )


def _merge_json_payloads(payloads_newest_first: Column) -> Column:
    def add_missing_fields(acc: Column, payload: Column) -> Column:
        fields = parse_object(quote_numbers(payload), VARIANT_MAP_TYPE)
        return F.map_concat(
            acc, F.map_filter(fields, lambda name, _: ~F.map_contains_key(acc, name))
        )

    return unquote_numbers(
        F.to_json(
            F.aggregate(
                payloads_newest_first,
                F.create_map().cast(VARIANT_MAP_TYPE),
                add_missing_fields,
            )
        )
    )
