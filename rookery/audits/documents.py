"""Profiling of raw documents: schema drift, data quality and fields not retained in silver."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.json_values import (
    VARIANT_MAP_TYPE,
    json_type,
    number_value,
    string_value,
)
from rookery.functions.results import is_known_username
from rookery.operators.cleaning import parse_and_validate_documents
from rookery.operators.keyed import join_on_keys
from rookery.operators.projection import with_object
from rookery.schemas import NULL_TEXT
from rookery.sources import inputs
from rookery.sources.scratch import materialize

_TERMINATION_SCHEMA = """struct<
    time_control: variant, white: struct<result: variant>, black: struct<result: variant>,
    accuracies: struct<white: variant, black: variant>>"""


def payload_schema_drift(documents: DataFrame) -> DataFrame:
    """Count documents by month, field path and JSON type, up to two levels deep.

    An added field, removed field or type change indicates schema drift in the source.
    """

    def describe_field(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), json_type(value).alias("json_type"))

    def extract_paths(parent: Column) -> Column:
        children = F.map_entries(parent["value"].try_cast(VARIANT_MAP_TYPE))
        nested = F.transform(
            children,
            lambda x: describe_field(
                F.concat_ws(".", parent["key"], x["key"]), x["value"]
            ),
        )
        return F.array_append(
            F.coalesce(nested, F.array()),
            describe_field(parent["key"], parent["value"]),
        )

    paths = F.array_distinct(
        F.flatten(F.transform(F.map_entries("document"), extract_paths))
    )
    # Append a null sentinel per document, so the null-path group holds the month's total document count.
    field_counts = materialize(
        with_object(documents, "document", F.col("payload"), VARIANT_MAP_TYPE)
        .select(
            "source_period",
            "extraction_timestamp",
            F.explode(F.array_append(paths, None)).alias("field"),
        )
        .groupBy("source_period", "field.path", "field.json_type")
        .agg(
            F.count("*").alias("documents"),
            F.min("extraction_timestamp").alias("first_seen"),
        ),
        "paths",
    )
    totals = field_counts.filter(F.isnull("path")).select(
        "source_period", F.col("documents").alias("all_documents")
    )
    share = F.col("documents") / F.col("all_documents")
    return join_on_keys(
        field_counts.filter(F.isnotnull("path")), totals, ["source_period"]
    ).select(
        "source_period",
        "path",
        "json_type",
        "documents",
        share.alias("share"),
        "first_seen",
    )


def bronze_quality_report(documents: DataFrame, run_time: datetime) -> DataFrame:
    """Return monthly counts of rejected documents and of valid ones whose placeholder values distort statistics."""
    is_rejected = F.col("error").isNotNull()
    checks = {
        "placeholder_names": ~is_known_username("white_username")
        | ~is_known_username("black_username"),
        "zero_ratings": (F.col("white_rating") == 0) | (F.col("black_rating") == 0),
        "missing_records": F.col("pgn").isin("", NULL_TEXT),
        "zero_durations": F.col("duration_minutes") == 0,
        "negative_durations": F.col("duration_minutes") < 0,
    }
    counts_by_error = (
        parse_and_validate_documents(documents, run_time)
        .groupBy("source_period", "error")
        .agg(
            F.count("*").alias("documents"),
            *(F.count_if(check).alias(name) for name, check in checks.items()),
        )
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    return counts_by_error.groupBy("source_period").agg(
        F.sum("documents").alias("documents"),
        sum_if("documents", is_rejected).alias("rejected"),
        (sum_if("documents", is_rejected) / F.sum("documents")).alias("reject_rate"),
        F.min(F.when(is_rejected, F.struct(-F.col("documents"), "error")))[
            "error"
        ].alias("top_error"),
        *(sum_if(name, ~is_rejected).alias(name) for name in checks),
    )


def endings_by_time_control(documents: DataFrame) -> DataFrame:
    """Aggregate games by time control and termination reason (the loser's result code, or the draw code).

    ``reviewed`` counts games analysed by the site, which have an accuracy score for both players.
    """
    document = F.col("document")
    white, black = (
        F.lower(string_value(document[colour]["result"]))
        for colour in ("white", "black")
    )
    accuracy = (
        number_value(document["accuracies"]["white"])
        + number_value(document["accuracies"]["black"])
    ) / 2
    terminations = (
        with_object(documents, "document", F.col("payload"), _TERMINATION_SCHEMA)
        .withColumns(
            {
                "time_control": string_value(document["time_control"]),
                "white": white,
                "black": black,
            }
        )
        .dropna(subset=["time_control", "white", "black"])
        .withColumns(
            {"ending": F.expr("if(white = 'win', black, white)"), "accuracy": accuracy}
        )
        .groupBy("time_control", "ending")
        .agg(
            F.count("*").alias("games"),
            F.count("accuracy").alias("reviewed"),
            F.avg("accuracy").alias("avg_accuracy"),
        )
    )
    share = F.col("games") / F.sum("games").over(Window.partitionBy("time_control"))
    return terminations.select(
        "time_control",
        "ending",
        "games",
        share.alias("share"),
        "reviewed",
        "avg_accuracy",
    )


def query_payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in the raw documents, by month."""
    return payload_schema_drift(inputs.spread(inputs.raw_games(spark, data_dir)))


def query_bronze_quality_report(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return monthly counts of rejected documents and placeholder values in bronze."""
    return bronze_quality_report(
        inputs.spread(inputs.raw_games(spark, data_dir)), run_time
    )


def query_terminations_by_time_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of termination reasons for bronze games, by time control."""
    return endings_by_time_control(inputs.spread(inputs.raw_games(spark, data_dir)))
