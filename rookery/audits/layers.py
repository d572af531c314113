"""Cross-layer audits: bronze-to-silver reconciliation, ID collisions, silver consistency and load lag."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.results import has_end_time
from rookery.functions.times import (
    HOUR_MICROS,
    SECOND_MICROS,
    micros_between,
    month_label,
    month_start,
)
from rookery.operators.archives import derive_game_id
from rookery.operators.cleaning import parse_and_validate_documents, with_default_keys
from rookery.operators.quantiles import compute_exact_percentiles
from rookery.sources import inputs

GRACE_DAYS = 7

_RECONCILED_COLUMNS = [
    "url",
    "white_username",
    "black_username",
    "white_rating",
    "black_rating",
    "time_class",
    "rules",
    "end_time",
    "outcome",
]


def layer_reconciliation(
    documents: DataFrame, games: DataFrame, run_time: datetime
) -> DataFrame:
    """Reconcile bronze with silver and return the state of each game ID.

    ``state`` is ``silver_only``, ``rejected`` (no valid document), ``not_loaded``, ``agrees`` (a valid document
    matches the silver row) or ``differs``. The layers are unioned and grouped by content instead of
    joined, so rows for a skewed ID are pre-aggregated before being shuffled to a single task.
    """
    content_columns = ["game_id", *_RECONCILED_COLUMNS]
    validated_documents = with_default_keys(
        parse_and_validate_documents(documents, run_time)
    )
    counts_by_content = (
        validated_documents.select(
            *content_columns, F.isnull("error").alias("is_valid")
        )
        .unionByName(games.select(*content_columns), allowMissingColumns=True)
        .groupBy(*content_columns)
        .agg(
            F.count("is_valid").alias("documents"),
            F.count_if("is_valid").alias("valid_documents"),
            F.bool_or(F.isnull("is_valid")).alias("in_silver"),
        )
    )
    state = (
        F.when(F.sum("documents") == 0, "silver_only")
        .when(F.sum("valid_documents") == 0, "rejected")
        .when(~F.bool_or("in_silver"), "not_loaded")
        .when(F.bool_or(F.col("in_silver") & (F.col("valid_documents") > 0)), "agrees")
        .otherwise("differs")
    )
    return counts_by_content.groupBy("game_id").agg(
        F.sum("documents").alias("documents"),
        F.sum("valid_documents").alias("valid_documents"),
        F.bool_or("in_silver").alias("in_silver"),
        state.alias("state"),
    )


def game_id_collisions(
    documents: DataFrame, staged: DataFrame, games: DataFrame
) -> DataFrame:
    """Return game IDs that map to more than one URL across the bronze, staged and silver layers.

    An ID is only the last URL segment, so a live game and a daily game can overwrite each other in silver.
    """

    def select_layer_keys(df: DataFrame, layer: str) -> DataFrame:
        return df.select("game_id", "url", F.lit(layer).alias("layer")).dropna()

    counts_by_url = (
        select_layer_keys(documents, "bronze")
        .unionByName(select_layer_keys(staged, "staged"))
        .unionByName(select_layer_keys(games, "silver"))
        .groupBy("game_id", "url")
        .agg(
            *(
                F.count_if(F.col("layer") == layer).alias(layer)
                for layer in ("bronze", "staged", "silver")
            )
        )
    )
    return (
        counts_by_url.groupBy("game_id")
        .agg(
            F.count("*").alias("urls"),
            F.min("url").alias("first_url"),
            F.max("url").alias("last_url"),
            F.sum("bronze").alias("bronze_rows"),
            F.sum("staged").alias("staged_rows"),
            F.max(F.when(F.col("silver") > 0, F.col("url"))).alias("silver_url"),
        )
        .filter(F.col("urls") > 1)
    )


def silver_contradictions(games: DataFrame) -> DataFrame:
    """Return monthly counts of cross-column consistency violations that single-column constraints cannot detect."""
    white = F.col("white_username")
    black = F.col("black_username")
    end_time = F.col("end_time")
    fetched_at = F.col("extraction_timestamp")
    checks = {
        "wrong_rating_diff": F.col("rating_diff")
        != F.col("white_rating").cast("bigint") - F.col("black_rating"),
        "ended_in_another_month": month_label(end_time) != F.col("source_period"),
        "owner_did_not_play": ~F.lower("source_username").isin(
            F.lower(white), F.lower(black)
        ),
        "same_name_on_both_sides": white == black,
        "id_not_from_url": F.col("game_id")
        != derive_game_id(F.col("url"), F.col("game_id")),
        "fetched_before_it_ended": fetched_at < end_time,
        "loaded_before_it_was_fetched": F.col("updated_at") < fetched_at,
        "ended_before_it_started": F.col("duration_minutes") < 0,
    }

    def aggregate_violations(name: str, condition: Column) -> Column:
        return F.struct(
            F.lit(name),
            F.count_if(condition),
            F.min(F.when(condition, F.col("game_id"))),
        )

    check_results = F.array(
        *(aggregate_violations(name, condition) for name, condition in checks.items())
    )
    return (
        games.groupBy("source_period")
        .agg(F.count("*").alias("all_games"), check_results.alias("findings"))
        .select(
            "*", F.inline("findings").alias("contradiction", "games", "example_game_id")
        )
        .filter(F.col("games") > 0)
        .withColumn("share", F.col("games") / F.col("all_games"))
        .select("source_period", "contradiction", "games", "share", "example_game_id")
    )


def load_lag(games: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum lag in hours from game end to load, by month.

    A game is late if it was loaded ``GRACE_DAYS`` days or more after its month ended.
    """
    month = month_start(F.col("end_time"))
    lags = games.filter(has_end_time() & F.isnotnull("updated_at")).select(
        month.alias("month"),
        micros_between(F.col("end_time"), F.col("updated_at")).alias("lag"),
        (
            F.col("updated_at").cast("date")
            >= F.date_add(F.add_months(month, 1), GRACE_DAYS)
        ).alias("is_late"),
    )
    lag_hours = F.col("lag") / HOUR_MICROS
    totals = lags.groupBy("month").agg(
        F.count("*").alias("games"),
        F.max(lag_hours).alias("max_hours"),
        F.count_if("is_late").alias("late_games"),
    )
    percentiles = {"median_hours": 50, "p95_hours": 95}
    lag_percentiles = (
        compute_exact_percentiles(
            lags,
            "month",
            "lag",
            list(percentiles.values()),
            widths=[HOUR_MICROS, SECOND_MICROS],
        )
        .groupBy("month")
        .agg(
            *(
                F.max(F.when(F.col("percent") == pct, lag_hours)).alias(name)
                for name, pct in percentiles.items()
            )
        )
    )
    return totals.join(lag_percentiles, "month").select(
        month_label(F.col("month")).alias("month"),
        "games",
        *percentiles,
        "max_hours",
        "late_games"
    )


def query_layer_reconciliation(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return the bronze-to-silver reconciliation state of each game."""
    documents = inputs.spread(inputs.raw_games(spark, data_dir))
    return layer_reconciliation(
        documents, inputs.silver_games(spark, data_dir), run_time
    )


def query_game_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return colliding game IDs that would cause one game to silently overwrite another."""
    return game_id_collisions(
        inputs.raw_games(spark, data_dir),
        inputs.staged_games(spark, data_dir),
        inputs.silver_games(spark, data_dir),
    )


def query_silver_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver games that fail consistency checks, by month and check."""
    return silver_contradictions(inputs.silver_games(spark, data_dir))


def query_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics on the lag between a game ending and being loaded into silver."""
    return load_lag(inputs.silver_games(spark, data_dir))
