"""Ingestion audits: request outcomes, API health and backfill planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.times import timestamp_literal, month_label, month_start
from rookery.operators.archives import validate_responses
from rookery.operators.keyed import top_per_key
from rookery.operators.requests import normalize_requests
from rookery.schemas import PLAYER_MONTH_KEYS
from rookery.sources import inputs

MAX_ATTEMPTS = 3
THROTTLED_STATUS = 429

# Matches a valid YYYY-MM from the year 2000 onwards; there are no earlier archives.
_ARCHIVE_MONTH_PATTERN = r"\A[2-9]\d{3}-(0[1-9]|1[0-2])\z"


def resolve_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Derive each request's outcome from its attempts up to the first success, capped at ``MAX_ATTEMPTS``.

    ``status`` is ``invalid``, ``unanswered``, ``failed``, ``empty`` (an archive without games) or
    ``fetched``. ``last_error`` is the most recent error among those attempts.
    """
    attempts = (
        validate_responses(responses.filter(F.col("request_id").isNotNull()))
        .select(
            "request_id",
            "fetched_at",
            "fetch_id",
            "error",
            F.array_size("games").cast("bigint").alias("games"),
        )
        .distinct()
    )
    is_success = F.col("error").isNull()
    first_success_rank = F.min(F.when(is_success, F.col("place"))).over(
        Window.partitionBy("request_id")
    )
    outcomes = (
        top_per_key(attempts, ["request_id"], ["fetched_at", "fetch_id"], MAX_ATTEMPTS)
        .withColumn(
            "counts",
            F.col("place") <= F.coalesce(first_success_rank, F.lit(MAX_ATTEMPTS)),
        )
        .filter("counts")
        .groupBy("request_id")
        .agg(
            F.max("place").alias("attempts"),
            F.max(F.when(is_success, F.col("fetch_id"))).alias("fetch_id"),
            F.max("games").alias("games"),
            F.max_by("error", F.when(~is_success, F.col("place"))).alias("last_error"),
        )
    )
    status = (
        F.when(~F.col("valid"), "invalid")
        .when(F.col("attempts").isNull(), "unanswered")
        .when(F.col("fetch_id").isNull(), "failed")
        .when(F.col("games") == 0, "empty")
        .otherwise("fetched")
    )

    def null_if_invalid(name: str) -> Column:
        return F.when(F.col("valid"), F.col(name))

    return (
        normalize_requests(requests)
        .join(outcomes, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            F.zeroifnull(null_if_invalid("attempts")).alias("attempts"),
            *(
                null_if_invalid(name).alias(name)
                for name in ("fetch_id", "games", "last_error")
            ),
        )
    )


def fetch_health(responses: DataFrame) -> DataFrame:
    """Return daily counts of fetch attempts and failures by type, ignoring duplicate rows.

    If ``throttled`` is high, reduce concurrency. If ``bad_bodies`` is high, investigate the source.
    """
    error = F.col("error")
    is_throttled = F.col("http_status") == THROTTLED_STATUS
    return (
        validate_responses(responses)
        .select(
            "fetch_id",
            *PLAYER_MONTH_KEYS,
            "fetched_at",
            "http_status",
            error,
            F.array_size("games").alias("games"),
        )
        .distinct()
        .groupBy(F.col("fetched_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct(*PLAYER_MONTH_KEYS).alias("archives"),
            F.count_if(error == "no_answer").alias("timeouts"),
            F.count_if(is_throttled).alias("throttled"),
            F.count_if((error == "http_error") & ~is_throttled).alias("http_errors"),
            F.count_if(error.isin("bad_json", "bad_games")).alias("bad_bodies"),
            (F.count(error) / F.count("*")).alias("failure_rate"),
            F.zeroifnull(F.sum("games")).alias("games"),
        )
    )


def backfill_plan(
    requests: DataFrame, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the player-months to backfill, from each player's first requested month to the last full month.

    A month is complete once it has a successful fetch after month end. Otherwise the ``reason`` is
    ``never_fetched``, ``failed`` or ``partial`` (fetched before the month ended).
    """
    last_full_month = F.add_months(month_start(timestamp_literal(run_time)), -1)
    expected_months = (
        normalize_requests(requests)
        .filter(
            F.col("period").rlike(_ARCHIVE_MONTH_PATTERN)
            & (F.col("period") <= month_label(last_full_month))
        )
        .groupBy("username")
        .agg(F.min(F.col("period").try_cast("date")).alias("first_month"))
        .withColumn(
            "start",
            F.explode(
                F.sequence("first_month", last_full_month, F.expr("INTERVAL 1 MONTH"))
            ),
        )
        .withColumn("period", month_label(F.col("start")))
    )
    fetch_summary = (
        validate_responses(responses)
        .groupBy("username", F.col("source_period").alias("period"))
        .agg(
            F.count("*").alias("responses"),
            F.max(F.when(F.col("error").isNull(), F.col("fetched_at"))).alias(
                "last_good_at"
            ),
        )
    )
    reason = (
        F.when(F.col("responses").isNull(), "never_fetched")
        .when(F.col("last_good_at").isNull(), "failed")
        .when(F.col("last_good_at").cast("date") < F.add_months("start", 1), "partial")
    )
    return (
        expected_months.join(fetch_summary, ["username", "period"], "left")
        .select("username", "period", reason.alias("reason"), "last_good_at")
        .filter(F.col("reason").isNotNull())
    )


def query_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each request, based on its stored fetch attempts."""
    responses = inputs.spread(inputs.archive_responses(spark, data_dir))
    return resolve_request_outcomes(inputs.archive_requests(spark, data_dir), responses)


def query_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reliability metrics for the game API."""
    return fetch_health(inputs.spread(inputs.archive_responses(spark, data_dir)))


def query_backfill_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return player-months that were never fetched, failed, or were only fetched before month end."""
    responses = inputs.spread(inputs.archive_responses(spark, data_dir))
    return backfill_plan(inputs.archive_requests(spark, data_dir), responses, run_time)
