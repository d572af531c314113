"""Approximate metrics from mergeable sketches, for aggregates that are expensive to compute exactly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import has_end_time
from rookery.functions.times import month_label
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs
from rookery.sources.scratch import new_scratch_path
from rookery.sources.tables import Table

# 2^14 HyperLogLog (HLL) registers: about 8 KB per day, with a standard error below 1%.
SKETCH_BITS = 14
ROLLING_DAYS = 30

RATING_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def update_activity_summaries(summaries: Table, new_games: DataFrame) -> None:
    """Merge ``new_games`` into the daily game counts and player sketches. The games must not already be counted."""
    daily_summaries = (
        explode_player_sides(
            new_games.filter(has_end_time()),
            F.col("end_time").cast("date").alias("day"),
        )
        .groupBy("day")
        .agg(
            F.count_if(~F.col("is_black")).alias("games"),
            # Hash the username first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("username"), SKETCH_BITS).alias("players"),
        )
    )
    if summaries.snapshot().version:
        merge_aggs = [
            F.sum("games").alias("games"),
            F.hll_union_agg("players").alias("players"),
        ]
        daily_summaries = (
            daily_summaries.unionByName(summaries.read())
            .groupBy("day")
            .agg(*merge_aggs)
        )
    summaries.replace(daily_summaries)


def active_players(summaries: DataFrame, rolling_days: int = ROLLING_DAYS) -> DataFrame:
    """Return the game count and estimated daily and rolling-window active players for each day with games."""
    is_current_day = F.col("days_ago") == 0
    return (
        summaries.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(rolling_days - 1)))
        )
        .groupBy(F.date_add("day", "days_ago").alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("games"))).alias("games"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("players"))).alias(
                "daily_players"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("monthly_players"),
        )
        .filter(F.col("games").isNotNull())
    )


def estimate_active_players(
    summaries: DataFrame, first_day: date, last_day: date
) -> int:
    """Estimate the number of distinct players from ``first_day`` to ``last_day``, inclusive."""
    in_range = summaries.filter(F.col("day").between(first_day, last_day))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("players"))).first()[0]


def estimate_rating_quantiles(games: DataFrame) -> DataFrame:
    """Estimate quantiles of known ratings per month and time class, counting each player once per game."""
    valid_games = games.filter(has_end_time() & F.isnotnull("time_class")).withColumn(
        "month", month_label(F.col("end_time"))
    )
    quantiles = F.percentile_approx(
        "rating", list(RATING_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        explode_player_sides(valid_games, "month", "time_class")
        .filter(F.col("rating") > 0)
        .groupBy("month", "time_class")
        .agg(
            F.count("*").alias("ratings"),
            *(quantiles[i].alias(name) for i, name in enumerate(RATING_QUANTILES))
        )
    )


def query_approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries and use them to estimate daily and 30-day active players."""
    summaries = Table(spark, new_scratch_path(spark, "daily-activity"))
    update_activity_summaries(summaries, inputs.silver_games(spark, data_dir))
    return active_players(summaries.read())


def query_approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating distribution for each month and time class."""
    return estimate_rating_quantiles(inputs.silver_games(spark, data_dir))
