"""Player results and how they compare with the scores expected from ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import (
    RATING_SCALE,
    both_rated,
    expected_score,
    has_end_time,
    is_finished,
    rating_gap,
    result_counts,
    score,
)
from rookery.functions.times import month_label
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs

UPSET_GAP = 200
GAP_BAND_WIDTH = 50


def time_class_records(games: DataFrame) -> DataFrame:
    """Aggregate finished games per player and time class from the player's perspective, across all source archives."""
    outcome = F.col("outcome")
    opponent_rating = F.col("opponent_rating")
    return (
        explode_player_sides(games.filter(is_finished()), "time_class")
        .groupBy("username", "time_class")
        .agg(
            F.count("*").alias("games"),
            F.count_if(~F.col("is_black")).alias("white_games"),
            F.count_if(outcome == "win").alias("wins"),
            F.count_if(outcome == "loss").alias("losses"),
            F.count_if(outcome == "draw").alias("draws"),
            F.avg("score").alias("score_rate"),
            F.avg(F.when(opponent_rating > 0, opponent_rating)).alias(
                "avg_opponent_rating"
            ),
        )
    )


def performance_vs_expected(games: DataFrame) -> DataFrame:
    """Compare each player's monthly points with the points expected from ratings.

    ``surprise`` is the ratio of actual to expected points, so a value above 1 means overperformance.
    ``performance_rating`` is the rating implied by the month's results, using the linear approximation.
    """
    gap = rating_gap(F.col("rating"), F.col("opponent_rating"))
    points = F.sum("score")
    expected_points = F.sum(expected_score(gap))
    net_wins = 2 * points - F.count("*")
    valid_games = games.filter(
        is_finished() & has_end_time() & both_rated()
    ).withColumn("month", month_label(F.col("end_time")))
    return (
        explode_player_sides(valid_games, "month")
        .groupBy("username", "month")
        .agg(
            F.count("*").alias("games"),
            points.alias("points"),
            expected_points.alias("expected_points"),
            (points / expected_points).alias("surprise"),
            (F.avg("opponent_rating") + RATING_SCALE * net_wins / F.count("*")).alias(
                "performance_rating"
            ),
            F.count_if((F.col("outcome") == "win") & (gap <= -UPSET_GAP)).alias(
                "upset_wins"
            ),
        )
    )


def rating_gap_outcomes(games: DataFrame) -> DataFrame:
    """Aggregate White's results and expected score by time class and rating gap bucket."""
    gap = rating_gap(F.col("white_rating"), F.col("black_rating"))
    gap_bucket = (gap - F.pmod(gap, F.lit(GAP_BAND_WIDTH))).alias("gap_from")
    return (
        games.filter(is_finished() & both_rated())
        .groupBy("time_class", gap_bucket)
        .agg(
            *result_counts(),
            F.avg(score(F.col("outcome"))).alias("white_score"),
            F.avg(expected_score(gap)).alias("expected_score"),
        )
    )


def query_time_class_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's win/loss/draw record per time class."""
    return time_class_records(inputs.silver_games(spark, data_dir))


def query_performance_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's actual versus expected performance per month."""
    return performance_vs_expected(inputs.silver_games(spark, data_dir))


def query_rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results by rating gap for each time class."""
    return rating_gap_outcomes(inputs.silver_games(spark, data_dir))
