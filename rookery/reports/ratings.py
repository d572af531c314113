"""Ratings over time: leaderboards, daily history, peaks and drawdowns, and forward-filling missing ratings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.results import has_end_time, is_known_username
from rookery.functions.times import DAY_MICROS, micros_between, month_label, month_start
from rookery.operators.ordered import OrderedRows
from rookery.operators.sides import SIDE_ORDER, explode_player_sides, get_rated_sides
from rookery.sources import inputs
from rookery.sources.scratch import materialize

MIN_LEADERBOARD_GAMES = 3
MAX_FILL_AGE_DAYS = 90

_LADDER = ["username", "time_class"]


def monthly_leaderboard(
    games: DataFrame, min_games: int = MIN_LEADERBOARD_GAMES
) -> DataFrame:
    """Rank the active players of each month and time class by their closing rating.

    Ties share a rank. Ranks are computed from player counts per rating, so no single task has to
    sort all of a month's players.
    """
    leaderboard_keys = ["month", "time_class"]
    closing_ratings = materialize(
        get_rated_sides(games)
        .groupBy(
            month_start(F.col("end_time")).alias("month"), "time_class", "username"
        )
        .agg(
            F.count("*").alias("games"),
            F.max(_rating_with_sort_key())["rating"].alias("rating"),
        )
        .filter(F.col("games") >= min_games),
        "closing-ratings",
    )
    num_higher = F.sum("count").over(
        Window.partitionBy(*leaderboard_keys).orderBy(F.desc("rating"))
    ) - F.col("count")
    num_players = F.sum("count").over(Window.partitionBy(*leaderboard_keys))
    ranks = (
        closing_ratings.groupBy(*leaderboard_keys, "rating")
        .count()
        .select(
            *leaderboard_keys,
            "rating",
            (num_higher + 1).alias("place"),
            ((num_players - num_higher) / num_players).alias("percentile")
        )
    )
    month_window = Window.partitionBy(*_LADDER).orderBy("month")
    was_ranked_last_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    return (
        closing_ratings.join(ranks, [*leaderboard_keys, "rating"])
        .withColumn(
            "previous_place",
            F.when(was_ranked_last_month, F.lag("place").over(month_window)),
        )
        .withColumn("month", month_label(F.col("month")))
        .select(
            *leaderboard_keys,
            "username",
            "games",
            "rating",
            "place",
            "percentile",
            "previous_place"
        )
    )


def daily_rating_history(games: DataFrame) -> DataFrame:
    """Compute daily open/high/low/close ratings per player and time class, and the change since the last active day."""
    day_window = Window.partitionBy(*_LADDER).orderBy("day")
    return (
        get_rated_sides(games)
        .groupBy(*_LADDER, F.col("end_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("games"),
            F.min(_rating_with_sort_key())["rating"].alias("open_rating"),
            F.max("rating").alias("high_rating"),
            F.min("rating").alias("low_rating"),
            F.max(_rating_with_sort_key())["rating"].alias("close_rating"),
        )
        .withColumns(
            {
                "rating_change": F.col("close_rating").cast("bigint")
                - F.lag("close_rating").over(day_window),
                "idle_days": F.datediff("day", F.lag("day").over(day_window)) - 1,
            }
        )
    )


def peak_and_drawdown(games: DataFrame) -> DataFrame:
    """Compute the peak rating and maximum drawdown per player and time class, with their timestamps."""
    ordered = OrderedRows.of(get_rated_sides(games), _LADDER, SIDE_ORDER)
    sides = ordered.with_preceding(maxima={"earlier_peak": F.col("rating")}).rows
    drawdown = F.greatest("earlier_peak", "rating") - F.col("rating")

    def earliest_time_of_max(value: Column) -> Column:
        return F.min(F.struct(-value, "end_time"))["end_time"]

    return sides.groupBy(*_LADDER).agg(
        F.max("rating").alias("peak_rating"),
        earliest_time_of_max(F.col("rating")).alias("peak_time"),
        F.max(_rating_with_sort_key())["rating"].alias("latest_rating"),
        F.max(drawdown).alias("max_drawdown"),
        F.when(F.max(drawdown) > 0, earliest_time_of_max(drawdown)).alias(
            "trough_time"
        ),
    )


def fill_missing_ratings(
    games: DataFrame, max_age_days: int = MAX_FILL_AGE_DAYS
) -> DataFrame:
    """Return unrated sides, forward-filled with the player's last known rating for the same time class and rules.

    The source (donor) game must have ended strictly earlier, by at most ``max_age_days``. Placeholder
    usernames are shared by many players, so their ratings are never filled.
    """
    partition_keys = [*_LADDER, "rules"]
    sides = explode_player_sides(
        games, "game_id", "end_time", "time_class", "rules"
    ).withColumn("is_known", F.coalesce(F.col("rating") > 0, F.lit(False)))
    # Sort unrated sides first on equal end times so they are not filled from simultaneous games.
    sort_keys = ["end_time", "is_known", "game_id", "is_black"]
    ordered = OrderedRows.of(
        sides.select(*partition_keys, *sort_keys, "colour", "rating"),
        partition_keys,
        sort_keys,
    )

    has_valid_keys = (
        is_known_username("username") & F.isnotnull("time_class") & F.isnotnull("rules")
    )
    is_valid_donor = F.col("is_known") & has_end_time() & has_valid_keys
    donor = F.when(
        micros_between(F.col("donor.end_time"), F.col("end_time"))
        <= max_age_days * DAY_MICROS,
        F.col("donor"),
    )
    return (
        ordered.with_preceding(
            maxima={"donor": F.when(is_valid_donor, _rating_with_sort_key())}
        )
        .rows.filter(~F.col("is_known"))
        .withColumns(
            {"filled_rating": donor["rating"], "donor_game_id": donor["game_id"]}
        )
        .select("game_id", "colour", "username", "filled_rating", "donor_game_id")
    )


def _rating_with_sort_key() -> Column:
    """Build a struct of the sort key and rating, so ``min`` and ``max`` select the earliest and latest rating."""
    return F.struct(*SIDE_ORDER, "rating")


def query_monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard for each month and time class, with percentile and previous rank."""
    return monthly_leaderboard(inputs.silver_games(spark, data_dir))


def query_daily_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily rating history per time class."""
    return daily_rating_history(inputs.silver_games(spark, data_dir))


def query_peak_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's peak rating and maximum drawdown per time class."""
    return peak_and_drawdown(inputs.silver_games(spark, data_dir))


def query_fill_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or defaulted ratings where a recent rating is known."""
    return fill_missing_ratings(inputs.silver_games(spark, data_dir))
