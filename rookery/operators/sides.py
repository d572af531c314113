"""Player sides: one row per game and colour, the basis of all player analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.exact import cast_decimals_to_double
from rookery.functions.results import flip_outcome, has_end_time, is_standard, score
from rookery.sources import inputs

# Sort keys that totally order a player's sides. If a player has both sides of a game, White sorts first.
SIDE_ORDER = ["end_time", "game_id", "is_black"]


def side_colour() -> Column:
    """Return the ``colour`` of a side: ``white`` or ``black``."""
    return F.when(F.col("is_black"), "black").otherwise("white").alias("colour")


def explode_player_sides(
    games: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Explode each game into a White row and a Black row in a single scan.

    Each row has the game's ``passthrough_cols``, followed by ``is_black``, ``colour``, ``username``, ``rating``,
    ``opponent``, ``opponent_rating``, and the ``outcome`` and ``score`` from that player's perspective.
    """
    outcome = F.col("outcome")

    def select_by_colour(white: Column, black: Column) -> Column:
        return F.when(F.col("is_black"), black).otherwise(white)

    white_name = F.col("white_username")
    black_name = F.col("black_username")
    white_rating = F.col("white_rating")
    black_rating = F.col("black_rating")
    # Selecting each column by colour, instead of exploding structs, lets Spark prune unused columns.
    return games.withColumn("is_black", F.explode(F.lit([False, True]))).select(
        *passthrough_cols,
        "is_black",
        side_colour(),
        select_by_colour(white_name, black_name).alias("username"),
        select_by_colour(white_rating, black_rating).alias("rating"),
        select_by_colour(black_name, white_name).alias("opponent"),
        select_by_colour(black_rating, white_rating).alias("opponent_rating"),
        select_by_colour(outcome, flip_outcome(outcome)).alias("outcome"),
        select_by_colour(score(outcome), 1 - score(outcome)).alias("score"),
    )


def get_rated_sides(games: DataFrame) -> DataFrame:
    """Return the sides used in rating histories: standard chess with an end time, time class and positive rating."""
    eligible_games = games.filter(
        is_standard() & has_end_time() & F.col("time_class").isNotNull()
    )
    sides = explode_player_sides(eligible_games, "game_id", "end_time", "time_class")
    return sides.filter(F.col("rating") > 0).select(
        "username", "time_class", *SIDE_ORDER, "rating"
    )


def player_games(games: DataFrame) -> DataFrame:
    """Return two rows per game, each with the opponent and result from that player's perspective."""
    detail_cols = ["time_class", "end_time", "duration_minutes"]
    return explode_player_sides(games, "game_id", *detail_cols).select(
        "game_id",
        "colour",
        "username",
        "rating",
        "opponent",
        "opponent_rating",
        "outcome",
        "score",
        *detail_cols,
    )


def query_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every silver game from the perspective of each of its two players."""
    return cast_decimals_to_double(player_games(inputs.silver_games(spark, data_dir)))
