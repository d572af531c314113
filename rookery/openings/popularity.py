"""Opening popularity and results, by rating band and by player."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.functions.results import (
    both_rated,
    is_finished,
    is_standard,
    result_counts,
)
from rookery.openings.records import with_opening
from rookery.operators.keyed import join_on_keys, top_per_key
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs
from rookery.sources.scratch import materialize

RATING_BAND_WIDTH = 400
TOP_OPENINGS_COUNT = 3


def opening_stats(games: DataFrame) -> DataFrame:
    """Compute each opening's results, average length, share and popularity rank per band of the players' mean rating."""
    mean_rating = (F.col("white_rating").cast("bigint") + F.col("black_rating")) / 2
    band_window = Window.partitionBy("rating_band")
    return (
        with_opening(games.filter(is_finished() & is_standard() & both_rated()))
        .groupBy(
            "eco",
            (F.floor(mean_rating / RATING_BAND_WIDTH) * RATING_BAND_WIDTH)
            .cast("int")
            .alias("rating_band"),
        )
        .agg(*result_counts(), F.sum(F.size(pgn.moves(F.col("pgn")))).alias("plies"))
        .withColumns(
            {
                "share": F.col("games") / F.sum("games").over(band_window),
                "popularity": F.rank().over(band_window.orderBy(F.desc("games"))),
                "avg_plies": F.col("plies") / F.col("games"),
            }
        )
        .drop("plies")
    )


def player_repertoire(games: DataFrame, top_n: int = TOP_OPENINGS_COUNT) -> DataFrame:
    """Return each player's most played openings per colour, with their score rate and the rate across all players."""
    repertoire_keys = ["username", "colour"]
    repertoires = materialize(
        explode_player_sides(
            with_opening(games.filter(is_finished() & is_standard())), "eco"
        )
        .groupBy(*repertoire_keys, "eco")
        .agg(F.count("*").alias("games"), F.sum("score").alias("points")),
        "repertoires",
    )
    overall_rates = repertoires.groupBy("colour", "eco").agg(
        (F.sum("points") / F.sum("games")).alias("field_score_rate")
    )
    shares = repertoires.withColumn(
        "share",
        F.col("games") / F.sum("games").over(Window.partitionBy(*repertoire_keys)),
    )
    top_openings = top_per_key(shares, repertoire_keys, [F.desc("games"), "eco"], top_n)
    score_rate = F.col("points") / F.col("games")
    return join_on_keys(top_openings, overall_rates, ["colour", "eco"]).select(
        *repertoire_keys,
        "place",
        "eco",
        "games",
        "share",
        score_rate.alias("score_rate"),
        "field_score_rate"
    )


def query_opening_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opening's popularity and results per rating band."""
    return opening_stats(inputs.spread(inputs.silver_games(spark, data_dir)))


def query_player_repertoire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's three most played openings per colour."""
    return player_repertoire(inputs.silver_games(spark, data_dir))
