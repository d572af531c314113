"""Tournament standings, built from raw documents because the silver layer drops the tournament link."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.json_values import string_value
from rookery.network.pairs import filter_games_between_known_players
from rookery.operators.cleaning import parse_and_validate_documents
from rookery.operators.ordered import OrderedRows
from rookery.operators.projection import with_object
from rookery.operators.sides import explode_player_sides
from rookery.operators.skew import salted_join
from rookery.sources import inputs
from rookery.sources.scratch import delete_materialized, materialize

_TIE_BREAKS = ["points", "buchholz", "sonneborn_berger"]


def tournament_standings(documents: DataFrame, run_time: datetime) -> DataFrame:
    """Compute each player's points, tie-breaks and rank per tournament, using valid games between known players.

    ``buchholz`` sums the opponent's tournament points for each game, and ``sonneborn_berger`` weights those by
    the player's score in that game. Players tied on points and both tie-breaks share a rank.
    """
    tournament_docs = with_object(
        documents, "document", F.col("payload"), "struct<tournament: variant>"
    )
    tournament_docs = tournament_docs.withColumn(
        "tournament", string_value(F.col("document.tournament"))
    ).filter("tournament != ''")
    games = filter_games_between_known_players(
        parse_and_validate_documents(tournament_docs.drop("document"), run_time).filter(
            F.isnull("error")
        )
    )
    result_aggs = (
        F.count("*").alias("games"),
        F.count_if(F.col("score") == 1).alias("wins"),
        F.sum("score").alias("points"),
    )
    pairings = (
        explode_player_sides(games, "tournament")
        .groupBy("tournament", "username", "opponent")
        .agg(*result_aggs)
    )
    pairings = materialize(pairings, "pairings")

    opponent_totals = (
        pairings.groupBy("tournament", "username")
        .sum("points")
        .toDF("tournament", "opponent", "opposing")
    )
    pairings_with_totals = salted_join(
        pairings, opponent_totals, ["tournament", "opponent"], ["username"]
    )
    players = pairings_with_totals.groupBy("tournament", "username").agg(
        *(F.sum(name).alias(name) for name in ("games", "wins", "points")),
        F.sum(F.col("games") * F.col("opposing")).alias("buchholz"),
        F.sum(F.col("points") * F.col("opposing")).alias("sonneborn_berger"),
    )
    players = materialize(players, "players")
    delete_materialized(pairings)

    # A player's rank is the position of the first row with the same points and tie-breaks.
    rank_key = F.struct(*((-F.col(name)).alias(name) for name in _TIE_BREAKS))
    first_tied_key = F.struct("merit", (-F.col("ahead")).alias("negated"))
    ordered = OrderedRows.of(
        players.withColumn("merit", rank_key), ["tournament"], ["merit", "username"]
    )
    ranked = (
        ordered.with_preceding(sums={"ahead": F.lit(1)})
        .with_preceding(maxima={"earlier": first_tied_key})
        .rows
    )
    return ranked.select(
        *players.columns,
        (1 - F.greatest("earlier", first_tied_key)["negated"]).alias("place"),
    )


def query_tournament_standings(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return the standings for each tournament, with points and tie-breaks."""
    return tournament_standings(
        inputs.spread(inputs.raw_games(spark, data_dir)), run_time
    )
