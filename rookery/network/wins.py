"""PageRank and shortest paths on the win graph, whose edges point from losers to winners."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.network.pairs import filter_games_between_known_players
from rookery.operators.cascades import find_shortest_paths
from rookery.operators.fixed_point import solve_fixed_point
from rookery.operators.links import PartitionedEdges
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs
from rookery.sources.scratch import materialize, materialize_with_metrics

DAMPING = 0.85
PAGERANK_RELATIVE_ERROR = 0.001


def compute_win_pagerank(
    games: DataFrame, relative_error: float = PAGERANK_RELATIVE_ERROR
) -> DataFrame:
    """Compute PageRank, where each loss contributes an equal share of the loser's rank to the winner.

    Unbeaten players are dangling nodes. Redistributing their rank uniformly only rescales the solution,
    so the iteration skips that step and the result is normalized to sum to 1.
    """
    with PartitionedEdges(_wins(games)) as graph:
        initial_ranks = _count_wins_and_losses(graph.edges).withColumn(
            "value", F.lit(1.0)
        )
        players, metrics = materialize_with_metrics(
            initial_ranks, "players", players=F.count("*")
        )
        chain_length = _mean_chain_length_bound(metrics["players"])

        def update_ranks(nodes: DataFrame) -> DataFrame:
            shares = nodes.select(
                "node", F.try_divide("value", "losses").alias("share")
            )
            contributions = (
                graph.send(shares)
                .groupBy("node")
                .agg(F.sum(F.col("share") * F.col("games")).alias("gain"))
            )
            new_rank = 1 + DAMPING * F.zeroifnull("gain")
            scale = 1 / (1 + F.col("value") / chain_length)
            return nodes.join(contributions, "node", "left").withColumns(
                {
                    "proposal": new_rank,
                    "misfit": F.abs(new_rank - F.col("value")) * scale,
                    "scale": scale,
                }
            )

        # Residuals of at most m bound the relative error by m, as do residuals of at most m * value / chain_length.
        # The misfit column allows the sum of both, and normalization can double the error again.
        solution = solve_fixed_point(
            players, update_ranks, relative_error / 4, (1.0, math.inf)
        )
    total = solution.agg(F.sum("value")).first()[0]
    return solution.select(
        F.col("node").alias("username"),
        "wins",
        "losses",
        (F.col("value") / total).alias("standing"),
    )


def win_chain_distance(games: DataFrame, target: str) -> DataFrame:
    """Return each player's shortest win-chain distance to ``target`` and first hop (``via``), or null if unreachable."""
    wins = materialize(_wins(games), "wins")
    players = materialize(_count_wins_and_losses(wins).select("node"), "players")
    shortest_paths = find_shortest_paths(wins, players.filter(F.col("node") == target))
    return players.join(shortest_paths, "node", "left").withColumnRenamed(
        "node", "username"
    )


def _wins(games: DataFrame) -> DataFrame:
    """Build edges from losers to winners, weighted by the number of ``games``."""
    return (
        explode_player_sides(filter_games_between_known_players(games))
        .filter(F.col("outcome") == "win")
        .groupBy(F.col("opponent").alias("source"), F.col("username").alias("target"))
        .agg(F.count("*").alias("games"))
    )


def _count_wins_and_losses(wins: DataFrame) -> DataFrame:
    endpoints = wins.select(
        "games", F.posexplode(F.array("source", "target")).alias("has_won", "node")
    )
    win_count = F.sum(F.col("games") * F.col("has_won"))
    return endpoints.groupBy("node").agg(
        win_count.alias("wins"), (F.sum("games") - win_count).alias("losses")
    )


def _mean_chain_length_bound(player_count: int) -> float:
    """Return an upper bound on the mean length of the win chains contributing to a rank. Damping keeps it small."""
    return math.log(max(player_count, 1) / (1 - DAMPING), 1 / DAMPING) + 2 / (
        1 - DAMPING
    )


def query_win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank in the win graph."""
    return compute_win_pagerank(inputs.silver_games(spark, data_dir))


def query_win_chain_distance(
    spark: SparkSession, data_dir: str, player: str = defaults.DISPLAY_NAME
) -> DataFrame:
    """Return each player's shortest win-chain distance to the given player."""
    return win_chain_distance(inputs.silver_games(spark, data_dir), player)
