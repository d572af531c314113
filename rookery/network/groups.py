"""Groups in the player graph: connected components (pools), the k-core, and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.network.pairs import filter_games_between_known_players
from rookery.operators.cascades import compute_k_core_degrees
from rookery.operators.graphs import (
    symmetrize_edges,
    connected_components,
    detect_hubs,
    canonicalize_edge,
    with_endpoint_values,
)
from rookery.operators.modularity import find_communities
from rookery.operators.skew import SkewProfile, salted_join
from rookery.sources import inputs
from rookery.sources.scratch import materialize, materialize_with_metrics

MIN_CORE_OPPONENTS = 5


def meetings(games: DataFrame) -> DataFrame:
    """Build one edge per pair of known players who have played each other, with their game count as ``weight``."""
    endpoints = canonicalize_edge("white_username", "black_username")
    return (
        filter_games_between_known_players(games)
        .groupBy(*endpoints)
        .agg(F.count("*").alias("weight"))
    )


def player_pools(games: DataFrame) -> DataFrame:
    """Assign each player to a pool: a connected component, identified by its minimum username.

    Ratings can be compared only within a pool.
    """
    edges = materialize(meetings(games), "meetings")
    side_counts = (
        symmetrize_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("sides"))
    )
    players = connected_components(edges.drop("weight")).join(side_counts, "node")
    players, metrics = materialize_with_metrics(
        players, "players", players=F.count("*")
    )
    pools = players.groupBy("label").agg(
        F.min("node").alias("pool"),
        F.count("*").alias("pool_players"),
        F.expr("sum(sides) div 2").alias("pool_games"),
    )
    players_with_pools = SkewProfile.of(players, ["label"], metrics["players"]).join(
        players, pools, ["label"], ["node"]
    )
    return players_with_pools.select(
        F.col("node").alias("username"), *pools.columns[1:]
    )


def established_players(
    games: DataFrame, min_opponents: int = MIN_CORE_OPPONENTS
) -> DataFrame:
    """Flag the k-core: the largest set of players who have each played at least ``min_opponents`` other members."""
    edges = symmetrize_edges(materialize(meetings(games).drop("weight"), "meetings"))
    return compute_k_core_degrees(edges, min_opponents).select(
        F.col("node").alias("username"),
        F.col("degree").alias("opponents"),
        F.col("core_degree").alias("core_opponents"),
        (F.col("core_degree") >= min_opponents).alias("in_core"),
    )


def player_communities(games: DataFrame) -> DataFrame:
    """Detect communities of players who play each other far more often than expected by chance.

    Each player gets their ``community``, identified by its minimum username, and its size. ``inside_share``
    is the share of the player's games played within the community, and ``cohesion`` is the same share
    across all its members. A community never spans two pools.
    """
    edges = symmetrize_edges(materialize(meetings(games), "meetings"))
    labels = materialize(find_communities(edges), "communities")
    inside_games = F.sum(
        F.when(
            F.col("source_label") == F.col("target_label"), F.col("weight")
        ).otherwise(0)
    )
    players = materialize(
        with_endpoint_values(edges, labels, "label", detect_hubs(edges))
        .groupBy(
            F.col("source").alias("username"), F.col("source_label").alias("label")
        )
        .agg(F.sum("weight").alias("games"), inside_games.alias("inside_games")),
        "players",
    )
    communities = players.groupBy("label").agg(
        F.min("username").alias("community"),
        F.count("*").alias("community_players"),
        (F.sum("inside_games") / F.sum("games")).alias("cohesion"),
    )
    inside_share = (F.col("inside_games") / F.col("games")).alias("inside_share")
    return salted_join(players, communities, ["label"], ["username"]).select(
        "username", "community", "community_players", "games", inside_share, "cohesion"
    )


def query_player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's pool, with its player and game counts."""
    return player_pools(inputs.silver_games(spark, data_dir))


def query_established_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each player has enough well-connected opponents for their rating to be reliable."""
    return established_players(inputs.silver_games(spark, data_dir))


def query_player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's community, such as a club, a region or a rating tier."""
    return player_communities(inputs.silver_games(spark, data_dir))
