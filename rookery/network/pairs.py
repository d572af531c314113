"""Player pair analyses: head-to-head records, one-sided pairs, and results against common opponents."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import is_finished, is_known_username
from rookery.operators.graphs import (
    ENDPOINT_COLUMNS,
    detect_hubs,
    triangles,
    canonicalize_edge,
    with_endpoint_values,
)
from rookery.operators.keyed import join_on_keys
from rookery.operators.sides import explode_player_sides
from rookery.operators.skew import salted_join
from rookery.sources import inputs
from rookery.sources.scratch import materialize

# Thresholds for a one-sided pair: the number of games between the two, the percentage won by one player,
# and the percentage of the loser's total games that the pair accounts for.
MIN_PAIR_GAMES = 5
MIN_WIN_PERCENT = 90
MIN_LOSER_PERCENT = 25


def filter_games_between_known_players(games: DataFrame) -> DataFrame:
    """Keep games between two distinct known usernames; a placeholder username would link unrelated players."""
    usernames_differ = F.col("white_username") != F.col("black_username")
    return games.filter(
        usernames_differ
        & is_known_username("white_username")
        & is_known_username("black_username")
    )


def normalize_player_pairs(games: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per game between distinct usernames, from the perspective of ``player_a``, which sorts first."""
    sides = explode_player_sides(games, *extra_columns).filter(
        F.col("username") < F.col("opponent")
    )
    return sides.withColumnsRenamed({"username": "player_a", "opponent": "player_b"})


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute the lifetime head-to-head record of every pair of usernames with a finished game."""
    outcome = F.col("outcome")
    return (
        normalize_player_pairs(games.filter(is_finished()), "end_time")
        .groupBy("player_a", "player_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if(outcome == "win").alias("a_wins"),
            F.count_if(outcome == "loss").alias("b_wins"),
            F.count_if(outcome == "draw").alias("draws"),
            F.count_if(~F.col("is_black")).alias("a_white_games"),
            F.min("end_time").alias("first_game"),
            F.max("end_time").alias("last_game"),
        )
    )


def one_sided_pairs(games: DataFrame) -> DataFrame:
    """Find pairs in which one account keeps losing to the other and plays few other games, a sign of rating farming."""
    valid_games = filter_games_between_known_players(games.filter(is_finished()))

    def build_directed_record(winner: str, loser: str) -> Column:
        usernames = F.col(f"player_{winner}").alias("winner"), F.col(
            f"player_{loser}"
        ).alias("loser")
        return F.struct(*usernames, "games", F.col(f"{winner}_wins").alias("wins"))

    records = materialize(head_to_head(valid_games), "pairs").select(
        F.inline(
            F.array(build_directed_record("a", "b"), build_directed_record("b", "a"))
        )
    )
    totals = materialize(
        records.groupBy("winner").sum("games", "wins").toDF("player", "games", "wins"),
        "totals",
    )

    def with_total(pairs: DataFrame, role: str, column: str) -> DataFrame:
        return join_on_keys(
            pairs,
            totals.select("player", column).toDF(role, f"{role}_{column}"),
            [role],
        )

    game_count = F.col("games")
    win_count = F.col("wins")
    candidates = records.filter(
        (game_count >= MIN_PAIR_GAMES)
        & (win_count * 100 >= game_count * MIN_WIN_PERCENT)
    )
    one_sided = with_total(candidates, "loser", "games").filter(
        game_count * 100 >= F.col("loser_games") * MIN_LOSER_PERCENT
    )
    shares = {
        "loser_share": game_count / F.col("loser_games"),
        "winner_share": win_count / F.col("winner_wins"),
    }
    flagged = (
        with_total(one_sided, "winner", "wins")
        .withColumns(shares)
        .select(*records.columns, *shares)
    )

    # Counting distinct days for all pairs is expensive, so join only the few flagged pairs back to their games.
    game_days = explode_player_sides(
        valid_games, F.col("end_time").cast("date").alias("day")
    ).select("username", "opponent", "day")
    return (
        join_on_keys(
            game_days.toDF("winner", "loser", "day"),
            materialize(flagged, "flagged"),
            ["winner", "loser"],
        )
        .groupBy(*flagged.columns)
        .agg(F.count_distinct("day").alias("days"))
    )


def common_opponents(games: DataFrame) -> DataFrame:
    """For each pair who have played each other, compute both players' results against their common opponents.

    Each common opponent forms a triangle with the pair in the player graph.
    """
    grouped_sides = explode_player_sides(
        filter_games_between_known_players(games.filter(is_finished()))
    ).groupBy("username", "opponent")
    edges = materialize(
        grouped_sides.agg(F.count("*"), F.sum("score")).toDF(
            *ENDPOINT_COLUMNS, "games", "points"
        ),
        "records",
    )
    players = edges.select(F.col("source").alias("node")).distinct()
    player_ids = materialize(
        players.withColumn("id", F.monotonically_increasing_id()), "players"
    )
    indexed_edges = with_endpoint_values(edges, player_ids, "id", detect_hubs(edges))
    indexed_edges = materialize(
        indexed_edges.select("source_id", "target_id", "source", "games", "points"),
        "records",
    )
    triangle_nodes = triangles(
        indexed_edges.filter("source_id < target_id")
        .select("source_id", "target_id")
        .toDF(*ENDPOINT_COLUMNS)
    )

    # Compare each pair of nodes in a triangle by their records against the third node.
    triplet_schema = "struct<source_id: bigint, rival: bigint, target_id: bigint>"
    triplets = (
        F.struct(*order).cast(triplet_schema)
        for order in permutations(triangle_nodes.columns)
    )
    triplet_records = salted_join(
        triangle_nodes.select(F.inline(F.array(*triplets))),
        indexed_edges,
        ["source_id", "target_id"],
        ["rival"],
    )
    totals = F.expr(
        "struct(source, count(*) AS shared, sum(games) AS games, sum(points) AS points)"
    )
    return (
        triplet_records.groupBy("source_id", "rival", "source")
        .agg(totals.alias("totals"))
        .groupBy(*canonicalize_edge("source_id", "rival"))
        .agg(F.min("totals").alias("a"), F.max("totals").alias("b"))
        .select(
            *(F.col(f"{side}.source").alias(f"player_{side}") for side in "ab"),
            F.col("a.shared").alias("shared_opponents"),
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for side in "ab"
                for name in ("games", "points")
            ),
        )
    )


def query_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime record of every pair of players who have played each other."""
    return head_to_head(inputs.silver_games(spark, data_dir))


def query_one_sided_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose results suggest rating farming."""
    return one_sided_pairs(inputs.silver_games(spark, data_dir))


def query_common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every pair of rivals by their results against common opponents."""
    return common_opponents(inputs.silver_games(spark, data_dir))
