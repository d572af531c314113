"""Repeated move sequences: games with identical moves, and frequent move n-grams."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.functions.results import is_standard
from rookery.operators.keyed import semi_join_on_keys
from rookery.operators.projection import with_computed_once
from rookery.sources import inputs
from rookery.sources.scratch import materialize

MIN_REPEATED_PLIES = 20
NGRAM_PLIES = 4
MIN_SUPPORT = 0.0002

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 512


def repeated_move_sequences(
    games: DataFrame, min_plies: int = MIN_REPEATED_PLIES
) -> DataFrame:
    """Find long games with identical move sequences, a sign of prearranged or copied play.

    Sequences are compared by their SHA-256 digest, so the moves themselves are never shuffled.
    """
    sequences = materialize(
        _with_moves(games)
        .withColumns(
            {
                "plies": F.size("moves"),
                "digest": F.unhex(F.sha2(F.array_join("moves", " "), 256)),
            }
        )
        .filter(F.col("plies") >= min_plies)
        .select(
            "digest", "plies", "game_id", "end_time", "white_username", "black_username"
        ),
        "sequences",
    )
    duplicate_digests = materialize(
        sequences.groupBy("digest").count().filter(F.col("count") > 1), "repeated"
    )
    pairings = (
        semi_join_on_keys(sequences, duplicate_digests, ["digest"])
        .groupBy("digest", "plies", "white_username", "black_username")
        .agg(
            F.count("*").alias("games"),
            F.min(F.struct(F.isnull("end_time"), "end_time", "game_id")).alias("first"),
        )
    )
    is_white = F.col("seat") == 0
    return (
        pairings.select(
            "*",
            F.posexplode(F.array("white_username", "black_username")).alias(
                "seat", "username"
            ),
        )
        .groupBy("digest", "plies")
        .agg(
            F.min("first")["game_id"].alias("first_game_id"),
            F.sum(F.when(is_white, F.col("games"))).alias("games"),
            F.count_if(is_white).alias("pairings"),
            F.count_distinct("username").alias("players"),
        )
        .select("first_game_id", "plies", "games", "pairings", "players")
    )


def find_frequent_lines(
    games: DataFrame, plies: int = NGRAM_PLIES, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find the move n-grams of length ``plies`` that account for at least ``min_support`` of all such n-grams.

    Nearly all n-grams are rare, so exact counting would shuffle several times the size of the PGN data.
    A frequent-items sketch tracks a fixed number instead. It overestimates counts by less than a quarter
    of ``min_support`` times the total, and never underestimates them, so no frequent n-gram is missed.
    """
    # The sketch's error is at most 2.625 / max_tracked of the total n-gram count.
    max_tracked = math.ceil(12 / min_support)
    sketches = (
        _with_moves(games)
        .filter(F.size("moves") >= plies)
        .select(
            "moves",
            F.explode(F.sequence(F.lit(0), F.size("moves") - plies)).alias("start"),
        )
        .select(
            F.concat_ws(
                " ", *(F.col("moves")[F.col("start") + ply] for ply in range(plies))
            ).alias("line")
        )
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(line, {max_tracked}) AS sketch"),
            F.count("*").alias("runs"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {math.ceil(2 / min_support)})"
    return (
        sketches.groupBy(F.lit("all"))
        .agg(F.expr(top_k_expr).alias("lines"), F.sum("runs").alias("total_runs"))
        .select(F.inline_outer("lines").alias("line", "occurrences"), "total_runs")
        .filter(F.col("occurrences") / F.col("total_runs") >= min_support)
    )


def _with_moves(games: DataFrame) -> DataFrame:
    return with_computed_once(
        games.filter(is_standard()), moves=pgn.moves(F.col("pgn"))
    )


def query_repeated_move_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full move sequences of at least twenty plies that are shared by multiple games."""
    return repeated_move_sequences(inputs.spread(inputs.silver_games(spark, data_dir)))


def query_approx_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent four-ply n-grams, with approximate counts."""
    return find_frequent_lines(inputs.spread(inputs.silver_games(spark, data_dir)))
