"""Audits for duplicates that silver's primary key misses: games with multiple IDs and username variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import has_end_time
from rookery.functions.times import epoch_micros
from rookery.operators.keyed import join_on_keys
from rookery.operators.sides import explode_player_sides
from rookery.schemas import NULL_TEXT
from rookery.sources import inputs
from rookery.sources.scratch import materialize


def duplicate_games(games: DataFrame) -> DataFrame:
    """Return games with identical players, end time and PGN, flagging which duplicate to keep.

    The most recently loaded row is kept, with ties broken by the smallest ID. Games are compared by a
    SHA-256 digest of their content, so the PGN text is read once and never shuffled.
    """
    content = F.struct(
        "white_username",
        "black_username",
        epoch_micros(F.col("end_time")),
        F.sha2("pgn", 256),
    )
    digests = materialize(
        games.filter(has_end_time() & ~F.col("pgn").isin("", NULL_TEXT)).select(
            "game_id",
            "updated_at",
            F.unhex(F.sha2(F.to_json(content), 256)).alias("digest"),
        ),
        "digests",
    )
    sort_key = F.struct(
        F.isnull("updated_at"), -epoch_micros(F.col("updated_at")), "game_id"
    )
    # Duplicates are rare. Materialize the groups so their small size is known and the join need not reshuffle digests.
    duplicates = materialize(
        digests.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key)["game_id"].alias("kept_game_id"),
        )
        .filter(F.col("copies") > 1),
        "copies",
    )
    keep = F.col("game_id") == F.col("kept_game_id")
    return join_on_keys(digests, duplicates, ["digest"]).select(
        "game_id", "kept_game_id", "copies", keep.alias("keep")
    )


def username_variants(games: DataFrame) -> DataFrame:
    """Return usernames that differ only in case or surrounding spaces, with the most frequent as ``preferred``."""
    username_counts = (
        explode_player_sides(games)
        .groupBy("username")
        .agg(F.count("*").alias("games"))
        .withColumn("account", F.lower(F.trim("username")))
    )
    accounts_with_variants = (
        username_counts.groupBy("account")
        .agg(
            F.count("*").alias("spellings"),
            F.min(F.struct(-F.col("games"), "username"))["username"].alias("preferred"),
            F.sum("games").alias("account_games"),
        )
        .filter(F.col("spellings") > 1)
    )
    return join_on_keys(username_counts, accounts_with_variants, ["account"]).select(
        "username", "account", "preferred", "games", "account_games"
    )


def query_duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver games that are stored under multiple IDs."""
    return duplicate_games(inputs.silver_games(spark, data_dir))


def query_username_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return username variants that gold counts as separate players."""
    return username_variants(inputs.silver_games(spark, data_dir))
