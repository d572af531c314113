"""Similarity search over opening repertoires, to find sparring partners or possible duplicate accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import is_known_username, is_standard
from rookery.openings.records import with_opening
from rookery.operators.neighbours import find_nearest_by_jaccard
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs
from rookery.sources.scratch import materialize

MIN_ENTRIES = 10


def find_similar_repertoires(
    games: DataFrame, min_entries: int = MIN_ENTRIES
) -> DataFrame:
    """Find a nearest ``neighbour`` for each player with at least ``min_entries`` distinct (colour, opening) entries.

    The neighbour search is approximate; the reported Jaccard ``similarity`` is exact.
    """
    entry = F.concat(F.substring("colour", 1, 1), "eco")
    repertoires = materialize(
        explode_player_sides(with_opening(games.filter(is_standard())), "eco")
        .filter(is_known_username("username"))
        .groupBy(F.col("username").alias("node"))
        .agg(F.collect_set(entry).alias("items"))
        .filter(F.size("items") >= min_entries),
        "repertoires",
    )
    return repertoires.join(
        find_nearest_by_jaccard(repertoires), "node", "left"
    ).select(
        F.col("node").alias("username"),
        F.size("items").cast("bigint").alias("entries"),
        "neighbour",
        F.zeroifnull("similarity").alias("similarity"),
    )


def query_similar_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest neighbour of each player with a broad repertoire."""
    return find_similar_repertoires(inputs.silver_games(spark, data_dir))
