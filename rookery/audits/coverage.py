"""Completeness audits: games that disappeared from the source and games that were never fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import has_end_time, is_finished, is_known_username
from rookery.functions.times import month_label
from rookery.operators.archives import decode_responses
from rookery.operators.keyed import join_on_keys
from rookery.operators.ordered import OrderedRows
from rookery.operators.requests import normalize_requests
from rookery.operators.sides import SIDE_ORDER, explode_player_sides, get_rated_sides
from rookery.schemas import PLAYER_MONTH_KEYS
from rookery.sources import inputs
from rookery.sources.scratch import materialize

# A single game rarely changes an established rating by more than this.
MAX_RATING_STEP = 50


def vanished_games(responses: DataFrame) -> DataFrame:
    """Return previously listed games missing from their archive's latest successful fetch (``checked_at``).

    The source either removed them or returned an incomplete archive. Loads never delete, so they are still counted.
    """
    fetch_version = F.struct(F.col("extraction_timestamp").alias("time"), "fetch_id")
    # An empty response produces a row with a null URL, so it can still be an archive's latest fetch.
    listings = materialize(
        decode_responses(responses, with_payloads=False)
        .filter(F.isnull("error"))
        .groupBy(*PLAYER_MONTH_KEYS, "url")
        .agg(
            F.min("extraction_timestamp").alias("first_seen"),
            F.max(fetch_version).alias("listed"),
        ),
        "listings",
    )
    latest_fetches = listings.groupBy(*PLAYER_MONTH_KEYS).agg(
        F.max("listed").alias("latest")
    )
    return (
        join_on_keys(
            listings.filter(F.isnotnull("url")), latest_fetches, PLAYER_MONTH_KEYS
        )
        .filter(F.col("listed") != F.col("latest"))
        .withColumns(
            {"last_seen": F.col("listed.time"), "checked_at": F.col("latest.time")}
        )
        .drop("listed", "latest")
    )


def unrequested_archives(games: DataFrame, requests: DataFrame) -> DataFrame:
    """Return archives to fetch next: those known to contain games but never requested.

    Gold has a row for every opponent, but it only covers their games against tracked players. Usernames are
    lowercased to match the API paths; ``username``, ``year`` and ``month`` are the request parameters.
    """
    known_archives = (
        explode_player_sides(
            games.filter(has_end_time()),
            month_label(F.col("end_time")).alias("period"),
            "end_time",
        )
        .filter(is_known_username("username") & (F.col("username") != ""))
        .groupBy(F.lower("username").alias("username"), "period")
        .agg(
            F.count("*").alias("known_games"),
            F.max(F.when(F.col("rating") > 0, F.col("rating"))).alias("top_rating"),
            F.max("end_time").alias("last_game"),
        )
    )
    requested = (
        normalize_requests(requests)
        .filter("valid")
        .select(F.lower("username").alias("username"), "period")
    )
    year = F.expr("left(period, length(period) - 3)")
    month = F.expr("right(period, 2)")
    return known_archives.join(
        requested.distinct(), ["username", "period"], "left_anti"
    ).select(
        "username",
        year.alias("year"),
        month.alias("month"),
        "known_games",
        "top_rating",
        "last_game",
    )


def rating_jumps(games: DataFrame, max_step: int = MAX_RATING_STEP) -> DataFrame:
    """Return rating changes larger than ``max_step`` between consecutive games per player and time class.

    Either games between ``previous_end`` and ``end_time`` are missing, or one of the two ratings is wrong.
    """
    sides = get_rated_sides(games.filter(is_finished())).filter(
        is_known_username("username")
    )
    previous = F.col("previous")
    rating_delta = F.col("rating") - previous["rating"]
    return (
        OrderedRows.of(sides, ["username", "time_class"], SIDE_ORDER)
        .with_preceding(maxima={"previous": F.struct(*SIDE_ORDER, "rating")})
        .rows.filter(F.abs(rating_delta) > max_step)
        .select(
            "username",
            "time_class",
            previous["game_id"].alias("previous_game_id"),
            previous["end_time"].alias("previous_end"),
            "game_id",
            "end_time",
            "rating",
            rating_delta.alias("jump"),
        )
    )


def query_missing_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games no longer listed in the latest successful fetch of their archive."""
    return vanished_games(inputs.spread(inputs.archive_responses(spark, data_dir)))


def query_unrequested_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrequested player-months needed to complete opponent statistics."""
    return unrequested_archives(
        inputs.silver_games(spark, data_dir), inputs.archive_requests(spark, data_dir)
    )


def query_rating_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating jumps that suggest missing games."""
    return rating_jumps(inputs.silver_games(spark, data_dir))
