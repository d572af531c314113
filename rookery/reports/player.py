"""Player summary, time class and best wins reports. The last two also have variants for all tracked players."""

import operator
from functools import reduce
from itertools import product, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery import defaults
from rookery.functions.exact import format_percent, rounded_ratio
from rookery.functions.results import OUTCOMES
from rookery.operators.gold import player_stats
from rookery.operators.keyed import top_per_key
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs

BEST_WINS_LIMIT = 10

_WIN_COLUMNS = ["game_id", "opponent", "opponent_rating", "time_class", "end_time"]

# The two non-ASCII uppercase letters whose lowercase form starts with an ASCII letter.
_UNICODE_UPPERCASE_VARIANTS = {
    "i": "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    "k": "\N{KELVIN SIGN}",
}
_PUSHDOWN_PREFIX_LENGTH = 3


def player_summary(gold: DataFrame, username: str) -> DataFrame:
    """Return the gold row for ``username`` (case-sensitive), with rounded averages and rates as percentages."""
    return gold.filter(F.col("username") == username).select(
        "username",
        "total_games",
        F.round("avg_rating").cast("bigint").alias("avg_rating"),
        *(
            format_percent(F.col(f"{outcome}_rate")).alias(f"{outcome}_rate")
            for outcome in OUTCOMES
        ),
        F.round("avg_duration_minutes", 1).cast("double").alias("avg_minute_per_game"),
    )


def time_class_report_all_players(games: DataFrame) -> DataFrame:
    """Aggregate game count, outcome rates, duration and rating per source username and time class.

    ``place`` 1 is the most played time class. Metrics use White's perspective, as the games are stored:
    the rates are White's and ``avg_opponent_rating`` is White's mean rating. See ``time_class_records``
    for each player's own perspective.
    """
    rates = (
        format_percent(
            rounded_ratio(F.count_if(F.col("outcome") == outcome), F.count("*"), 3)
        ).alias(f"{outcome}_rate")
        for outcome in OUTCOMES
    )
    games_with_source = games.filter(F.isnotnull("source_username"))
    stats = games_with_source.groupBy("source_username", "time_class").agg(
        F.count("*").alias("total_games"),
        *rates,
        _rounded_mean("duration_minutes", 1)
        .cast("double")
        .alias("avg_duration_minutes"),
        _rounded_mean("white_rating", 0).cast("bigint").alias("avg_opponent_rating"),
    )
    rank_window = Window.partitionBy("source_username").orderBy(
        F.desc("total_games"), F.asc_nulls_last("time_class")
    )
    return stats.select(
        *stats.columns[:2],
        F.row_number().over(rank_window).alias("place"),
        *stats.columns[2:],
    )


def build_time_class_report(games: DataFrame, source_username: str) -> DataFrame:
    """Build the time class report, sorted by rank, for games last fetched for ``source_username`` (case-sensitive)."""
    player_games = games.filter(F.col("source_username") == source_username)
    return (
        time_class_report_all_players(player_games)
        .drop("source_username")
        .orderBy("place")
    )


def get_player_wins(games: DataFrame, player: str) -> DataFrame:
    """Return the wins of ``player`` (case-insensitive) among the games fetched for them, with opponent details."""

    def is_player(column: str) -> Column:
        return F.lower(column) == F.lower(F.lit(player))

    def get_opponent_column(suffix: str) -> Column:
        return F.when(is_player("white_username"), F.col(f"black_{suffix}")).otherwise(
            F.col(f"white_{suffix}")
        )

    outcome = F.col("outcome")
    is_win = (is_player("white_username") & (outcome == "win")) | (
        is_player("black_username") & (outcome == "loss")
    )
    return (
        games.filter(
            _build_prefix_filter("source_username", player)
            & is_player("source_username")
            & is_win
        )
        .withColumns(
            {
                "opponent": get_opponent_column("username"),
                "opponent_rating": get_opponent_column("rating"),
            }
        )
        .select(*_WIN_COLUMNS)
    )


def get_best_wins(
    games: DataFrame, player: str, limit: int = BEST_WINS_LIMIT
) -> DataFrame:
    """Return the player's wins against the highest-rated opponents. Null ratings sort first."""
    top_wins = get_player_wins(games, player).orderBy(*_best_wins_order()).limit(limit)
    return top_wins.select(
        F.row_number().over(Window.orderBy(*_best_wins_order())).alias("place"),
        *_WIN_COLUMNS,
    )


def best_wins_all_players(games: DataFrame, limit: int = BEST_WINS_LIMIT) -> DataFrame:
    """Return the best wins against rated opponents for each player whose archives were fetched.

    Unlike ``get_best_wins``, this includes games that were last fetched from the opponent's archive.
    """
    tracked_players = games.select(
        F.lower("source_username").alias("player")
    ).distinct()
    wins = (
        explode_player_sides(games, "game_id", "time_class", "end_time")
        .filter((F.col("outcome") == "win") & (F.col("opponent_rating") > 0))
        .select(F.lower("username").alias("player"), *_WIN_COLUMNS)
    )
    top_wins = top_per_key(wins, ["player"], _best_wins_order(), limit)
    return top_wins.join(tracked_players, "player").select(
        "player", "place", *_WIN_COLUMNS
    )


def _build_prefix_filter(column: str, username: str) -> Column:
    """Build a prefix filter matching any casing of ``username``. Unlike ``lower()``, it allows predicate pushdown."""
    prefix = "".join(takewhile(str.isascii, username[:_PUSHDOWN_PREFIX_LENGTH])).lower()
    case_variants = (
        sorted(
            {letter, letter.upper(), _UNICODE_UPPERCASE_VARIANTS.get(letter, letter)}
        )
        for letter in prefix
    )
    return reduce(
        operator.or_,
        (F.col(column).startswith("".join(chars)) for chars in product(*case_variants)),
    )


def _rounded_mean(column: str, scale: int) -> Column:
    return rounded_ratio(F.sum(column), F.count(column), scale)


def _best_wins_order() -> list[Column]:
    return [
        F.desc_nulls_first("opponent_rating"),
        F.desc_nulls_last("end_time"),
        F.asc("game_id"),
    ]


def query_player_summary(
    spark: SparkSession, data_dir: str, player: str = defaults.DISPLAY_NAME
) -> DataFrame:
    """Return one player's formatted gold statistics, computing them from silver if there is no gold table."""
    gold = inputs.gold_player_stats(spark, data_dir)
    if gold is None:
        is_player_game = (F.col("white_username") == player) | (
            F.col("black_username") == player
        )
        gold = player_stats(inputs.silver_games(spark, data_dir).filter(is_player_game))
    return player_summary(gold, player)


def query_time_class_report(
    spark: SparkSession, data_dir: str, player: str = defaults.USERNAME
) -> DataFrame:
    """Summarize the games fetched for one player by time class."""
    return build_time_class_report(inputs.silver_games(spark, data_dir), player)


def query_time_class_report_all_players(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Summarize the games fetched for each tracked player by time class."""
    return time_class_report_all_players(inputs.silver_games(spark, data_dir))


def query_best_wins(
    spark: SparkSession, data_dir: str, player: str = defaults.USERNAME
) -> DataFrame:
    """Return one player's top ten wins by opponent rating."""
    return get_best_wins(inputs.silver_games(spark, data_dir), player)


def query_best_wins_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked player's top ten wins by opponent rating."""
    return best_wins_all_players(inputs.silver_games(spark, data_dir))
