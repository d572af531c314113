"""Anomaly scoring of accounts relative to their rating band.

The score prioritizes accounts for manual review. It is not evidence of cheating: a fast learner
or a strong player on a new account stands out in the same way.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.json_values import number_value, string_value
from rookery.functions.results import (
    both_rated,
    expected_score,
    is_finished,
    is_known_username,
    rating_gap,
)
from rookery.network.pairs import filter_games_between_known_players
from rookery.openings.records import get_sides_with_clocks
from rookery.operators.keyed import join_on_keys
from rookery.operators.projection import with_object
from rookery.operators.sides import SIDE_ORDER, explode_player_sides, get_rated_sides
from rookery.sources import inputs
from rookery.sources.scratch import materialize

SIGNALS = ["results", "rating_climb", "even_pace", "accuracy"]

RATING_BAND_WIDTH = 400
# With this many well-observed accounts, a rating band's quartiles get the same weight as the global ones.
HALF_WEIGHT_PEERS = 30
# For the pace signal, a game with this many timed moves after the first counts as half a game.
HALF_WEIGHT_MOVES = 5
# A signal observed in this many games has weight 0.5; the weight approaches 1 with more games.
HALF_WEIGHT_GAMES = 5
FLAG_SCORE = 3.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_ACCURACY_SCHEMA = """struct<
    white: struct<username: variant>, black: struct<username: variant>,
    accuracies: struct<white: variant, black: variant>>"""


def fair_play_anomalies(games: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Score every account on four signals, where higher values are more suspicious.

    ``results`` is the score above what the ratings predicted, ``rating_climb`` the rating gained,
    ``even_pace`` the uniformity of move times, and ``accuracy`` the site's own analysis. Each
    ``<signal>_z`` is a robust z-score relative to the median of the account's rating band (``level``).
    It is shrunk towards 0 for small samples and is null without any games. ``anomaly_score`` is the
    L2 norm of the positive z-scores.
    """
    accounts = materialize(_results(games), "accounts")
    games = filter_games_between_known_players(games)
    other_signals = (
        _compute_rating_climb_signal(games)
        .unionByName(_compute_pace_signal(games))
        .unionByName(_compute_accuracy_signal(raw_games))
    )
    signals = accounts.unionByName(
        other_signals.join(accounts.select("username", "level"), "username")
    )

    def pivot_signal(name: str, column: str) -> Column:
        return F.max(F.when(F.col("signal") == name, F.col(column)))

    score = F.sqrt(F.sum(F.pow(F.greatest("z", F.lit(0.0)), 2)))
    return (
        _add_peer_z_scores(materialize(signals, "signals"))
        .groupBy("username", "level")
        .agg(
            pivot_signal("results", "games").cast("bigint").alias("games"),
            *(pivot_signal(name, "z").alias(f"{name}_z") for name in SIGNALS),
            score.alias("anomaly_score"),
            F.max(F.when(F.col("z") > 0, F.struct("z", "signal")))["signal"].alias(
                "main_signal"
            ),
            (score >= FLAG_SCORE).alias("flagged"),
        )
    )


def _add_peer_z_scores(signals: DataFrame) -> DataFrame:
    """Add the robust z-score ``z``. Accounts with more games have more weight in the peer quartiles."""
    weight = F.col("games") / (F.col("games") + HALF_WEIGHT_GAMES)
    # Round to three significant digits to bound the number of distinct values the percentile aggregate buffers.
    rounded = F.format_string("%.2e", "value").cast("double")
    quartiles = F.percentile(rounded, [0.25, 0.5, 0.75], F.ceil(1000 * weight**4))
    observed = signals.filter(F.isnotnull("value"))
    band_stats = observed.groupBy("signal", "level").agg(
        quartiles.alias("of_level"), F.sum(weight**4).alias("peers")
    )
    global_stats = observed.groupBy("signal").agg(
        quartiles.alias("of_everyone"), F.stddev_pop("value").alias("spread")
    )

    band_weight = F.col("peers") / (F.col("peers") + HALF_WEIGHT_PEERS)
    blended = F.zip_with(
        "of_level",
        "of_everyone",
        lambda band_q, global_q: global_q + band_weight * (band_q - global_q),
    )
    peer_stats = band_stats.join(global_stats, "signal").withColumn("norm", blended)
    peer_quartiles = F.col("norm")
    robust_stddev = F.coalesce(
        F.nullifzero(peer_quartiles[2] - peer_quartiles[0]) / _NORMAL_IQR, "spread"
    )
    z = (
        F.zeroifnull(F.try_divide(F.col("value") - peer_quartiles[1], robust_stddev))
        * weight
    )
    return join_on_keys(signals, peer_stats, ["signal", "level"], "left").withColumn(
        "z", F.when(F.isnotnull("value"), z)
    )


def _signal_columns(name: str, value: Column, game_count: Column) -> list[Column]:
    return [
        F.lit(name).alias("signal"),
        value.alias("value"),
        game_count.alias("games"),
    ]


def _results(games: DataFrame) -> DataFrame:
    """Compute points above expectation, in standard deviations, and ``level``; both are null without rated games."""
    is_rated = (
        is_finished()
        & both_rated()
        & (F.col("white_username") != F.col("black_username"))
    )
    is_eligible = F.col("is_rated") & is_known_username("opponent")
    expected = F.when(
        is_eligible,
        expected_score(rating_gap(F.col("rating"), F.col("opponent_rating"))),
    )
    excess_score = F.sum(F.col("score") - expected) / F.sqrt(
        F.sum(expected * (1 - expected))
    )
    rating_band = (
        F.floor(F.avg(F.when(is_eligible, F.col("rating"))) / RATING_BAND_WIDTH)
        * RATING_BAND_WIDTH
    ).cast("int")
    sides = explode_player_sides(games, is_rated.alias("is_rated")).filter(
        is_known_username("username")
    )
    return sides.groupBy("username").agg(
        rating_band.alias("level"),
        *_signal_columns("results", excess_score, F.count(expected)),
    )


def _compute_rating_climb_signal(games: DataFrame) -> DataFrame:
    """Compute the rating gain across all time classes, divided by sqrt(games) to account for random drift."""
    ordered_rating = F.struct(*SIDE_ORDER, "rating")
    gain = F.max(ordered_rating)["rating"] - F.min(ordered_rating)["rating"]
    time_class_gains = (
        get_rated_sides(games)
        .groupBy("username", "time_class")
        .agg(gain.alias("gain"), F.count("*").alias("sides"))
    )
    normalized_gain = F.sum("gain") / F.sqrt(F.sum("sides"))
    return time_class_gains.groupBy("username").agg(
        *_signal_columns("rating_climb", normalized_gain, F.sum("sides"))
    )


def _compute_pace_signal(games: DataFrame) -> DataFrame:
    """Compute pace evenness from each game's mean / RMS of move times, which is 1 if all moves take equally long."""
    total_seconds = F.aggregate(
        "thinking", F.lit(0.0), lambda acc, seconds: acc + seconds
    )
    sum_of_squares = F.aggregate(
        "thinking", F.lit(0.0), lambda acc, seconds: acc + seconds * seconds
    )
    evenness = F.try_divide(
        total_seconds, F.sqrt(sum_of_squares * F.size("thinking"))
    ).alias("evenness")
    sides = get_sides_with_clocks(games).select(
        "username", evenness, (F.size("thinking") - 1).alias("later_moves")
    )
    # A single move is trivially even, so weight each game by the number of moves after the first.
    moves = F.when(F.isnotnull("evenness"), F.col("later_moves"))
    weighted_mean = F.try_divide(F.sum(moves * F.col("evenness")), F.sum(moves))
    return sides.groupBy("username").agg(
        *_signal_columns(
            "even_pace", weighted_mean, F.sum(moves / (moves + HALF_WEIGHT_MOVES))
        )
    )


def _compute_accuracy_signal(raw_games: DataFrame) -> DataFrame:
    document = F.col("document")
    sides = (
        F.struct(
            string_value(document[colour]["username"]).alias("username"),
            number_value(document["accuracies"][colour]).alias("accuracy"),
        )
        for colour in ("white", "black")
    )
    return (
        with_object(raw_games, "document", F.col("payload"), _ACCURACY_SCHEMA)
        .select(F.inline(F.array(*sides)))
        .filter(F.col("accuracy").between(0, 100))
        .groupBy("username")
        .agg(*_signal_columns("accuracy", F.avg("accuracy"), F.count("*")))
    )


def query_fair_play_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's anomaly score and the underlying signals."""
    return fair_play_anomalies(
        inputs.silver_games(spark, data_dir), inputs.raw_games(spark, data_dir)
    )
