"""Player ratings computed from game results alone, ignoring the site's own ratings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import (
    RATING_SCALE,
    expected_score,
    has_end_time,
    is_finished,
    is_standard,
)
from rookery.functions.times import month_label
from rookery.network.pairs import filter_games_between_known_players
from rookery.operators.fixed_point import solve_fixed_point
from rookery.operators.links import PartitionedEdges
from rookery.operators.sides import explode_player_sides
from rookery.operators.skew import SkewProfile
from rookery.sources import inputs
from rookery.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

INITIAL_RATING = 1500.0

# Virtual draws against an opponent rated INITIAL_RATING keep strengths finite for perfect scores.
PRIOR_DRAWS = 2
# The fit has converged when every player's expected points are within this relative error of their actual points.
POINTS_TOLERANCE = 0.015
# Far wider than any realistic strength, but narrow enough to prevent overflow in the rating formula.
_STRENGTH_BOUNDS = (-100_000.0, 100_000.0)

# The Elo K-factor per game, and the cap on its total across a player's games in one month.
K_FACTOR = 20
MAX_MONTHLY_K = 700


def fit_bradley_terry(
    games: DataFrame, tolerance: float = POINTS_TOLERANCE
) -> DataFrame:
    """Fit Bradley-Terry strengths so that each player's expected points match their actual points.

    Each iteration adjusts a strength by the ratio of actual to expected points, which always improves the fit
    (Hunter, "MM algorithms for generalized Bradley-Terry models", 2004).
    """
    strength = F.col("value")
    smoothed_points = F.col("points") + PRIOR_DRAWS / 2
    pairs = _results(
        games, F.col("username").alias("source"), F.col("opponent").alias("target")
    )
    with PartitionedEdges(pairs.filter("source < target")) as graph:
        odds = smoothed_points / (F.col("games") + PRIOR_DRAWS - smoothed_points)
        initial_strength = INITIAL_RATING + RATING_SCALE * F.log10(odds)
        players = materialize(
            _aggregate_by_player(graph.edges).withColumn("value", initial_strength),
            "players",
        )
        skew = SkewProfile.of(graph.edges, ["target"])

        def update_strengths(nodes: DataFrame) -> DataFrame:
            strengths = nodes.select("node", "value")
            rated_edges = skew.join(
                graph.send(strengths.toDF("node", "source_value")),
                strengths,
                ["node"],
                ["source"],
            )
            expected_points = F.col("games") * expected_score(
                F.col("source_value") - strength
            )
            expected_totals = _aggregate_by_player(
                rated_edges.withColumns(
                    {"target": F.col("node"), "points": expected_points}
                )
            )
            ratio = (
                F.col("expected")
                + PRIOR_DRAWS * expected_score(strength - INITIAL_RATING)
            ) / smoothed_points
            return nodes.join(
                expected_totals.select("node", F.col("points").alias("expected")),
                "node",
            ).withColumns(
                {
                    "proposal": strength - RATING_SCALE * F.log10(ratio),
                    "misfit": F.abs(ratio - 1),
                    "scale": F.lit(1.0),
                }
            )

        solution = solve_fixed_point(
            players, update_strengths, tolerance, _STRENGTH_BOUNDS
        )
    return solution.select(
        F.col("node").alias("username"), "games", "points", strength.alias("strength")
    )


def replay_monthly_elo(games: DataFrame) -> DataFrame:
    """Compute Elo ratings in monthly rating periods, using start-of-month ratings for all games in a month.

    Each month depends on the previous one, so months run sequentially, with all players updated together.
    """
    results, metrics = materialize_with_metrics(
        _results(
            games.filter(has_end_time()),
            month_label(F.col("end_time")).alias("month"),
            "username",
            "opponent",
        ),
        "results",
        split_by=["month"],
        months=F.collect_set("month"),
    )
    ratings = results.select(
        "username", F.lit(INITIAL_RATING).alias("rating_after")
    ).limit(0)
    monthly_ratings = []
    skew = SkewProfile.of(results, ["username"])
    for month in sorted(metrics["months"]) or [None]:
        ratings = materialize(
            _update_monthly_ratings(
                results.filter(F.col("month") == month), ratings, skew
            ),
            "ratings",
        )
        monthly_ratings.append(
            ratings.filter(F.isnotnull("games")).withColumn(
                "month", F.lit(month).cast("string")
            )
        )
    delete_materialized(results)
    columns = ["username", "month", "games", "points", "rating_before", "rating_after"]
    return reduce(DataFrame.unionByName, monthly_ratings).select(*columns)


def _update_monthly_ratings(
    results: DataFrame, ratings: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Apply one month's results to the ratings. Inactive players are carried forward with null ``games``."""
    previous = ratings.select("username", F.col("rating_after").alias("rating"))
    rated = skew.join(
        results,
        previous.toDF("opponent", "opposing"),
        ["opponent"],
        ["username"],
        "left",
    )
    rated = skew.join(rated, previous, ["username"], ["opponent"], "left").fillna(
        INITIAL_RATING, ["rating", "opposing"]
    )
    game_count = F.sum("games")
    points = F.sum("points")
    rating = F.max("rating")
    expected_points = F.sum(
        F.col("games") * expected_score(F.col("rating") - F.col("opposing"))
    )
    rating_change = F.least(F.lit(K_FACTOR), MAX_MONTHLY_K / game_count) * (
        points - expected_points
    )
    return (
        rated.unionByName(previous, allowMissingColumns=True)
        .groupBy("username")
        .agg(
            game_count.alias("games"),
            points.alias("points"),
            rating.alias("rating_before"),
            (rating + F.zeroifnull(rating_change)).alias("rating_after"),
        )
    )


def _results(games: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate games and points by ``keys`` over both sides of finished standard games between known players."""
    sides = explode_player_sides(
        filter_games_between_known_players(games.filter(is_finished() & is_standard())),
        "end_time",
    )
    return sides.groupBy(*keys).agg(
        F.count("*").alias("games"), F.sum("score").alias("points")
    )


def _aggregate_by_player(pairs: DataFrame) -> DataFrame:
    """Sum ``games`` and ``points`` per ``node``. The points in ``pairs`` are those of the source player."""
    source = F.struct(F.col("source").alias("node"), "points")
    target = F.struct(
        F.col("target").alias("node"),
        (F.col("games") - F.col("points")).alias("points"),
    )
    sides = pairs.select("games", F.inline(F.array(source, target)))
    return sides.groupBy("node").agg(
        F.sum("games").alias("games"), F.sum("points").alias("points")
    )


def query_fitted_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's Bradley-Terry strength, fitted jointly to all results."""
    return fit_bradley_terry(inputs.silver_games(spark, data_dir))


def query_monthly_elo_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's Elo rating before and after each active month, recomputed from scratch."""
    return replay_monthly_elo(inputs.silver_games(spark, data_dir))
