"""Game outcomes, scores and filter predicates for analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookery.schemas import PLACEHOLDER_NAMES

OUTCOMES = ["win", "loss", "draw"]

# The rating gap at which a player is expected to score ten times as much as the opponent,
# and the gap beyond which the Elo formula is considered unreliable.
RATING_SCALE = 400
MAX_RATING_GAP = 800


def flip_outcome(outcome: Column) -> Column:
    """Convert White's outcome to Black's; anything other than a win or a loss becomes a draw."""
    return (
        F.when(outcome == "win", "loss")
        .when(outcome == "loss", "win")
        .otherwise("draw")
    )


def score(outcome: Column) -> Column:
    """Return 1 for a win, 0.5 for a draw and 0 for a loss; null for an unfinished game."""
    return (
        F.when(outcome == "win", 1.0)
        .when(outcome == "draw", 0.5)
        .when(outcome == "loss", 0.0)
    )


def rating_gap(rating: Column, opponent_rating: Column) -> Column:
    """Return ``rating - opponent_rating``, clamped to plus or minus ``MAX_RATING_GAP``."""
    return F.greatest(
        F.lit(-MAX_RATING_GAP), F.least(F.lit(MAX_RATING_GAP), rating - opponent_rating)
    )


def expected_score(gap: Column) -> Column:
    """Return the Elo expected score per game for a rating gap."""
    return 1 / (1 + F.pow(10.0, -gap / RATING_SCALE))


def is_finished() -> Column:
    """Check whether the game ended in a win, a loss or a draw."""
    return F.col("outcome").isin(OUTCOMES)


def is_standard() -> Column:
    """Check whether the game is standard chess rather than a variant."""
    return F.col("rules") == "chess"


def has_end_time() -> Column:
    """Check whether the game has a non-null end time."""
    return F.col("end_time").isNotNull()


def both_rated() -> Column:
    """Check whether both ratings are positive, so neither is missing or the default 0."""
    return (F.col("white_rating") > 0) & (F.col("black_rating") > 0)


def is_known_username(column: str) -> Column:
    """Check that the username is not a placeholder written by cleaning for a missing player."""
    return ~F.col(column).isin(PLACEHOLDER_NAMES)


def result_counts() -> list[Column]:
    """Return aggregate expressions that count games in total and by White's outcome."""
    outcome = F.col("outcome")
    return [
        F.count("*").alias("games"),
        F.count_if(outcome == "win").alias("white_wins"),
        F.count_if(outcome == "draw").alias("draws"),
        F.count_if(outcome == "loss").alias("black_wins"),
    ]
