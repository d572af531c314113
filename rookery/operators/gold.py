"""The gold layer: per-player statistics, derived from additive totals that support retractions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rookery.functions.exact import rounded_ratio
from rookery.operators.sides import explode_player_sides
from rookery.schemas import GOLD_SCHEMA, LONG, TEXT, build_schema

TOTAL_COLUMNS = [
    "total_games",
    "rated_games",
    "rating_sum",
    "wins",
    "losses",
    "draws",
    "timed_games",
    "minutes",
]

# Maps each gold measure to its (numerator, denominator) totals.
MEASURES = {
    "avg_rating": ("rating_sum", "rated_games"),
    "win_rate": ("wins", "total_games"),
    "loss_rate": ("losses", "total_games"),
    "draw_rate": ("draws", "total_games"),
    "avg_duration_minutes": ("minutes", "timed_games"),
}

_MINUTES_TYPE = DecimalType(24, 2)
PLAYER_TOTALS_SCHEMA = build_schema(
    username=TEXT, **dict.fromkeys(TOTAL_COLUMNS, LONG) | {"minutes": _MINUTES_TYPE}
)


def player_totals(games: DataFrame) -> DataFrame:
    """Aggregate exact counts and sums across both colours, grouped by username without normalization.

    A rating of 0 counts as a rating, but a duration of 0 means "unknown" and is excluded.
    """
    outcome = F.col("outcome")
    return (
        explode_player_sides(games, "duration_minutes")
        .filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(
            F.count("*").alias("total_games"),
            F.count("rating").alias("rated_games"),
            F.sum("rating").alias("rating_sum"),
            F.count_if(outcome == "win").alias("wins"),
            F.count_if(outcome == "loss").alias("losses"),
            F.count_if(outcome == "draw").alias("draws"),
            F.count_if(F.col("duration_minutes") != 0).alias("timed_games"),
            F.sum("duration_minutes").cast(_MINUTES_TYPE).alias("minutes"),
        )
    )


def add_totals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Sum two DataFrames of totals per player."""
    summed = (
        left_df.unionByName(right_df)
        .groupBy("username")
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
    return summed.withColumn("minutes", F.col("minutes").cast(_MINUTES_TYPE))


def compute_totals_delta(
    loaded_games: DataFrame, replaced_games: DataFrame
) -> DataFrame:
    """Return the net change in each player's totals: loaded games minus the stored games they replace."""
    retractions = player_totals(replaced_games).withColumns(
        {name: -F.col(name) for name in TOTAL_COLUMNS}
    )
    return add_totals(player_totals(loaded_games), retractions)


def stats_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the gold measures, rounding each once from its exact value. A mean over no values is 0.

    Silver accepts ratings whose mean can overflow the gold column type. An overflow raises an error
    and leaves the existing gold table unchanged.
    """
    return totals.select(
        "username", "total_games", *(_compute_measure(name) for name in MEASURES)
    )


def player_stats(games: DataFrame) -> DataFrame:
    """Compute each player's game count, mean rating, win/loss/draw rates and mean duration."""
    return stats_from_totals(player_totals(games))


def detect_player_changes(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Compare totals and return the updated statistics of each player who is ``new``, ``gone`` or ``changed``.

    ``new_totals`` must have a row for every player to compare, with totals of 0 for removed players.
    """
    stats = F.struct("total_games", *MEASURES)
    old_stats = stats_from_totals(old_totals).select("username", stats.alias("earlier"))
    new_count = F.col("total_games")
    old_count = F.coalesce("earlier.total_games", F.lit(0))
    change_type = (
        F.when(old_count == 0, "new").when(new_count == 0, "gone").otherwise("changed")
    )
    return (
        stats_from_totals(new_totals)
        .join(old_stats, "username", "left")
        .filter(~stats.eqNullSafe(F.col("earlier")))
        .withColumns({"change": change_type, "games_delta": new_count - old_count})
        .drop("earlier")
    )


def _compute_measure(name: str) -> Column:
    numerator, denominator = MEASURES[name]
    target_type = GOLD_SCHEMA[name].dataType
    value = F.zeroifnull(
        rounded_ratio(F.col(numerator), F.col(denominator), target_type.scale)
    ).try_cast(target_type)
    overflow_error = F.raise_error(
        F.format_string(f"the {name} of %s does not fit the gold table", "username")
    )
    return F.coalesce(value, overflow_error).alias(name)
