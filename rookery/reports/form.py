"""Reports over each player's ordered game history: recent form, streaks and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.results import OUTCOMES, has_end_time, is_finished
from rookery.functions.times import (
    DAY_MICROS,
    MINUTE_MICROS,
    SECOND_MICROS,
    epoch_micros,
    micros_between,
)
from rookery.operators.ordered import OrderedRows, with_trailing_aggregates
from rookery.operators.sides import SIDE_ORDER, explode_player_sides, side_colour
from rookery.sources import inputs

FORM_GAMES = 10
WEEK_MICROS = 7 * DAY_MICROS
SESSION_GAP_MINUTES = 30
LIVE_CLASSES = ["bullet", "blitz", "rapid"]

# Maps each streak type to the outcomes that extend it.
_STREAK_OUTCOMES = {
    "win": ["win"],
    "loss": ["loss"],
    "draw": ["draw"],
    "unbeaten": ["win", "draw"],
}


def recent_form(games: DataFrame) -> DataFrame:
    """Compute each player's recent average score, rest time and trailing 7-day game count before each game.

    To avoid rescanning the week for every game, each game emits a +1 event just after it ends and a -1
    event just over a week later. The running sum of these deltas is the 7-day game count.
    """
    end_micros = epoch_micros(F.col("end_time"))

    def build_event(event_time: Column, delta: int) -> Column:
        return F.struct(
            event_time.alias("at"),
            F.lit(delta == 0).alias("is_game"),
            F.lit(delta).alias("step"),
        )

    timeline = F.array(
        build_event(end_micros, 0),
        build_event(end_micros + 1, 1),
        build_event(end_micros + WEEK_MICROS + 1, -1),
    )
    events = _get_finished_sides(games).select(
        "username", "game_id", "is_black", "score", F.inline(timeline)
    )
    numbered_games = (
        OrderedRows.of(events, ["username"], ["at", "is_game", "game_id", "is_black"])
        .with_preceding(
            sums={
                "games_before": F.col("is_game").cast("int"),
                "games_last_week": F.col("step"),
            }
        )
        .rows.filter("is_game")
        .withColumn("game_number", F.col("games_before") + 1)
    )
    trailing_aggs = {"form": F.avg("score"), "previous_at": F.max("at")}
    rest_seconds = (F.col("at") - F.col("previous_at")) / SECOND_MICROS
    return with_trailing_aggregates(
        numbered_games, ["username"], "game_number", FORM_GAMES, trailing_aggs
    ).select(
        "game_id",
        side_colour(),
        "username",
        "game_number",
        "form",
        rest_seconds.alias("rest_seconds"),
        "games_last_week",
    )


def result_streaks(games: DataFrame) -> DataFrame:
    """Compute each player's longest winning, losing and unbeaten streaks, and their current streak.

    Uses gaps and islands: the number of preceding streak-breaking games serves as the streak ID.
    """
    outcome = F.col("outcome")
    streak_type = F.col("kind")
    length = F.col("length")
    results = _get_finished_sides(games).select("username", *SIDE_ORDER, "outcome")
    break_flags = {
        name: (~outcome.isin(outcomes)).cast("int")
        for name, outcomes in _STREAK_OUTCOMES.items()
    }
    counters = break_flags | {"games_before": F.lit(1)}
    sides = (
        OrderedRows.of(results, ["username"], SIDE_ORDER)
        .with_preceding(sums=counters)
        .rows
    )

    streak_keys = F.array(
        *(
            F.struct(
                F.when(outcome.isin(outcomes), name).alias("kind"),
                F.col(name).alias("run"),
            )
            for name, outcomes in _STREAK_OUTCOMES.items()
        )
    )
    streaks = (
        sides.select("username", "end_time", "games_before", F.inline(streak_keys))
        .filter(streak_type.isNotNull())
        .groupBy("username", "kind", "run")
        .agg(
            F.count("*").alias("length"),
            F.min("end_time").alias("start"),
            F.max("games_before").alias("last_game"),
        )
    )

    def max_streak_length(name: str) -> Column:
        return F.max(F.when(streak_type == name, length).otherwise(0))

    current_streak = F.max(
        F.when(streak_type.isin(OUTCOMES), F.struct("last_game", "kind", "length"))
    )
    return streaks.groupBy("username").agg(
        max_streak_length("win").alias("longest_wins"),
        max_streak_length("loss").alias("longest_losses"),
        max_streak_length("unbeaten").alias("longest_unbeaten"),
        F.min(F.when(streak_type == "win", F.struct(-length, "start")))["start"].alias(
            "best_run_start"
        ),
        current_streak["kind"].alias("current_result"),
        current_streak["length"].alias("current_length"),
    )


def play_sessions(
    games: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each player's live games, splitting where end times are more than ``gap_minutes`` apart.

    Session metrics include points, rematches and results in games immediately following a loss.
    """
    sides = _get_finished_sides(games.filter(F.col("time_class").isin(LIVE_CLASSES)))
    game_columns = [*SIDE_ORDER, "opponent", "score"]
    previous = F.col("previous")
    is_same_session = (
        micros_between(previous["end_time"], F.col("end_time"))
        <= gap_minutes * MINUTE_MICROS
    )
    session_start = F.when(is_same_session, None).otherwise(F.col("end_time"))
    is_after_loss = is_same_session & (previous["score"] == 0)
    return (
        OrderedRows.of(
            sides.select("username", *game_columns), ["username"], SIDE_ORDER
        )
        .with_preceding(maxima={"previous": F.struct(*game_columns)})
        .with_preceding(maxima={"opened": session_start})
        .rows.groupBy(
            "username", F.coalesce(session_start, "opened").alias("first_end")
        )
        .agg(
            F.max("end_time").alias("last_end"),
            F.count("*").alias("games"),
            F.sum("score").alias("points"),
            F.count_distinct("opponent").alias("opponents"),
            F.count_if(
                is_same_session & (previous["opponent"] == F.col("opponent"))
            ).alias("rematches"),
            F.count_if(is_after_loss).alias("games_after_loss"),
            F.sum(F.when(is_after_loss, F.col("score")).otherwise(0.0)).alias(
                "points_after_loss"
            ),
        )
    )


def _get_finished_sides(games: DataFrame) -> DataFrame:
    return explode_player_sides(
        games.filter(is_finished() & has_end_time()), "game_id", "end_time"
    )


def query_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's form and recent activity before each of their games."""
    return recent_form(inputs.silver_games(spark, data_dir))


def query_result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current streaks."""
    return result_streaks(inputs.silver_games(spark, data_dir))


def query_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's live game sessions."""
    return play_sessions(inputs.silver_games(spark, data_dir))
