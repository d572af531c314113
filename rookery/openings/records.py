"""Tables derived from PGN records: header tags, moves and per-player clock usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.functions.results import is_finished
from rookery.operators.projection import with_computed_once
from rookery.operators.sides import explode_player_sides
from rookery.sources import inputs
from rookery.sources.scratch import new_scratch_path
from rookery.sources.tables import Table

TAG_COLUMNS = {
    "event": "Event",
    "game_date": "Date",
    "result": "Result",
    "eco": "ECO",
    "time_control": "TimeControl",
    "termination": "Termination",
}

# A player is in time trouble when their clock drops below the base time divided by this value.
TIME_TROUBLE_DIVISOR = 10

_LIVE_TIME_CONTROL_PATTERN = r"\A(\d{1,6})(?:\+(\d{1,6}))?\z"


def with_opening(games: DataFrame) -> DataFrame:
    """Add the opening code from the PGN as ``eco``, dropping games without one."""
    return with_computed_once(games, eco=pgn.extract_tag(F.col("pgn"), "ECO")).filter(
        F.isnotnull("eco")
    )


def extract_pgn_tags(games: DataFrame) -> DataFrame:
    """Extract each game's PGN header tags and check the Result tag against the stored outcome."""
    result = F.col("result")
    outcome = F.col("outcome")
    pgn_outcome = (
        F.when(result == "1-0", "win")
        .when(result == "0-1", "loss")
        .when(result == "1/2-1/2", "draw")
    )
    result_agrees = F.when(
        result.isNotNull() & outcome.isNotNull(), pgn_outcome.eqNullSafe(outcome)
    )
    tagged = games.withColumns(
        {
            column: pgn.extract_tag(F.col("pgn"), tag)
            for column, tag in TAG_COLUMNS.items()
        }
    )
    return tagged.select("game_id", *TAG_COLUMNS, result_agrees.alias("result_agrees"))


def explode_pgn_moves(games: DataFrame) -> DataFrame:
    """Return one row per move, with the seconds left on the moving player's clock if the PGN records them."""
    pgn_text, index = F.col("pgn"), F.col("index")
    timed_moves = F.arrays_zip(
        pgn.moves(pgn_text).alias("move"), pgn.clocks(pgn_text).alias("clock")
    )
    return games.select(
        "game_id", F.posexplode(timed_moves).alias("index", "timed")
    ).select(
        "game_id",
        (index + 1).alias("ply"),
        F.when(index % 2 == 0, "white").otherwise("black").alias("colour"),
        "timed.move",
        pgn.clock_seconds(F.col("timed.clock")).alias("clock_seconds"),
    )


def get_sides_with_clocks(games: DataFrame) -> DataFrame:
    """Return the player sides of finished live games that have a clock reading for each of their moves.

    Each row has the ``base`` time, the ``clocks`` readings and the ``thinking`` time per move, all in seconds.
    """
    pgn_text, clocks = F.col("pgn"), F.col("clocks")
    base, increment = (
        F.regexp_extract("control", _LIVE_TIME_CONTROL_PATTERN, group).try_cast(
            "double"
        )
        for group in (1, 2)
    )
    timed_games = with_computed_once(
        games.filter(is_finished() & pgn.has_clocks(pgn_text)).withColumn(
            "control", pgn.extract_tag(pgn_text, "TimeControl")
        ),
        base=base,
        increment=F.zeroifnull(increment),
        both_clocks=F.transform(pgn.clocks(pgn_text), pgn.clock_seconds),
    )
    sides = explode_player_sides(
        timed_games.filter(F.col("base") > 0), "base", "increment", "both_clocks"
    )
    player_clocks = F.filter(
        "both_clocks", lambda _, index: index % 2 == F.col("is_black").cast("int")
    )

    def compute_thinking_time(clock: Column, index: Column) -> Column:
        previous_clock = F.coalesce(F.get(clocks, index - 1), "base")
        return F.greatest(previous_clock + F.col("increment") - clock, F.lit(0.0))

    return (
        with_computed_once(sides, clocks=player_clocks)
        .filter((F.size(clocks) > 0) & F.forall(clocks, F.isnotnull))
        .select(
            "username",
            "score",
            "base",
            "clocks",
            F.transform(clocks, compute_thinking_time).alias("thinking"),
        )
    )


def time_trouble(games: DataFrame) -> DataFrame:
    """Compute each player's thinking times, games in time trouble, and average score with and without time trouble."""
    in_trouble = F.col("in_trouble")
    return (
        get_sides_with_clocks(games)
        .select(
            "username",
            "score",
            F.size("clocks").alias("moves"),
            F.aggregate(
                "thinking", F.lit(0.0), lambda total, seconds: total + seconds
            ).alias("thought"),
            F.array_max("thinking").alias("longest"),
            (F.array_min("clocks") < F.col("base") / TIME_TROUBLE_DIVISOR).alias(
                "in_trouble"
            ),
        )
        .groupBy("username")
        .agg(
            F.count("*").alias("games"),
            F.sum("moves").alias("moves"),
            F.count_if(in_trouble).alias("trouble_games"),
            (F.sum("thought") / F.sum("moves")).alias("avg_think_seconds"),
            F.max("longest").alias("longest_think_seconds"),
            F.avg(F.when(in_trouble, F.col("score"))).alias("trouble_score"),
            F.avg(F.when(~in_trouble, F.col("score"))).alias("calm_score"),
        )
    )


def query_pgn_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PGN header tags of every stored game."""
    return extract_pgn_tags(inputs.silver_games(spark, data_dir))


def query_pgn_moves(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the moves of all stored games to a table and return its contents."""
    moves_table = Table(spark, folder or new_scratch_path(spark, "moves"))
    moves_table.replace(
        explode_pgn_moves(inputs.spread(inputs.silver_games(spark, data_dir)))
    )
    return moves_table.read()


def query_time_trouble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clock usage statistics for each player."""
    return time_trouble(inputs.spread(inputs.silver_games(spark, data_dir)))
