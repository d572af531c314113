"""An opening explorer, indexed by move sequence and by resulting position."""

import functools

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.functions.board import EMPTY, Position, play
from rookery.functions.results import is_finished, is_standard, result_counts
from rookery.operators.projection import with_computed_once
from rookery.sources import inputs
from rookery.sources.scratch import materialize

TREE_PLIES = 10
POSITION_PLIES = 12
MIN_GAMES = 5

_COUNT_COLUMNS = ["games", "white_wins", "draws", "black_wins"]


def build_opening_tree(
    games: DataFrame, max_plies: int = TREE_PLIES, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return each common opening line with its result counts and its share of the parent line's games."""
    # The root is the empty line at depth 0, which counts all games with at least one move.
    lines = materialize(
        _aggregate_opening_lines(games, max_plies)
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.size(F.split("line", " "))))
        )
        .groupBy(_first_moves("depth").alias("line"), "depth")
        .agg(*_sum_result_counts())
        .where(F.col("games") >= min_games),
        "lines",
    )
    parents = lines.select(
        F.col("line").alias("parent"), F.col("games").alias("parent_games")
    )
    return (
        lines.where(F.col("depth") > 0)
        .withColumn("parent", _first_moves(F.col("depth") - 1))
        .join(parents, "parent")
        .select(
            "line",
            "depth",
            *_COUNT_COLUMNS,
            (F.col("games") / F.col("parent_games")).alias("share")
        )
    )


def aggregate_opening_positions(
    games: DataFrame, max_plies: int = POSITION_PLIES, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return each common opening position with its result counts and the number of move orders that reach it.

    Games are pre-aggregated by opening line, so each distinct line is replayed once. The lines are
    sorted so that adjacent rows reuse cached positions for their common prefix.
    """
    num_partitions = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boards = F.pandas_udf(_replay_lines, "array<string>")("line")
    ply = F.col("index") + 1
    return (
        _aggregate_opening_lines(games, max_plies)
        .repartitionByRange(num_partitions, "line")
        .sortWithinPartitions("line")
        .select("*", F.posexplode(boards).alias("index", "board"))
        .where(F.isnotnull("board"))
        .groupBy(
            "board",
            F.when(ply % 2 == 0, "white").otherwise("black").alias("to_move"),
            _first_moves(ply),
        )
        .agg(*_sum_result_counts())
        .groupBy("board", "to_move")
        .agg(*_sum_result_counts(), F.count("*").alias("move_orders"))
        .where(F.col("games") >= min_games)
        .select(
            to_fen_placement(F.col("board")).alias("placement"),
            "to_move",
            *_COUNT_COLUMNS,
            "move_orders"
        )
    )


def _aggregate_opening_lines(games: DataFrame, max_plies: int) -> DataFrame:
    line = F.array_join(pgn.extract_first_moves(F.col("pgn"), max_plies), " ")
    eligible_games = games.where(is_finished() & is_standard())
    return (
        with_computed_once(eligible_games, line=line)
        .where(F.col("line") != "")
        .groupBy("line")
        .agg(*result_counts())
    )


def _first_moves(plies: Column | str) -> Column:
    return F.call_function("substring_index", "line", F.lit(" "), plies)


def _sum_result_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _replay_lines(lines: pd.Series) -> pd.Series:
    """Return the board after each move of each line, stopping at the first illegal move. Repeated positions are None."""
    play_cached = functools.lru_cache(maxsize=256)(play)

    def replay_line(line: str) -> list[str | None]:
        position, visited, boards = Position(), set(), []
        for move in line.split(" "):
            position = play_cached(position, move)
            if position is None:
                break
            position_key = position.squares, position.white_to_move
            boards.append(None if position_key in visited else position.squares)
            visited.add(position_key)
        return boards

    return lines.map(replay_line)


def to_fen_placement(board: Column) -> Column:
    """Convert 64 squares to Forsyth-Edwards Notation: slash-separated ranks with run-length encoded empty squares."""
    placement = F.regexp_replace(board, "(.{8})(?=.)", "$1/")
    for length in range(8, 0, -1):
        placement = F.replace(placement, F.lit(EMPTY * length), F.lit(str(length)))
    return placement


def query_opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common opening lines of up to ten plies."""
    return build_opening_tree(inputs.spread(inputs.silver_games(spark, data_dir)))


def query_opening_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common positions within the first twelve plies, regardless of move order."""
    return aggregate_opening_positions(
        inputs.spread(inputs.silver_games(spark, data_dir))
    )
