"""Full-game replay to detect illegal moves and inconsistent results, and to index endgames."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions import pgn
from rookery.functions.board import Position, ending, play
from rookery.functions.results import is_standard
from rookery.openings.explorer import to_fen_placement
from rookery.sources import inputs

_PIECES = "KQRBNP"
_REPLAY_COLUMN_TYPES = {
    "plies": "int",
    "legal_plies": "int",
    "board": "string",
    "ending": "string",
}


def compute_final_positions(games: DataFrame) -> DataFrame:
    """Compute each standard game's final position and material, and check the stored outcome against the position.

    Replay stops before the first illegal or ambiguous move, in which case ``ending`` is ``illegal``.
    Otherwise it is ``checkmate``, ``stalemate`` or ``open``; draw rules never stop the replay. Requires no shuffle.
    """
    replay_udf = F.pandas_udf(
        _replay_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in _REPLAY_COLUMN_TYPES.items()),
    )
    replayed = games.where(is_standard()).select(
        "game_id", "outcome", replay_udf(pgn.moves(F.col("pgn"))).alias("end")
    )
    board = F.col("end.board")
    ending_type = F.col("end.ending")
    mate_outcome = F.when(F.col("end.plies") % 2 == 1, "win").otherwise("loss")
    expected_outcome = F.when(ending_type == "checkmate", mate_outcome).when(
        ending_type == "stalemate", "draw"
    )
    return replayed.select(
        "game_id",
        "end.plies",
        "end.legal_plies",
        to_fen_placement(board).alias("placement"),
        F.concat(
            _format_material(board, _PIECES),
            F.lit("v"),
            _format_material(board, _PIECES.lower()),
        ).alias("material"),
        "end.ending",
        (F.col("outcome") == expected_outcome).alias("outcome_agrees"),
    )


def _format_material(board: Column, pieces: str) -> Column:
    counts = {
        piece.upper(): 64 - F.length(F.replace(board, F.lit(piece))) for piece in pieces
    }
    return F.concat(*(F.repeat(F.lit(piece), count) for piece, count in counts.items()))


def _replay_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    def replay_game(moves: list[str]) -> tuple[int, int, str, str]:
        position = Position()
        for legal_plies, move in enumerate(moves):
            if (next_position := play(position, move)) is None:
                return len(moves), legal_plies, position.squares, "illegal"
            position = next_position
        return len(moves), len(moves), position.squares, ending(position)

    for batch in batches:
        yield pd.DataFrame(
            [replay_game([] if moves is None else moves) for moves in batch],
            columns=list(_REPLAY_COLUMN_TYPES),
        )


def query_final_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard game's final position and whether its moves are legal."""
    return compute_final_positions(inputs.spread(inputs.silver_games(spark, data_dir)))
