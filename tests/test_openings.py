"""Tests for PGN parsing and game replay, using synthetic records that are sometimes deliberately malformed."""

import hashlib
import re

import pytest
from rookery.openings.endgames import compute_final_positions
from rookery.openings.explorer import (
    aggregate_opening_positions,
    build_opening_tree,
    query_opening_positions,
)
from rookery.openings.pgn_files import export_pgn_files
from rookery.openings.records import explode_pgn_moves, extract_pgn_tags
from rookery.schemas import SILVER_SCHEMA
from rookery.statements import statement
from tests.support import frame, game, values

SQUARES = [file + rank for rank in "87654321" for file in "abcdefgh"]


def placement(position):
    ranks = "/".join(re.findall(".{8}", position.squares))
    return re.sub(r"\.+", lambda match: str(len(match[0])), ranks)


def test_parses_moves_and_clocks_skipping_comments_and_invalid_tokens(spark):
    pgn = '[Event "e4"]\r\n\r\n1.e4!? {[%clk 0:02:59.5]} 1... e5 {d4} {[%clk 0:01:00]} $1 Nf3{x}Nc6 Zz9 O-O+ {cut a6'
    assert values(
        explode_pgn_moves(
            frame(spark, SILVER_SCHEMA, [game(pgn=pgn), game(pgn=None)])
        ).drop("game_id")
    ) == [
        (1, "white", "e4", 179.5),
        (2, "black", "e5", None),
        (3, "white", "Nf3", None),
        (4, "black", "Nc6", None),
        (5, "white", "O-O+", None),
    ]


def test_parses_moves_after_long_non_move_text(spark):
    pgn = (
        "e4 "
        + "junk " * 50_000
        + "{"
        + "d4\n[}\n" * 50_000
        + "} e5"
        + "\n[c4]" * 50_000
        + "\nNf3"
    )
    games_df = frame(spark, SILVER_SCHEMA, [game(pgn=pgn)])
    assert values(explode_pgn_moves(games_df), "ply", "move") == [
        (1, "e4"),
        (2, "e5"),
        (3, "Nf3"),
    ]
    assert values(build_opening_tree(games_df, min_games=1), "line") == [
        "e4",
        "e4 e5",
        "e4 e5 Nf3",
    ]


def test_tag_extraction_uses_first_well_formed_line(spark):
    pgn = '[Event "a \\"b\\" \\\\"]\r\n[Event "second"]\n[ECO ""]\n[Date "2024\n[Result "0-1"]'
    tags_df = extract_pgn_tags(frame(spark, SILVER_SCHEMA, [game(pgn=pgn)]))
    columns = "event", "eco", "game_date", "result", "result_agrees"
    assert values(tags_df, *columns) == [('a "b" \\', "", None, "0-1", False)]


def test_transpositions_are_aggregated_by_position(spark):
    rows = [
        game(pgn="e4 e5 Nf3 Nc6"),
        game(pgn="Nf3 Nc6 e4 e5 Ng1 Nb8 Nf3 Nc6", outcome="draw"),
        game(pgn="e5 e4"),
    ]
    positions_df = aggregate_opening_positions(
        frame(spark, SILVER_SCHEMA, rows), min_games=2
    )
    assert values(positions_df) == [
        ("r1bqkbnr/pppp1ppp/2n5/4p3/4P3/5N2/PPPP1PPP/RNBQKB1R", "white", 2, 1, 1, 0, 2),
        ("rnbqkbnr/pppp1ppp/8/4p3/4P3/5N2/PPPP1PPP/RNBQKB1R", "black", 2, 1, 1, 0, 2),
        ("rnbqkbnr/pppp1ppp/8/4p3/4P3/8/PPPP1PPP/RNBQKBNR", "white", 2, 1, 1, 0, 2),
    ]


def test_replays_games_to_final_position(spark):
    stalemate_pgn = (
        "e3 a5 Qh5 Ra6 Qxa5 h5 h4 Rah6 Qxc7 f6 Qxd7+ Kf7 Qxb7 Qd3 Qxb8 Qh7 Qxc8 Kg6 Qe6"
    )
    all_pieces = "KQRRBBNNPPPPPPPP"
    cases = {
        ("f3 e5 g4 Qh4", "loss"): (
            4,
            4,
            f"{all_pieces}v{all_pieces}",
            "checkmate",
            True,
        ),
        ("e4 e5 Bc4 a6 Qh5 a5 Qxf7#", "draw"): (
            7,
            7,
            f"{all_pieces}v{all_pieces[:-1]}",
            "checkmate",
            False,
        ),
        (stalemate_pgn, "draw"): (
            19,
            19,
            f"{all_pieces}vKQRRBNPPPP",
            "stalemate",
            True,
        ),
        (stalemate_pgn, None): (19, 19, f"{all_pieces}vKQRRBNPPPP", "stalemate", None),
        ("e4 f5 Qh5+", "win"): (3, 3, f"{all_pieces}v{all_pieces}", "open", None),
        ("e4 e5 Ke3 d6", "win"): (4, 2, f"{all_pieces}v{all_pieces}", "illegal", None),
        (None, "win"): (0, 0, f"{all_pieces}v{all_pieces}", "open", None),
    }
    rows = [game(pgn=pgn, outcome=outcome) for pgn, outcome in cases] + [
        game(rules="chess960")
    ]
    positions_df = compute_final_positions(frame(spark, SILVER_SCHEMA, rows))
    assert [row[1:] for row in values(positions_df.drop("placement"))] == list(
        cases.values()
    )
    assert (
        values(positions_df)[0][3] == "rnb1kbnr/pppp1ppp/8/4p3/6Pq/5P2/PPPPP2P/RNBQKBNR"
    )


def test_replay_preserves_duplicate_and_empty_games(spark):
    duplicate = game(game_id="twice", pgn="e4 e5 e8=Q")
    rows = [
        duplicate,
        duplicate,
        game(game_id="", pgn=""),
        game(game_id=None, pgn="junk"),
        game(rules=None),
    ]
    assert values(
        compute_final_positions(frame(spark, SILVER_SCHEMA, rows)),
        "game_id",
        "plies",
        "legal_plies",
        "ending",
    ) == [
        ("", 0, 0, "open"),
        ("twice", 3, 2, "illegal"),
        ("twice", 3, 2, "illegal"),
        (None, 0, 0, "open"),
    ]


def test_pgn_export_sorts_records_and_overwrites_files(spark, tmp_path, caplog):
    rows = [
        game(pgn=" last\r\nline\r\n", end_time=None),
        game(pgn="é second", game_id="9"),
        game(pgn="first", game_id="10"),
        *(game(pgn=pgn) for pgn in (None, " \n", "None")),
        game(pgn="other", source_username="Ann", source_period=None),
    ]
    for export_rows in (rows, rows[:-1]):
        report_df = export_pgn_files(
            frame(spark, SILVER_SCHEMA, export_rows), str(tmp_path)
        )
    content = "first\n\né second\n\nlast\nline\n\n".encode()
    path = "period-2024-01/player-ann.pgn"
    assert values(report_df) == [
        (path, "ann", "2024-01", 3, len(content), hashlib.sha256(content).hexdigest())
    ]
    assert (tmp_path / path).read_bytes() == content
    assert (
        tmp_path / "no-period/player-Ann.pgn"
    ).read_text() == "other\n\n" and "1 outdated" in caplog.text
