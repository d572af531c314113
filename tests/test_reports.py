"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import END_TIME, assert_same_rows, document, game, stored

TICK = timedelta.resolution


def end_time_plus(**offset):
    return END_TIME + timedelta(**offset)


def make_game_series(*outcomes):
    """Build one Ann vs. Bob game per outcome, with end times one minute apart."""
    return [
        game(outcome=outcome, end_time=end_time_plus(minutes=minute))
        for minute, outcome in enumerate(outcomes)
    ]


def make_rated_game(username, rating, end_time, **overrides):
    return game(
        username, white_rating=rating, black_rating=0, end_time=end_time, **overrides
    )


def of(value, rows, column_index=0):
    return [row for row in rows if row[column_index] == value]


@pytest.fixture
def report(ask):
    return lambda name, games: ask(name, silver_games=games)


def test_recent_form_counts_strictly_earlier_games_within_seven_days(report):
    end_times = [
        END_TIME,
        END_TIME,
        end_time_plus(days=7),
        end_time_plus(days=7) + TICK,
    ]
    games = [
        game(outcome=o, game_id=i, end_time=t)
        for o, i, t in zip(["win", "loss", "draw", "win"], "abcd", end_times)
    ]
    assert of(
        "Ann",
        report("recent_form", [*games, game(outcome=None), game(end_time=None)]),
        2,
    ) == [
        ("a", "white", "Ann", 1, None, None, 0),
        ("b", "white", "Ann", 2, 1.0, 0.0, 0),
        ("c", "white", "Ann", 3, 0.5, 604800.0, 2),
        ("d", "white", "Ann", 4, 0.5, 0.000001, 1),
    ]


def test_recent_form_window_covers_previous_ten_games(report):
    assert [
        row[4]
        for row in of(
            "Ann", report("recent_form", make_game_series("win", *["loss"] * 11)), 2
        )
    ][-2:] == [0.1, 0.0]


def test_streaks_skip_unfinished_games_and_break_ties_by_earliest_start(report):
    games = make_game_series("win", "aborted", "win", "draw", "win", "win", "loss")
    assert report("result_streaks", [*games, game("Cy", "Cy", "draw")]) == [
        ("Ann", 2, 1, 5, END_TIME, "loss", 1),
        ("Bob", 1, 2, 1, end_time_plus(minutes=6), "win", 1),
        ("Cy", 0, 0, 2, None, "draw", 2),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_session(report):
    games = [
        game(outcome="loss"),
        game(outcome="draw", end_time=end_time_plus(minutes=30)),
        game(black="Cy", outcome="loss", end_time=end_time_plus(minutes=31)),
        game(time_class="daily", end_time=end_time_plus(minutes=45)),
        game(black="Cy", end_time=end_time_plus(minutes=61) + TICK),
    ]
    assert of("Ann", report("play_sessions", games)) == [
        ("Ann", END_TIME, end_time_plus(minutes=31), 3, 0.5, 2, 1, 1, 0.5),
        (
            "Ann",
            end_time_plus(minutes=61) + TICK,
            end_time_plus(minutes=61) + TICK,
            1,
            1.0,
            1,
            0,
            0,
            0.0,
        ),
    ]


def test_leaderboard_ties_share_rank_and_previous_rank_requires_consecutive_months(
    report,
):
    monthly_ratings = [
        ("Ann", 1600, 1),
        ("Bob", 1600, 1),
        ("Cy", 1500, 1),
        ("Cy", 1700, 2),
        ("Ann", 1650, 3),
    ]
    games = [
        make_rated_game(name, rating - day, datetime(2023, month, 3 - day))
        for name, rating, month in monthly_ratings
        for day in range(3)
    ]
    games += [make_rated_game("Dee", 2000, datetime(2023, 1, day)) for day in (1, 2)]
    assert report("monthly_leaderboard", games) == [
        ("2023-01", "blitz", "Ann", 3, 1600, 1, 1.0, None),
        ("2023-01", "blitz", "Bob", 3, 1600, 1, 1.0, None),
        ("2023-01", "blitz", "Cy", 3, 1500, 3, 1 / 3, None),
        ("2023-02", "blitz", "Cy", 3, 1700, 1, 1.0, 3),
        ("2023-03", "blitz", "Ann", 3, 1650, 1, 1.0, None),
    ]


def test_daily_history_orders_simultaneous_games_by_id(report):
    games = [
        make_rated_game("Ann", rating, END_TIME, game_id=game_id)
        for game_id, rating in {"10": 1510, "2": 1490, "3": 1500}.items()
    ]
    games += [
        make_rated_game("Ann", 1530, end_time_plus(days=3)),
        make_rated_game("Ann", 9, end_time_plus(days=1), rules="chess960"),
    ]
    assert report("daily_rating_history", games) == [
        ("Ann", "blitz", date(2024, 1, 1), 3, 1510, 1510, 1490, 1500, None, None),
        ("Ann", "blitz", date(2024, 1, 4), 1, 1530, 1530, 1530, 1530, 30, 2),
    ]


def test_peak_and_drawdown_ties_use_earliest_timestamp(report):
    games = [
        make_rated_game("Ann", rating, end_time_plus(days=day))
        for day, rating in enumerate([1500, 1420, 1600, 1520, 1600, 1590])
    ]
    assert report(
        "peak_and_drawdown", [*games, make_rated_game("Cy", 900, END_TIME)]
    ) == [
        ("Ann", "blitz", 1600, end_time_plus(days=2), 1590, 80, end_time_plus(days=1)),
        ("Cy", "blitz", 900, END_TIME, 900, 0, None),
    ]


def test_ratings_are_forward_filled_from_strictly_earlier_games_within_ninety_days(
    report,
):
    end_times = {
        "a": END_TIME,
        "b": end_time_plus(days=90),
        "c": end_time_plus(days=90) + TICK,
        "d": None,
    }
    games = [
        game(game_id=game_id, white_rating=None, end_time=end_time)
        for game_id, end_time in end_times.items()
    ]
    games += [
        game(game_id="1", white_rating=1501),
        game(game_id="2", white_rating=1502),
        game("unknown"),
    ]
    games += [
        game("unknown", game_id="e", white_rating=0, end_time=end_time_plus(days=1))
    ]
    assert [(row[0], *row[3:]) for row in report("fill_missing_ratings", games)] == [
        ("a", None, None),
        ("b", 1502, "2"),
        *((game_id, None, None) for game_id in "cde"),
    ]


def test_time_class_records_use_each_players_perspective(report):
    games = [
        game(),
        game("Bob", "Ann", "draw", white_rating=0),
        game("Cy", "Cy", time_class=None),
        game(outcome="WIN"),
    ]
    assert report("time_class_records", games) == [
        ("Ann", "blitz", 2, 1, 1, 0, 1, 0.75, 1400.0),
        ("Bob", "blitz", 2, 1, 0, 1, 1, 0.25, 1450.0),
        ("Cy", None, 2, 1, 1, 1, 0, 0.5, 1450.0),
    ]


def test_performance_caps_rating_gap_and_counts_upsets_from_two_hundred_points(report):
    games = [
        game(black_rating=1700),
        game(black_rating=1699),
        game(outcome="loss", black_rating=2701),
    ]
    expected_score = 1 / (1 + 10**0.5) + 1 / (1 + 10 ** (199 / 400)) + 1 / 101
    actual = of(
        "Ann", report("performance_vs_expected", [*games, game(black_rating=0)])
    )
    assert_same_rows(
        actual,
        [("Ann", "2024-01", 3, 2.0, expected_score, 2 / expected_score, 6500 / 3, 1)],
    )


def test_rating_gaps_round_down_towards_negative_infinity(report):
    games = [
        game(black_rating=1501),
        game(outcome="draw", black_rating=1500),
        game(outcome="loss", black_rating=1),
    ]
    expected = [
        ("blitz", -50, 1, 1, 0, 0, 1.0, 1 / (1 + 10 ** (1 / 400))),
        ("blitz", 0, 1, 0, 1, 0, 0.5, 0.5),
    ]
    assert_same_rows(
        report("rating_gap_outcomes", games),
        [*expected, ("blitz", 800, 1, 0, 0, 1, 0.0, 100 / 101)],
    )


def test_cube_distinguishes_subtotals_from_null_values(report):
    cube = report(
        "outcome_cube",
        [
            game(),
            game("Cy", outcome="aborted", time_class=None, duration_minutes=Decimal(0)),
        ],
    )
    assert len(cube) == 12 and of(7, cube) == [
        (7, None, None, None, 2, 3, 1, 0, 0, 3.0)
    ]
    assert of(5, cube) == [
        (5, None, "blitz", None, 1, 2, 1, 0, 0, 3.0),
        (5, None, None, None, 1, 2, 0, 0, 0, None),
    ]


def test_activity_includes_every_hour_of_the_week(report):
    sunday_night = datetime(2024, 1, 8) - TICK
    rows = report(
        "activity_by_hour",
        [
            game(),
            game("Cy"),
            game(),
            game(end_time=sunday_night),
            game(time_class=None),
        ],
    )
    assert len(rows) == 168 and rows[1] == ("blitz", 1, 1, 0, 0, 0.0)
    assert [row for row in rows if row[3]] == [
        ("blitz", 1, 0, 3, 3, 0.75),
        ("blitz", 7, 23, 1, 2, 0.25),
    ]


def test_player_counts_as_returning_only_after_inactive_month(report):
    player_months = [
        ("Ann", 2023, 11),
        ("Bob", 2023, 11),
        ("Ann", 2023, 12),
        ("Ann", 2024, 1),
        *[("Bob", 2024, 1)] * 2,
    ]
    games = [
        game(name, "None", end_time=datetime(*year_month, 1))
        for name, *year_month in player_months
    ]
    assert report("cohort_retention", games) == [
        ("2023-11", 0, 2, 2, 1.0, 0),
        ("2023-11", 1, 2, 1, 0.5, 0),
        ("2023-11", 2, 2, 2, 1.0, 1),
    ]


def test_head_to_head_ignores_colours(report):
    games = [
        game(),
        game("Bob", "Ann", "loss", end_time=None),
        game("Bob", "Ann", "draw", end_time=end_time_plus(days=1)),
    ]
    games += [game("ann", "Bob", end_time=None), game("Cy", "Cy"), game(outcome=None)]
    assert report("head_to_head", games) == [
        ("Ann", "Bob", 3, 2, 0, 1, 1, END_TIME, end_time_plus(days=1)),
        ("Bob", "ann", 1, 0, 1, 0, 0, None, None),
    ]


def test_one_sided_pair_thresholds_are_inclusive(report):
    def make_pair_games(name, wins, draws, num_other_games):
        pair_games = [
            game(name, f"{name}-fed", outcome)
            for outcome in ["win"] * wins + ["draw"] * draws
        ]
        return pair_games + [
            game(f"other{i}", f"{name}-fed") for i in range(num_other_games)
        ]

    games = (
        make_pair_games("exact", 9, 1, 30)
        + make_pair_games("busy", 9, 1, 31)
        + make_pair_games("drawing", 8, 1, 0)
        + make_pair_games("brief", 4, 0, 0)
    )
    assert report(
        "one_sided_pairs",
        [*games, *make_pair_games("five", 5, 0, 0), game("exact", "Bob")],
    ) == [
        ("exact", "exact-fed", 10, 9, 0.25, 0.9, 1),
        ("five", "five-fed", 5, 5, 1.0, 1.0, 1),
    ]


def test_common_opponents_excludes_head_to_head_games(report):
    games = [
        game(),
        game("Ann", "Cy"),
        game("Cy", "Ann", "draw"),
        game("Cy", "Bob"),
        game("Ann", "Dee"),
    ]
    assert report(
        "common_opponents", [*games, game("Ann", "unknown"), game("Bob", "unknown")]
    ) == [
        ("Ann", "Bob", 1, 2, 1.5, 1, 0.0),
        ("Ann", "Cy", 1, 1, 1.0, 1, 1.0),
        ("Bob", "Cy", 1, 1, 0.0, 2, 0.5),
    ]


def test_tied_openings_share_popularity_rank(report):
    pgns = [
        '[ECO "A"]\n\n1. e4 e5 2. d4',
        '[ECO "A"]',
        '[ECO "B"]\n\n1. d4',
        '[ECO "C"]',
        "1. e4",
    ]
    games = [game(pgn=pgn, white_rating=1600, black_rating=1599) for pgn in pgns]
    assert report(
        "opening_stats",
        [*games, game(outcome="draw", pgn='[ECO "A"]', black_rating=1700)],
    ) == [
        ("A", 1200, 2, 2, 0, 0, 0.5, 1, 1.5),
        ("A", 1600, 1, 0, 1, 0, 1.0, 1, 0.0),
        ("B", 1200, 1, 1, 0, 0, 0.25, 2, 1.0),
        ("C", 1200, 1, 1, 0, 0, 0.25, 2, 0.0),
    ]


def test_repertoire_keeps_top_three_openings_and_breaks_ties_by_eco_code(report):
    games = [game(pgn=f'[ECO "{code}"]') for code in "DDCBA"] + [
        game("Cy", outcome="loss", pgn='[ECO "A"]')
    ]
    assert of("Ann", report("player_repertoire", games)) == [
        ("Ann", "white", 1, "D", 2, 0.4, 1.0, 1.0),
        ("Ann", "white", 2, "A", 1, 0.2, 1.0, 0.5),
        ("Ann", "white", 3, "B", 1, 0.2, 1.0, 1.0),
    ]


def test_unfinished_game_has_null_scores_and_is_a_draw_for_black(report):
    rows = report(
        "player_games",
        [game(game_id="1"), game(outcome=None, game_id="2", white_rating=None)],
    )
    assert [row[:8] for row in rows] == [
        ("1", "black", "Bob", 1400, "Ann", 1500, "loss", 0.0),
        ("1", "white", "Ann", 1500, "Bob", 1400, "win", 1.0),
        ("2", "black", "Bob", 1400, "Ann", None, "draw", None),
        ("2", "white", "Ann", None, "Bob", 1400, None, None),
    ]


def test_top_ten_wins_include_games_from_any_source_username(report):
    games = [game(game_id=f"tie{i}", end_time=None) for i in range(10)]
    games += [
        game("Cy", "ANN", "loss", game_id="top", source_username=None),
        game(game_id="x"),
        game(black_rating=0),
    ]
    expected_ids = ["top", "x", *(f"tie{i}" for i in range(8))]
    actual = report("best_wins_all_players", [*games, game("Cy", "Dee")])
    assert [row[:3] for row in actual] == [
        ("ann", rank, game_id) for rank, game_id in enumerate(expected_ids, 1)
    ]


def test_time_class_report_covers_each_source_username_from_whites_perspective(report):
    games = [
        game(),
        game(outcome="loss", white_rating=1501, duration_minutes=Decimal("0.1")),
        game(time_class=None),
    ]
    games += [game(outcome="draw", source_username="Ann"), game(source_username=None)]
    assert report("time_class_report_all_players", games) == [
        ("Ann", "blitz", 1, 1, "0.0%", "0.0%", "100.0%", 3.0, 1500),
        ("ann", "blitz", 1, 2, "50.0%", "50.0%", "0.0%", 1.6, 1501),
        ("ann", None, 2, 1, "100.0%", "0.0%", "0.0%", 3.0, 1500),
    ]


def test_time_trouble_starts_strictly_below_ten_percent_of_base_time(report):
    pgn = '[TimeControl "60+1"]\n\n1. e4 {[%clk 0:01:02]} e5 {[%clk 0:00:05.5]} 2. d4 {[%clk 0:00:06]}'
    assert report(
        "time_trouble", [game(pgn=pgn), game("Cy", "Dee", pgn=f"{pgn} d5 3. c4")]
    ) == [
        ("Ann", 1, 2, 0, 28.5, 57.0, None, 1.0),
        ("Bob", 1, 1, 1, 55.5, 55.5, 0.0, None),
    ]


def test_repeated_sequences_require_full_match_of_at_least_twenty_moves(report):
    moves = ["Nf3", "Nf6", "Ng1", "Ng8"] * 5
    games = [
        game(game_id="a", pgn=" ".join(moves), end_time=None),
        game("Cy", game_id="b", pgn=" {x} ".join(moves)),
    ]
    games += [
        game(pgn=" ".join(sequence))
        for sequence in (moves[:19], moves[:19], [*moves, "e4"], [*moves[:19], "Ng8+"])
    ]
    assert report("repeated_move_sequences", games) == [("b", 20, 2, 2, 3)]


def test_tournament_standings_apply_tiebreaks_before_sharing_rank(ask):
    pairings = [
        ("A", "B", "win"),
        ("C", "D", "win"),
        ("B", "D", "win"),
        ("E", "F", "agreed"),
        ("A", "unknown", "win"),
    ]
    games = [
        document(
            tournament="cup",
            white_username=white,
            black_username=black,
            white_result=result,
        )
        for white, black, result in pairings
    ]
    games += [
        document(tournament=""),
        document(tournament=7),
        document(tournament="cup", end_time=None),
    ]
    assert [
        row[1:] for row in ask("tournament_standings", raw_games=map(stored, games))
    ] == [
        ("A", 1, 1, 1.0, 1.0, 1.0, 1),
        ("B", 2, 1, 1.0, 1.0, 0.0, 2),
        ("C", 1, 1, 1.0, 0.0, 0.0, 3),
        ("D", 2, 0, 0.0, 2.0, 0.0, 6),
        ("E", 1, 0, 0.5, 0.5, 0.25, 4),
        ("F", 1, 0, 0.5, 0.5, 0.25, 4),
    ]
