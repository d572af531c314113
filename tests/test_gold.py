from decimal import Decimal

import pytest

from rookery.operators.gold import player_stats, player_totals, stats_from_totals
from rookery.reports.player import (
    get_best_wins,
    player_summary,
    build_time_class_report,
)
from rookery.schemas import SILVER_SCHEMA, STAGED_SCHEMA
from tests.support import RUN_TIME, collect_by_key, frame, game, values


@pytest.fixture(scope="module")
def games(spark):
    game_specs = [
        ("Ann", 1500, "Bob", 1400, "blitz", "win", 3),
        ("Bob", 1410, "Ann", 1510, "blitz", "loss", 0),
        ("Ann", 1521, "Cy", 1600, "rapid", "draw", 10),
        ("Dee", 0, "ann", 1490, "blitz", "win", 0),
    ]
    rows = [
        game(
            white,
            black,
            outcome,
            white_rating=white_rating,
            black_rating=black_rating,
            time_class=time_class,
            duration_minutes=Decimal(minutes),
        )
        for white, white_rating, black, black_rating, time_class, outcome, minutes in game_specs
    ]
    return frame(spark, SILVER_SCHEMA, rows)


def test_player_stats_aggregate_both_colours_by_case_sensitive_username(games):
    assert [" ".join(map(str, row)) for row in values(player_stats(games))] == [
        "Ann 3 1510.33 0.6667 0.0000 0.3333 6.50",
        "Bob 2 1405.00 0.0000 1.0000 0.0000 3.00",
        "Cy 1 1600.00 0.0000 0.0000 1.0000 10.00",
        "Dee 1 0.00 1.0000 0.0000 0.0000 0.00",
        "ann 1 1490.00 0.0000 1.0000 0.0000 0.00",
    ]


@pytest.mark.parametrize(("others", "mean"), [(200, "1500.00"), (199, "1500.01")])
def test_means_are_rounded_once(spark, others, mean):
    rows = [game(white_rating=1501), *(game() for _ in range(others))]
    assert collect_by_key(player_stats(frame(spark, SILVER_SCHEMA, rows)), "username")[
        "Ann"
    ].avg_rating == Decimal(mean)


def test_player_summary(games):
    assert values(player_summary(player_stats(games), "Ann")) == [
        ("Ann", 3, 1510, "66.7%", "0.0%", "33.3%", 6.5)
    ]


def test_time_class_report_is_ordered_and_case_sensitive(games):
    assert [tuple(row) for row in build_time_class_report(games, "ann").collect()] == [
        ("blitz", 1, 3, "66.7%", "33.3%", "0.0%", 1.0, 970),
        ("rapid", 2, 1, "0.0%", "0.0%", "100.0%", 10.0, 1521),
    ]
    assert build_time_class_report(games, "Ann").collect() == []


def test_best_wins_are_ordered_and_ignore_case(games):
    actual = [
        (row.place, row.opponent, row.opponent_rating)
        for row in get_best_wins(games, "ANN").collect()
    ]
    assert actual == [(1, "Bob", 1410), (2, "Bob", 1400)]


def assert_totals_match_rebuild(warehouse):
    rebuilt_df = player_totals(warehouse.silver.read())
    assert values(stats_from_totals(warehouse.player_totals.read())) == values(
        stats_from_totals(rebuilt_df)
    )
    assert set(values(warehouse.gold.read().drop("last_updated"))) >= set(
        values(stats_from_totals(rebuilt_df))
    )
