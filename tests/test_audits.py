"""Test each audit on a few synthetic rows against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import (
    ABSENT,
    END_SECONDS,
    END_TIME,
    RUN_TIME,
    document,
    game,
    request,
    response,
    staged,
    stored,
)

TICK = timedelta.resolution


def test_backfill_treats_month_as_complete_once_fetched_after_month_end(ask):
    def make_response(month, fetched_at, **changes):
        return response(year="2023", month=month, fetched_at=fetched_at, **changes)

    end_of_november = datetime(2023, 12, 1) - TICK
    responses = [
        make_response("10", datetime(2023, 11, 1)),
        make_response("11", end_of_november),
        make_response("12", RUN_TIME, body="["),
    ]
    requests = [
        request(year="2023", month="10"),
        request("bob", month="13"),
        request("cy", year="1999"),
    ]
    assert ask(
        "backfill_plan", archive_requests=requests, archive_responses=responses
    ) == [
        ("ann", "2023-11", "partial", end_of_november),
        ("ann", "2023-12", "failed", None),
        ("ann", "2024-01", "never_fetched", None),
    ]


def test_fetch_health_counts_each_attempt_once(ask):
    failures = [response(http_status=status) for status in (None, 429, 500)] + [
        response(username="bob", body="<")
    ]
    responses = [response(document(), document())] * 2 + failures
    assert ask("fetch_health", archive_responses=responses) == [
        (date(2024, 1, 2), 5, 2, 1, 1, 1, 1, 0.8, 2)
    ]


def test_game_is_reported_vanished_only_if_missing_from_later_successful_fetch(ask):
    games = {"url": "gone"}, {"url": "kept"}
    responses = [
        response(*games, day=2),
        response(*games, day=3),
        response(games[1], day=4),
        response(day=5, body=""),
    ]
    fetch_times = (datetime(2024, 1, day) for day in (2, 3, 4))
    assert ask("vanished_games", archive_responses=responses) == [
        ("ann", "2024-01", "gone", *fetch_times)
    ]


def test_unrequested_archives_ignore_case_and_placeholders(ask):
    games = [
        game(),
        game("BOB", "unknown", white_rating=0),
        game("Cy", "Dee", end_time=None),
    ]
    actual = ask(
        "unrequested_archives",
        silver_games=games,
        archive_requests=[request("ANN", month="1")],
    )
    assert actual == [("bob", "2024", "01", 2, 1400, END_TIME)]


def test_rating_jumps_flag_changes_over_fifty_points(ask):
    games = [
        game(game_id=str(i), white_rating=rating)
        for i, rating in enumerate([1500, 1550, 0, 1499])
    ]
    assert ask("rating_jumps", silver_games=games) == [
        ("Ann", "blitz", "1", END_TIME, "3", END_TIME, 1499, -51)
    ]


def test_schema_drift_inspects_nested_objects_one_level_deep(ask):
    documents = [stored('{"a": "x", "a": 1, "b": {"c": {"d": 1}}}'), stored("[1]")]
    documents += [
        stored({"a": 2.5, "b": [{"c": 1}], "e": None}, extraction_timestamp=None)
    ]
    assert [row[1:] for row in ask("payload_schema_drift", raw_games=documents)] == [
        ("a", "number", 2, 1.0, END_TIME),
        ("b", "array", 1, 0.5, None),
        ("b", "object", 1, 0.5, END_TIME),
        ("b.c", "object", 1, 0.5, END_TIME),
        ("e", "null", 1, 0.5, None),
    ]


def test_quality_report_counts_valid_rows_once_and_breaks_error_ties_by_name(ask):
    games = [
        document(end_time=None, pgn=""),
        document(white_rating=None),
        document(white=ABSENT, black=ABSENT, pgn=None, time_control="600"),
        document(start_time=END_SECONDS + 60),
    ]
    actual = ask(
        "bronze_quality_report",
        raw_games=[stored(payload, source_period=None) for payload in games],
    )
    assert actual == [(None, 4, 2, 0.5, "bad_rating", 1, 1, 1, 1, 1)]


def test_game_ending_uses_non_winning_player_result(ask):
    games = [
        document(white_result="WIN", accuracies={"white": 90, "black": 71}),
        document(
            white_result="Resigned",
            black_result="win",
            accuracies={"white": "90", "black": 1},
        ),
        *[document(white_result="agreed", end_time=None)] * 2,
        document(time_control=600),
    ]
    assert ask("endings_by_time_control", raw_games=map(stored, games)) == [
        ("180+2", "agreed", 2, 0.5, 0, None),
        ("180+2", "resigned", 2, 0.5, 1, 80.5),
    ]


def test_reconciliation_returns_first_matching_state(ask):
    games = [
        document(1),
        document(1, rules="other"),
        document(2),
        document(3, end_time=0),
        document(url=ABSENT),
    ]
    silver_rows = [
        game(game_id="1", pgn=None),
        game(game_id="2", time_class=None),
        game(game_id="3"),
        game(game_id="4"),
    ]
    assert ask(
        "layer_reconciliation", raw_games=map(stored, games), silver_games=silver_rows
    ) == [
        ("", 1, 1, False, "not_loaded"),
        ("1", 2, 2, True, "agrees"),
        ("2", 1, 1, True, "differs"),
        ("3", 1, 0, True, "rejected"),
        ("4", 0, 0, True, "silver_only"),
    ]


def test_game_id_collision_requires_distinct_urls(ask):
    actual = ask(
        "game_id_collisions",
        raw_games=[stored({"url": "live/7"}), stored({"url": "live/8"})],
        staged_games=[staged(1, "7", url="daily/7")] * 2
        + [staged(1, "8", url="live/8")],
        silver_games=[game(game_id="7", url=None), game(game_id="8", url="live/8")],
    )
    assert actual == [("7", 2, "daily/7", "live/7", 1, 2, None)]


def test_contradictions_are_counted_with_an_example(ask):
    games = [game(game_id=game_id, rating_diff=0) for game_id in "21"] + [
        game(rating_diff=None)
    ]
    games += [game(game_id="3", source_username="cy", duration_minutes=Decimal(-1))]
    assert [row[1:] for row in ask("silver_contradictions", silver_games=games)] == [
        ("ended_before_it_started", 1, 0.25, "3"),
        ("owner_did_not_play", 1, 0.25, "3"),
        ("wrong_rating_diff", 2, 0.5, "1"),
    ]


def test_load_is_late_on_or_after_eighth_of_next_month(ask):
    end_time = datetime(2024, 1, 31)
    deadline = datetime(2024, 2, 8)
    load_times = [
        end_time - timedelta(hours=1),
        end_time + timedelta(minutes=90),
        deadline - TICK,
        deadline,
        None,
    ]
    games = [game(end_time=end_time, updated_at=load_time) for load_time in load_times]
    assert ask("load_lag", silver_games=games) == [("2024-01", 4, 1.5, 192.0, 192.0, 1)]


def test_duplicate_games_keep_latest_loaded_and_break_ties_by_id(ask):
    games = [
        game(game_id=game_id, updated_at=load_time)
        for game_id, load_time in {"1": None, "20": RUN_TIME, "3": RUN_TIME}.items()
    ]
    games += [
        game(pgn="None"),
        game(pgn="None"),
        game("Bob", "Ann"),
        game(end_time=END_TIME + TICK),
    ]
    expected = [("1", "20", 3, False), ("20", "20", 3, True), ("3", "20", 3, False)]
    assert ask("duplicate_games", silver_games=games) == expected


def test_username_variants_prefer_most_frequent_spelling_and_break_ties_by_code_point(
    ask,
):
    games = [game("éva", "éva"), game(" Éva ", "bob"), game("Cy", "Bob")]
    assert ask("username_variants", silver_games=games) == [
        (" Éva ", "éva", "éva", 1, 3),
        ("Bob", "bob", "Bob", 1, 2),
        ("bob", "bob", "Bob", 1, 2),
        ("éva", "éva", "éva", 2, 3),
    ]


def test_returning_owner_starts_new_ownership_interval(ask):
    owner_by_day = {2: "ann", 3: "Ann", 4: "ann"}
    responses = [
        response({"url": "u"}, {}, username=username, day=day)
        for day, username in owner_by_day.items()
    ]
    jan_3 = datetime(2024, 1, 3)
    jan_4 = datetime(2024, 1, 4)
    assert ask(
        "ownership_history",
        raw_games=[stored({"url": "u"})],
        archive_responses=responses * 2,
    ) == [
        ("u", 1, "ann", END_TIME, jan_3, 2),
        ("u", 2, "Ann", jan_3, jan_4, 1),
        ("u", 3, "ann", jan_4, None, 1),
    ]
