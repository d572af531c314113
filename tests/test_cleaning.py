"""Test every default value and validation rule using synthetic, intentionally malformed documents."""

import json
from datetime import datetime

import pytest

from rookery.operators.cleaning import (
    parse_and_validate_documents,
    rejected_documents,
    select_valid_games,
)
from rookery.plans.staging import restage_requested_months, stage_games
from rookery.schemas import BRONZE_SCHEMA, REQUESTS_SCHEMA
from tests.support import (
    ABSENT,
    END_SECONDS,
    END_TIME,
    RUN_TIME,
    collect_by_key,
    document,
    frame,
    request,
    stored,
    values,
)

VALID_CASES = [
    (
        {},
        {
            "game_id": "1",
            "end_time": END_TIME,
            "rating_diff": 100,
            "outcome": "win",
            "duration_minutes": 3.0,
        },
    ),
    ({"white_result": "timeout", "black_result": "WIN"}, {"outcome": "loss"}),
    ({"white_result": "agreed", "black_result": "agreed"}, {"outcome": "draw"}),
    ({"black_result": "win"}, {"outcome": "win"}),
    (
        {"white": ABSENT, "black": None},
        {"white_username": "unknown", "black_rating": 0, "outcome": "draw"},
    ),
    ({"white": [], "black": ""}, {"black_username": "unknown", "rating_diff": 0}),
    (
        {"white_username": None, "black_username": 40417},
        {"white_username": "None", "black_username": "40417"},
    ),
    (
        {"white_username": True, "black_username": "true"},
        {"white_username": "True", "black_username": "true"},
    ),
    ({"white_rating": ABSENT}, {"white_rating": 0, "rating_diff": -1400}),
    ({"white_rating": " +1600\n", "black_rating": 1400.7}, {"rating_diff": 200}),
    (
        {"white_rating": -3.9, "black_rating": True},
        {"white_rating": -3, "black_rating": 1},
    ),
    (
        {"white_rating": 2**63 - 1, "black_rating": -1},
        {"white_rating": 2**63 - 1, "rating_diff": None},
    ),
    ({"time_class": "RAPID "}, {"time_class": "rapid "}),
    (
        {"time_class": ABSENT, "rules": ABSENT, "pgn": ABSENT},
        {"time_class": "blitz", "rules": "chess", "pgn": ""},
    ),
    ({"time_class": None, "rules": None}, {"time_class": "none", "rules": "None"}),
    ({"rules": ["a", {"b": None}]}, {"rules": '["a",{"b":null}]'}),
    ({"rules": {"b": 1.0, "a": 2}}, {"rules": '{"b":1.0,"a":2}'}),
    ({"rules": {"b": 1.0, "a": 2}, "white": None}, {"rules": '{"b":1.0,"a":2}'}),
    ({"white": [], "black_username": 12.0}, {"black_username": "12.0"}),
    ({"time_control": ["60+1"]}, {"duration_minutes": 0.0}),
    ({"url": ABSENT}, {"url": "None", "game_id": ""}),
    ({"start_time": END_SECONDS - 100}, {"duration_minutes": 1.67}),
    ({"start_time": END_SECONDS + 90}, {"duration_minutes": -1.5}),
    ({"start_time": None, "time_control": "10+1"}, {"duration_minutes": 10 / 60}),
    ({"start_time": 0, "time_control": "600"}, {"duration_minutes": 0.0}),
    ({"time_control": "1/86400"}, {"duration_minutes": 0.0}),
    (
        {"start_time": END_SECONDS - 600, "time_control": "x+2"},
        {"duration_minutes": 10.0},
    ),
    ({"end_time": 1706745600}, {"end_time": RUN_TIME}),
    ({"end_time": -60}, {"end_time": datetime(1969, 12, 31, 23, 59)}),
    ({"end_time": -62135596800}, {"end_time": datetime(1, 1, 1)}),
    ({"end_time": 1678588200.000001}, {"end_time": datetime(2023, 3, 12, 2, 30, 0, 1)}),
    ({"end_time": True}, {"end_time": datetime(1970, 1, 1, 0, 0, 1)}),
    ('{"end_time": "x", "end_time": 60}', {"end_time": datetime(1970, 1, 1, 0, 1)}),
]

REJECTED_CASES = [
    *(
        ({"end_time": empty_value}, "missing_end_time")
        for empty_value in (ABSENT, None, 0, 0.0, False, "", [], {})
    ),
    *(
        (payload, "missing_end_time")
        for payload in (
            "",
            "[1]",
            '{"end_time": 6',
            '{"end_time": 6} x',
            '{"end_time": 6}]',
        )
    ),
    *(
        (json.dumps(document()) + suffix, "missing_end_time")
        for suffix in (" x", "]", ",{}", "}")
    ),
    (json.dumps(document()).replace('"', "'"), "missing_end_time"),
    (json.dumps(document(accuracy=float("nan"))), "missing_end_time"),
    ({"end_time": 0, "white_rating": None}, "missing_end_time"),
    ({"white": "Ann"}, "bad_player"),
    ({"black": [1], "white_rating": None}, "bad_player"),
    *(
        ({"black_rating": rating}, "bad_rating")
        for rating in (None, "1400.7", "1_400", "", [], 2**63, "١٢")
    ),
    *(
        ({"end_time": end_time}, "bad_end_time")
        for end_time in ("1704067800", [1], 99999999999999999, -62135596801)
    ),
    ({"end_time": END_SECONDS * 1000}, "bad_end_time"),
    ({"end_time": 1706745601, "black_result": None}, "future_end_time"),
    *(({"black_result": result}, "bad_result") for result in (None, True, 0, ["win"])),
    ({"white_result": 1, "start_time": "x"}, "bad_result"),
    *(
        ({"start_time": start_time}, "bad_start_time")
        for start_time in ("1704067200", "", [], {})
    ),
    *(
        ({"time_control": time_control}, "bad_time_control")
        for time_control in ("+2", "1.5+1")
    ),
]


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [
        stored(
            case_input if isinstance(case_input, str) else document(**case_input),
            doc_id=doc_id,
        )
        for doc_id, (case_input, _) in enumerate(VALID_CASES + REJECTED_CASES)
    ]
    validated_df = parse_and_validate_documents(
        frame(spark, BRONZE_SCHEMA, rows), RUN_TIME
    )
    return (
        rows,
        collect_by_key(select_valid_games(validated_df), "doc_id"),
        collect_by_key(rejected_documents(validated_df), "doc_id"),
    )


@pytest.mark.parametrize("number", range(len(VALID_CASES)))
def test_valid_document(outputs, number):
    _, valid_by_id, rejected_by_id = outputs
    expected = VALID_CASES[number][1]
    assert number not in rejected_by_id
    assert {column: valid_by_id[number][column] for column in expected} == expected


@pytest.mark.parametrize("number", range(len(REJECTED_CASES)))
def test_rejected_document_preserves_input_row_and_reports_first_error(outputs, number):
    rows, valid_by_id, rejected_by_id = outputs
    doc_id = len(VALID_CASES) + number
    assert doc_id not in valid_by_id
    assert rejected_by_id[doc_id].asDict() == rows[doc_id] | {
        "error": REJECTED_CASES[number][1]
    }


def test_run_time_defaults_to_current_time(spark):
    now = datetime.now().timestamp()
    rows = [
        stored(document(1, end_time=now - 600)),
        stored(document(2, end_time=now + 600)),
    ]
    validated_df = parse_and_validate_documents(frame(spark, BRONZE_SCHEMA, rows), None)
    assert values(validated_df, "game_id", "error") == [
        ("1", None),
        ("2", "future_end_time"),
    ]


def test_staging_records_validation_counts_and_rejected_documents(
    spark, warehouse, run
):
    rows = [
        stored(document(1)),
        stored(document(2), source_period=None),
        stored(document(3, white="Ann")),
    ]
    validation = stage_games(warehouse, run, frame(spark, BRONZE_SCHEMA, rows))
    assert (validation.valid_count, validation.invalid_count) == (2, 1)
    assert values(warehouse.staging.read(), "game_id", "source_period") == [
        ("1", "2024-01"),
        ("2", None),
    ]
    assert values(run.record("rejected_documents"), "game_id", "error") == [
        ("3", "bad_player")
    ]
    assert values(run.record("validation_counts")) == [
        ("ann", "2024-01", 1, 1),
        ("ann", None, 1, 0),
    ]


def test_restaging_replaces_only_player_months_with_valid_games(spark, warehouse, run):
    initial_rows = [
        stored(document(i), source_username=username)
        for i, username in enumerate(["007", "007", "7", "bob"])
    ]
    stage_games(warehouse, run, frame(spark, BRONZE_SCHEMA, initial_rows))
    bronze_rows = [
        stored(document(10), source_username="007"),
        stored(document(11, end_time=0), source_username="bob"),
    ]
    warehouse.bronze.replace(
        frame(
            spark,
            BRONZE_SCHEMA,
            [*bronze_rows, stored(document(12), source_username="7")],
        )
    )
    requests_df = frame(
        spark,
        REQUESTS_SCHEMA,
        [request("007", month="1"), request("bob"), request("cy"), request("")],
    )

    for _ in range(2):
        report_df = restage_requested_months(warehouse, run, requests_df)
        assert values(report_df, "source_username", "state", "games") == [
            ("007", "written", 1),
            ("7", "kept", 1),
            ("bob", "kept", 1),
            ("cy", "file_not_found", 0),
        ]
        assert values(warehouse.staging.read(), "game_id") == ["10", "2", "3"]
