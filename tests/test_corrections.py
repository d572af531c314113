"""Tests for account erasure and reprocessing of rejected documents."""

from datetime import datetime

import pytest

from rookery.operators.cleaning import parse_and_validate_documents
from rookery.plans.readmission import reprocess_rejects
from rookery.plans.staging import stage_games
from rookery.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, STAGED_SCHEMA
from tests.support import RUN_TIME, document, frame, game, stored, values


def test_field_violating_waived_rule_is_treated_as_missing(spark):
    invalid_fields = [
        {"white": "Ann"},
        {"white_result": 1},
        {"time_control": "x+1"},
        {"end_time": "x"},
        {"start_time": "x"},
    ]
    bronze_df = frame(
        spark, BRONZE_SCHEMA, [stored(document(**fields)) for fields in invalid_fields]
    )
    validated_df = parse_and_validate_documents(
        bronze_df,
        RUN_TIME,
        ["bad_player", "bad_result", "bad_time_control", "bad_end_time"],
    )
    assert [
        row[1:]
        for row in values(
            validated_df,
            "doc_id",
            "error",
            "white_username",
            "outcome",
            "duration_minutes",
        )
    ] == [
        (None, "unknown", "draw", 3.0),
        (None, "Ann", "draw", 3.0),
        (None, "Ann", "win", 0.0),
        ("missing_end_time", "Ann", "win", 3.0),
        ("bad_start_time", "Ann", "win", 3.0),
    ]
    with pytest.raises(ValueError, match="no rule bad_luck"):
        parse_and_validate_documents(bronze_df, RUN_TIME, ["bad_luck"])


def test_reprocessing_loads_valid_documents_and_quarantines_the_rest(
    spark, warehouse, run
):
    documents = [
        stored(document(1, white_rating=None, start_time="noon"), doc_id=1),
        stored(document(2, end_time=1_900_000_000), doc_id=2, source_username=None),
        stored(document(3, black_rating="n/a", white_result=None), doc_id=3),
        stored(
            document(4, black_rating="n/a", white_username="x" * 129),
            doc_id=4,
            source_username="bob",
        ),
    ]
    stage_games(warehouse, run, frame(spark, BRONZE_SCHEMA, documents))
    warehouse.silver.replace(
        frame(spark, SILVER_SCHEMA, [game(game_id="1"), game(game_id="other")])
    )
    reprocess_args = (
        warehouse.run(datetime(2034, 1, 1)),
        run.table("rejected_documents"),
        ["bad_rating", "bad_start_time"],
    )

    assert values(reprocess_rejects(warehouse, *reprocess_args)) == [
        (1, "bad_rating", None, "loaded", "1"),
        (2, "future_end_time", None, "loaded", "2"),
        (3, "bad_rating", "bad_result", "rejected", None),
        (4, "bad_rating", None, "refused", None),
    ]
    loaded_df = warehouse.silver.read().filter("year(updated_at) = 2034")
    assert values(loaded_df, "white_rating", "rating_diff", "duration_minutes") == [
        (0, -1400, 3),
        (1500, 100, 3),
    ]

    snapshot_before = warehouse.silver.snapshot()
    reprocess_rejects(warehouse, *reprocess_args)
    assert (
        warehouse.silver.snapshot() == snapshot_before
        and warehouse.silver.read().count() == 3
    )
    assert values(
        run.record("rejected_documents"), "doc_id", "payload", "first_error", "error"
    ) == [
        (3, documents[2]["payload"], "bad_rating", "bad_result"),
        (4, documents[3]["payload"], "bad_rating", "refused_batch"),
    ]
