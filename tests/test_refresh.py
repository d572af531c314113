from pathlib import Path

import pytest
from rookery.plans.refresh import refresh_layers, refresh_player_month
from rookery.plans.warehouse import Warehouse
from rookery.schemas import (
    BRONZE_SCHEMA,
    REQUESTS_SCHEMA,
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
)
from rookery.sources import files
from tests.support import (
    ABSENT,
    RUN_TIME,
    document,
    frame,
    game,
    request,
    response,
    count_scanned_rows,
    stored,
    values,
)


@pytest.fixture
def requests(spark):
    usernames = ["ann", "ann", "bob", "collides", "down", "idle", "silent", ""]
    return frame(spark, REQUESTS_SCHEMA, map(request, usernames))


@pytest.fixture
def responses(spark):
    duplicate_id_doc = document(url="https://example.test/game/daily/7")
    return frame(
        spark,
        RESPONSES_SCHEMA,
        [
            response(document(1), document(2), document(3, end_time=0)),
            response(document(2), day=3, username="bob"),
            response(document(7), duplicate_id_doc, username="collides"),
            response(username="down", http_status=500),
            response(username="idle", http_status=404),
            response(document(9), username="never-requested"),
        ],
    )


def snapshot_layers(warehouse):
    return [
        values(table.read().drop("payload"))
        for table in (warehouse.bronze, warehouse.silver, warehouse.gold)
    ]


def test_invalid_input_does_not_block_other_player_months(
    warehouse, run, requests, responses
):
    refresh_layers(warehouse, run, requests, responses)
    assert values(run.record("summary").drop("period")) == [
        ("ann", "success", 3, 1, 1, "success", 1),
        ("bob", "success", 1, 1, 0, "success", 1),
        ("collides", "failed", 2, 2, 0, "refused", 0),
        ("down", "failed", 0, 0, 0, "not_run", 0),
        ("idle", "success", 0, 0, 0, "error", 0),
        ("silent", "failed", 0, 0, 0, "not_run", 0),
    ]
    assert values(warehouse.bronze.read(), "game_id") == ["1", "2", "3", "7", "7"]
    assert values(warehouse.silver.read(), "game_id", "source_username") == [
        ("1", "ann"),
        ("2", "bob"),
    ]
    assert values(warehouse.gold.read(), "username", "total_games") == [
        ("Ann", 2),
        ("Bob", 2),
    ]
    assert values(run.record("invalid_requests"), "username") == [""]
    assert values(run.record("failed_responses"), "source_username", "error") == [
        ("down", "http_error")
    ]
    assert values(run.record("rejected_documents"), "game_id", "error") == [
        ("3", "missing_end_time")
    ]
    assert values(run.record("refused_batches"), "source_username", "rule") == [
        ("collides", "duplicate")
    ]

    first_snapshot = snapshot_layers(warehouse)
    refresh_layers(warehouse, warehouse.run(RUN_TIME), requests, responses)
    assert snapshot_layers(warehouse) == first_snapshot


@pytest.mark.parametrize("stop_before", ["silver_games/versions", "finished/silver"])
def test_interrupted_run_resumes_from_persisted_state(
    spark, warehouse, requests, responses, monkeypatch, stop_before
):
    original_create_text = files.create_text

    def create_text_or_interrupt(session, path, text):
        if stop_before in path:
            raise InterruptedError(path)
        original_create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", create_text_or_interrupt)
        refresh_layers(warehouse, warehouse.run(RUN_TIME, "daily"), requests, responses)
    assert list(Path(warehouse.silver.path).rglob("*.parquet"))
    assert warehouse.silver.read().count() == (
        0 if stop_before == "silver_games/versions" else 2
    )

    reopened = Warehouse(spark, warehouse.root)
    for _ in range(2):
        refresh_layers(
            reopened,
            reopened.run(RUN_TIME, "daily"),
            requests.limit(0),
            responses.limit(0),
        )
    assert reopened.bronze.snapshot().version == reopened.gold.snapshot().version == 1

    baseline = Warehouse(spark, f"{warehouse.root}-undisturbed")
    refresh_layers(baseline, baseline.run(RUN_TIME), requests, responses)
    assert snapshot_layers(reopened) == snapshot_layers(baseline)


def test_rejects_are_recorded_without_rescanning_valid_games(spark, warehouse, run):
    num_games = 1000
    # Synthetic games, two of which are intentionally invalid.
    mostly_valid_response = response(
        *map(document, range(num_games)), document("rejected", end_time=0)
    )
    out_of_range_response = response(
        document("refused", white_rating=2**31), username="bob"
    )
    responses = frame(
        spark,
        RESPONSES_SCHEMA,
        [mostly_valid_response, out_of_range_response, response(http_status=500)],
    ).coalesce(1)
    requests = frame(spark, REQUESTS_SCHEMA, [request(), request("bob")])

    def count_full_scans(stage):
        return (
            count_scanned_rows(
                lambda: refresh_layers(warehouse, run, requests, responses, until=stage)
            )
            // num_games
        )

    assert (count_full_scans("bronze"), count_full_scans("silver")) == (3, 4)
    assert values(run.record("failed_responses"), "error") == ["http_error"]
    assert values(run.record("rejected_documents"), "game_id") == ["rejected"]
    assert values(run.record("refused_batches"), "source_username", "rule") == [
        ("bob", "out_of_range")
    ]


def test_null_and_duplicate_urls_are_merged_when_bootstrapping_bronze(spark):
    duplicate_row = stored(document(1))
    null_url_row = stored(document(url=ABSENT, pgn="kept"))
    warehouse = Warehouse.in_scratch(
        spark,
        raw_games=frame(
            spark, BRONZE_SCHEMA, [duplicate_row, duplicate_row, null_url_row]
        ),
    )
    run = warehouse.run(RUN_TIME)
    response_row = response(
        document(url=ABSENT, pgn=ABSENT, white_rating=1600), document(2)
    )
    refresh_layers(
        warehouse,
        run,
        frame(spark, REQUESTS_SCHEMA, [request()]),
        frame(spark, RESPONSES_SCHEMA, [response_row, response_row]),
    )
    assert values(warehouse.silver.read(), "game_id", "pgn", "white_rating") == [
        ("", "kept", 1600),
        ("1", "1. e4 e5", 1500),
        ("2", "1. e4 e5", 1500),
    ]
    assert all(
        run.record(name).isEmpty()
        for name in ("failed_responses", "rejected_documents", "refused_batches")
    )


def test_empty_parameters_are_rejected_before_any_write(warehouse, run, responses):
    with pytest.raises(ValueError, match="must not be empty"):
        refresh_player_month(warehouse, run, responses, year="")
    assert not Path(warehouse.root).exists()


def test_gold_is_refreshed_even_if_nothing_was_loaded(spark, warehouse, run, responses):
    warehouse.silver.replace(frame(spark, SILVER_SCHEMA, [game()]))
    summary_df = refresh_player_month(warehouse, run, responses, "idle", month="1")
    assert values(summary_df) == [("idle", "2024-01", "success", 0, 0, 0, "error", 0)]
    assert values(warehouse.gold.read(), "username") == ["Ann", "Bob"]


def test_refetch_rewrites_only_affected_player_buckets(spark, tmp_path):
    usernames = [f"player{i}" for i in range(12)]
    initial_df = frame(
        spark,
        RESPONSES_SCHEMA,
        [response(document(i), username=name) for i, name in enumerate(usernames)],
    )
    created = Warehouse.create(spark, str(tmp_path / "large"), player_buckets=64)
    refresh_layers(
        created,
        created.run(RUN_TIME),
        frame(spark, REQUESTS_SCHEMA, map(request, usernames)),
        initial_df,
    )

    warehouse = Warehouse(spark, created.root)
    files_by_table = {
        table: set(table.read().inputFiles())
        for table in (warehouse.bronze, warehouse.silver)
    }
    refetch_df = frame(
        spark,
        RESPONSES_SCHEMA,
        [response(document(0), document(1), day=3, username="player0")],
    )
    refresh_player_month(warehouse, warehouse.run(RUN_TIME), refetch_df, "player0")
    for table, files_before in files_by_table.items():
        assert (
            len(files_before) > 8
            and len(files_before - set(table.read().inputFiles())) == 2
        )
        assert values(table.read(), "source_username") == sorted(
            ["player0", "player0", *usernames[2:]]
        )
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse.root, player_buckets=2)
