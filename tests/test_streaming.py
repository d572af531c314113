"""Tests that restart each streaming job after every micro-batch and replay its last batch."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from rookery.plans.ingest import ingest_bronze
from rookery.plans.warehouse import VERSIONED_SILVER_SCHEMA
from rookery.schemas import (
    BRONZE_SCHEMA,
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
    STAGED_SCHEMA,
)
from rookery.session import settings
from rookery.sources.tables import Table
from rookery.streaming.latency import RequestLatencyStream
from rookery.streaming.loading import BronzeStream, CleaningStream, SilverStream
from rookery.streaming.statistics import (
    CurrentRatingsStream,
    HourlyGamesStream,
    PlayerStatsStream,
)
from tests.support import (
    ABSENT,
    END_TIME,
    RUN_TIME,
    URL,
    document,
    frame,
    game,
    request,
    response,
    staged,
    stored,
    values,
    write_file,
)


def run_micro_batch(job, *rows_per_source):
    input_dirs = [Path(job.folder) / f"inbox-{i}" for i in range(len(job.feeds))]
    for input_dir, schema, rows in zip(input_dirs, job.feeds, rows_per_source):
        write_file(input_dir / f"{uuid4().hex}.parquet", schema, rows)
    query = job.start(*map(str, input_dirs))
    query.awaitTermination()
    return query


def replay_last_batch(job):
    """Restart as if the job had failed after writing its last micro-batch but before updating the commit log."""
    commits_dir = Path(job.folder) / "progress/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
    run_micro_batch(job)
    assert (commits_dir / str(last_batch_id)).exists()


def test_late_response_adds_fields_without_overwriting_newer_values(spark, warehouse):
    warehouse.bronze.replace(
        frame(spark, BRONZE_SCHEMA, [stored({"url": "u", "a": 0, "z": 0})])
    )
    job = BronzeStream(warehouse)
    failed_response = response(http_status=500)
    run_micro_batch(
        job,
        [
            response({"url": "u", "a": 9}, day=9),
            response({"url": "u", "b": 1, "c": 1}, day=1),
            failed_response,
        ],
    )
    run_micro_batch(
        job,
        [
            response({"url": "u", "a": 5, "b": None, "d": 5}, day=5, username="late"),
            failed_response,
        ],
    )
    replay_last_batch(job)

    (merged_row,) = warehouse.bronze.read().collect()
    assert json.loads(merged_row.payload) == {
        "url": "u",
        "a": 9,
        "b": None,
        "c": 1,
        "d": 5,
        "z": 0,
    }
    assert (merged_row.source_username, merged_row.extraction_timestamp.day) == (
        "ann",
        9,
    )
    assert values(job.failures.read(), "fetch_id") == [failed_response["fetch_id"]]


def test_each_document_is_routed_to_exactly_one_sink(warehouse):
    job = CleaningStream(warehouse, RUN_TIME)
    invalid_row = stored(document(2, white="Ann"))
    run_micro_batch(job, [stored(document(1))])
    run_micro_batch(job, [invalid_row, stored(document(3))])
    replay_last_batch(job)
    assert values(job.clean_games(), "game_id") == ["1", "3"]
    assert [row.asDict() for row in job.quarantine().collect()] == [
        invalid_row | {"error": "bad_player"}
    ]


def test_older_version_never_overwrites_newer_version(spark, warehouse):
    warehouse.silver.replace(
        frame(spark, SILVER_SCHEMA, [game(game_id="1"), game(game_id="untouched")])
    )
    job = SilverStream(warehouse, RUN_TIME)
    invalid_row = staged(9, "1", white_rating=2**31)
    run_micro_batch(
        job, [staged(5, "1", outcome="draw"), staged(5, "2", url="a"), invalid_row]
    )
    run_micro_batch(
        job, [staged(4, "1", outcome="loss"), staged(5, "2", url="b"), invalid_row]
    )
    replay_last_batch(job)
    assert values(job.result(), "game_id", "url", "outcome", "batch_id") == [
        ("1", f"{URL}1", "draw", 5),
        ("2", "b", "win", 5),
        ("untouched", f"{URL}untouched", "win", None),
    ]
    assert values(job.quarantine.read(), "batch_id", "broken_rules") == [
        (9, [("white_rating", "out_of_range")])
    ]


def test_batch_id_filter_is_pushed_down_to_skip_older_games(
    spark, warehouse, monkeypatch, capsys
):
    warehouse.silver.replace(frame(spark, SILVER_SCHEMA, [game(game_id="1")]))
    job = SilverStream(warehouse, RUN_TIME)
    original_swap = Table.swap

    def explain_then_swap(table, replaced, df):
        df.explain("formatted")
        original_swap(table, replaced, df)

    monkeypatch.setattr(Table, "swap", explain_then_swap)
    run_micro_batch(
        job, [staged(7, "1"), staged(5, "2"), staged(1, "3", white_rating=2**31)]
    )
    assert "GreaterThanOrEqual(batch_id,5)" in capsys.readouterr().out
    assert values(job.result(), "game_id", "batch_id") == [("1", 7), ("2", 5)]


def test_upsert_precedence_with_ties_null_batch_ids_and_duplicate_game_ids(
    spark, warehouse
):
    duplicate_row = game(game_id="twice", batch_id=9)
    tied_row = game(game_id="tied", batch_id=5)
    warehouse.silver.replace(
        frame(
            spark,
            VERSIONED_SILVER_SCHEMA,
            [
                duplicate_row,
                duplicate_row,
                tied_row,
                game(game_id="1"),
                game(game_id="2"),
            ],
        )
    )
    job = SilverStream(warehouse, RUN_TIME)
    run_micro_batch(job, [staged(6, "twice"), staged(5, "tied"), staged(5, "tied")])
    run_micro_batch(
        job, [staged(None, "1", url="a"), staged(None, "2", url="z"), staged(3, "new")]
    )
    run_micro_batch(job, [])
    assert values(job.result(), "game_id", "batch_id", "updated_at") == [
        ("1", None, END_TIME),
        ("2", None, RUN_TIME),
        ("new", 3, RUN_TIME),
        ("tied", 5, END_TIME),
        ("twice", 9, END_TIME),
    ]


def test_gold_updates_incrementally_without_accumulating_rounding_error(warehouse):
    job = PlayerStatsStream(warehouse, RUN_TIME)
    run_micro_batch(job, [game(white_rating=1501), *(game() for _ in range(199))])
    assert values(warehouse.gold.read(), "avg_rating") == [
        Decimal("1400.00"),
        Decimal("1500.01"),
    ]
    run_micro_batch(job, [game(black="Cy")])
    replay_last_batch(job)
    expected = [("Ann", 201, 1500), ("Bob", 200, 1400), ("Cy", 1, 1400)]
    assert values(job.result(), "username", "total_games", "avg_rating") == expected


def test_stream_with_unique_ids_does_not_read_existing_games(warehouse, monkeypatch):
    job = PlayerStatsStream(warehouse, RUN_TIME, unique_ids=True)
    original_read_stored = Table.read_stored
    tables_read = set()

    def spy_read_stored(table, *partitions):
        tables_read.add(table)
        return original_read_stored(table, *partitions)

    monkeypatch.setattr(Table, "read_stored", spy_read_stored)
    run_micro_batch(job, [game(), game()])
    run_micro_batch(job, [game()])
    assert tables_read == {warehouse.gold, warehouse.player_totals}
    replay_last_batch(job)
    assert (
        values(job.result(), "total_games") == [3, 3]
        and warehouse.silver.read().count() == 3
    )


@pytest.mark.parametrize("stopped_at", ["silver", "gold", "player_totals"])
def test_interrupted_batch_with_unique_ids_is_counted_exactly_once(
    warehouse, monkeypatch, stopped_at
):
    job = PlayerStatsStream(warehouse, RUN_TIME, unique_ids=True)
    original_publish = Table._publish

    def publish_or_fail(table, *args):
        if table is getattr(warehouse, stopped_at):
            raise OSError("stopped")
        original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_publish", publish_or_fail)
        run_micro_batch(job, [game(), game()])
    run_micro_batch(job)
    assert (
        values(job.result(), "total_games") == [2, 2]
        and warehouse.silver.read().count() == 2
    )


def test_batch_ingest_between_micro_batches_preserves_latest_documents(
    spark, warehouse, run
):
    job = BronzeStream(warehouse)
    run_micro_batch(job, [response({"url": "u", "a": 8}, {"url": "v", "a": 8}, day=8)])
    ingest_bronze(
        warehouse,
        run,
        frame(spark, RESPONSES_SCHEMA, [response({"url": "v", "a": 9}, day=9)]),
    )
    run_micro_batch(job, [response({"url": "u", "a": 3}, {"url": "v", "a": 3}, day=3)])
    assert [
        json.loads(payload)["a"]
        for _, payload in values(warehouse.bronze.read(), "url", "payload")
    ] == [8, 9]


def test_clean_rows_use_normalized_keys_and_quarantined_rows_keep_raw_keys(
    spark, warehouse
):
    job = CleaningStream(warehouse, RUN_TIME)
    run_micro_batch(
        job, [stored(document(url=ABSENT)), stored(document(url=ABSENT, end_time=None))]
    )
    output_df = spark.read.parquet(f"{job.folder}/documents")
    assert values(output_df, "sink", "url", "game_id") == [
        ("clean", "None", ""),
        ("quarantine", None, None),
    ]


def test_micro_batch_rewrites_only_rating_files_of_affected_players(spark, warehouse):
    job = CurrentRatingsStream(warehouse)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        run_micro_batch(job, [game(f"w{i}", f"b{i}") for i in range(10)])
    files_before = job.ratings.snapshot().files.keys()
    run_micro_batch(job, [game("w3", "newcomer")])
    assert (
        len(files_before) >= 10
        and len(files_before - job.ratings.snapshot().files.keys()) == 1
    )
    assert values(job.result(), "games") == [1] * 20 + [2]


def test_hourly_counts_deduplicate_refetched_games(warehouse):
    job = HourlyGamesStream(warehouse, RUN_TIME)
    first_response = response(
        document(1), document(1), document(url=ABSENT), document(2, end_time="60")
    )
    run_micro_batch(job, [first_response])
    run_micro_batch(
        job,
        [
            first_response,
            response(
                document(1, time_class="BLITZ"),
                document(3, end_time=60.5, time_class=5),
            ),
        ],
    )
    replay_last_batch(job)
    assert values(job.result()) == [
        (datetime(1970, 1, 1), "none", 1, 1),
        (datetime(2024, 1, 1), "blitz", 1, 3),
    ]


def test_backfilled_game_is_counted_without_overwriting_newer_rating(warehouse):
    def make_rated_game(day, rating):
        return game(
            end_time=datetime(2024, 1, day), white_rating=rating, black_rating=0
        )

    job = CurrentRatingsStream(warehouse)
    run_micro_batch(job, [make_rated_game(9, 1509)])
    assert values(job.result(), "previous_rating") == [None]
    run_micro_batch(
        job,
        [make_rated_game(1, 1900), make_rated_game(5, 1505), make_rated_game(2, 1502)],
    )
    replay_last_batch(job)
    assert values(job.result()) == [
        ("Ann", "blitz", 4, 1509, datetime(2024, 1, 9), 1505, 1900)
    ]


def test_requests_and_responses_join_regardless_of_arrival_order(warehouse):
    def make_attempt(fetch_id, request_id, status, **delay):
        fetched_at = END_TIME + timedelta(**delay)
        return response(
            fetch_id=fetch_id,
            request_id=request_id,
            http_status=status,
            fetched_at=fetched_at,
        )

    job = RequestLatencyStream(warehouse)
    early_attempt = make_attempt(1, 2, 404, seconds=1.5)
    run_micro_batch(
        job, [request(request_id=1)], [early_attempt, make_attempt(2, None, 200)]
    )
    later_attempts = [
        early_attempt,
        make_attempt(3, 1, None, hours=1),
        make_attempt(4, 1, 200, seconds=3601),
        make_attempt(5, 1, 200, seconds=-1),
    ]
    run_micro_batch(job, [request(request_id=2)], later_attempts)
    replay_last_batch(job)
    assert values(job.result()) == [(1, 2, 404, True, 1.5), (3, 1, None, False, 3600.0)]


def test_rows_are_partially_deduplicated_before_stateful_deduplication(warehouse):
    job = RequestLatencyStream(warehouse)
    attempt = response(request_id=1, fetched_at=END_TIME)
    (progress,) = run_micro_batch(
        job, [request(request_id=1)], [attempt] * 30_000
    ).recentProgress
    (dedupe_operator,) = [
        operator
        for operator in progress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert values(job.result(), "fetch_id") == [attempt["fetch_id"]]
