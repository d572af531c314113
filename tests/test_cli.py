import json
from datetime import datetime
from functools import partial

import pytest

from rookery import cli
from rookery.schemas import (
    BRONZE_SCHEMA,
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
    STAGED_SCHEMA,
)
from rookery.sources.service import GameService
from tests.support import (
    document,
    frame,
    game,
    request,
    response,
    staged,
    stored,
    values,
    write_file,
    write_tables,
)


@pytest.fixture
def command(spark, capsys):
    def run_cli(command_line, *extra_args):
        cli.main([*command_line.split(), *extra_args], spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def offline(monkeypatch):
    """Stub the game service to return one game for ann and HTTP 500 for all other users."""

    def fake_get(url, timeout_seconds):
        return (
            (200, json.dumps({"games": [document(5)]})) if "/ann/" in url else (500, "")
        )

    service = partial(GameService, retry_wait_seconds=0, get=fake_get)
    service.concurrency = 2
    monkeypatch.setattr(cli, "GameService", service)


def test_adopt_refresh_load_and_query(command, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_games=[
            stored(document(1)),
            stored({"url": document(1)["url"], "time_class": "rapid"}),
        ],
        silver_games=[game(game_id="old")],
        archive_requests=[request()],
        archive_responses=[response(document(2))],
    )
    write_file(tmp_path / "staged/batch.parquet", STAGED_SCHEMA, [staged(1, "3")])

    command(f"adopt --warehouse {warehouse.root} --data {data_dir}")
    assert "success" in command(
        f"refresh --warehouse {warehouse.root} --data {data_dir}"
    )
    command(f"load --warehouse {warehouse.root} {tmp_path}/staged")
    expected = [("1", "rapid"), ("2", "blitz"), ("3", "blitz"), ("old", "blitz")]
    assert values(warehouse.silver.read(), "game_id", "time_class") == expected

    assert "100.0%" in command(
        f"query player_summary --data {warehouse.root} --player Ann"
    )
    total_games_sql = (
        "SELECT concat('total ', sum(total_games)) FROM analytics.gold_player_stats"
    )
    assert "total 8" in command(f"sql --warehouse {warehouse.root}", total_games_sql)
    with pytest.raises(FileExistsError):
        command(f"adopt --warehouse {warehouse.root} --data {data_dir}")
    with pytest.raises(SystemExit, match="takes no player"):
        command(f"query load_lag --data {data_dir} --player Ann")


@pytest.mark.usefixtures("offline")
def test_fetch_downloads_once_per_run_and_fails_on_service_error(command, warehouse):
    fetch_command = (
        f"fetch --warehouse {warehouse.root} --base-url https://example.test --month 1"
    )
    for _ in range(2):
        assert "success" in command(f"{fetch_command} --username ann --run-id first")
    with pytest.raises(SystemExit, match="the run failed"):
        command(f"{fetch_command} --username bob")
    assert values(warehouse.silver.read(), "game_id") == ["5"]
    assert values(warehouse.requests.read(), "request_id", "username") == [
        (1, "ann"),
        (2, "bob"),
    ]
    assert values(warehouse.responses.read(), "request_id", "http_status") == [
        (1, 200),
        *[(2, 500)] * 3,
    ]


def test_stream_processes_available_files_and_stops(command, warehouse, tmp_path):
    write_file(tmp_path / "inbox/batch.parquet", STAGED_SCHEMA, [staged(1, "1")])
    command(f"stream silver --warehouse {warehouse.root} {tmp_path}/inbox")
    assert values(warehouse.silver.read(), "game_id") == ["1"]


def test_only_player_stats_stream_accepts_unique_ids_flag(command, warehouse, tmp_path):
    write_file(tmp_path / "inbox/games.parquet", SILVER_SCHEMA, [game()])
    command(
        f"stream player-stats --unique-ids --warehouse {warehouse.root} {tmp_path}/inbox"
    )
    assert values(warehouse.gold.read(), "username", "total_games") == [
        ("Ann", 1),
        ("Bob", 1),
    ]
    with pytest.raises(SystemExit, match="takes no --unique-ids"):
        command(
            f"stream silver --unique-ids --warehouse {warehouse.root} {tmp_path}/inbox"
        )


def test_stage_then_dry_run_and_incremental_load(spark, command, warehouse, tmp_path):
    warehouse.bronze.replace(
        frame(
            spark,
            BRONZE_SCHEMA,
            [stored(document(1)), stored(document(2), source_username="bob")],
        )
    )
    data_dir = write_tables(tmp_path / "data", archive_requests=[request()])
    assert "written" in command(f"stage --warehouse {warehouse.root} --data {data_dir}")

    assert "insert" in command(
        f"load --warehouse {warehouse.root} --data {data_dir} --dry-run"
    )
    assert warehouse.silver.snapshot().version == 0
    for _ in range(2):
        command(f"load --warehouse {warehouse.root} --data {data_dir} --incremental")
        assert values(warehouse.gold.read(), "username", "total_games") == [
            ("Ann", 1),
            ("Bob", 1),
        ]
    assert "/player_totals/data/" in command(
        f"obsolete --warehouse {warehouse.root} --kept-versions 1"
    )


def test_load_reports_missing_or_empty_staging_path(command, warehouse, tmp_path):
    with pytest.raises(SystemExit, match="file_not_found"):
        command(f"load --warehouse {warehouse.root} {tmp_path}/staged")
    write_file(tmp_path / "staged/empty.parquet", STAGED_SCHEMA, [])
    assert "skipped" in command(f"load --warehouse {warehouse.root} {tmp_path}/staged")
    assert warehouse.silver.snapshot().version == 0
    report = command(
        f"load-files --warehouse {warehouse.root} {tmp_path}/staged empty.parquet other.parquet"
    )
    assert "skipped" in report and "file_not_found" in report


def test_restarted_run_reuses_original_run_time(command, warehouse, tmp_path):
    load_command = (
        f"load --warehouse {warehouse.root} {tmp_path}/staged --run-id nightly"
    )
    with pytest.raises(SystemExit):
        command(f"{load_command} --run-time 2024-02-01T01:00+01:00")
    write_file(tmp_path / "staged/batch.parquet", STAGED_SCHEMA, [staged(1, "1")])
    command(load_command)
    assert values(warehouse.silver.read(), "updated_at") == [datetime(2024, 2, 1)]


def test_readmit_rejected_game_then_erase_player(spark, command, warehouse, tmp_path):
    warehouse.bronze.replace(
        frame(spark, BRONZE_SCHEMA, [stored(document(white_rating="n/a"))])
    )
    data_dir = write_tables(tmp_path / "data", archive_requests=[request()])
    command(f"stage --warehouse {warehouse.root} --data {data_dir} --run-id first")
    assert "loaded" in command(
        f"readmit --warehouse {warehouse.root} --from-run first --waive bad_rating"
    )
    assert "Bob" in command(
        f"sql --warehouse {warehouse.root}", "SELECT username FROM gold_player_stats"
    )
    assert "/raw_games/data/" in command(f"erase --warehouse {warehouse.root} BOB")
    assert (
        warehouse.bronze.read().count()
        == warehouse.silver.read().count()
        == warehouse.gold.read().count()
        == 0
    )
