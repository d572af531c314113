"""Tests for the game service client and archive files. The service and its responses are mocked."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path
from urllib.response import addinfourl

import pytest

from rookery.audits.fetches import resolve_request_outcomes
from rookery.plans.refresh import download_with_resume
from rookery.schemas import REQUESTS_SCHEMA, RESPONSES_SCHEMA
from rookery.sources.archive_files import (
    inspect_archives,
    read_archive_files,
    write_archive_files,
)
from rookery.sources.service import GameService, download_archives, http_get
from rookery.sources.tables import Table
from tests.support import frame, request, response, values


def test_downloads_retry_twice_and_persist_every_response(spark, warehouse, tmp_path):
    flaky_attempt_marker = tmp_path / "tried"

    def fake_get(url, timeout_seconds):
        if "/flaky/" in url and not flaky_attempt_marker.exists():
            flaky_attempt_marker.touch()
            return 200, '{"games": ['
        if "/down/" in url:
            return None, None
        return (
            (404, "")
            if "/idle/" in url
            else (200, json.dumps({"games": [{"url": f"{url} {timeout_seconds}"}]}))
        )

    usernames = ["a/b c", "flaky", "down", "idle", "", "idle"]
    requests_df = frame(
        spark,
        REQUESTS_SCHEMA,
        [request(name, month="1", request_id=i) for i, name in enumerate(usernames)],
    )
    service = GameService(
        "https://example.test/", concurrency=2, retry_wait_seconds=0, get=fake_get
    )
    responses_df = download_archives(requests_df, service, warehouse.responses)

    assert values(
        resolve_request_outcomes(requests_df, responses_df),
        "request_id",
        "status",
        "attempts",
        "last_error",
    ) == [
        (0, "fetched", 1, None),
        (1, "fetched", 2, "bad_json"),
        (2, "failed", 3, "no_answer"),
        (3, "unanswered", 0, None),
        (4, "invalid", 0, None),
        (5, "empty", 1, None),
    ]
    assert (
        "https://example.test/player/a%2Fb%20c/games/2024/01 30"
        in responses_df.filter("request_id = 0").first().body
    )

    assert (
        download_archives(
            requests_df.filter("request_id = 0"), service, warehouse.responses
        ).count()
        == 1
    )
    assert len(set(values(warehouse.responses.read(), "fetch_id"))) == 8


def test_interrupted_download_resumes_with_remaining_archives(
    spark, warehouse, run, monkeypatch
):
    usernames = [f"player{i}" for i in range(12)]
    requests_df = frame(spark, REQUESTS_SCHEMA, map(request, usernames))
    service = GameService(
        "https://example.test",
        concurrency=2,
        archives_per_task=2,
        get=lambda *_: (200, "{}"),
    )
    original_append = Table.append

    def append_then_interrupt(table, df):
        original_append(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_interrupt)
        download_with_resume(warehouse, run, requests_df, service)
    assert 0 < warehouse.responses.read().count() < len(usernames)

    for _ in range(2):
        responses_df = download_with_resume(warehouse, run, requests_df, service)
        assert (
            values(responses_df, "username")
            == values(warehouse.responses.read(), "username")
            == sorted(usernames)
        )
    assert len(set(values(responses_df, "fetch_id"))) == len(usernames)


@pytest.mark.parametrize(
    ("reply", "answer"),
    [
        (addinfourl(io.BytesIO("é".encode()), {}, "", 200), (200, "é")),
        (
            urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_handles_success_http_error_and_timeout(monkeypatch, reply, answer):
    def fake_urlopen(http_request, timeout):
        assert timeout == 30 and http_request.get_header("User-agent").startswith(
            "rookery/"
        )
        if isinstance(reply, Exception):
            raise reply
        return reply

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://example.test/", 30) == answer


def test_archive_file_round_trip_preserves_request_key_and_body(spark, tmp_path):
    usernames = [
        "007",
        "Ann",
        "ann",
        " a b+c ",
        "_x",
        "..",
        "a/b=/=c",
        "%41~*",
        "øж😀" * 60,
        "x" * 200,
        "line\nbreak",
    ]
    rows = [
        response(username=name, month="1", body=f'{{\r\n"games": [{i}]}}\n')
        for i, name in enumerate(usernames)
    ]
    rows += [
        response(year="é", body=body, month=month)
        for month, body in zip("abc", ["{}", '{"games":null}', "<é"])
    ]
    archives_df = frame(spark, RESPONSES_SCHEMA, rows)
    archive_dir = str(tmp_path / "saved archives")
    write_archive_files(archives_df, archive_dir)

    loaded_df = read_archive_files(spark, archive_dir)
    columns = "username", "year", "month", "body"
    assert values(loaded_df, *columns) == values(archives_df, *columns)
    assert (
        Path(archive_dir) / "year-2024/month-1/player-007.json"
    ).read_bytes() == rows[0]["body"].encode()
    inspected_df = (
        inspect_archives(loaded_df).filter("year = 'é'").drop("username", "year")
    )
    assert values(inspected_df) == [
        ("a", False, 0, 2),
        ("b", True, None, 14),
        ("c", True, None, 2),
    ]
    with pytest.raises(FileExistsError):
        write_archive_files(archives_df, archive_dir)
