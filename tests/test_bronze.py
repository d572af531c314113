"""Test requests, responses and the bronze merge. Response bodies are synthetic, some intentionally malformed."""

import json
from dataclasses import replace

import pytest

from rookery.audits.history import detect_refetch_changes
from rookery.operators.archives import (
    decode_responses,
    filter_fetched_games,
    validate_responses,
)
from rookery.operators.requests import normalize_requests
from rookery.plans.ingest import ingest_bronze, merge_games
from rookery.schemas import BRONZE_SCHEMA, REQUESTS_SCHEMA, RESPONSES_SCHEMA
from rookery.sources import inputs
from tests.support import (
    ABSENT,
    URL,
    document,
    frame,
    request,
    response,
    stored,
    values,
)


def ingest(warehouse, run, *responses):
    ingest_bronze(warehouse, run, frame(warehouse.spark, RESPONSES_SCHEMA, responses))
    return {
        row.url: (row, json.loads(row.payload))
        for row in warehouse.bronze.read().collect()
    }


def test_normalize_requests_applies_defaults_and_preserves_other_input(spark):
    requests = [
        request(None, None, None),
        request(" Ann", "24", "1"),
        request(month="Jan"),
        request(month=""),
    ]
    actual = (
        normalize_requests(frame(spark, REQUESTS_SCHEMA, requests))
        .orderBy("request_id")
        .collect()
    )
    assert [(row.month, row.valid, row.period, row.archive_path) for row in actual] == [
        ("01", True, "2024-01", "/player/zorvantide/games/2024/01"),
        ("01", True, "24-01", "/player/ Ann/games/24/01"),
        ("Jan", True, "2024-Jan", "/player/ann/games/2024/Jan"),
        ("", False, None, None),
    ]


def test_validate_responses_classifies_errors(spark):
    cases = [
        (200, '{"games": [{}, {"url": "a"}]}', None, 2),
        (200, "{}", None, 0),
        (404, "<html>", None, 0),
        (None, None, "no_answer", None),
        (500, '{"games": []}', "http_error", None),
        *(
            (200, body, "bad_json", None)
            for body in (None, "", "[]", '{"games": [', "{}{}")
        ),
        *(
            (200, f'{{"games": {games}}}', "bad_games", None)
            for games in ("null", "{}", "[1]", '[{"url": null}]')
        ),
    ]
    responses_df = frame(
        spark,
        RESPONSES_SCHEMA,
        [response(http_status=status, body=body) for status, body, *_ in cases],
    )
    validated_df = (
        validate_responses(responses_df)
        .orderBy("fetch_id")
        .selectExpr("error", "array_size(games)")
    )
    assert [tuple(row) for row in validated_df.collect()] == [
        case[2:] for case in cases
    ]


@pytest.mark.parametrize("in_one_archive", [False, True])
def test_upsert_overwrites_provided_fields_and_preserves_omitted_fields(
    warehouse, run, in_one_archive
):
    original = document(flags=["mobile"])
    update = {"url": original["url"], "white": {"rating": 1525}, "rules": None}
    if in_one_archive:
        merged = ingest(warehouse, run, response(original, update))
    else:
        ingest(warehouse, run, response(original))
        merged = ingest(warehouse, run, response(update))
    assert [payload for _, payload in merged.values()] == [original | update]


def test_source_metadata_comes_from_latest_fetch(warehouse, run):
    merged = ingest(
        warehouse,
        run,
        response(document(), day=9, username="bob", month="1"),
        response(document(), day=3),
    )
    row, _ = merged[f"{URL}1"]
    assert (row.source_username, row.source_period, row.extraction_timestamp.day) == (
        "bob",
        "2024-01",
        9,
    )


def test_games_without_url_merge_into_one_document(warehouse, run):
    merged = ingest(
        warehouse, run, response(document(url=ABSENT, game_id="own"), {"pgn": "1. d4"})
    )
    row, payload = merged[None]
    assert (len(merged), row.game_id, payload["pgn"], payload["rules"]) == (
        1,
        "own",
        "1. d4",
        "chess",
    )


def test_ingest_is_idempotent_and_quarantines_failed_responses(warehouse, run):
    successful = response(document(1), document(2), document(1, rules="chess960"))
    failed = response(http_status=503)
    first_result = ingest(warehouse, run, successful, successful, failed, failed)
    second_result = ingest(warehouse, run, successful, successful, failed, failed)
    assert {
        url: (row[:-1], payload) for url, (row, payload) in second_result.items()
    } == {url: (row[:-1], payload) for url, (row, payload) in first_result.items()}
    assert values(run.record("failed_responses"), "fetch_id", "error") == [
        (failed["fetch_id"], "http_error")
    ]
    assert values(run.record("ingested")) == [("ann", "2024-01", 3)]


def test_dropping_superseded_versions_does_not_change_the_merge(
    spark, warehouse, awkward_data
):
    games_df = filter_fetched_games(
        decode_responses(inputs.archive_responses(spark, awkward_data))
    )

    def run_merge(max_versions):
        path = f"{warehouse.root}/{max_versions}"
        bronze = replace(
            warehouse.bronze, path=path, initial=inputs.raw_games(spark, awkward_data)
        )
        merge_games(bronze, games_df, max_versions)
        return values(
            bronze.read().selectExpr(
                "* EXCEPT (payload)", "to_json(try_parse_json(payload)) AS payload"
            )
        )

    assert run_merge(max_versions=1) == run_merge(max_versions=10_000)


def test_refetched_fields_compare_as_json_values(spark):
    before = '{"url": "u", "a": 1500, "b": {"x": [1.7e9, 0.0001], "y": "é"}, "c": 1500, "d": null,'
    before += '"e": [12345678901234567]}'
    after = '{"url": "u", "a": 15e2, "b": {"y": "\\u00e9", "x": [1700000000, 1e-4]}, "c": "1500", "d": null, "f": null,'
    after += '"e": [12345678901234568]}'
    bronze_df = frame(spark, BRONZE_SCHEMA, [stored(before, url="u")])
    changes_df = detect_refetch_changes(
        bronze_df,
        frame(spark, RESPONSES_SCHEMA, [response(body=f'{{"games": [{after}]}}')] * 2),
    )
    assert values(changes_df, "field", "change") == [
        ("c", "changed"),
        ("e", "changed"),
        ("f", "added"),
    ]


def test_numbers_are_stored_verbatim_and_compared_at_full_precision(
    spark, warehouse, run
):
    numbers_json = f"[1704067800.123456789,0.12345678901234567891,100000000000000000000.0,-1E-7,1.50,{'9' * 45},1e400]"
    payload_json = f'{{"url":"u","z":"1.50 \\" 2.50","numbers":{numbers_json},"last":0.12345678901234567891}}'
    refetches = [
        response(body=f'{{"games": [{game_json}]}}')
        for game_json in (payload_json, payload_json.replace("891}", "892}"))
    ]
    changes_df = detect_refetch_changes(
        frame(spark, BRONZE_SCHEMA, [stored(payload_json, url="u")]),
        frame(spark, RESPONSES_SCHEMA, refetches),
    )
    assert values(changes_df, "fetch_id", "field") == [
        (refetches[1]["fetch_id"], "last")
    ]

    assert ingest(warehouse, run, refetches[0])["u"][0].payload == payload_json
    merged_row, payload = ingest(warehouse, run, response({"url": "u", "added": 1}))[
        "u"
    ]
    assert numbers_json in merged_row.payload and payload == json.loads(
        payload_json
    ) | {"added": 1}


def test_input_cannot_spoof_parser_end_sentinel(spark, warehouse, run):
    bodies = [
        '{"games":[{"url":"a"}]},{"end_of_the_text":1}',
        '1],"frame":[{"games":[{"url":"a"}]}',
    ]
    existing_payload = {
        "url": "u",
        "end_of_the_text": "text",
        "frame": [],
        "fault": "none",
    }
    warehouse.bronze.replace(frame(spark, BRONZE_SCHEMA, [stored(existing_payload)]))
    merged = ingest(
        warehouse,
        run,
        response({"url": "u", "added": 1}),
        *(response(body=body) for body in bodies),
    )
    assert [payload for _, payload in merged.values()] == [
        existing_payload | {"added": 1}
    ]
    assert values(run.record("failed_responses"), "error") == ["bad_json"] * 2
