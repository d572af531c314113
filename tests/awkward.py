"""Generate small synthetic edge-case tables that respect their key constraints but include malformed text.

The tables contain ties, nulls, duplicates, boundary values and names that differ only in case or whitespace.
They are also skewed: one player, one URL, one request and one timestamp each account for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import ABSENT, END_SECONDS, URL, document, game, stored

NAMES = [
    "zorvantide",
    "Ann",
    "ann",
    " Ann ",
    "Bob",
    "unknown",
    "None",
    "",
    "007",
    "Øy",
    "øy",
    "ｚ",
    "😀",
    "Cy",
    "Dee",
]
SOURCE_USERNAMES = ["zorvantide", "Zorvantide", "ann", "007", "7", "a/b c", "øy"]

# The first timestamp falls in New York's daylight saving gap, so it does not exist as a local time there.
_BASE_TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 30, 23, 30),
    datetime(2023, 9, 2),
    datetime(2023, 10, 31, 23),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(days=7),
    timedelta(days=7, microseconds=1),
    timedelta(days=31),
    timedelta(days=90),
]

_MOVE_SEQUENCES = [
    "e4 e5 Nf3 Nc6 Bb5 a6 Ba4 Nf6 O-O Be7 Re1 b5 Bb3 d6 c3 O-O h3 Nb8 d4 Nbd7 c4 c6",
    "Nf3 Nc6 e4 e5 Bb5 a6 Bxc6 dxc6 O-O f6 d4 exd4 Nxd4 c5 Nb3 Qxd1 Rxd1 Bg4 f3 Be6",
    "Nf3 Nf6 Ng1 Ng8 Nf3 Nf6 e4 d5 e5 d4 c4 dxc3 Bb5+ c6",
    "e4 e5 Ke3 Nc6",
    "",
]
_TAGS = [
    *['[ECO "C60"]'] * 4,
    '[ECO "A04"]',
    '[ECO ""]',
    '[ECO  "B00"]',
    ' [ECO "B01"]',
    '[eco "B02"]',
    '[Event "say \\"hi\\" \\\\ "x" "]',
    '[Date "2023.01',
    '[Result "1-0"]',
    '[Result "1/2-1/2"]',
    '[Result "*"]',
    *['[TimeControl "180+2"]'] * 3,
    '[TimeControl "600"]',
    '[TimeControl "0+1"]',
    '[TimeControl "1/86400"]',
    '[Termination "e4 {"] ',
]
_CLOCKS = [
    "{[%clk 0:00:18]}",
    "{[%clk 0:00:17.9]}",
    "{[%clk 0:02:59.9]}",
    "{[%clk 12:00:00]}",
    "\n{[%clk 0:01:00]}",
]
_PGN_ANNOTATIONS = [
    "{d4}",
    "$1",
    "{[%clk 0:1:00]}",
    "{a\n[b}\nc4}",
    "}d4",
    "(1... c5)",
    "{x} {[%clk 0:00:09]}",
    "\x0b",
    "1-0",
]

_EDGE_CASE_FIELD_VALUES = {
    "end_time": [
        *(ABSENT, None, 0, "", [], {}, False),
        *(
            True,
            -60,
            "1704067800",
            END_SECONDS + 0.25,
            1706745600,
            1706745601,
            1e17,
            [1],
        ),
    ],
    "start_time": [
        None,
        0,
        -5,
        True,
        END_SECONDS - 100,
        END_SECONDS + 90,
        "yesterday",
        [],
    ],
    "time_control": [
        ABSENT,
        None,
        600,
        "600",
        "+2",
        " 60 +1",
        "-60+1",
        "1.5+1",
        "10+1+1",
        "1/86400",
    ],
    "time_class": [ABSENT, None, "RAPID", "Blitz ", 5, True],
    "rules": [ABSENT, None, "chess960", ["a", 1], {"a": False}],
    "pgn": [ABSENT, None, "", 7],
    "white_rating": [
        ABSENT,
        None,
        "1600",
        " +12 ",
        "1400.7",
        1400.7,
        -3.9,
        True,
        "n/a",
        [],
        1500.0,
    ],
    "black_rating": [ABSENT, 0, 2**63, "9223372036854775808"],
    "white_username": [ABSENT, None, 40417, False, "Zorvantide", 'é\n"x"'],
    "white_result": [ABSENT, None, 1, "WIN", "timeout", "agreed"],
    "black_result": [ABSENT, None, "Win", "agreed"],
    "accuracies": [
        {"white": 80.5, "black": 70},
        {"black": 70.0, "white": 80.5},
        {"white": "80", "black": 1},
        None,
    ],
    "game_id": ["own", 5],
    "a.b": [1, {"c": None}],
    "white": [ABSENT, None, "", 0, [], "Ann", [1], {}],
}


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return {
        "archive_requests": [_random_request_row(rng, i) for i in range(60)],
        "archive_responses": _with_duplicates(
            rng, [_random_response_row(rng, i) for i in range(120)]
        ),
        "raw_games": [_random_bronze_row(rng, i) for i in range(250)]
        + _build_tournament_documents(),
        "staged_games": _with_duplicates(
            rng, [_random_staged_row(rng, i) for i in range(200)], copies=3
        ),
        "silver_games": [_random_game(rng, str(i)) for i in range(600)]
        + _build_scenario_games(),
    }


def _vary_often(rng, default, alternatives):
    return default if rng.random() < 1 / 3 else rng.choice(alternatives)


def _vary_rarely(rng, default, alternatives):
    return rng.choice(alternatives) if rng.random() < 0.15 else default


def _with_duplicates(rng, rows, copies=15):
    return rows + rng.sample(rows, copies)


def _random_time(rng):
    return _vary_often(
        rng,
        _BASE_TIMES[0],
        [base + offset for base in _BASE_TIMES for offset in _TIME_OFFSETS],
    )


def _random_lineage(rng):
    return {
        "source_username": _vary_often(
            rng, "zorvantide", [*SOURCE_USERNAMES, None, ""]
        ),
        "source_period": _vary_often(
            rng, "2024-01", ["2024-01", "2023-12", "2023-12", "2024-13", None, ""]
        ),
        "extraction_timestamp": _vary_rarely(rng, _random_time(rng), [None]),
    }


def _random_pgn(rng):
    has_clocks = rng.random() < 0.4
    tokens = []
    for ply, move in enumerate(rng.choice(_MOVE_SEQUENCES).split()):
        move_number = (
            f"{ply // 2 + 1}." + _vary_rarely(rng, " ", ["", ".."])
            if ply % 2 == 0
            else ""
        )
        tokens.append(
            move_number
            + move
            + _vary_rarely(rng, "", ["!?", "?"])
            + (rng.choice(_CLOCKS) if has_clocks else "")
        )
        if rng.random() < 0.03:
            tokens.append(rng.choice(_PGN_ANNOTATIONS))
    pgn = _vary_rarely(rng, "\n", ["\r\n"]).join(
        [*rng.sample(_TAGS, 6), "", " ".join(tokens)]
    )
    return _vary_rarely(rng, pgn, [None, "", "None", pgn[: rng.randrange(len(pgn))]])


def _random_game(rng, game_id):
    def random_rating():
        return _vary_rarely(
            rng,
            rng.choice([799, 1400, 1500, 1600, 1601, 2500]),
            [None, 0, 0, -5, 10**8 - 1],
        )

    return game(
        _vary_often(rng, "Zorvantide", NAMES),
        _vary_often(rng, "Zorvantide", NAMES),
        _vary_rarely(
            rng, rng.choice(["win", "win", "loss", "draw"]), [None, "aborted", "WIN"]
        ),
        game_id=game_id,
        url=_vary_rarely(
            rng, f"{URL}{game_id}", [None, f"https://example.test/game/daily/{game_id}"]
        ),
        pgn=_random_pgn(rng),
        white_rating=random_rating(),
        black_rating=random_rating(),
        time_class=_vary_rarely(
            rng,
            rng.choice(["blitz", "blitz", "bullet", "daily"]),
            [None, "none", "blitz "],
        ),
        rules=_vary_rarely(rng, "chess", [None, "chess960"]),
        end_time=_vary_rarely(
            rng, _random_time(rng), [None, datetime(1969, 12, 31, 23, 59)]
        ),
        duration_minutes=rng.choice(
            [None, *map(Decimal, ["0", "0.17", "3.05", "-1.5", "99999999.99"])]
        ),
        updated_at=_vary_rarely(rng, _random_time(rng), [None, datetime(2023, 4, 8)]),
        **_random_lineage(rng),
    )


def _build_scenario_games():
    """Build fixed scenarios, including win trading stored as duplicate games and a game matching its raw document."""
    load_times = [_BASE_TIMES[n % 2] if n else None for n in range(6)]
    win_trading_games = [
        game("Farmer", "Seed", game_id=f"farm{n}", updated_at=time)
        for n, time in enumerate(load_times)
    ]
    # Give the maximum rating to a player with many games, so their average stays within the range that gold accepts.
    max_rating_game = game(
        "Zorvantide", game_id="extreme", white_rating=2**31 - 1, black_rating=-5
    )
    closed_account_games = [
        game(" QuilloWrook ", "Lone", game_id="closed"),
        game(game_id="owned", source_username="brenwyx_owl"),
    ]
    return [
        *win_trading_games,
        game(game_id=""),
        max_rating_game,
        *closed_account_games,
    ]


def _build_tournament_documents():
    """Build tournament documents with repeated pairings, ties, invalid links and a player with a closed account."""
    rng, rows = random.Random(0), []
    for doc_id in range(1000, 1080):
        white, black = rng.choices([*NAMES, "Brenwyx_Owl"], k=2)
        link = _vary_often(rng, "cup", ["Cup", "cup ", "", None, 7])
        result = rng.choice(["win", "agreed"])
        game_doc = document(
            doc_id,
            tournament=link,
            white_username=white,
            black_username=black,
            white_result=result,
        )
        rows.append(stored(game_doc, doc_id=doc_id))
    return rows


def _random_document(rng, url):
    fields = [name for name in _EDGE_CASE_FIELD_VALUES if rng.random() < 0.12]
    game_doc = document(
        url=url, **{name: rng.choice(_EDGE_CASE_FIELD_VALUES[name]) for name in fields}
    )
    return dict(rng.sample(sorted(game_doc.items()), len(game_doc)))


def _random_json_dumps(rng, value):
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_bronze_row(rng, doc_id):
    url = _vary_rarely(
        rng, f"{URL}{doc_id}", [None, f"{URL}{doc_id}/", f"{URL}{doc_id - 1}"]
    )
    payload = _random_json_dumps(rng, _random_document(rng, url or ABSENT))
    return {
        "doc_id": doc_id,
        "url": url,
        "game_id": _vary_rarely(rng, str(doc_id), [None, "", "5"]),
        "payload": (
            rng.choice(["[1]", "null", "", payload[:-1], payload + " x"])
            if doc_id % 20 == 3
            else payload
        ),
    } | _random_lineage(rng)


def _random_request_row(rng, request_id):
    return {
        "request_id": request_id,
        "username": _vary_often(rng, None, [*SOURCE_USERNAMES, "", "nobody"]),
        "year": _vary_rarely(
            rng, rng.choice(["2023", "2024"]), [None, "", "24", "1999"]
        ),
        "month": rng.choice([None, "1", "01", "12", "12", "13", "Jan", ""]),
        "requested_at": datetime(2023, 12, 31, 23),
    }


def _random_response_row(rng, fetch_id):
    urls = [ABSENT, "no-slash", f"{URL}9/", *(f"{URL}{n}" for n in range(200, 300))]
    games = [
        _random_document(rng, _vary_often(rng, f"{URL}7", urls))
        for _ in range(rng.randrange(7))
    ]
    body = _random_json_dumps(
        rng,
        {
            "games": [
                _vary_rarely(rng, doc, [dict(list(doc.items())[:5]), {}])
                for doc in games
            ]
        },
    )
    malformed_bodies = [None, "", "{}", "[]", "<html>", body[:-2], body + "}"]
    malformed_bodies += ['{"games":null}', '{"games":[1]}', '{"games":[{"url":null}]}']
    return {
        "fetch_id": fetch_id,
        "request_id": _vary_often(rng, 1, [None, *range(70)]),
        "username": _vary_often(rng, "zorvantide", SOURCE_USERNAMES),
        "year": rng.choice(["2023", "2024"]),
        "month": rng.choice(["1", "01", "12", "13"]),
        "fetched_at": datetime(2024, 1, 1)
        + timedelta(minutes=rng.choice([-61, -60, -30, 0, 1, 31 * 24 * 60])),
        "http_status": _vary_rarely(rng, 200, [None, 304, 404, 429, 500]),
        "body": _vary_rarely(rng, body, malformed_bodies),
    }


def _random_staged_row(rng, index):
    game_id = str(rng.randrange(560, 660))
    row = game(
        rng.choice([*NAMES, "Newcomer", "😀" * 128]),
        rng.choice(NAMES),
        game_id=_vary_rarely(rng, game_id, [f"{game_id} ", f"farm{index % 6}"]),
        url=f"{URL}{index}",
        batch_id=rng.randrange(50),
        duration_minutes=rng.choice([0.0, 1.005, 2.675, -0.125, 10 / 60, 99999999.994]),
        end_time=_random_time(rng),
        **_random_lineage(rng),
    )
    invalid_fields = [
        {"white_username": "x" * 129},
        {"rules": " " * 33, "rating_diff": -(2**31) - 1},
        {"black_rating": 2**31},
        *(
            {"duration_minutes": minutes}
            for minutes in (float("nan"), float("-inf"), 99999999.995)
        ),
    ]
    return (
        row | invalid_fields[index // 25]
        if index % 25 == 0 and index // 25 < len(invalid_fields)
        else row
    )
