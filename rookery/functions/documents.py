"""Parse the fields of a game document, regardless of their JSON types.

Most documents have every field with its expected type and take a fast path that parses with a fixed schema.
The rest fall back to the variant type, which distinguishes every case but is more expensive.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookery.functions.json_values import (
    is_empty,
    json_type,
    let,
    get_field,
    parse_object,
    parse_typed,
    string_value,
)
from rookery.schemas import GAME_DEFAULTS, NULL_TEXT

_COLOURS = ["white", "black"]

_TEXT_FIELDS = ["pgn", "time_class", "rules"]
_PLAYER_SCHEMA = "struct<username: string, rating: bigint, result: string>"
_FIELD_TYPES = {
    "pgn": "string",
    "time_class": "string",
    "rules": "string",
    "time_control": "string",
    "start_time": "bigint",
    "end_time": "bigint",
    "white": _PLAYER_SCHEMA,
    "black": _PLAYER_SCHEMA,
}
_TEXT_SCHEMA = "pgn string, time_class string, rules string, white struct<username: string>, black struct<username: string>"
_PARSE_ERRORS = ["missing_end_time", "bad_player", "bad_result", "bad_start_time"]

_INTEGER_PATTERN = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def parse_document(payload: Column) -> Column:
    """Parse a game document into a struct, filling in defaults for missing fields.

    ``pgn``, ``time_class``, ``rules`` and each player's ``username`` are coerced to strings.
    ``time_control``, ``start_time``, ``end_time`` and each player's ``rating`` and ``result`` are null if
    they have no usable value. ``faults`` flags each validation error that cannot be derived from these fields.
    """
    typed_game = parse_typed(
        payload,
        ", ".join(f"{name}: {sql_type}" for name, sql_type in _FIELD_TYPES.items()),
    )
    variant_game = parse_object(
        payload, f"struct<{', '.join(f'{name}: variant' for name in _FIELD_TYPES)}>"
    )
    return F.coalesce(
        let(typed_game, _parse_typed_document),
        let(variant_game, lambda game: _parse_variant_document(game, payload)),
    )


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an optionally signed integer as ``sql_type``, ignoring surrounding whitespace; null if invalid."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(sql_type)


def _parse_typed_document(game: Column) -> Column:
    """Return the typed document with no error flags set, or null if the typed parse is ambiguous.

    A typed parse returns null for both missing and null fields, and reads any value in a string field as JSON text.
    """
    players = [game[colour] for colour in _COLOURS]
    text_fields = [game[name] for name in _TEXT_FIELDS] + [
        player[name] for player in players for name in ("username", "result")
    ]
    conditions = [
        *(~text.isin("true", "false") for text in text_fields),
        *(
            player["rating"].isNotNull() & player["result"].rlike(r"\A[A-Za-z]")
            for player in players
        ),
        game["time_control"].rlike(r"\A\d"),
        game["end_time"] != 0,
    ]
    no_errors = F.struct(*(F.lit(False).alias(name) for name in _PARSE_ERRORS))
    return F.when(
        reduce(operator.and_, conditions), game.withField("faults", no_errors)
    )


def _parse_variant_document(game: Column, payload: Column) -> Column:
    text_fields = F.from_json(payload, _TEXT_SCHEMA)
    start = game["start_time"]
    end = game["end_time"]
    players = [game[colour] for colour in _COLOURS]
    error_flags = {
        "missing_end_time": is_empty(end),
        "bad_player": operator.or_(
            *((json_type(player) != "object") & ~is_empty(player) for player in players)
        ),
        "bad_result": operator.or_(
            *(json_type(get_field(player, "result")) != "string" for player in players)
        ),
        "bad_start_time": json_type(start).isin("string", "array", "object"),
    }
    return F.struct(
        *(
            _coerce_to_string(game[name], text_fields[name], GAME_DEFAULTS[name]).alias(
                name
            )
            for name in _TEXT_FIELDS
        ),
        string_value(game["time_control"]).alias("time_control"),
        _coerce_to_number(start, "double").alias("start_time"),
        _coerce_to_number(end, "decimal(18,6)").alias("end_time"),
        *(
            _parse_player(game[colour], text_fields[colour], colour).alias(colour)
            for colour in _COLOURS
        ),
        F.struct(*(error_flags[name].alias(name) for name in _PARSE_ERRORS)).alias(
            "faults"
        ),
    )


def _parse_player(player: Column, text_fields: Column, colour: str) -> Column:
    raw_rating = get_field(player, "rating")
    rating = (
        F.when(raw_rating.isNull(), GAME_DEFAULTS[f"{colour}_rating"])
        .when(
            json_type(raw_rating) == "string",
            parse_integer(raw_rating.try_cast("string"), "bigint"),
        )
        .otherwise(_coerce_to_number(raw_rating, "bigint"))
    )
    return F.struct(
        _coerce_to_string(
            get_field(player, "username"),
            text_fields["username"],
            GAME_DEFAULTS[f"{colour}_username"],
        ).alias("username"),
        rating.alias("rating"),
        string_value(get_field(player, "result")).alias("result"),
    )


def _coerce_to_number(value: Column, sql_type: str) -> Column:
    """Cast a JSON number or boolean (as 1 or 0) to ``sql_type``; null for other types or on overflow."""
    return F.when(json_type(value).isin("number", "boolean"), value.try_cast(sql_type))


def _coerce_to_string(value: Column, raw_text: Column, default: str) -> Column:
    """Convert any JSON value to text: a string's content, ``None``, ``True``, ``False`` or compact JSON.

    Compact JSON comes from ``raw_text``, because a variant reorders fields and drops a trailing ``.0``.
    """
    value_type = json_type(value)
    text = value.try_cast("string")
    return (
        F.when(value.isNull(), default)
        .when(value_type == "string", text)
        .when(value_type == "null", NULL_TEXT)
        .when(value_type == "boolean", F.initcap(text))
        .otherwise(raw_text)
    )
