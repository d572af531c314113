"""Validate bronze documents and flatten them into typed games.

Everything here is a projection: it needs no shuffle, works on streams as well as batches, and
never fails the job on a malformed document.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.documents import parse_integer, parse_document
from rookery.functions.json_values import allow_duplicate_keys
from rookery.functions.times import clock, from_epoch_seconds
from rookery.operators.projection import with_computed_once
from rookery.schemas import BRONZE_SCHEMA, CLEAN_SCHEMA, GAME_DEFAULTS, NULL_TEXT

# Epoch seconds of the start of year 1 and of year 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800

# Columns that are null when a rule fails. Waiving the rule sets them to 0, as for a missing field.
_ZERO_IF_WAIVED = {
    "bad_rating": ["white_rating", "black_rating"],
    "bad_time_control": ["duration_minutes"],
}


def parse_and_validate_documents(
    documents: DataFrame, run_time: datetime | None, waived_rules: Collection[str] = ()
) -> DataFrame:
    """Add typed game columns and an ``error`` column (null if valid) to each bronze document.

    Only rejected documents keep their ``payload``. Pass the result to ``select_valid_games`` and
    ``rejected_documents``; materialize it first if both are needed, so that the JSON is parsed once.

    A field that fails one of the ``waived_rules`` is treated as missing. The end time is always required.
    """
    allow_duplicate_keys(documents.sparkSession)
    game = F.col("game")
    return (
        with_computed_once(documents, game=parse_document(F.col("payload")))
        .withColumns(_derive_game_columns(game))
        .withColumns(
            {
                name: F.zeroifnull(name)
                for rule in waived_rules
                for name in _ZERO_IF_WAIVED.get(rule, ())
            }
        )
        .withColumn("rating_diff", F.try_subtract("white_rating", "black_rating"))
        .withColumn(
            "error", _first_validation_error(game["faults"], run_time, waived_rules)
        )
        .withColumn("payload", F.when(F.isnotnull("error"), F.col("payload")))
        .drop("game")
    )


def select_valid_games(validated_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the clean columns for documents that passed validation."""
    return with_default_keys(
        validated_df.filter(F.isnull("error")).select("doc_id", *CLEAN_SCHEMA.names)
    )


def with_default_keys(
    validated_df: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Fill null ``game_id`` and ``url`` values with their silver defaults in rows matching ``condition``."""
    defaults = {"game_id": GAME_DEFAULTS["game_id"], "url": NULL_TEXT}
    return validated_df.withColumns(
        {
            name: F.coalesce(name, F.when(F.lit(condition), value))
            for name, value in defaults.items()
        }
    )


def rejected_documents(validated_df: DataFrame) -> DataFrame:
    """Return documents that failed validation, with their full payload, lineage and error."""
    return validated_df.filter(F.isnotnull("error")).select(
        *BRONZE_SCHEMA.names, "error"
    )


def _derive_game_columns(game: Column) -> dict[str, Column]:
    """Build the flattened game columns. A value that cannot be derived is null and later fails validation."""
    white, black = game["white"], game["black"]
    return {
        "pgn": game["pgn"],
        "white_username": white["username"],
        "black_username": black["username"],
        "white_rating": white["rating"],
        "black_rating": black["rating"],
        "time_class": F.lower(game["time_class"]),
        "rules": game["rules"],
        "end_time": _parse_end_time(game["end_time"]),
        "outcome": _derive_outcome(white["result"], black["result"]),
        "duration_minutes": _derive_duration_minutes(
            game["start_time"], game["end_time"], game["time_control"]
        ),
    }


def _first_validation_error(
    parse_errors: Column, run_time: datetime | None, waived_rules: Collection[str]
) -> Column:
    """Return the name of the first rule that a document fails, in the order listed below."""
    rules = {
        "missing_end_time": parse_errors["missing_end_time"],
        "bad_player": parse_errors["bad_player"],
        "bad_rating": F.isnull("white_rating") | F.isnull("black_rating"),
        "bad_end_time": F.isnull("end_time"),
        "future_end_time": F.col("end_time") > clock(run_time),
        "bad_result": parse_errors["bad_result"],
        "bad_start_time": parse_errors["bad_start_time"],
        "bad_time_control": F.isnull("duration_minutes"),
    }
    if unknown := set(waived_rules) - rules.keys():
        raise ValueError(
            f"there is no rule {' or '.join(sorted(unknown))}; the rules are {', '.join(rules)}"
        )
    for rule in set(waived_rules) - {"missing_end_time"}:
        is_violated = rules.pop(rule)
        if rule.endswith("end_time"):
            rules["missing_end_time"] |= is_violated
    return F.coalesce(
        *(F.when(is_violated, error) for error, is_violated in rules.items())
    )


def _parse_end_time(epoch_seconds: Column) -> Column:
    is_in_range = (epoch_seconds >= _FIRST_SECOND) & (epoch_seconds < _END_SECOND)
    return from_epoch_seconds(F.when(is_in_range, epoch_seconds).cast("decimal(18,6)"))


def _derive_outcome(white_result: Column, black_result: Column) -> Column:
    """Return the outcome from White's perspective. A game with no recorded winner is a draw."""
    return (
        F.when(F.lower(white_result) == "win", "win")
        .when(F.lower(black_result) == "win", "loss")
        .otherwise("draw")
    )


def _derive_duration_minutes(
    start_time: Column, end_time: Column, time_control: Column
) -> Column:
    """Return elapsed minutes if the start is known, else the base of a ``base+increment`` time control, else 0."""
    elapsed_minutes = F.round((end_time.cast("double") - start_time) / 60, 2)
    base_minutes = parse_integer(F.substring_index(time_control, "+", 1), "double") / 60
    return (
        F.when(start_time > 0, elapsed_minutes)
        .when(time_control.contains("+"), base_minutes)
        .otherwise(0.0)
    )
