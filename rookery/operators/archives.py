"""Validation and parsing of the game service's API responses into games."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.json_values import (
    json_type,
    quote_numbers,
    string_value,
    unquote_numbers,
)
from rookery.operators.projection import with_object
from rookery.operators.requests import period
from rookery.schemas import LINEAGE_COLUMNS
from rookery.sources import inputs

# The API returns 404 Not Found for a month without games.
NO_GAMES_STATUS = 404
FIRST_ERROR_STATUS = 400

# The fields that are inspected before a game is stored.
_GAME_SCHEMA = (
    "struct<url: variant, game_id: variant, end_time: variant, time_class: variant>"
)


def add_lineage(responses: DataFrame) -> DataFrame:
    """Add lineage columns for each response's source player, source month and fetch time."""
    return responses.withColumns(
        {
            "source_username": F.col("username"),
            "source_period": period(F.col("year"), F.col("month")),
            "extraction_timestamp": F.col("fetched_at"),
        }
    )


def with_games(archives: DataFrame, json_text: Column) -> DataFrame:
    """Parse archives, adding ``is_object`` and ``games``.

    ``games`` is empty if the field is missing, and null if the text is not a JSON object or the
    field is not an array. Array elements that are not objects become null.
    """
    archive = F.col("archive")
    games = F.when(~F.map_contains_key(archive, "games"), F.array()).otherwise(
        archive["games"]
    )
    return (
        with_object(
            archives, "archive", json_text, f"map<string,array<{_GAME_SCHEMA}>>"
        )
        .withColumns({"is_object": archive.isNotNull(), "games": games})
        .drop("archive")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add lineage, plus ``games`` for valid responses or ``error`` for failed ones.

    The errors are ``no_answer`` (a timeout), ``http_error``, ``bad_json`` (the body is not a JSON
    object) and ``bad_games`` (not an array of objects, or a non-string url). Duplicate rows are
    kept, because deduplicating here would shuffle the response bodies.
    """
    status = F.col("http_status")
    games = F.col("games")
    all_games_valid = F.forall(
        games, lambda game: game.isNotNull() & _is_absent_or_string(game["url"])
    )
    error = (
        F.when(status.isNull(), "no_answer")
        .when(status == NO_GAMES_STATUS, None)
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(~F.col("is_object"), "bad_json")
        .when(games.isNull() | ~all_games_valid, "bad_games")
    )
    json_text = F.when(status == NO_GAMES_STATUS, "{}").when(
        status < FIRST_ERROR_STATUS, F.col("body")
    )
    return (
        with_games(add_lineage(responses), json_text)
        .withColumn("error", error)
        .withColumn("games", F.when(F.col("error").isNull(), games))
        .drop("is_object")
    )


def decode_responses(responses: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Explode responses into one row per game. A response without games yields one row with a null ``position``.

    ``payload`` is the game's full JSON document, preserving field order and number formatting. It requires a
    second parse, so it is null unless ``with_payloads`` is set. Only failed responses keep their ``body``.
    """
    parsed_games = F.from_json(quote_numbers(F.col("body")), "games array<string>")[
        "games"
    ]
    payloads = F.when(
        F.lit(with_payloads) & (F.size("games") > 0), parsed_games
    ).otherwise(F.array())
    url = F.col("game.games.url").try_cast("string")
    return (
        validate_responses(responses)
        .select(
            "fetch_id",
            *LINEAGE_COLUMNS,
            "http_status",
            "error",
            F.when(F.isnotnull("error"), F.col("body")).alias("body"),
            F.arrays_zip("games", payloads.alias("texts")).alias("pairs"),
        )
        .select("*", F.posexplode_outer("pairs").alias("position", "game"))
        .withColumns(
            {
                "url": url,
                "game_id": derive_game_id(
                    url, string_value(F.col("game.games.game_id"))
                ),
                "payload": unquote_numbers(F.col("game.texts")),
            }
        )
        .drop("pairs", "game")
    )


def derive_game_id(url: Column, fallback_id: Column) -> Column:
    """Return the text after the url's last slash, falling back to the document's own id if the url is null."""
    return F.coalesce(F.substring_index(url, "/", -1), fallback_id)


def filter_fetched_games(decoded: DataFrame) -> DataFrame:
    """Return the game rows from decoded responses, keyed by ``fetch_id`` and ``position``."""
    columns = ["fetch_id", "position", "url", "game_id", *LINEAGE_COLUMNS, "payload"]
    return decoded.filter(F.col("position").isNotNull()).select(*columns)


def failed_responses(decoded: DataFrame) -> DataFrame:
    """Return the failed responses with their body and error, deduplicated by ``fetch_id``."""
    columns = ["fetch_id", *LINEAGE_COLUMNS, "http_status", "error", "body"]
    return (
        decoded.filter(F.col("error").isNotNull())
        .select(*columns)
        .dropDuplicates(["fetch_id"])
    )


def extract_game_occurrences(responses: DataFrame) -> DataFrame:
    """Return one row per game in each valid response, with lineage and game id. Duplicate responses count once."""
    return (
        filter_fetched_games(decode_responses(responses, with_payloads=False))
        .drop("payload")
        .distinct()
    )


def _is_absent_or_string(value: Column) -> Column:
    return value.isNull() | (json_type(value) == "string")


def query_archive_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game in the saved responses, with lineage columns and a game id."""
    return extract_game_occurrences(inputs.archive_responses(spark, data_dir))
