"""Schemas for each pipeline layer, with the silver table's defaults and limits."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
MEASURE = DecimalType(10, 2)
RATE = DecimalType(5, 4)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from ``base``, with ``columns`` overriding types or adding fields."""
    base_types = {field.name: field.dataType for field in base or []}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | columns).items()
        ]
    )


# A player-month identifies one archive. Lineage columns record a game's latest source archive and extraction time.
PLAYER_MONTH_KEYS = ["source_username", "source_period"]
LINEAGE_COLUMNS = [*PLAYER_MONTH_KEYS, "extraction_timestamp"]

REQUESTS_SCHEMA = build_schema(
    request_id=LONG, username=TEXT, year=TEXT, month=TEXT, requested_at=TIME
)

RESPONSES_SCHEMA = build_schema(
    fetch_id=LONG,
    request_id=LONG,
    username=TEXT,
    year=TEXT,
    month=TEXT,
    fetched_at=TIME,
    http_status=INT,
    body=TEXT,
)

BRONZE_SCHEMA = build_schema(
    doc_id=LONG,
    url=TEXT,
    game_id=TEXT,
    source_username=TEXT,
    source_period=TEXT,
    extraction_timestamp=TIME,
    payload=TEXT,
)

CLEAN_SCHEMA = build_schema(
    game_id=TEXT,
    url=TEXT,
    pgn=TEXT,
    white_username=TEXT,
    black_username=TEXT,
    white_rating=LONG,
    black_rating=LONG,
    time_class=TEXT,
    rules=TEXT,
    end_time=TIME,
    rating_diff=LONG,
    outcome=TEXT,
    duration_minutes=DoubleType(),
    source_username=TEXT,
    source_period=TEXT,
    extraction_timestamp=TIME,
)

STAGED_SCHEMA = build_schema(CLEAN_SCHEMA, batch_id=LONG)

SILVER_SCHEMA = build_schema(
    CLEAN_SCHEMA,
    white_rating=INT,
    black_rating=INT,
    rating_diff=INT,
    duration_minutes=MEASURE,
    updated_at=TIME,
)

GOLD_SCHEMA = build_schema(
    username=TEXT,
    total_games=LONG,
    avg_rating=MEASURE,
    win_rate=RATE,
    loss_rate=RATE,
    draw_rate=RATE,
    avg_duration_minutes=MEASURE,
    last_updated=TIME,
)

# Default values for columns missing from a game's document or staged file.
GAME_DEFAULTS = {
    "game_id": "",
    "url": "",
    "pgn": "",
    "white_username": "unknown",
    "black_username": "unknown",
    "white_rating": 0,
    "black_rating": 0,
    "time_class": "blitz",
    "rules": "chess",
    "rating_diff": 0,
    "outcome": "draw",
    "duration_minutes": 0,
}

# In SQL tables, these columns default to the current time.
UPDATE_TIME_COLUMNS = ["updated_at", "last_updated"]

GOLD_DEFAULTS = {
    name: 0 for name in GOLD_SCHEMA.names if name not in ("username", "last_updated")
}

# Maximum string length, in code points, for each silver column.
TEXT_LIMITS = {
    "game_id": 64,
    "url": 512,
    "white_username": 128,
    "black_username": 128,
    "time_class": 32,
    "rules": 32,
    "outcome": 16,
    "source_username": 128,
    "source_period": 16,
}

TIME_CLASSES = ["bullet", "blitz", "rapid", "daily"]

REQUIRED_COLUMNS = ["game_id", "white_username", "black_username"]

# The sentinel that cleaning writes for a JSON null, and the placeholder usernames that identify no real player.
NULL_TEXT = "None"
PLACEHOLDER_NAMES = ["unknown", NULL_TEXT]
