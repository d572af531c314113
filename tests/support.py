"""Builders for small synthetic test inputs and helpers for comparing results."""

import itertools
import json
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from rookery import schemas

RUN_TIME = datetime(2024, 2, 1)
END_TIME = datetime(2024, 1, 1, 0, 10)
END_SECONDS = 1704067800
URL = "https://example.test/game/live/"

TABLES = {
    "archive_requests": schemas.REQUESTS_SCHEMA,
    "archive_responses": schemas.RESPONSES_SCHEMA,
    "raw_games": schemas.BRONZE_SCHEMA,
    "staged_games": schemas.STAGED_SCHEMA,
    "silver_games": schemas.SILVER_SCHEMA,
}

ABSENT = object()

_ids = itertools.count(1)


def document(number=1, **changes):
    """Build a game document where Ann beats Bob. ``white_rating=...`` sets ``white.rating``; ``ABSENT`` removes a field."""
    game = {
        "url": f"{URL}{number}",
        "pgn": "1. e4 e5",
        "time_class": "blitz",
        "time_control": "180+2",
        "rules": "chess",
        "end_time": END_SECONDS,
        "white": {"username": "Ann", "rating": 1500, "result": "win"},
        "black": {"username": "Bob", "rating": 1400, "result": "resigned"},
    }
    for path, value in changes.items():
        colour, _, field = path.partition("_")
        parent, field = (
            (game[colour], field)
            if field and colour in ("white", "black")
            else (game, path)
        )
        if value is ABSENT:
            parent.pop(field, None)
        else:
            parent[field] = value
    return game


def request(username="ann", year="2024", month="01", **changes):
    archive_key = {"username": username, "year": year, "month": month}
    return {"request_id": next(_ids), "requested_at": END_TIME} | archive_key | changes


def response(*games, day=2, **changes):
    archive_key = {"username": "ann", "year": "2024", "month": "01"}
    response_fields = {
        "fetched_at": datetime(2024, 1, day),
        "http_status": 200,
        "body": json.dumps({"games": games}),
    }
    return {"fetch_id": next(_ids)} | archive_key | response_fields | changes


def stored(game, **changes):
    """Build a bronze row; ``game`` is a document dict or a raw payload string."""
    url = game.get("url") if isinstance(game, dict) else f"{URL}1"
    return {
        "doc_id": next(_ids),
        "url": url,
        "game_id": url and url.rpartition("/")[2],
        "source_username": "ann",
        "source_period": "2024-01",
        "extraction_timestamp": END_TIME,
        "payload": json.dumps(game) if isinstance(game, dict) else game,
    } | changes


def game(white="Ann", black="Bob", outcome="win", **changes):
    """Build a silver row."""
    game_id = changes.get("game_id", f"g{next(_ids):07d}")
    return {
        "game_id": game_id,
        "url": f"{URL}{game_id}",
        "pgn": "1. e4 e5",
        "white_username": white,
        "black_username": black,
        "white_rating": 1500,
        "black_rating": 1400,
        "time_class": "blitz",
        "rules": "chess",
        "end_time": END_TIME,
        "rating_diff": 100,
        "outcome": outcome,
        "duration_minutes": Decimal(3),
        "source_username": "ann",
        "source_period": "2024-01",
        "extraction_timestamp": END_TIME,
        "updated_at": END_TIME,
    } | changes


def staged(batch_id, game_id, **changes):
    return game(game_id=game_id, batch_id=batch_id, duration_minutes=3.0) | changes


def frame(spark, schema, rows):
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder, **rows):
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for table_name, schema in TABLES.items():
        write_file(folder / f"{table_name}.parquet", schema, rows.get(table_name, []))
    return str(folder)


def write_file(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def values(rows, *columns):
    """Collect a DataFrame as a sorted list of tuples, or of scalars if exactly one column is named."""
    sorted_rows = sorted(
        (tuple(row) for row in rows.select(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def collect_by_key(rows, key_column):
    return {row[key_column]: row for row in rows.collect()}


def count_scanned_rows(action):
    """Run ``action`` and count the rows in the Parquet files its writes plan to read, once per scan."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def iter_scala_seq(seq):
        return map(seq.apply, range(seq.size()))

    def spy_write(writer, path):
        for leaf in iter_scala_seq(
            writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        ):
            if leaf.nodeName().startswith("Scan parquet"):
                partitions = iter_scala_seq(leaf.inputRDD().filePartitions())
                scanned_uris = {
                    file.urlEncodedPath()
                    for partition in partitions
                    for file in partition.files()
                }
                row_counts.extend(
                    [
                        pq.read_metadata(Path.from_uri(uri)).num_rows
                        for uri in scanned_uris
                    ]
                )
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        action()
    return sum(row_counts)


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(rows, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert rows.columns == columns
    assert_same_rows(values(rows), expected)
    return len(expected)


def assert_same_rows(actual, expected):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _sort_key(row):
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)
