"""A folder tree of saved archives, one JSON file per player-month.

A file's path is ``year-<year>/month-<month>/player-<username>.json``. The three values are
URL-encoded, with ``~`` in place of ``%``, so any text is safe in a name and comes back exactly.
A value too long for one name continues in a subfolder, after ``=/=``.
"""

import posixpath
from collections.abc import Iterator

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rookery.operators.archives import with_games
from rookery.schemas import RESPONSES_SCHEMA
from rookery.sources import files

_ARCHIVE_PATH_PATTERN = r"/year-([^/]*)/month-([^/]*)/player-([^/]*)\.json$"
_CONTINUATION_MARKER = "=/="
_MAX_SEGMENT_LENGTH = 200


def write_archive_files(archives: DataFrame, folder: str) -> None:
    """Write each row's ``body`` under a new folder, at a path built from ``username``, ``year`` and ``month``.

    Spark's text writer would add a trailing newline and a directory for every file, so tasks write through
    Arrow instead. A file gets its final name only once it is complete, which makes task retries idempotent.
    """
    spark = archives.sparkSession
    files.ensure_empty_folder(spark, folder)
    root_uri = files.to_arrow_uri(spark, folder)
    relative_path = F.format_string(
        "year-%s/month-%s/player-%s.json",
        *(encode_path_name(F.col(column)) for column in ("year", "month", "username")),
    )

    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for row in rows:
            path = posixpath.join(base_path, row.name)
            filesystem.create_dir(posixpath.dirname(path))
            with files.whole_file(filesystem, path) as stream:
                stream.write(row.body.encode())

    archives.select(relative_path.alias("name"), "body").foreachPartition(
        write_partition
    )


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file as a row of ``username``, ``year``, ``month``, ``saved_at`` and the full ``body``."""
    path = F.replace(F.col("_metadata.file_path"), F.lit(_CONTINUATION_MARKER))
    year, month, username = (
        _decode_path_name(F.regexp_extract(path, _ARCHIVE_PATH_PATTERN, group))
        for group in (1, 2, 3)
    )
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("_metadata.file_modification_time")
    )
    return (
        spark.read.text(
            folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        .filter(path.rlike(_ARCHIVE_PATH_PATTERN))
        .select(
            username.alias("username"),
            year.alias("year"),
            month.alias("month"),
            modified_at.alias("saved_at"),
            F.col("value").alias("body"),
        )
    )


def as_responses(archives: DataFrame) -> DataFrame:
    """Convert archive files to responses fetched at ``saved_at``, with a player-month hash as fetch and request ID."""
    archive_id = F.xxhash64("username", "year", "month")
    response_columns = {
        "fetch_id": archive_id,
        "request_id": archive_id,
        "fetched_at": F.col("saved_at"),
        "http_status": F.lit(200),
    }
    return archives.withColumns(response_columns).select(*RESPONSES_SCHEMA.names)


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Count the games and characters in each archive, flagging corrupt archives instead of failing."""
    return with_games(archives, F.col("body")).select(
        "username",
        "year",
        "month",
        F.col("games").isNull().alias("corrupt"),
        F.array_size("games").cast("bigint").alias("games"),
        F.length("body").cast("bigint").alias("body_chars"),
    )


def encode_path_name(value: Column) -> Column:
    """Encode a string for use in a path, as described in the module docstring."""
    escaped = F.translate(
        F.replace(F.url_encode(value), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    return F.regexp_replace(
        escaped, f"(.{{{_MAX_SEGMENT_LENGTH}}})", f"$1{_CONTINUATION_MARKER}"
    )


def _decode_path_name(name: Column) -> Column:
    return F.try_url_decode(F.translate(name, "~", "%"))
