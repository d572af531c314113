"""PGN export for chess programs, with one file per fetched player and month."""

import hashlib
import logging
import posixpath
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.schemas import NULL_TEXT, PLAYER_MONTH_KEYS
from rookery.sources import files, inputs
from rookery.sources.archive_files import encode_path_name
from rookery.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

_EXPORT_MANIFEST_SCHEMA = "path string, games bigint, file_bytes bigint, digest string"


def export_pgn_files(games: DataFrame, output_dir: str) -> DataFrame:
    """Write each player-month's PGN records in chronological order to ``period-<period>/player-<name>.pgn``.

    Each record is trimmed, uses Unix line endings and is followed by a blank line. Games without PGN are skipped.
    Returns a manifest with each file's ``path`` and ``games``, plus its size and SHA-256 as read back from storage.
    Files are streamed and fully overwritten, so task retries and reruns are idempotent. Stale files for
    player-months that no longer have records are reported in the log but not deleted.
    """
    spark = games.sparkSession
    files.make_folder(spark, output_dir)
    root_uri = files.to_arrow_uri(spark, output_dir)
    was_empty = not files.list_names(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for relative_path, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        ):
            path = posixpath.join(base_path, relative_path)
            count = 0
            fs.create_dir(posixpath.dirname(path))
            with files.whole_file(fs, path) as stream:
                for count, row in enumerate(rows, 1):
                    stream.write(f"{row['record']}\n\n".encode())
            yield pa.RecordBatch.from_pylist(
                [
                    {"path": relative_path, "games": count}
                    | _get_file_size_and_digest(fs, path)
                ]
            )

    pgn_text = F.btrim(F.replace("pgn", F.lit("\r\n"), F.lit("\n")), F.lit(" \t\r\n"))
    path = F.format_string(
        "%s/%s.pgn",
        _build_path_segment("period", "source_period"),
        _build_path_segment("player", "source_username"),
    )
    records = games.withColumns({"record": pgn_text, "path": path}).filter(
        ~F.col("record").isin("", NULL_TEXT)
    )
    sorted_records = records.repartition("path").sortWithinPartitions(
        "path", F.asc_nulls_last("end_time"), "game_id"
    )
    manifest = materialize(
        sorted_records.select("path", "record").mapInArrow(
            write_partition, _EXPORT_MANIFEST_SCHEMA
        ),
        "pgn-files",
    )
    if not was_empty:
        file_count = spark.read.load(
            output_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.pgn"
        ).count()
        if stale_count := file_count - manifest.count():
            log.warning(
                "%s holds %d outdated files, whose paths are not in the result",
                output_dir,
                stale_count,
            )
    return (
        games.select(*PLAYER_MONTH_KEYS)
        .distinct()
        .withColumn("path", path)
        .join(manifest, "path")
    )


def _build_path_segment(prefix: str, column: str) -> Column:
    return F.coalesce(
        F.concat(F.lit(f"{prefix}-"), encode_path_name(F.col(column))),
        F.lit(f"no-{prefix}"),
    )


def _get_file_size_and_digest(
    fs: pyarrow.fs.FileSystem, path: str
) -> dict[str, int | str]:
    size, digest = 0, hashlib.sha256()
    with fs.open_input_stream(path) as stream:
        while chunk := stream.read(1 << 20):
            size += len(chunk)
            digest.update(chunk)
    return {"file_bytes": size, "digest": digest.hexdigest()}


def query_export_pgn_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export one PGN file per player-month and return the file manifest."""
    folder = folder or new_scratch_path(spark, "pgn")
    return export_pgn_files(inputs.silver_games(spark, data_dir), folder).drop("path")
