"""Readers for staged Parquet files with differing schemas."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rookery.schemas import GAME_DEFAULTS, STAGED_SCHEMA, TEXT, build_schema
from rookery.sources import files
from rookery.sources.inputs import spread


def read_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all staged files under ``folder`` in one scan.

    A column missing from a file takes its default, or null if it has none. Explicit nulls are
    preserved so that constraint checks still detect them.
    """
    schema = StructType([_with_default(field) for field in STAGED_SCHEMA])
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    )


def read_staged_paths(folder: str, paths: DataFrame) -> DataFrame:
    """Read the games at each ``path`` under ``folder``, passing through the other columns of ``paths``.

    Files are opened on the executors, so this scales to any number of them. Missing columns take their defaults.
    Game rows have a null ``path``. Each file also yields one status row with its path, and a ``reason`` if it is
    missing (``file_not_found``) or is not valid Parquet (``unreadable``).
    """
    root_uri = files.to_arrow_uri(paths.sparkSession, folder)
    schema = build_schema(
        STAGED_SCHEMA,
        reason=TEXT,
        **{field.name: field.dataType for field in paths.schema},
    )
    arrow_schema = to_arrow_schema(schema)

    def build_batch(
        columns: dict[str, pa.Array], fill_values: dict, num_rows: int
    ) -> pa.RecordBatch:
        constants = (
            pa.repeat(pa.scalar(fill_values.get(field.name), field.type), num_rows)
            for field in arrow_schema
        )
        return pa.record_batch(dict(zip(arrow_schema.names, constants)) | columns).cast(
            arrow_schema
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            path = posixpath.join(base_path, file["path"])
            if not fs.get_file_info(path).is_file:
                yield build_batch({}, file | {"reason": "file_not_found"}, 1)
                continue
            try:
                parquet_file = pq.ParquetFile(path, filesystem=fs)
            except pa.ArrowInvalid:
                yield build_batch({}, file | {"reason": "unreadable"}, 1)
                continue
            yield build_batch({}, file, 1)
            with parquet_file:
                for games in parquet_file.iter_batches(
                    4096,
                    columns=[name for name in STAGED_SCHEMA.names if name not in file],
                ):
                    columns = dict(zip(games.schema.names, games.columns))
                    yield build_batch(
                        columns, GAME_DEFAULTS | file | {"path": None}, games.num_rows
                    )

    return spread(paths).mapInArrow(read_partition, schema)


def _with_default(field: StructField) -> StructField:
    """Attach the column metadata of a ``DEFAULT`` clause, which the Parquet reader uses to fill missing columns."""
    if field.name not in GAME_DEFAULTS:
        return field
    default = f"CAST({GAME_DEFAULTS[field.name]!r} AS {field.dataType.simpleString()})"
    return StructField(
        field.name,
        field.dataType,
        metadata={"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default},
    )
