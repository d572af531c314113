"""Write WARC archives, make single-stream gzip archives splittable, and read them by index.

An archive compressed as one gzip stream can only be read sequentially. Normalisation decompresses it once,
rewrites each record as a separate gzip member, and stores the member offsets in a sidecar index. Multiple
tasks can then read one archive in parallel, and reading a single record takes one seek.

Tasks access files through ``pyarrow.fs``. Output names are deterministic and files become visible only when
complete, so tasks can safely be retried after executor loss.
"""

import gzip
import io
import json
import math
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rookery.llm import warc_format
from rookery.llm.corpus import checkpoint_to_parquet, deduplicate_by_key
from rookery.llm.texts import text_bytes
from rookery.operators.skew import salted_join
from rookery.sources import files

_INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "error": pa.string()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_GZIP_WBITS = zlib.MAX_WBITS | 16
_SPLIT_BYTES = 2 << 20
_TASK_BYTES = 64 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one record per page to a new ``folder``, one gzip stream per partition, and return a report per archive.

    The payload is the UTF-8 encoded ``html``, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the smallest ``page_id`` is written as a response and the rest as revisit records.
    A missing ``url`` defaults to ``about:blank``. Rows are deduplicated by id, rows with a null id are dropped,
    and other columns are ignored. Empty input writes no files. ``fetched_at`` must be in UTC.
    """
    files.ensure_empty_folder(pages.sparkSession, folder)
    root_uri = files.to_arrow_uri(pages.sparkSession, folder)
    date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", text_bytes("html").alias("payload")
    )
    pages = deduplicate_by_key(pages, "page_id", "payload")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        report = {
            "archive": f"part-{TaskContext.get().partitionId():06d}.warc.gz",
            "records": 0,
        }
        with (
            files.whole_file(filesystem, f"{base_path}/{report['archive']}") as stream,
            gzip.GzipFile("", "wb", gzip_level, stream, mtime=0) as archive,
        ):
            for row in chain([first_row], rows):
                archive.write(warc_format.build_page_record(**row, date=date))
                report["records"] += 1
        yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)

    with_revisits = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    )
    return checkpoint_to_parquet(
        with_revisits.mapInArrow(write_partition, from_arrow_schema(_REPORT_SCHEMA)),
        "archives",
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, gzip_level: int = 3
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` to a new ``target`` folder, with per-record gzip members and an index.

    Each task streams one archive at a time and buffers one compressed record. The result has one row per
    ``archive``. For a corrupt archive, the ``records`` before the corruption are kept and ``error``
    describes the failure.
    """
    files.ensure_empty_folder(spark, target)
    root_uris = [files.to_arrow_uri(spark, folder) for folder in (source, target)]

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (source_fs, source_path), (target_fs, target_path) = map(
            pyarrow.fs.FileSystem.from_uri, root_uris
        )
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            with (
                source_fs.open_input_stream(
                    f"{source_path}/{name}", compression=None
                ) as stream,
                files.whole_file(
                    target_fs, f"{target_path}/{name}{_INDEX_SUFFIX}"
                ) as index,
                files.whole_file(target_fs, f"{target_path}/{name}") as archive,
            ):
                report = _rewrite_archive(
                    name,
                    gzip.GzipFile("", "rb", fileobj=stream),
                    archive,
                    index,
                    gzip_level,
                )
            yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(source)
    )
    names = listing.select(F.substring_index("path", "/", -1))
    return checkpoint_to_parquet(
        names.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA)),
        "archives",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a normalised folder: each record's location, plus its type, id and URL for filtering."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by ``read_index`` rows. ``payload_digest`` is computed from the bytes read."""
    spark = index.sparkSession
    root_uri = files.to_arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (name, _), split in groupby(entries, itemgetter("archive", "split")):
            members = [(entry["offset"], entry["length"]) for entry in split]
            start, stop = members[0][0], sum(members[-1])
            with filesystem.open_input_file(f"{base_path}/{name}") as archive:
                data = archive.read_at(stop - start, start)
            records = [
                _parse_record(data[offset - start : offset - start + length])
                for offset, length in members
            ]
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    total_bytes = index.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    splits = index.select(
        "archive",
        "offset",
        "length",
        F.expr(f"offset div {_SPLIT_BYTES}").alias("split"),
    )
    partitioned = splits.repartition(
        num_partitions, "archive", "split"
    ).sortWithinPartitions("archive", "offset")
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, adding its ``page_id`` as ``refers_to``.

    These columns are null if the referenced response is not in ``records``.
    """
    records = checkpoint_to_parquet(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit") & F.isnotnull(
        "refers_to_record"
    )
    revisits = records.where(is_revisit).drop(*columns)
    originals = records.where(~is_revisit)
    lookup = originals.select("record_id", "page_id", *columns).toDF(
        "refers_to_record", "refers_to", *columns
    )
    targets = (
        revisits.select("refers_to_record")
        .distinct()
        .join(lookup, "refers_to_record", "left")
    )
    resolved = salted_join(
        revisits,
        targets.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        ["record_id"],
    )
    return originals.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the smallest ``page_id`` with the same payload. Only digests are shuffled."""
    eligible = pages.where(F.length("payload") >= min_bytes)
    digests = checkpoint_to_parquet(
        eligible.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        "digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("pages")
    )
    duplicates = salted_join(
        digests, groups.where("pages > 1"), ["digest"], ["page_id"]
    )
    return checkpoint_to_parquet(
        duplicates.where("page_id != refers_to").select("page_id", "refers_to"),
        "revisits",
    )


def _rewrite_archive(
    name: str, source: BinaryIO, archive: BinaryIO, index: BinaryIO, gzip_level: int
) -> dict[str, Any]:
    report = {"archive": name, "records": 0}
    offset = 0
    try:
        for fields, chunks in warc_format.split_records(source):
            compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
            member = b"".join([*map(compressor.compress, chunks), compressor.flush()])
            archive.write(member)
            entry = {
                "archive": name,
                "offset": offset,
                "length": len(member),
            } | _extract_identifiers(fields)
            index.write(f"{json.dumps(entry)}\n".encode())
            offset += len(member)
            report["records"] += 1
    except (
        warc_format.MalformedRecordError,
        EOFError,
        gzip.BadGzipFile,
        zlib.error,
    ) as exc:
        report["error"] = str(exc)
    return report


def _extract_identifiers(fields: dict[str, str]) -> dict[str, str | None]:
    column_to_header = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {column: fields.get(header) for column, header in column_to_header.items()}


def _parse_record(member: bytes) -> dict[str, Any]:
    fields, chunks = next(
        warc_format.split_records(io.BytesIO(zlib.decompress(member, _GZIP_WBITS)))
    )
    _, *block, _ = chunks
    payload = warc_format.extract_payload(fields, b"".join(block))
    page_id = fields.get(warc_format.PAGE_ID_HEADER.lower(), "")
    return _extract_identifiers(fields) | {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": warc_format.payload_digest(payload),
    }
