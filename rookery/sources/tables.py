"""Versioned Parquet tables with atomic commits.

Data files are immutable. A write commits by creating a numbered manifest that lists the table's
files, and readers use the latest manifest. A failed write therefore leaves the previous version
intact, and running queries keep reading their snapshot. A table supports only one
writer at a time.
"""

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookery.operators.keyed import (
    get_latest_per_key,
    semi_join_on_keys,
    anti_join_on_keys,
)
from rookery.sources import files
from rookery.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)
from rookery.threads import run_concurrently

# Once this many writes have left small files in a partition, the next write compacts those files.
MAX_SMALL_WRITES = 16
SMALL_FILE_BYTES = 16 << 20

_PART, _FILE = "part", "stored_file"
_DATA_FILE_PATTERN = rf"data/[0-9a-f]{{32}}/({_PART}=[^/]*/)?[^/]*\z"

# File sizes in bytes, keyed by path relative to the table root.
Files = dict[str, int]


@dataclass(frozen=True)
class Snapshot:
    """The contents of a manifest. Version 0 means the table has never been written."""

    version: int = 0
    files: Files = field(default_factory=dict)
    schema: dict | None = None
    mark: int | None = None


@dataclass(frozen=True, eq=False)
class LookupResult:
    """The stored ``rows`` matched by a lookup, the ``files`` that contain them, and their materialized ``keys``."""

    rows: DataFrame
    files: set[str]
    keys: DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A copy-on-write table at ``path``. A change rewrites only the files with replaced or deleted rows.

    Attributes:
        schema: the declared schema; defaults to the schema of the last write.
        key: the columns on which ``lookup`` and ``upsert`` match rows.
        is_key_unique: false if a key identifies a group of rows, which are replaced together.
        hidden: columns of ``schema`` that every write preserves but ``read`` omits, such as versions.
        part: the partition expression; must produce values from a fixed set of path-safe names.
        has_many_parts: shuffle rows by partition before writing, so each task does not write to every partition.
        sort_by: columns to sort files by, so that filters on them skip most of a file.
        initial: the table's rows until its first write, for migrating existing data.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: Sequence[str] = ()
    is_key_unique: bool = True
    hidden: Sequence[str] = ()
    part: Column | None = None
    has_many_parts: bool = False
    sort_by: Sequence[str] = ()
    initial: DataFrame | None = None

    def snapshot(self) -> Snapshot:
        """Return the current snapshot."""
        return next(iter(self._last_snapshots(1)), Snapshot())

    def obsolete_files(self, kept_versions: int = 2) -> list[str]:
        """List the data files that no retained version references: superseded files and orphans of failed writes.

        A write in progress looks like a failed one, so delete them only if this ran while no job was writing.
        """
        referenced = {
            name
            for snapshot in self._last_snapshots(max(kept_versions, 1))
            for name in snapshot.files
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(self._files_below("data").keys() - referenced)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        rows = self.read_stored(partitions)
        return rows.drop(*self.hidden) if self.hidden else rows

    def read_stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include the hidden columns."""
        snapshot = self.snapshot()
        if snapshot.version:
            selected_files = [
                name
                for name in snapshot.files
                if partitions is None or _parse_partition(name) in partitions
            ]
            return self._scan(
                selected_files, self.schema or StructType.fromJson(snapshot.schema)
            )
        if self.initial is not None:
            rows = self._conform(self.initial)
            return (
                rows
                if partitions is None
                else rows.filter(self.part.isin(list(partitions)))
            )
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._scan([], self.schema)

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            partition for (partition,) in rows.select(self.part).distinct().collect()
        }

    def lookup(self, source: DataFrame, match_keys: bool = True) -> LookupResult:
        """Find the stored rows that share a key with ``source``.

        The key columns are joined first, across all partitions, since an update may move a row to another
        partition. Most source keys are new, so few match. Materializing them gives Spark the size statistics
        it needs to filter the wide rows of the matched files without a shuffle.

        Disable ``match_keys`` if most source keys are known to exist and all files will be rewritten anyway.
        This skips the key scan: the result lists all files and uses ``source`` itself as its keys.
        """

        def select_keys(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
            keys = rows.select(*self.key, *extra_columns)
            return keys if self.is_key_unique else keys.distinct()

        stored = self.read_stored()
        all_files = set(self.snapshot().files)
        if not match_keys:
            return LookupResult(
                semi_join_on_keys(stored, source, self.key), all_files, source
            )

        has_files = bool(all_files)
        with_file_path = stored.withColumn(
            _FILE,
            F.col("_metadata.file_path") if has_files else F.lit(None).cast("string"),
        )
        matches = select_keys(
            semi_join_on_keys(with_file_path, select_keys(source), self.key), _FILE
        )
        keys, metrics = materialize_with_metrics(
            matches, "keys", files=_collect_file_names(_FILE)
        )
        candidates = (
            self._scan(metrics["files"], stored.schema) if has_files else stored
        )
        return LookupResult(
            semi_join_on_keys(candidates, keys, self.key), set(metrics["files"]), keys
        )

    def missing(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the ``rows`` whose keys are not in the table, deduplicated by key."""
        matched = self.lookup(rows)
        new_rows = get_latest_per_key(
            anti_join_on_keys(rows, matched.keys, self.key), self.key, rows.columns
        )
        materialized = materialize(new_rows, "missing")
        delete_materialized(matched.keys)
        return materialized

    def next_id(self, column: str) -> int:
        """Return the maximum of an id column plus one, or 1 if it has no values."""
        return self.read().agg(F.zeroifnull(F.max(column)) + 1).first()[0]

    def replace(self, rows: DataFrame, mark: int | None = None) -> None:
        """Overwrite the table with ``rows``. ``mark`` is committed with them to record the source state they reflect."""
        rows = self._conform(rows)
        self._publish(self.snapshot(), self._write(rows), rows.schema, mark)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return them, read back from the new files."""
        snapshot = self.snapshot()
        rows = self._conform(rows)
        added_files = self._write(rows)
        self._publish(
            snapshot, self._without(None, snapshot) | added_files, rows.schema
        )
        return self._scan(added_files, rows.schema)

    def insert_missing(self, rows: DataFrame) -> None:
        """Append one row for each key that is not yet in the table."""
        new_rows = self.missing(rows)
        self.append(new_rows)
        delete_materialized(new_rows)

    def upsert(self, rows: DataFrame, match_keys: bool = True) -> None:
        """Insert ``rows``, replacing all stored rows with matching keys. See ``lookup`` for ``match_keys``."""
        snapshot = self.snapshot()
        rows = self._conform(rows)
        added_files = self._write(rows)
        retained_files = {}
        if snapshot.version or self.initial is not None:
            matched = self.lookup(self._scan(added_files, rows.schema), match_keys)
            retained_files = self._without(matched, snapshot)
            if match_keys:
                delete_materialized(matched.keys)
        self._publish(snapshot, retained_files | added_files, rows.schema)

    def swap(
        self, matched: LookupResult, rows: DataFrame, mark: int | None = None
    ) -> None:
        """Replace the ``matched`` rows with ``rows``. The lookup must be from the current snapshot."""
        self.prepare_swap(matched, rows)(mark)

    def prepare_swap(
        self, matched: LookupResult, rows: DataFrame
    ) -> Callable[..., None]:
        """Write the files for a ``swap`` and return a callback that commits them, with an optional ``mark``."""
        snapshot, rows = self.snapshot(), self._conform(rows)
        retained_files, added_files = run_concurrently(
            self.spark,
            lambda: self._without(matched, snapshot),
            lambda: self._write(rows),
        )
        return partial(
            self._publish, snapshot, retained_files | added_files, rows.schema
        )

    def delete(self, condition: Column) -> None:
        """Delete the rows for which ``condition`` is true. Earlier versions still contain them."""
        snapshot = self.snapshot()
        stored = self.read_stored()
        is_retained = ~condition.eqNullSafe(True)
        if not snapshot.version:
            self.replace(stored.filter(is_retained))
        elif snapshot.files and (
            stale_files := stored.filter(condition)
            .agg(_collect_file_names("_metadata.file_path"))
            .first()[0]
        ):
            retained_files = {
                name: snapshot.files[name]
                for name in snapshot.files.keys() - stale_files
            }
            self._publish(
                snapshot,
                retained_files
                | self._write(
                    self._scan(stale_files, stored.schema).filter(is_retained)
                ),
                stored.schema,
            )

    def _without(self, matched: LookupResult | None, snapshot: Snapshot) -> Files:
        """Return files containing all stored rows except the matched ones, rewriting and compacting as needed."""

        def exclude_matched(rows: DataFrame) -> DataFrame:
            return anti_join_on_keys(rows, matched.keys, self.key) if matched else rows

        if not snapshot.version:
            return (
                {}
                if self.initial is None
                else self._write(exclude_matched(self.read_stored()))
            )
        files_to_compact = _find_compaction_candidates(snapshot.files)
        stale_files = files_to_compact | (matched.files if matched else set())
        if not stale_files:
            return snapshot.files
        rows = exclude_matched(
            self._scan(stale_files, self.schema or StructType.fromJson(snapshot.schema))
        )
        return {
            name: snapshot.files[name] for name in snapshot.files.keys() - stale_files
        } | self._write(rows, bool(files_to_compact))

    def _last_snapshots(self, count: int) -> list[Snapshot]:
        folder = f"{self.path}/versions"
        return [
            self._snapshot_at(f"{folder}/{name}")
            for name in files.list_last_names(self.spark, folder, "*.json", count)
        ]

    def _snapshot_at(self, path: str) -> Snapshot:
        manifest = json.loads(files.read_text(self.spark, path))
        # Manifests written by version 0.1 list folders instead of individual files.
        for folder in (
            folder
            for folders in manifest.pop("folders", {}).values()
            for folder in folders
        ):
            manifest.setdefault("files", {}).update(self._files_below(folder))
        return Snapshot(**manifest)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows if self.schema is None else rows.to(self.schema)

    def _scan(self, names: Collection[str], schema: StructType) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in sorted(names))
        )

    def _write(self, rows: DataFrame, rebalance: bool = False) -> Files:
        folder = f"data/{uuid.uuid4().hex}"
        partition_columns = [] if self.part is None else [_PART]
        if partition_columns:
            rows = rows.withColumn(_PART, self.part)
        if rebalance or self.has_many_parts:
            # Unlike repartitioning, rebalancing splits a skewed partition across several tasks.
            rows = rows.hint("rebalance", *partition_columns)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.sort_by)
        rows.write.partitionBy(*partition_columns).parquet(f"{self.path}/{folder}")
        return self._files_below(folder)

    def _files_below(self, folder: str) -> Files:
        sizes = files.list_file_sizes(self.spark, f"{self.path}/{folder}", ".parquet")
        return {f"{folder}/{name}": size for name, size in sizes.items()}

    def _publish(
        self,
        base_snapshot: Snapshot,
        content: Files,
        schema: StructType,
        mark: int | None = None,
    ) -> None:
        new_snapshot = Snapshot(
            base_snapshot.version + 1, content, schema.jsonValue(), mark
        )
        files.create_text(
            self.spark,
            f"{self.path}/versions/{new_snapshot.version:010d}.json",
            json.dumps(asdict(new_snapshot)),
        )


def _collect_file_names(path: str) -> Column:
    return F.transform(
        F.collect_set(path),
        lambda full_path: F.regexp_extract(full_path, _DATA_FILE_PATTERN, 0),
    )


def _parse_partition(name: str) -> str:
    return posixpath.dirname(name).partition(f"/{_PART}=")[2]


def _find_compaction_candidates(content: Files) -> set[str]:
    """Return the small files of partitions in which at least ``MAX_SMALL_WRITES`` writes have left small files."""
    small_files = defaultdict(list)
    for name, size in content.items():
        if size < SMALL_FILE_BYTES:
            small_files[_parse_partition(name)].append(name)
    compaction_groups = (
        names
        for names in small_files.values()
        if len(set(map(posixpath.dirname, names))) >= MAX_SMALL_WRITES
    )
    return set().union(*compaction_groups)
