"""Storage layout for the warehouse layers and run records."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.times import EPOCH
from rookery.operators.bronze import VERSIONED_BRONZE_SCHEMA
from rookery.operators.gold import PLAYER_TOTALS_SCHEMA
from rookery.schemas import (
    CLEAN_SCHEMA,
    GOLD_SCHEMA,
    LONG,
    PLAYER_MONTH_KEYS,
    REQUESTS_SCHEMA,
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
    build_schema,
)
from rookery.sources import catalog, files
from rookery.sources.scratch import new_scratch_path
from rookery.sources.tables import Table

STAGING_TABLE_SCHEMA = build_schema(CLEAN_SCHEMA, doc_id=LONG, batch_id=LONG)

# Silver stores the highest batch ID each game was loaded from, to detect older batches that arrive late.
VERSIONED_SILVER_SCHEMA = build_schema(SILVER_SCHEMA, batch_id=LONG)

_BUCKETS_FILE = "player_buckets"


def archive_partition(player_buckets: int) -> Column:
    """Return a game's partition key: its archive month, plus its player's bucket if there are multiple buckets.

    Periods come from unvalidated parameters. Any period that is not a month in 2000-2099 maps to ``other``,
    which limits each bucket to 1,201 safe partition names.
    """
    period = F.col("source_period")
    month = F.when(period.rlike(r"\A20\d\d-(0[1-9]|1[0-2])\z"), period).otherwise(
        "other"
    )
    bucket = F.pmod(F.xxhash64("source_username"), F.lit(player_buckets))
    return month if player_buckets == 1 else F.concat_ws(".", month, bucket)


@dataclass(frozen=True)
class Run:
    """A single job run: its run time, its records (rejected data and reports) and its completed stages."""

    spark: SparkSession
    folder: str
    time: datetime

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the run record ``name`` and return the persisted data."""
        self.table(name).replace(df)
        return self.record(name)

    def record(self, name: str) -> DataFrame:
        """Read a record saved by this run."""
        return self.table(name).read()

    def table(self, name: str) -> Table:
        """Return the table backing the run record ``name``."""
        return Table(self.spark, f"{self.folder}/{name}")

    def remember(self, name: str, compute: Callable[[], int]) -> int:
        """Compute and persist an integer once, and return the same value on later attempts of this run."""
        path = f"{self.folder}/{name}"
        if not files.exists(self.spark, path):
            files.create_text(self.spark, path, str(compute()))
        return int(files.read_text(self.spark, path))

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage has been completed, by this process or an earlier one."""
        return files.exists(self.spark, f"{self.folder}/finished/{stage}")

    def finish(self, stage: str) -> None:
        """Write the completion marker indicating that all of the stage's output is published."""
        files.create_text(
            self.spark, f"{self.folder}/finished/{stage}", self.time.isoformat()
        )


class Warehouse:
    """The tables of all layers under one root directory.

    Game tables are partitioned by ``archive_partition``, so a refresh reads only the months it needs.
    Each file is sorted by player, so a single-player report can skip most of its data.
    ``raw_games``, ``staged_games`` and ``silver_games`` supply initial data. A layer's first write
    imports that data; until then, pass it again whenever the warehouse is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        raw_games: DataFrame | None = None,
        staged_games: DataFrame | None = None,
        silver_games: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.requests = Table(spark, f"{root}/archive_requests", REQUESTS_SCHEMA)
        self.responses = Table(spark, f"{root}/archive_responses", RESPONSES_SCHEMA)
        buckets_file = f"{root}/{_BUCKETS_FILE}"
        num_buckets = (
            int(files.read_text(spark, buckets_file))
            if files.exists(spark, buckets_file)
            else 1
        )
        make_layer = partial(
            Table,
            spark,
            part=archive_partition(num_buckets),
            has_many_parts=num_buckets > 1,
            sort_by=PLAYER_MONTH_KEYS[:1],
        )
        version_cols = ["version", "sources"]
        batch_cols = ["batch_id"]
        self.bronze = make_layer(
            f"{root}/raw_games",
            VERSIONED_BRONZE_SCHEMA,
            ["url"],
            hidden=version_cols,
            initial=raw_games,
        )
        self.staging = make_layer(
            f"{root}/staging",
            STAGING_TABLE_SCHEMA,
            PLAYER_MONTH_KEYS,
            is_key_unique=False,
            hidden=batch_cols,
            initial=staged_games,
        )
        self.silver = make_layer(
            f"{root}/silver_games",
            VERSIONED_SILVER_SCHEMA,
            ["game_id"],
            hidden=batch_cols,
            initial=silver_games,
        )
        self.gold = Table(spark, f"{root}/gold_player_stats", GOLD_SCHEMA, ["username"])
        self.player_totals = Table(
            spark, f"{root}/player_totals", PLAYER_TOTALS_SCHEMA, ["username"]
        )

    @classmethod
    def create(cls, spark: SparkSession, root: str, player_buckets: int) -> Self:
        """Create a warehouse that buckets each month by player. The number of buckets cannot change later.

        A warehouse created any other way has one bucket. Choose a count that gives partitions of a few gigabytes.
        """
        if player_buckets < 1:
            raise ValueError("there must be at least one bucket")
        if files.list_names(spark, root):
            raise FileExistsError(f"{root} is not empty")
        files.create_text(spark, f"{root}/{_BUCKETS_FILE}", str(player_buckets))
        return cls(spark, root)

    @classmethod
    def in_scratch(cls, spark: SparkSession, **initial_data: DataFrame) -> Self:
        """Create a warehouse in the shared checkpoint directory, to run a job without modifying its input."""
        return cls(spark, new_scratch_path(spark, "warehouse"), **initial_data)

    def obsolete_files(self, kept_versions: int = 2) -> list[str]:
        """List the data files not referenced by each table's latest ``kept_versions`` versions. No job deletes them."""
        tables = (table for table in vars(self).values() if isinstance(table, Table))
        path_lists = [table.obsolete_files(kept_versions) for table in tables]
        path_lists += [
            catalog.list_obsolete_copy_files(table, kept_versions)
            for table in (self.silver, self.gold)
        ]
        return [path for paths in path_lists for path in paths]

    def run(self, time: datetime, run_id: str | None = None) -> Run:
        """Create a run, or resume the one identified by an existing ``run_id`` with its original run time."""
        run_name = run_id or f"{time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        run = Run(self.spark, f"{self.root}/runs/{run_name}", time)
        if run_id is None:
            return run
        epoch_micros = run.remember(
            "time", lambda: (time - EPOCH) // timedelta.resolution
        )
        return replace(run, time=EPOCH + epoch_micros * timedelta.resolution)
