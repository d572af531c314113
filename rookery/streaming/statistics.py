"""Streaming statistics that are updated incrementally, without reprocessing earlier data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from rookery import schemas
from rookery.functions.json_values import number_value, string_value
from rookery.functions.times import (
    SECOND_MICROS,
    clock,
    epoch_micros,
    from_epoch_seconds,
)
from rookery.operators.archives import validate_responses
from rookery.operators.keyed import top_per_key
from rookery.operators.sides import SIDE_ORDER, get_rated_sides
from rookery.plans.statistics import append_games, append_unknown_games
from rookery.plans.warehouse import Warehouse
from rookery.schemas import INT, LONG, TEXT, TIME
from rookery.sources import files
from rookery.sources.scratch import delete_materialized
from rookery.sources.tables import Table
from rookery.streaming.base import MergingJob, deduplicate_stream


class PlayerStatsStream(MergingJob):
    """Append new games to silver and incrementally update the player statistics in gold.

    Each batch is added to the warehouse's exact player totals, so rounding errors never accumulate and gold
    always covers all of silver. Games already in silver are skipped; corrections require ``load_incrementally``.

    Set ``unique_ids`` when the source guarantees that each game arrives once and is not yet in silver. This skips
    the lookup of existing game ids, except when retrying an interrupted batch.
    """

    name = "player-stats"
    feeds = (schemas.SILVER_SCHEMA,)

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime | None = None,
        unique_ids: bool = False,
    ):
        super().__init__(warehouse, run_time)
        self.warehouse = warehouse
        self.unique_ids = unique_ids

    def result(self) -> DataFrame:
        return self.warehouse.gold.read().drop("last_updated")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        start_marker_path = f"{self.folder}/begun/{batch_id}"
        if is_first_attempt := not files.exists(self.spark, start_marker_path):
            files.create_text(self.spark, start_marker_path, "")
        append = (
            append_games
            if self.unique_ids and is_first_attempt
            else append_unknown_games
        )
        append(self.warehouse, batch_df, self.run_time)


class HourlyGamesStream(MergingJob):
    """Count the games in archive responses per hour and time class.

    ``games`` is the distinct count, and ``sightings`` counts every occurrence across fetches.
    """

    name = "hourly-games"
    feeds = (schemas.RESPONSES_SCHEMA,)

    _CELL = ("hour_start", "time_class")

    def __init__(self, warehouse: Warehouse, run_time: datetime | None = None):
        super().__init__(warehouse, run_time)
        schema = schemas.build_schema(
            hour_start=TIME, time_class=TEXT, games=LONG, sightings=LONG
        )
        self.counts = Table(self.spark, f"{self.folder}/counts", schema, self._CELL)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        game = F.col("game")
        end_seconds = number_value(game["end_time"])
        has_ended = (end_seconds > 0) & (
            end_seconds <= epoch_micros(clock(self.run_time)) / SECOND_MICROS
        )
        hour = from_epoch_seconds(
            (end_seconds - end_seconds % 3600).try_cast("decimal(18,6)")
        )
        normalized_class = F.lower(
            F.coalesce(string_value(game["time_class"]), F.lit(schemas.NULL_TEXT))
        )
        time_class = F.when(
            game["time_class"].isNull(), schemas.GAME_DEFAULTS["time_class"]
        ).otherwise(normalized_class)
        # Structured Streaming does not support distinct counts, so deduplicate first and then count. Each game
        # emits two deduplication keys: its URL, which is stable across fetches, and one unique to this occurrence.
        dedup_keys = F.array(
            game["url"].try_cast("string"), F.concat_ws(":", "fetch_id", "position")
        )
        keyed_df = (
            validate_responses(stream_df)
            .select("fetch_id", F.posexplode_outer("games").alias("position", "game"))
            .filter(game["url"].isNotNull() & has_ended)
            .select(
                hour.alias("hour_start"),
                time_class.alias("time_class"),
                F.posexplode(dedup_keys).alias("kind", "mark"),
            )
        )
        count_exprs = (
            F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in enumerate(["games", "sightings"])
        )
        return deduplicate_stream(keyed_df).groupBy(*self._CELL).agg(*count_exprs)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df)


class CurrentRatingsStream(MergingJob):
    """Track each player's current, previous and peak rating per time class from new silver games.

    The two latest ratings are selected by event time rather than arrival order, so a backfilled game never
    overwrites a newer rating.
    """

    name = "current-ratings"
    feeds = (schemas.SILVER_SCHEMA,)

    _LADDER = ("username", "time_class")

    def __init__(self, warehouse: Warehouse, run_time: datetime | None = None):
        super().__init__(warehouse, run_time)
        side_schema = schemas.build_schema(
            end_time=TIME, game_id=TEXT, is_black=BooleanType(), rating=INT
        )
        schema = schemas.build_schema(
            username=TEXT,
            time_class=TEXT,
            games=LONG,
            peak_rating=INT,
            latest=ArrayType(side_schema),
        )
        self.ratings = Table(self.spark, f"{self.folder}/ratings", schema, self._LADDER)

    def result(self) -> DataFrame:
        current = F.get("latest", 0)
        previous = F.get("latest", 1)
        return self.ratings.read().select(
            *self._LADDER,
            "games",
            current["rating"].alias("rating"),
            current["end_time"].alias("rated_at"),
            previous["rating"].alias("previous_rating"),
            "peak_rating",
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_rated_sides(stream_df)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Summing game counts is not idempotent, so the table records the last merged batch id and replays are skipped.
        if self.ratings.snapshot().mark == batch_id:
            return
        totals_df = batch_df.groupBy(*self._LADDER).agg(
            F.count("*").alias("games"), F.max("rating").alias("peak_rating")
        )
        latest_df = top_per_key(
            batch_df, self._LADDER, [F.desc(column) for column in SIDE_ORDER], 2
        ).select(
            *self._LADDER, F.array(F.struct(*SIDE_ORDER, "rating")).alias("latest")
        )
        existing = self.ratings.lookup(totals_df)
        merged_df = (
            existing.rows.unionByName(totals_df, allowMissingColumns=True)
            .unionByName(latest_df, allowMissingColumns=True)
            .groupBy(*self._LADDER)
            .agg(
                F.sum("games").alias("games"),
                F.max("peak_rating").alias("peak_rating"),
                F.slice(
                    F.sort_array(F.flatten(F.collect_list("latest")), asc=False), 1, 2
                ).alias("latest"),
            )
        )
        self.ratings.swap(existing, merged_df, mark=batch_id)
        delete_materialized(existing.keys)
