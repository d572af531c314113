"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import defaults
from rookery.operators.silver import BATCH_ID, PLAYER_MONTH_BATCH
from rookery.plans.erasure import erase_players
from rookery.plans.export import batches_table, export_batches, publish_layers
from rookery.plans.loading import expose_layers, load_paths, load_silver, log_changes
from rookery.plans.readmission import reprocess_rejects
from rookery.plans.refresh import (
    bootstrap_layers,
    download_with_resume,
    fetch_player_month,
    import_archives,
    refresh_layers,
)
from rookery.plans.staging import restage_requested_months, read_staged_games
from rookery.plans.statistics import load_incrementally, refresh_gold
from rookery.plans.warehouse import Run, Warehouse
from rookery.queries import discover_queries
from rookery.session import build_session
from rookery.sources import files, inputs
from rookery.sources.relational import Database
from rookery.sources.service import GameService
from rookery.sources.staged_files import read_staged_files
from rookery.streaming.latency import RequestLatencyStream
from rookery.streaming.loading import BronzeStream, CleaningStream, SilverStream
from rookery.streaming.statistics import (
    CurrentRatingsStream,
    HourlyGamesStream,
    PlayerStatsStream,
)

STREAMS = {
    job.name: job
    for job in (
        BronzeStream,
        CleaningStream,
        SilverStream,
        PlayerStatsStream,
        HourlyGamesStream,
        CurrentRatingsStream,
        RequestLatencyStream,
    )
}

# Each query takes those of these options for which its function has a parameter.
QUERY_OPTIONS = ["player", "run_time", "cutoff", "folder"]

Options = argparse.Namespace


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the subcommand that ``arguments`` name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rookery").setLevel(logging.INFO)
    options.command(spark or build_session(), options)


def _create(spark: SparkSession, options: Options) -> None:
    """Set up a large warehouse, whose months are split by player. A small one needs no setting up."""
    Warehouse.create(spark, options.warehouse, options.player_buckets)


def _adopt(spark: SparkSession, options: Options) -> None:
    """Start a warehouse from existing bronze and silver tables."""
    warehouse, run = _open_warehouse_run(spark, options)
    bootstrap_layers(
        warehouse,
        run,
        inputs.raw_games(spark, options.data),
        inputs.silver_games(spark, options.data),
    )


def _fetch(spark: SparkSession, options: Options) -> None:
    """Download one player's month and refresh all layers with it."""
    warehouse, run = _open_warehouse_run(spark, options)
    service = GameService(options.base_url)
    summary = fetch_player_month(
        warehouse, run, service, options.username, options.year, options.month
    )
    summary.show(truncate=False)
    if summary.first().status != "success":
        raise SystemExit(f"the run failed; its records are in {run.folder}")


def _refresh(spark: SparkSession, options: Options) -> None:
    """Refresh all layers for a table of requests, from saved responses or by downloading."""
    warehouse, run = _open_warehouse_run(spark, options)
    requests = inputs.archive_requests(spark, options.data)
    if options.base_url is None:
        responses = inputs.archive_responses(spark, options.data)
    else:
        responses = download_with_resume(
            warehouse, run, requests, GameService(options.base_url, options.concurrency)
        )
    refresh_layers(warehouse, run, requests, responses)
    _show_totals(run)


def _import(spark: SparkSession, options: Options) -> None:
    """Refresh all layers from a folder tree of saved archives."""
    warehouse, run = _open_warehouse_run(spark, options)
    import_archives(warehouse, run, options.folder)
    _show_totals(run)


def _stage(spark: SparkSession, options: Options) -> None:
    """Validate the bronze documents of the requested player-months and stage the valid games."""
    warehouse, run = _open_warehouse_run(spark, options)
    _write_or_show(
        restage_requested_months(
            warehouse, run, inputs.archive_requests(spark, options.data)
        ),
        options,
    )


def _load(spark: SparkSession, options: Options) -> None:
    """Load a folder of staged files, or what `stage` has staged for a table of requests, into silver and gold."""
    warehouse, run = _open_warehouse_run(spark, options)
    if options.folder is None:
        staged = read_staged_games(
            warehouse, inputs.archive_requests(spark, options.data)
        )
        batch = PLAYER_MONTH_BATCH
    elif files.exists(spark, options.folder):
        staged = read_staged_files(spark, options.folder)
        batch = BATCH_ID
    else:
        raise SystemExit(f"error: file_not_found: {options.folder}")
    if staged.isEmpty():
        print("skipped: no games are staged")
        return

    if options.dry_run:
        log_changes(warehouse, run, staged, batch).groupBy(
            "action", "changed_columns"
        ).count().show(truncate=False)
    elif options.incremental:
        load_incrementally(warehouse, run, staged, batch).groupBy(
            "change"
        ).count().show()
    else:
        load_silver(warehouse, run, staged, batch)
        refresh_gold(warehouse, run)
    run.record("refused_batches").show()


def _load_files(spark: SparkSession, options: Options) -> None:
    """Load staged files, each as one batch and in the given order, and report how each load ended."""
    warehouse, run = _open_warehouse_run(spark, options)
    paths = spark.createDataFrame(
        list(enumerate(options.names, 1)), "turn int, path string"
    )
    statuses = load_paths(warehouse, run, options.folder, paths, paths.columns)
    refresh_gold(warehouse, run)
    _write_or_show(statuses.orderBy("turn"), options)


def _readmit(spark: SparkSession, options: Options) -> None:
    """Judge the documents that an earlier run rejected again, and load those that now pass."""
    warehouse, run = _open_warehouse_run(spark, options)
    quarantine = warehouse.run(run.time, options.from_run).table("rejected_documents")
    reprocess_rejects(warehouse, run, quarantine, options.waive).groupBy(
        "state", "error"
    ).count().show()
    refresh_gold(warehouse, run)


def _erase(spark: SparkSession, options: Options) -> None:
    """Erase closed accounts and their games from all layers, and list the old files that are left to delete."""
    warehouse, run = _open_warehouse_run(spark, options)
    erase_players(warehouse, run, options.players).groupBy("layer").sum(
        "games_removed"
    ).show()
    print(*warehouse.obsolete_files(kept_versions=1), sep="\n")


def _export(spark: SparkSession, options: Options) -> None:
    """Insert the sound batches of a folder of staged files into a table of a relational database."""
    export_batches(
        read_staged_files(spark, options.folder),
        batches_table(_connect(spark, options), options.table),
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Upsert the new and changed rows of silver and gold into a relational database."""
    warehouse = Warehouse(spark, options.warehouse)
    database = _connect(spark, options)
    publish_layers(warehouse, database, options.since, options.schema).groupBy(
        "layer", "action"
    ).count().show()


def _obsolete(spark: SparkSession, options: Options) -> None:
    """List the data files that the tables no longer use."""
    print(
        *Warehouse(spark, options.warehouse).obsolete_files(options.kept_versions),
        sep="\n",
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over the files that are delivered to folders."""
    promises = {"unique_ids": True} if options.unique_ids else {}
    if promises and options.name != PlayerStatsStream.name:
        raise SystemExit(f"{options.name} takes no --unique-ids")
    job = STREAMS[options.name](Warehouse(spark, options.warehouse), **promises)
    job.start(*options.folders, every=options.every).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a query on a data folder or a warehouse."""
    query = discover_queries()[options.name]
    given = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {' or '.join(sorted(unknown))}")
    _write_or_show(query(spark, options.data, **given), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run Spark SQL on the views silver_games and gold_player_stats, or on their writable copies in analytics."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.silver.read().createOrReplaceTempView("silver_games")
    warehouse.gold.read().createOrReplaceTempView("gold_player_stats")
    if defaults.SQL_SCHEMA in options.statement.lower():
        expose_layers(warehouse)
    _write_or_show(spark.sql(options.statement), options)


def _open_warehouse_run(spark: SparkSession, options: Options) -> tuple[Warehouse, Run]:
    warehouse = Warehouse(spark, options.warehouse)
    return warehouse, warehouse.run(
        options.run_time or _to_naive_utc(datetime.now(UTC)), options.run_id
    )


def _connect(spark: SparkSession, options: Options) -> Database:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(spark, options.jdbc_url, properties, options.connections)


def _show_totals(run: Run) -> None:
    totals = F.count("*").alias("player_months"), F.sum("inserted").alias(
        "games_loaded"
    )
    run.record("summary").groupBy("status", "load_status").agg(*totals).show()


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)


def _to_naive_utc(time: datetime) -> datetime:
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _time(text: str) -> datetime:
    return _to_naive_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    warehouse, data, clock, run, output, database = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the layers"
    )
    data.add_argument(
        "--data", required=True, help="folder of input tables, or a warehouse"
    )
    clock.add_argument(
        "--run-time",
        type=_time,
        help="ISO time to use as now; UTC unless it has an offset",
    )
    run.add_argument(
        "--run-id",
        help="name of the run; a refresh that was stopped continues under its name",
    )
    output.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no --output"
    )
    database.add_argument("--jdbc-url", required=True, help="address of the database")
    database.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file with the user, password and the like",
    )
    database.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="most connections at a time",
    )

    parser = argparse.ArgumentParser(
        prog="rookery", description="Layered storage and analytics for chess archives."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser, **settings
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose, **settings
        )
        added.set_defaults(command=command)
        return added

    add(_create, warehouse).add_argument(
        "--player-buckets", type=int, required=True, help="parts per month"
    )
    add(_adopt, warehouse, data, clock, run)

    fetch = add(_fetch, warehouse, clock, run)
    fetch.add_argument("--base-url", required=True, help="address of the game service")
    fetch.add_argument("--username", default=defaults.USERNAME)
    fetch.add_argument("--year", default=defaults.YEAR)
    fetch.add_argument("--month", default=defaults.MONTH)

    refresh = add(_refresh, warehouse, data, clock, run)
    refresh.add_argument(
        "--base-url",
        help="download from this game service instead of using saved responses",
    )
    refresh.add_argument(
        "--concurrency",
        type=int,
        default=GameService.concurrency,
        help="most downloads at a time",
    )

    add(_import, warehouse, clock, run).add_argument(
        "folder", help="root of year-*/month-*/player-*.json"
    )
    add(_stage, warehouse, data, clock, run, output)

    load = add(_load, warehouse, clock, run)
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("folder", nargs="?", help="folder of staged Parquet files")
    source.add_argument(
        "--data", help="folder with the requests whose staged games to load"
    )
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="only log what the load would change"
    )
    mode.add_argument(
        "--incremental",
        action="store_true",
        help="update gold from the loaded games alone",
    )

    load_files = add(_load_files, warehouse, clock, run, output)
    load_files.add_argument("folder", help="folder of the staged files")
    load_files.add_argument("names", nargs="+", help="Parquet files below that folder")

    readmit = add(_readmit, warehouse, clock, run)
    readmit.add_argument(
        "--from-run", required=True, help="id of the run that rejected the documents"
    )
    readmit.add_argument(
        "--waive",
        nargs="*",
        default=[],
        metavar="RULE",
        help="rules whose fields count as absent",
    )

    add(_erase, warehouse, clock, run).add_argument(
        "players", nargs="+", help="names, in any case"
    )

    export = add(_export, database)
    export.add_argument("folder", help="folder of staged Parquet files")
    export.add_argument("--table", default="exported_games")

    publish = add(_publish, warehouse, database)
    publish.add_argument(
        "--since",
        type=_time,
        help="only the rows that were updated at this ISO time or later",
    )
    publish.add_argument("--schema", default=defaults.SQL_SCHEMA)

    add(_obsolete, warehouse).add_argument(
        "--kept-versions", type=int, default=2, help="versions to keep readable"
    )

    stream = add(_stream, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("folders", nargs="+", help="one folder per feed")
    stream.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    stream.add_argument(
        "--unique-ids",
        action="store_true",
        help="for player-stats: every game is new and comes once",
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name:26}{query.__doc__}" for name, query in sorted(queries.items())
    )
    layout = {
        "epilog": f"queries:\n{listing}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    query = add(_query, data, clock, output, **layout)
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument("--player", help="for the queries about one player")
    query.add_argument(
        "--cutoff",
        type=_time,
        help="for the models: learn from the games before this ISO time",
    )
    query.add_argument(
        "--folder", help="where to keep the model or table that the query writes"
    )

    add(_sql, warehouse, output).add_argument("statement")
    return parser
