"""Readers that load the tables of a data folder with their declared schemas.

A data folder holds each table either as plain Parquet, ``<name>.parquet``, or as a ``Table`` named
``<name>``. A warehouse is therefore a data folder too, and every report can run on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rookery import schemas
from rookery.sources import files
from rookery.sources.tables import Table


def archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archive requests: one row per triggered run, with its raw parameters."""
    return _read_parquet(spark, f"{data_dir}/archive_requests", schemas.REQUESTS_SCHEMA)


def archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archive responses: one row per saved fetch attempt, possibly with duplicates."""
    return _read_parquet(
        spark, f"{data_dir}/archive_responses", schemas.RESPONSES_SCHEMA
    )


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze layer: game documents as JSON text, with lineage."""
    return _read_parquet(spark, f"{data_dir}/raw_games", schemas.BRONZE_SCHEMA)


def staged_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated games staged for loading in numbered batches."""
    return _read_parquet(spark, f"{data_dir}/staged_games", schemas.STAGED_SCHEMA)


def silver_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver layer: one typed row per game id."""
    return _read_parquet(spark, f"{data_dir}/silver_games", schemas.SILVER_SCHEMA)


def gold_player_stats(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read a warehouse's gold layer, or return None if it has not been built."""
    gold = Table(spark, f"{data_dir}/gold_player_stats", schemas.GOLD_SCHEMA)
    return gold.read() if gold.snapshot().version else None


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so that expensive parsing uses every core.

    A DataFrame with at least as many partitions as cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if files.exists(spark, f"{path}/versions"):
        return Table(spark, path, schema).read()
    return spark.read.schema(schema).parquet(f"{path}.parquet")
