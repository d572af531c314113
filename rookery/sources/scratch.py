"""Materialization of intermediate results in the cluster's shared checkpoint folder.

A materialized result survives executor loss, truncates the lineage of iterative jobs and gives
the planner accurate size statistics for choosing a join strategy.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rookery.session import settings
from rookery.sources import files

# Maps each result of ``materialize`` to its folder; only these can be passed to ``delete_materialized``.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, grouped by application for later cleanup."""
    return f"{_get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    split_by: Sequence[str] = (),
    spark: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, in the session ``spark`` if given.

    The output is partitioned by ``split_by``, so filters on those columns benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, label)
    rows.write.partitionBy(*split_by).parquet(folder)
    materialized = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized] = folder
    return materialized


def materialize_with_metrics(
    rows: DataFrame, label: str, /, split_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the global aggregates in ``metrics`` during the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, label, split_by), observation.get


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which a task writes up to three output partitions concurrently instead of sorting."""
    # Spark falls back to sort-based writing as soon as this many files are open.
    return settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"})


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        fs, hadoop_path = files.get_hadoop_fs_and_path(
            df.sparkSession, _materialized_folders.pop(df)
        )
        fs.delete(hadoop_path, True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = tempfile.mkdtemp(prefix="rookery-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        sc.setCheckpointDir(temp_folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")
