"""SparkSession setup with the configuration that the jobs are designed for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Tables can be heavily skewed towards one player or batch, so splitting the skewed join
    # partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An archive can be several megabytes, and each column in a reader batch must stay below 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Tables are read as explicit file lists. By default, Spark starts a listing job for more than 32 paths.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Late-arriving games are never dropped, so streaming state grows and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterations and batches repeat the same steps. Their generated code is reused only if it all fits in
    # the codegen cache and the streams share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("rookery").config(
        map=SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
