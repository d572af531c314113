"""Tests that jobs return the same rows after losing an executor's shuffle output and cached blocks."""

import pytest
from pyspark.sql import DataFrameWriter

from rookery.queries import discover_queries
from tests.support import assert_same_rows


def drop_cached_blocks(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "name", ["play_sessions", "established_players", "win_chain_distance"]
)
def test_executor_loss_after_each_step_does_not_change_results(
    spark, awkward_data, monkeypatch, name
):
    query = discover_queries()[name]
    original_write = DataFrameWriter.parquet
    expected_rows = query(spark, awkward_data).collect()

    def write_then_simulate_executor_loss(writer, path):
        original_write(writer, path)
        drop_cached_blocks(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_executor_loss)
    result_df = query(spark, awkward_data)
    for _ in range(2):
        assert_same_rows(result_df.collect(), expected_rows)
        drop_cached_blocks(spark)
