"""Tests that compare the skew-resistant ordered operators with standard windows and sorts."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.operators.ordered import OrderedRows, with_trailing_aggregates
from rookery.operators.quantiles import compute_exact_percentiles
from rookery.schemas import LONG, TEXT, build_schema
from tests.support import frame, values

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "z"]
    amounts = [None, None, 7, 7, *range(-5000, 5000, 613)]
    records = [
        {"key": rng.choice(keys), "step": step, "amount": rng.choice(amounts)}
        for step in range(400)
    ]
    return frame(
        spark,
        build_schema(key=TEXT, step=LONG, amount=LONG),
        [*records, {"key": "single", "step": 0, "amount": 1}],
    )


def test_hot_key_is_split_into_balanced_blocks(rows):
    blocks_df = OrderedRows.of(rows, ["key"], ["step"]).rows
    assert blocks_df.filter("key = 'hot'").select("block").distinct().count() >= 4
    assert max(values(blocks_df.groupBy("key", "block").count(), "count")) < 100


def test_input_is_unchanged_without_hot_keys(rows):
    assert OrderedRows.of(rows, ["step"], ["key"]).rows is rows


def test_preceding_aggregates_match_standard_window(rows):
    non_null_entry = F.when(F.isnotnull("amount"), F.struct("step", "amount"))
    ordered_rows = OrderedRows.of(rows, ["key"], ["step"])
    actual_df = ordered_rows.with_preceding(
        sums={"total": F.col("amount")}, maxima={"known": non_null_entry}
    ).rows

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumns(
        {
            "total": F.zeroifnull(F.sum("amount").over(preceding_window)),
            "known": F.last("amount", True).over(preceding_window),
        }
    )
    assert values(actual_df, "key", "step", "total", "known.amount") == values(
        expected_df, "key", "step", "total", "known"
    )


@pytest.mark.parametrize("chunk_rows", [3, 7, 1000])
def test_trailing_aggregates_match_standard_window(rows, chunk_rows):
    window = Window.partitionBy("key").orderBy("step")
    numbered_df = rows.withColumn("number", F.row_number().over(window))
    actual_df = with_trailing_aggregates(
        numbered_df, ["key"], "number", 3, {"recent": F.sum("amount")}, chunk_rows
    )
    assert values(actual_df) == values(
        numbered_df.withColumn(
            "recent", F.sum("amount").over(window.rowsBetween(-3, -1))
        )
    )


def test_exact_percentiles_match_nearest_rank_reference(rows):
    non_null_df = rows.dropna()
    percentiles = [1, 50, 95, 100]
    expected = [
        (
            key,
            percentile,
            sorted(amounts)[math.ceil(percentile * len(amounts) / 100) - 1],
        )
        for key, amounts in non_null_df.groupBy("key")
        .agg(F.collect_list("amount"))
        .collect()
        for percentile in percentiles
    ]
    assert values(
        compute_exact_percentiles(
            non_null_df, "key", "amount", percentiles, widths=[4000, 20]
        )
    ) == sorted(expected)
