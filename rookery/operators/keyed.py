"""Joins, top-N selection and deduplication by key. All key comparisons are null-safe."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left_df`` only.

    A null-safe join shuffles ``right_df`` even if it was just grouped by the same keys. Adaptive query
    execution needs that shuffle to split a skewed key, so use this to join aggregates back to their rows.
    """
    right_keys = {key: f"other_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(name)) for key, name in right_keys.items()),
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())


def semi_join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a matching key in ``right_df``, which should have few duplicates per key."""
    return join_on_keys(left_df, right_df.select(*keys), keys, "left_semi")


def anti_join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``right_df``, which should have few duplicates per key."""
    return join_on_keys(left_df, right_df.select(*keys), keys, "left_anti")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so skewed keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest values in the ``order_by`` columns."""
    return top_per_key(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "place"
    )
