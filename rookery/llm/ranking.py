"""Seeded shuffling and sampling, and prefix sums over a uniformly distributed sort key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_TASK = 8


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def seeded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample at most ``size`` rows, independent of partitioning. Only about ``2 * size`` rows reach the sort."""
    sort_key = hash_to_unit_interval(F.lit(seed), key)
    return (
        df.filter(sort_key < 2 * size / max(df.count(), 1))
        .orderBy(sort_key)
        .limit(size)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    keys: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over all preceding rows with the same ``keys``.

    Rows are ordered by ``order_col``, which should be uniform over [0, 1), and then by ``tiebreakers``. That
    range is split into bands. Window sums run within each band and are offset by the totals of earlier bands,
    so each key is distributed across all tasks. Keys must not be null, and ``df`` is read twice.
    """
    num_bands = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    banded = df.withColumn("band", F.floor(F.col(order_col) * num_bands))
    band_keys = [*keys, "band"]

    def sum_preceding(
        value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window_spec = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value).over(window_spec))

    band_totals = banded.groupBy(*band_keys).agg(F.sum(weight).alias("total"))
    band_offsets = band_totals.select(
        *band_keys, sum_preceding("total", keys, ["band"]).alias("carry")
    )
    prefix_sum = F.col("carry") + sum_preceding(
        weight, band_keys, [order_col, *tiebreakers]
    )
    return banded.join(band_offsets, band_keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )
