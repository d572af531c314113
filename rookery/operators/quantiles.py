"""Exact quantiles of very large groups without a full sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.sources.scratch import materialize


def compute_exact_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Sequence[int],
    widths: Sequence[int],
) -> DataFrame:
    """Return the integer ``value_col`` at rank ceil(percent / 100 * n) for each ``key_col`` and ``percent``.

    Runs one scan for each of the descending bucket ``widths``, plus a final scan with width 1. Each scan
    builds a histogram within the bucket where the previous scan located the rank. Each width must divide
    the previous one. Only the counts are shuffled, so the key should have low cardinality, such as a month.
    """

    def bucketize(width: int):
        return (F.col(value_col) - F.pmod(F.col(value_col), F.lit(width))).alias(
            "bucket"
        )

    counts = (
        df.groupBy(key_col, bucketize(widths[0]))
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy(key_col)))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank", F.expr("(size * percent + 99) div 100"))
    )
    rank_buckets = _find_rank_buckets(counts, key_col)
    for outer_width, inner_width in zip(widths, [*widths[1:], 1]):
        candidates = df.select(key_col, value_col, bucketize(outer_width)).join(
            rank_buckets, [key_col, "bucket"]
        )
        rank_buckets = _find_rank_buckets(
            candidates.groupBy(
                key_col, "percent", "rank", bucketize(inner_width)
            ).count(),
            key_col,
        )
    return rank_buckets.select(key_col, "percent", F.col("bucket").alias(value_col))


def _find_rank_buckets(counts: DataFrame, key_col: str) -> DataFrame:
    """Return the bucket containing each target rank, with the rank made relative to the start of that bucket."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(key_col, "percent").orderBy("bucket")
    )
    relative_ranks = counts.withColumn(
        "rank", F.col("rank") - cumulative_count + F.col("count")
    )
    rank_buckets = relative_ranks.filter(
        F.col("rank").between(1, F.col("count"))
    ).select(key_col, "percent", "bucket", "rank")
    return materialize(rank_buckets, "ranks")
