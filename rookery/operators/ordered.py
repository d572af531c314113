"""Skew-tolerant running aggregates over each key's ordered rows.

A window partitioned by player puts all of a player's games into one task, which is fine for
most players. Rows of the few skewed keys are instead range-partitioned into evenly sized blocks by
(key, order). Windows run within each block, and one small carry row per block holds the aggregates
of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rookery.operators.skew import SkewProfile
from rookery.sources.scratch import materialize

_BLOCK_COLUMN = "block"


@dataclass(frozen=True, eq=False)
class OrderedRows:
    """``rows`` partitioned by ``keys`` and sorted by ``order``. Null is treated as a regular key.

    Rows that tie in ``order`` stay in one block, so ``order`` should be nearly unique within a key.
    If ``has_blocks`` is true, the ``block`` column holds the block ID for skewed keys and null for all others.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_blocks: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Split skewed keys into blocks. This scans ``df`` more than once, so materialize expensive input first."""
        skew_profile = SkewProfile.of(df, keys)
        if not skew_profile.shards:
            return cls(df, keys, order)
        is_skewed = skew_profile.is_crowded(keys)
        skewed_df = (
            df.filter(is_skewed)
            .repartitionByRange(*keys, *order)
            .withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        # Range boundaries are sampled, so materialize the blocks to keep them consistent across downstream steps.
        combined_df = materialize(skewed_df, "blocks").unionByName(
            df.filter(~is_skewed), allowMissingColumns=True
        )
        return cls(combined_df, keys, order, has_blocks=True)

    def with_preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> Self:
        """Add running aggregates over all preceding rows with the same key, excluding the current row.

        On a key's first row, sums are 0 and maxima are null. The maximum of a struct that starts with
        the order columns is its value in the previous row, or in the last preceding row where it is not null.
        """
        measures = [
            *(
                _Measure(name, value, F.sum, _add_null_safe)
                for name, value in (sums or {}).items()
            ),
            *(
                _Measure(name, value, F.max, F.greatest)
                for name, value in (maxima or {}).items()
            ),
        ]
        partition_cols = [*self.keys, _BLOCK_COLUMN] if self.has_blocks else self.keys
        preceding_rows = _preceding_rows_window(
            Window.partitionBy(*partition_cols).orderBy(*self.order)
        )
        df = self.rows.withColumns(
            {m.name: m.aggregate(m.value).over(preceding_rows) for m in measures}
        )
        if self.has_blocks:
            # Safe to broadcast: there is at most one carry row per block, and thus per shuffle partition.
            df = df.join(F.broadcast(self._carries(measures)), _BLOCK_COLUMN, "left")
        combined = {
            m.name: m.combine(self._carried(m.name), F.col(m.name)) for m in measures
        }
        return replace(self, rows=df.withColumns(combined).drop("carried_key", "carry"))

    def _carries(self, measures: list["_Measure"]) -> DataFrame:
        """Aggregate the blocks preceding each block. Only a block's first key can continue from an earlier block."""
        preceding_blocks = _preceding_rows_window(
            Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        )
        carry = F.struct(
            *(
                m.aggregate(m.name).over(preceding_blocks).alias(m.name)
                for m in measures
            )
        )
        return (
            self.rows.filter(F.isnotnull(_BLOCK_COLUMN))
            .groupBy(*self.keys, _BLOCK_COLUMN)
            .agg(*(m.aggregate(m.value).alias(m.name) for m in measures))
            .withColumn("carry", F.when(F.count("*").over(preceding_blocks) > 0, carry))
            .filter(F.isnotnull("carry"))
            .select(_BLOCK_COLUMN, F.struct(*self.keys).alias("carried_key"), "carry")
        )

    def _carried(self, name: str) -> Column:
        if not self.has_blocks:
            return F.lit(None)
        return F.when(
            F.col("carried_key") == F.struct(*self.keys), F.col("carry")[name]
        )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    window_size: int,
    aggregates: Mapping[str, Column],
    chunk_size: int = 10_000,
) -> DataFrame:
    """Add ``aggregates`` over the preceding ``window_size`` rows; ``row_number_col`` numbers each key's rows from 1.

    Each key is processed in chunks, and the last rows of each chunk are replicated into the next to fill its windows.
    """
    if window_size > chunk_size:
        raise ValueError("chunks must be at least as long as the trailing span")
    row_chunk, last_chunk = (
        F.floor((F.col(row_number_col) + offset) / chunk_size)
        for offset in (0, window_size)
    )
    window = (
        Window.partitionBy(*keys, "chunk")
        .orderBy(row_number_col)
        .rowsBetween(-window_size, -1)
    )
    return (
        df.withColumn("chunk", F.explode(F.sequence(row_chunk, last_chunk)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("chunk") == row_chunk)
        .drop("chunk")
    )


@dataclass(frozen=True, eq=False)
class _Measure:
    """A running aggregate: ``aggregate`` reduces a group's rows and ``combine`` merges two nullable partial results."""

    name: str
    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _add_null_safe(first: Column, second: Column) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
