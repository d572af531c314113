"""Skewed key detection and salted joins."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is skewed if its row count exceeds both this threshold and half the average number of rows per task.
MIN_CROWDED_ROWS = 10_000

_SLOTS_PER_TASK = 32
_SALT_COLUMN = "join_salt"


@dataclass(frozen=True)
class SkewProfile:
    """Key skew statistics: the number of hash ``slots``, and the number of ``shards`` each skewed slot needs.

    Rows are counted per hash slot, so the profile stays small regardless of key cardinality.
    """

    slots: int
    shards: Mapping[int, int]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], max_rows_per_key: float = math.inf
    ) -> Self:
        """Profile the keys of ``rows``, skipping the scan if the known bound ``max_rows_per_key`` rules out skew."""
        if max_rows_per_key <= MIN_CROWDED_ROWS:
            return cls(1, {})
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_slots = num_partitions * _SLOTS_PER_TASK
        slot_counts = dict(rows.groupBy(_hash_slot(keys, num_slots)).count().collect())
        threshold = max(
            sum(slot_counts.values()) / (2 * num_partitions), MIN_CROWDED_ROWS
        )
        # Shards are hash-partitioned across tasks, so they must be small enough for one task to handle several.
        skewed_slots = sorted(
            slot for slot, count in slot_counts.items() if count > threshold
        )
        return cls(
            num_slots,
            {
                slot: math.ceil(4 * slot_counts[slot] / threshold)
                for slot in skewed_slots
            },
        )

    def is_crowded(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching all skewed keys, plus the few other keys that share their hash slots."""
        return _hash_slot(keys, self.slots).isin(list(self.shards))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join of ``rows`` with ``lookup``. The join key types must match.

        Rows with a skewed key are sharded by a hash of their ``salt_by`` columns, and the matching lookup
        rows are replicated to every shard.
        """
        if not self.shards:
            return rows.join(lookup, list(keys), how)
        shards_by_slot = F.expr(
            f"map({', '.join(f'{slot}L, {num_shards}L' for slot, num_shards in self.shards.items())})"
        )
        num_shards = F.coalesce(
            F.try_element_at(shards_by_slot, _hash_slot(keys, self.slots)), F.lit(1)
        )
        salted_rows = rows.withColumn(
            _SALT_COLUMN, F.pmod(F.xxhash64(*salt_by), num_shards)
        )
        replicated_lookup = lookup.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return salted_rows.join(replicated_lookup, [*keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Profile arbitrarily skewed ``rows`` and apply ``SkewProfile.join``. Their join keys are read twice."""
    return SkewProfile.of(rows, keys).join(rows, lookup, keys, salt_by, how)


def _hash_slot(keys: Sequence[str], num_slots: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(num_slots))
