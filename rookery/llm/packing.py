"""Pack documents into training sequences without splitting those that fit in a single sequence.

Uses the sum-of-squares heuristic (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006).
It keeps open sequences with a range of remaining capacities, so that later pieces can fill them exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet, table
from rookery.llm.tokens import tokenize_into_pieces
from rookery.sources.inputs import spread

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 20_000


def pack_documents(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents with ``tokenize_into_pieces`` and assign each piece a ``sequence_id`` and ``offset``.

    All rows are packed, including duplicates and rows with a null id. Null text is treated as empty, other
    columns are ignored, and empty input produces no rows.
    """
    return pack_pieces(
        tokenize_into_pieces(spread(docs), sequence_length, tokenizer_file, eos_id),
        sequence_length,
    )


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Its ``length`` must be between 1 and ``sequence_length``.

    Full-length pieces each form their own sequence. The rest are hash-partitioned into groups of about
    ``group_pieces``, which follow the corpus's length distribution and are packed independently by length alone.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    numbered = checkpoint_to_parquet(
        wrapped.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    is_full = F.col("length") == sequence_length
    short_pieces = numbered.filter(~is_full)
    num_groups = max(math.ceil(short_pieces.count() / group_pieces), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("number", "ascending")])
        bin_ids, offsets = pack_by_sum_of_squares(
            group["length"].to_pylist(), sequence_length
        )
        return pa.table(
            {
                "number": group["number"],
                "sequence_id": group["number"].take(bin_ids),
                "offset": offsets,
            }
        )

    bucketed = short_pieces.select(
        "number",
        "length",
        F.pmod(F.xxhash64("number"), F.lit(num_groups)).alias("group"),
    )
    # The rows are small, so set the partition count explicitly to stop Spark coalescing the groups into one task.
    num_partitions = min(
        num_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    grouped = bucketed.repartition(num_partitions, "group").groupBy("group")
    assignments = grouped.applyInArrow(
        pack_group, "number bigint, sequence_id bigint, offset bigint"
    )
    packed = short_pieces.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )
    return packed.union(numbered.filter(is_full).select("row.*", "number", F.lit(0)))


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in order and return their bin ids and offsets. A bin's id is the index of its first item.

    Each item is placed to minimise the sum of the squared counts of open bins per gap (remaining capacity),
    with ties broken by the smallest gap. A new bin is opened only when the item fits in no existing bin,
    because a finite input ends before extra bins pay off.
    """
    bin_counts = np.zeros(capacity, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {capacity}"
            )
        new_gaps = np.flatnonzero(bin_counts[length:])
        if len(new_gaps):
            # Placement decrements the old gap's count and, unless the bin is now full, increments the new gap's.
            cost_deltas = (
                1
                - 2 * bin_counts[new_gaps + length]
                + (2 * bin_counts[new_gaps] + 1) * (new_gaps > 0)
            )
            gap = length + int(new_gaps[cost_deltas.argmin()])
            bin_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap, bin_id = capacity, item_idx
        bin_counts[gap - length] += 1
        bins_by_gap[gap - length].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        spread(table(spark, data_dir, "documents")), SEQUENCE_LENGTH
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
