import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rookery.llm import sharding
from rookery.llm.ranking import hash_to_unit_interval
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import values


def source_of(doc_id):
    return (
        "hot"
        if doc_id % 2
        else [None, "a", "a", "b", "rare" if doc_id < 40 else "a"][doc_id % 5]
    )


def shard_sizes(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in values(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return [len(slots) for slots in slots_by_shard.values()]


def test_sample_documents_split_into_eight_equal_shards(spark, small_data):
    sharded_df = sharding.query_shards(spark, small_data)
    assert sharded_df.columns[:7] == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    encoded_texts = sorted(
        (doc_id, text.encode())
        for doc_id, text in read_column_by_key(small_data, "documents", "text").items()
    )
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_texts
    ]
    assert values(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert shard_sizes(sharded_df) == [len(encoded_texts) // 8] * 8


@pytest.mark.usefixtures("cluster_like")
def test_rows_are_interleaved_by_fractional_rank(spark):
    docs_df = documents(spark, ["same"] * 1003, source=source_of)
    sharded_df = sharding.assign_shards(docs_df.repartition(3), 7, seed=5)
    assert sorted(shard_sizes(sharded_df)) == [143] * 5 + [144] * 2

    source_totals = Counter(map(source_of, range(1003)))
    seen_counts = Counter()
    expected = []
    for _, doc_id, source in values(
        docs_df.select(hash_to_unit_interval(F.lit(5), "doc_id"), "doc_id", "source")
    ):
        expected.append(
            ((seen_counts[source] + 0.5) / source_totals[source], source or "", doc_id)
        )
        seen_counts[source] += 1
    assert [row[2] for row in values(sharded_df, "shard", "slot", "doc_id")] == [
        row[2] for row in sorted(expected)
    ]
    counts = Counter(values(sharded_df, "shard", "source"))
    assert all(
        abs(counts[shard, source] - total / 7) < 2
        for source, total in source_totals.items()
        for shard in range(7)
    )


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "x" * 3_000_000, (1, ""), (None, "a"), (None, "a")],
        )
    )
    sharded_df = sharding.assign_shards(docs_df, 20)
    assert sharded_df.columns == docs_df.columns and shard_sizes(sharded_df) == [1] * 13
    assert values(sharded_df, "doc_id", "text", "rank") == values(
        docs_df, "doc_id", "text", "rank"
    )


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        documents(spark, ["text"] * 30, source=source_of), f"{tmp_path}/out", 3
    )
    slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert slots == [list(range(10))] * 3


def test_splits_large_shard_into_files_named_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        documents(spark, ["text"] * 21, source=source_of),
        f"{tmp_path}/out",
        2,
        file_rows=5,
    )
    slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ]
    assert slots == [
        [0, 1, 2, 3, 4],
        [5, 6, 7, 8, 9],
        [10],
        [0, 1, 2, 3, 4],
        [5, 6, 7, 8, 9],
    ]


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(documents(spark, [])).collect() == []
