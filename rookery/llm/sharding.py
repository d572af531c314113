"""Stratified sharding that preserves the corpus distribution in every shard, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet, deduplicate_by_key, table
from rookery.llm.ranking import hash_to_unit_interval, with_exclusive_prefix_sum
from rookery.operators.skew import salted_join

SHARDS = 8
FILE_ROWS = 100_000


def assign_shards(
    df: DataFrame,
    num_shards: int = SHARDS,
    strata: Sequence[str] = ("source",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, using proportional stratified interleaving.

    Rows are ordered within each stratum by a seeded hash of ``doc_id``, and rank r of n maps to the fraction
    (r + 1/2) / n. Sorting by this fraction distributes every stratum evenly. The sorted rows are split into
    shards whose sizes differ by at most one row, so each shard, and each contiguous range within it, matches
    the overall distribution.

    Null is treated as its own stratum. Every row gets a slot, including duplicate rows, duplicate texts and
    rows with a null id. Other columns are preserved, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    stratum = F.struct(*strata).alias("stratum")
    sort_key = hash_to_unit_interval(F.lit(seed), "doc_id").alias("point")
    hashed = checkpoint_to_parquet(
        df.select(F.struct("*").alias("row"), "doc_id", stratum, sort_key), "shuffled"
    )
    ranked = with_exclusive_prefix_sum(
        hashed, "rank", F.lit(1), ["stratum"], "point", ["doc_id"]
    )
    ranked = checkpoint_to_parquet(ranked.select("row", "stratum", "rank"), "ranked")

    with_counts = salted_join(
        ranked, ranked.groupBy("stratum").count(), ["stratum"], ["rank"]
    )
    with_fractions = with_counts.select(
        "row", "stratum", ((F.col("rank") + 0.5) / F.col("count")).alias("fraction")
    )
    interleaved = with_exclusive_prefix_sum(
        with_fractions, "position", F.lit(1), [], "fraction", ["stratum"]
    )

    total_rows = max(ranked.count(), 1)
    shard_sql = f"(position * {num_shards} div {total_rows})"
    slot = F.expr(
        f"position - ({shard_sql} * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    assigned_row = (
        F.col("row")
        .withField("shard", F.expr(shard_sql).cast("int"))
        .withField("slot", slot)
    )
    return interleaved.select(assigned_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int = SHARDS,
    strata: Sequence[str] = ("source",),
    seed: int = 0,
    file_rows: int = FILE_ROWS,
) -> None:
    """Write Parquet partitioned by shard to a new ``folder``, with file names and rows in slot order.

    Each task writes one file of at most ``file_rows`` rows, regardless of the shard count. Ranking uses only
    the id and strata columns. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    docs = deduplicate_by_key(docs.drop("shard", "slot"), "doc_id", "text")
    slots = assign_shards(
        docs.select("doc_id", *strata), num_shards, strata, seed
    ).select("doc_id", "shard", "slot")
    slots = checkpoint_to_parquet(slots, "places")
    files_per_shard = slots.agg(F.zeroifnull(F.max("slot"))).first()[0] // file_rows + 1
    partition_id = F.expr(f"int(shard * {files_per_shard} + slot div {file_rows})")
    partitioned = docs.join(slots, "doc_id").repartitionById(
        num_shards * files_per_shard, partition_id
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def query_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight evenly sized shards stratified by source."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    digests = (F.length(content).cast("bigint") + 1).alias("size"), F.crc32(
        content
    ).alias("text_crc32")
    sharded = assign_shards(
        table(spark, data_dir, "documents").select("doc_id", "source", *digests)
    )
    law = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard, "source"
    )
