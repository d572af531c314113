"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source is treated as a stream of words: its documents, repeated with a seeded shuffle for each epoch. The
stream is split into fixed-size blocks. Each slot in the mixture is assigned a source by mapping the van der
Corput sequence through the cumulative weights, and a source's n-th slot receives its n-th block. This keeps the
sources in proportion over any contiguous range of the mixture, as well as overall.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.json_values import let
from rookery.llm.corpus import checkpoint_to_parquet, deduplicate_by_key, table
from rookery.llm.ranking import hash_to_unit_interval, with_exclusive_prefix_sum
from rookery.llm.texts import word_count
from rookery.sources.inputs import spread

# Default weights, assigned round-robin to the sources sorted by code point with nulls last.
WEIGHT_CYCLE = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2
BLOCK_WORDS = 2048

# Limits the source table, which is collected and broadcast. Exceeding it raises an error instead of dropping sources.
MAX_SOURCES = 1_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

Source = str | None


class Mixture:
    """Sampling plan for ``budget`` times the word count of ``docs``, using each document at most ``max_epochs`` times.

    Null is a valid source, and sources missing from ``weights`` are excluded. Null or empty texts have no words
    and are never sampled. Rows are deduplicated by id, rows with a null id are dropped, and empty input produces
    an empty mixture. The result is deterministic for the same rows and ``seed``, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[Source, float] | None = None,
        budget: float = BUDGET,
        max_epochs: int = MAX_EPOCHS,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
    ):
        self._docs = deduplicate_by_key(docs, "doc_id", "text")
        self._block_words = block_words
        self._seed = seed
        texts = spread(self._docs.select("doc_id", "source", "text"))
        doc_sizes = checkpoint_to_parquet(
            texts.select("doc_id", "source", word_count("text").alias("size")), "sizes"
        )
        source_sizes = dict(
            doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
        )
        if len(source_sizes) > MAX_SOURCES:
            raise ValueError(f"there are more than {MAX_SOURCES} sources")

        names = sorted(source_sizes, key=lambda name: (name is None, name))
        weights = dict(zip(names, cycle(WEIGHT_CYCLE))) if weights is None else weights
        targets = compute_capped_targets(
            source_sizes,
            weights,
            Fraction(budget) * sum(source_sizes.values()),
            max_epochs,
        )
        self._quotas = [round(targets[name]) for name in names]
        source_columns = {
            "name": pa.array(names, pa.string()),
            "stream": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array([source_sizes[name] for name in names], pa.int64()),
            "target": pa.array([float(targets[name]) for name in names], pa.float64()),
            "quota": pa.array(self._quotas, pa.int64()),
        }
        source_lookup = F.broadcast(
            docs.sparkSession.createDataFrame(pa.table(source_columns))
        )
        self._sized = doc_sizes.join(
            source_lookup, F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")

    def pieces(self) -> DataFrame:
        """Return the sampled document spans (``first_word``, ``words``) with their ``slot`` and block ``offset``.

        Slot numbers increase in training order but are not contiguous. Each source's last block is truncated
        at its target.
        """
        eligible = self._sized.filter("size > 0 AND quota > 0")
        doc_epochs = eligible.withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))),
        )
        shuffled = doc_epochs.withColumn(
            "point", hash_to_unit_interval(F.lit(self._seed), "epoch", "doc_id")
        )
        with_offsets = with_exclusive_prefix_sum(
            shuffled, "before", F.col("size"), ["stream", "epoch"], "point", ["doc_id"]
        )
        spans = with_offsets.withColumn(
            "start", F.col("epoch") * F.col("source_size") + F.col("before")
        )
        spans = spans.filter("start < quota").withColumn(
            "stop", F.least(F.col("start") + F.col("size"), "quota")
        )

        block_size = self._block_words
        blocks = spans.withColumn(
            "block",
            F.expr(
                f"explode(sequence(start div {block_size}, (stop - 1) div {block_size}))"
            ),
        )
        slots = schedule_blocks(
            self._docs.sparkSession,
            [math.ceil(quota / block_size) for quota in self._quotas],
        )
        begin = F.greatest("start", F.col("block") * block_size)
        end = F.least("stop", (F.col("block") + 1) * block_size)
        return blocks.join(slots, ["stream", "block"]).select(
            "slot",
            (begin % block_size).alias("offset"),
            "source",
            "doc_id",
            "epoch",
            (begin - F.col("start")).alias("first_word"),
            (end - begin).alias("words"),
        )

    def blocks(self) -> DataFrame:
        """Return one text block per ``slot``, with its ``source``, number of ``words`` and ordered ``parts``.

        Each part has a ``doc_id`` and the ``text`` sampled from that document. Words keep their trailing whitespace.
        """

        def add_piece_texts(words: Column) -> Column:
            def slice_text(piece: Column) -> Column:
                return F.array_join(
                    F.slice(
                        words,
                        piece["first_word"].cast("int") + 1,
                        piece["words"].cast("int"),
                    ),
                    "",
                )

            return F.transform(
                "pieces", lambda piece: piece.withField("text", slice_text(piece))
            )

        # Long documents have many pieces. Group them before the join so each text is shuffled and split only once.
        pieces = F.collect_list(
            F.struct("slot", "offset", "source", "first_word", "words")
        ).alias("pieces")
        texts = self._docs.select("doc_id", "text").join(
            self.pieces().groupBy("doc_id").agg(pieces), "doc_id"
        )
        piece_texts = texts.select(
            "doc_id",
            F.inline(
                let(
                    F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
                    add_piece_texts,
                )
            ),
        )
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
        return piece_texts.groupBy("slot", "source").agg(
            F.sum("words").alias("words"), parts.alias("parts")
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size, source ``target`` and words ``taken``, including repeats."""
        sampled_counts = (
            self.pieces().groupBy("doc_id").agg(F.sum("words").alias("taken"))
        )
        doc_usage = self._sized.join(sampled_counts, "doc_id", "left").fillna(
            {"taken": 0}
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, repeated once for each time they are sampled.

        Documents are never truncated: the one that crosses a source's target counts if at least half is sampled.
        """
        repeats = (
            self.usage()
            .filter("taken > 0")
            .selectExpr("doc_id", "int(round(taken / size)) AS times")
        )
        rows = self._docs.select("doc_id", F.struct("*").alias("row")).join(
            checkpoint_to_parquet(repeats, "times"), "doc_id"
        )
        return rows.select("row", F.explode(F.array_repeat(F.lit(0), "times"))).select(
            "row.*"
        )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    # Sources reach their caps in this order, so a single pass is enough.
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            total * active_weights[name] / remaining_weight,
            Fraction(max_epochs * sizes[name]),
        )
        total = total - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def schedule_blocks(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Assign each ``slot`` a ``stream`` and a ``block`` index, given the number of blocks in each stream.

    The first 2 ** m van der Corput points contain each multiple of 2 ** -m once. Each stream's weight covers one
    multiple per block, so it gets exactly one slot per block. Slots whose points fall beyond all streams are unused.
    """
    cumulative = np.cumsum(block_counts, dtype=np.int64)
    total = sum(block_counts)
    num_bits = max(total - 1, 0).bit_length()

    def assign_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["id"].to_numpy()
            points = sum(
                ((slots >> bit & 1) << (num_bits - 1 - bit) for bit in range(num_bits)),
                np.zeros_like(slots),
            )
            streams = np.searchsorted(cumulative, points, side="right")
            yield pa.record_batch({"slot": slots, "stream": streams}).filter(
                points < total
            )

    assignments = spark.range(1 << num_bits).mapInArrow(
        assign_streams, "slot bigint, stream bigint"
    )
    with_sort_key = assignments.withColumn("time", F.col("slot") / (1 << num_bits))
    return with_exclusive_prefix_sum(
        with_sort_key, "block", F.lit(1), ["stream"], "time"
    ).drop("time")


def query_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    return Mixture(table(spark, data_dir, "documents")).usage()
