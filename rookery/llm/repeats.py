"""Exact substring deduplication: find and remove repeated passages with suffix arrays.

The goal follows Lee et al., "Deduplicating training data makes language models better", 2022. A global suffix
array would shuffle many times the corpus size, so it is built in independent partitions:

1. Split texts into segments such that identical windows fall in segments with the same anchor. Count only the
   anchors, and prune segments whose anchor occurs once.
2. Deduplicate segments, so a passage costs the same however often it is copied. Split skewed anchors that still
   have too many distinct segments by re-segmenting with longer anchors.
3. Sort the suffixes of each anchor's segments and scan the LCP interval tree for maximal repeats.
4. Join the repeats back to every copy of each segment.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet, deduplicate_by_key, table
from rookery.llm.segments import split_segments, may_have_internal_repeat
from rookery.llm.suffix_array import find_maximal_intervals, sort_suffixes
from rookery.llm.texts import (
    apply_to_texts,
    split_at_offsets,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
    text_bytes,
    expand_run_lengths,
)
from rookery.operators.skew import salted_join
from rookery.sources.inputs import spread
from rookery.sources.scratch import delete_materialized

WINDOW_BYTES = 100
BUCKET_SUFFIXES = 400_000

# Anchor lengths as fractions of the window size. At the last level, an anchor identifies a single window.
_ANCHOR_FRACTIONS = (0.32, 0.64, 0.88, 1)
_SORT_BATCH_BYTES = 256 << 10
_OUTPUT_BATCH_SEGMENTS = 20_000
_SEGMENT_KEY = ["anchor", "digest"]
_GROUP_KEY = ["first_doc_id", "first_start", "length"]
_OCCURRENCES_SCHEMA = "anchor long, digest long, offset long, first_doc_id long, first_start long, length long"


def find_repeat_groups(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    covering_only: bool = False,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Find all occurrences (``doc_id``, ``start``) of repeats of at least ``window`` bytes, grouped by repeat.

    A group is keyed by its earliest occurrence (``first_doc_id``, ``first_start``) and its ``length``.
    Repeats are maximal within segments, which are shorter than two windows; a longer passage is returned as a
    chain of overlapping groups, which ``find_repeated_passages`` merges. With ``covering_only``, occurrences
    that cover no additional repeated bytes may be omitted.

    Texts are compared as UTF-8 bytes, null is treated as empty, and repeats never span documents. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored.
    """
    return _find_repeat_groups(
        _prepare_documents(docs), window, covering_only, bucket_suffixes
    )


def find_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Merge each chain from ``find_repeat_groups`` into one passage of any length, with its ``occurrences`` count.

    A passage extends as long as the same set of locations shares it. If additional locations share only a part,
    that part becomes a separate passage and may split the longer one. Nulls and duplicate ids are handled as in
    ``find_repeat_groups``.
    """
    occurrences = find_repeat_groups(docs, window, bucket_suffixes=bucket_suffixes)
    # Groups in the same chain occur in the same documents, at the same offsets relative to the first occurrence.
    layout_hash = F.bit_xor(F.xxhash64("doc_id", F.col("start") - F.col("first_start")))
    groups = occurrences.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("occurrences"), layout_hash.alias("layout")
    )

    chain_key = ["first_doc_id", "occurrences", "layout"]
    stop = F.col("first_start") + F.col("length")
    chain_window = Window.partitionBy(*chain_key).orderBy("first_start", "length")
    follows_gap = F.col("first_start") > F.max(stop).over(
        chain_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_groups = groups.withColumn("gap", follows_gap).withColumn(
        "passage", F.count_if("gap").over(chain_window)
    )
    passages = numbered_groups.groupBy(*chain_key, "passage").agg(
        F.min(F.struct("first_start", "length")).alias("head"),
        (F.max(stop) - F.min("first_start")).alias("whole"),
    )
    first_groups = passages.select("first_doc_id", "head.*", "whole", "occurrences")
    joined = salted_join(occurrences, first_groups, _GROUP_KEY, ["doc_id", "start"])
    return joined.withColumn("length", F.col("whole")).drop("whole")


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    The corpus is ordered by document id, then by byte offset. Returns one row per document, deduplicated as in
    ``find_repeat_groups``: the original columns in the ``document`` struct, the merged spans in
    ``removed`` (``start``, ``stop``), and the remaining bytes in ``kept``. Empty input returns no rows.
    With ``whole_characters``, spans are widened to character boundaries so the remaining text is valid UTF-8.
    """
    texts = _prepare_documents(docs)
    duplicates = _find_repeat_groups(texts, window, True, bucket_suffixes).filter(
        "doc_id != first_doc_id OR start != first_start"
    )
    spans = checkpoint_to_parquet(
        _collect_per_document(duplicates, F.struct("start", "length"), "spans"), "spans"
    )
    return_type = (
        "struct<removed: array<struct<start: bigint, stop: bigint>>, kept: binary>"
    )
    removal_result = apply_to_texts(
        partial(_remove_spans, whole_characters),
        return_type,
        "document.text",
        F.col("spans"),
    )
    return (
        texts.join(spans, "doc_id", "left")
        .select("document", removal_result.alias("cut"))
        .select("document", "cut.*")
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Replace ``text`` with the bytes kept by ``remove_repeated_spans``, updating ``n_chars`` if present.

    Partially covered characters are removed entirely, and documents that become empty are dropped.
    """
    has_removals = F.size("removed") > 0
    text = F.col("kept").cast("string")
    updated_doc = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    remaining = remove_repeated_spans(docs, window, whole_characters=True).filter(
        ~has_removals | (text != "")
    )
    return remaining.select(
        F.when(has_removals, updated_doc).otherwise(F.col("document")).alias("row")
    ).select("row.*")


def query_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document repeat earlier text, with a SHA-256 digest of the remainder."""
    size = F.zeroifnull(F.octet_length("document.text")).cast("bigint")
    return remove_repeated_spans(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text").select(
        F.col("doc_id").cast("bigint"), F.struct("*").alias("document")
    )


def _collect_per_document(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Collect ``value`` into one array per document. The number of values must be bounded by document length."""
    projected = df.select("doc_id", value.alias(output_col)).repartition("doc_id")
    return projected.groupBy("doc_id").agg(F.collect_list(output_col).alias(output_col))


def _find_repeat_groups(
    texts: DataFrame, window: int, covering_only: bool, bucket_suffixes: int
) -> DataFrame:
    anchor_lengths = sorted(
        {math.ceil(window * fraction) for fraction in _ANCHOR_FRACTIONS}
    )
    full_texts = texts.select(
        "doc_id",
        F.lit(0).cast("bigint").alias("start"),
        text_bytes("document.text").alias("content"),
    )
    chunks = full_texts.join(
        _find_unique_segments(spread(full_texts), window, anchor_lengths[0]),
        "doc_id",
        "left",
    )

    segment_dfs = []
    distinct_dfs = []
    checkpoints = []
    for anchor_bytes in anchor_lengths:
        segments = checkpoint_to_parquet(
            _extract_segments(chunks, window, anchor_bytes), "segments"
        )
        deduplicated = segments.groupBy("anchor", "content").agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            (F.count("*") > 1).alias("is_copied"),
        )
        distinct_segments = checkpoint_to_parquet(
            deduplicated.select("anchor", "content", "first.*", "is_copied"), "distinct"
        )
        suffix_counts = distinct_segments.groupBy("anchor").agg(
            F.sum(F.length("content") - window + 1).alias("suffixes")
        )
        skewed_anchors = checkpoint_to_parquet(
            suffix_counts.filter(F.col("suffixes") > bucket_suffixes).select("anchor"),
            "crowded",
        )
        checkpoints += segments, distinct_segments, skewed_anchors
        if anchor_bytes == window or skewed_anchors.isEmpty():
            break
        segment_dfs.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        distinct_dfs.append(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti")
        )
        chunks = segments.join(skewed_anchors, "anchor", "left_semi").withColumn(
            "lone", F.lit(None).cast("array<int>")
        )

    segment_repeats = _find_segment_occurrences(
        reduce(DataFrame.unionByName, distinct_dfs, distinct_segments),
        window,
        covering_only,
    )
    segment_repeats = checkpoint_to_parquet(segment_repeats, "members")
    segment_locations = reduce(DataFrame.unionByName, segment_dfs, segments).drop(
        "content"
    )
    occurrences = salted_join(
        segment_locations, segment_repeats, _SEGMENT_KEY, ["doc_id", "start"]
    ).select(
        "first_doc_id",
        "first_start",
        "length",
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
    )
    occurrences = checkpoint_to_parquet(occurrences, "repeats")
    delete_materialized(segment_repeats, *checkpoints)
    return occurrences


def _find_unique_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Collect into ``lone``, per document, the start offsets of segments with a unique anchor and no internal repeat."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in slice_by_bytes(input_batch["content"])
        ):
            segments = split_segments(batch["content"], window, anchor_bytes)
            starts = pa.array(
                segments.starts,
                mask=may_have_internal_repeat(
                    batch["content"], segments, window, anchor_bytes
                ),
            )
            doc_ids = batch["doc_id"].take(segments.owners)
            yield pa.record_batch(
                {"anchor": segments.anchors, "doc_id": doc_ids, "start": starts}
            )

    # For an anchor that occurs once, min() returns its location, so the counts need not be joined back.
    by_anchor = texts.mapInArrow(
        extract_anchors, "anchor long, doc_id long, start long"
    ).groupBy("anchor")
    anchor_counts = by_anchor.agg(
        F.count("*").alias("sightings"),
        *(F.min(name).alias(name) for name in ("doc_id", "start")),
    )
    return _collect_per_document(
        anchor_counts.filter("sightings = 1 AND start IS NOT NULL"),
        F.col("start").cast("int"),
        "lone",
    )


def _extract_segments(chunks: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split text chunks into segments, skipping the unique segments whose start offsets are listed in ``lone``."""

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in slice_by_bytes(input_batch["content"])
        ):
            text_idx, starts, lengths, anchors = split_segments(
                batch["content"], window, anchor_bytes
            )
            data, offsets = flatten_bytes(batch["content"])
            is_unique = np.zeros(len(data), bool)
            is_unique[
                offsets[batch["lone"].value_parent_indices()]
                + batch["lone"].flatten().to_numpy()
            ] = True
            positions, text = offsets[text_idx] + starts, data.tobytes()
            candidate_idx = np.flatnonzero(~is_unique[positions])
            for indices in np.array_split(
                candidate_idx, len(candidate_idx) // _OUTPUT_BATCH_SEGMENTS + 1
            ):
                spans = zip(positions[indices].tolist(), lengths[indices].tolist())
                yield pa.record_batch(
                    {
                        "anchor": anchors[indices],
                        "content": pa.array(
                            [text[pos : pos + length] for pos, length in spans],
                            pa.binary(),
                        ),
                        "doc_id": batch["doc_id"].take(text_idx[indices]),
                        "start": batch["start"].to_numpy()[text_idx[indices]]
                        + starts[indices],
                    }
                )

    projected = chunks.select("doc_id", "start", "content", "lone")
    segments = projected.mapInArrow(
        split_chunks, "anchor long, content binary, doc_id long, start long"
    )
    return segments.withColumn("digest", F.xxhash64("content"))


def _find_segment_occurrences(
    distinct_segments: DataFrame, window: int, covering_only: bool
) -> DataFrame:
    """Find the repeats in each distinct segment, with the ``offset`` of each occurrence."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _rebatch_by_anchor(batches):
            yield _scan_segments(segments, window, covering_only)

    sorted_segments = distinct_segments.repartition("anchor").sortWithinPartitions(
        "anchor"
    )
    return sorted_segments.withColumn("digest", F.xxhash64("content")).mapInArrow(
        scan_partition, _OCCURRENCES_SCHEMA
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows in a single batch."""
    buffered = []
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in slice_by_bytes(input_batch["content"], _SORT_BATCH_BYTES)
    ):
        anchors = batch["anchor"].to_numpy()
        if last_anchor_start := int(np.searchsorted(anchors, anchors[-1])):
            yield pa.concat_batches([*buffered, batch[:last_anchor_start]])
            buffered = []
        buffered.append(batch[last_anchor_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _scan_segments(
    segments: pa.RecordBatch, window: int, covering_only: bool
) -> pa.RecordBatch:
    data, bounds = flatten_bytes(segments["content"])
    anchors, doc_ids, starts = (
        segments[name].to_numpy() for name in ("anchor", "doc_id", "start")
    )
    sizes = np.diff(bounds)
    has_duplicates = segments["is_copied"].to_numpy(zero_copy_only=False)

    # Add a duplicated segment's longest suffix twice, so the entire segment is detected as a repeat.
    segment_idx, ordinal = expand_run_lengths(sizes - window + 1 + has_duplicates)
    is_synthetic = ordinal < has_duplicates[segment_idx]
    offset = np.maximum(ordinal - has_duplicates[segment_idx], 0)
    positions = bounds[segment_idx] + offset
    buckets = np.unique(anchors, return_inverse=True)[1][segment_idx]
    order, lcp = sort_suffixes(data, positions, bounds[segment_idx + 1], buckets)
    preceding_bytes = np.where(offset > 0, data[positions - 1].astype(np.int16), -1)
    lengths, left_bounds, right_bounds = find_maximal_intervals(
        lcp, preceding_bytes[order], window
    ).T

    group_idx, interval_offset = expand_run_lengths(right_bounds - left_bounds + 1)
    suffix_idx = order[left_bounds[group_idx] + interval_offset]
    group_idx = group_idx[~is_synthetic[suffix_idx]]
    suffix_idx = suffix_idx[~is_synthetic[suffix_idx]]
    segment_idx = segment_idx[suffix_idx]
    offset = offset[suffix_idx]
    length = lengths[group_idx]
    doc_id = doc_ids[segment_idx]
    start = starts[segment_idx] + offset
    first_idx = np.lexsort((start, doc_id, group_idx))[
        np.searchsorted(group_idx, group_idx)
    ]

    occurrences = segments.select(_SEGMENT_KEY).take(segment_idx)
    repeat_columns = {
        "offset": offset,
        "first_doc_id": doc_id[first_idx],
        "first_start": start[first_idx],
        "length": length,
    }
    occurrences = pa.record_batch(
        dict(zip(_SEGMENT_KEY, occurrences.columns)) | repeat_columns
    )
    if not covering_only:
        return occurrences
    # A full-segment repeat covers a segment's later copies. Its first copy needs the duplicate occurrences that extend coverage.
    is_needed = length == sizes[segment_idx]
    duplicate_idx = np.flatnonzero(first_idx != np.arange(len(group_idx)))
    duplicate_idx = duplicate_idx[
        np.lexsort((-length[duplicate_idx], positions[suffix_idx[duplicate_idx]]))
    ]
    max_stops = np.maximum.accumulate(
        positions[suffix_idx[duplicate_idx]] + length[duplicate_idx]
    )
    is_needed[duplicate_idx[np.diff(max_stops, prepend=0) > 0]] = True
    return occurrences.filter(is_needed)


def _remove_spans(whole_characters: bool, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove them from the text."""
    data, offsets = flatten_bytes(texts)
    text_idx = spans.value_parent_indices().to_numpy()
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts, stops = offsets[text_idx] + starts, offsets[text_idx] + starts + lengths
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        # A UTF-8 character has up to three continuation bytes.
        for _ in range(3):
            starts = starts - is_continuation[starts]
            stops = stops + is_continuation[stops]
    order = np.argsort(starts)
    text_idx = text_idx[order]
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = (starts > np.roll(max_stops, 1)) | (np.diff(text_idx, prepend=-1) > 0)
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span]
    stops = max_stops[np.roll(is_new_span, -1)]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], stops - offsets[text_idx]], ["start", "stop"]
    )
    remaining_texts = split_at_offsets(
        data[keep_mask], offsets - lengths_to_offsets(stops - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_offsets, removed_spans), remaining_texts],
        ["removed", "kept"],
    )
