"""Document quality scoring with a factorisation machine over word, structure and metadata features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import in_fold, table
from rookery.llm.factorisation import FactorisationMachine, SparseRows
from rookery.llm.ranking import seeded_sample
from rookery.llm.texts import (
    apply_to_texts,
    flatten_bytes,
    lengths_to_offsets,
    split_words,
)
from rookery.sources.inputs import spread

THRESHOLD = 0.3
MAX_EXAMPLES = 10_000

# SQL expressions over a document's columns. Each expression is treated as a categorical feature.
METADATA_EXPRESSIONS = ("floor(log2(1D + coalesce(n_chars, length(text), 0)))",)

_WORD_BUCKETS = 1 << 14
_METADATA_BUCKETS = 1 << 10

# Byte classes whose relative frequencies are used as features. All remaining bytes (symbols) form one more class.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n\v\f\r",
    b".,;:'\"()-",
    b"!?",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_FEATURES_SCHEMA = (
    "struct<statistics: array<double>, buckets: array<smallint>, counts: array<int>>"
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is fixed, so it is serialised in the task closure."""

    machine: FactorisationMachine
    centre: np.ndarray
    scale: np.ndarray
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = METADATA_EXPRESSIONS,
        max_examples: int = MAX_EXAMPLES,
        rank: int = 4,
        steps: int = 400,
        seed: int = 0,
    ) -> Self:
        """Fit the model to the ``quality`` column (0 or 1) of ``labels``, joined to ``docs`` on ``doc_id``.

        Training uses a seeded sample of at most ``max_examples`` labelled documents. Other quality values
        are ignored, and multiple labels for one document are averaged. With no labels, every
        score is 0.5.
        """
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = seeded_sample(matched_labels, "doc_id", max_examples, seed)
        texts = docs.select(
            "doc_id", "text", _hash_metadata(metadata).alias("metadata")
        ).join(F.broadcast(sample), "doc_id")
        example = F.struct(
            apply_to_texts(_extract_text_features, _FEATURES_SCHEMA, "text").alias(
                "features"
            ),
            "metadata",
            "label",
        )
        examples = (
            texts.select("doc_id", example.alias("example"))
            .groupBy("doc_id")
            .agg(F.max("example"))
            .toArrow()
        )
        order = np.argsort(examples["doc_id"].to_numpy())
        features, metadata_buckets, targets = examples[1].combine_chunks().flatten()

        statistics = (
            _to_statistics_matrix(features)[order]
            if len(order)
            else np.zeros((1, _NUM_STATISTICS))
        )
        centre = statistics.mean(axis=0)
        scale = statistics.std(axis=0) + 0.01

        def build_batch(indices: np.ndarray) -> SparseRows:
            return _build_sparse_rows(
                features.take(order[indices]),
                metadata_buckets.take(order[indices]),
                centre,
                scale,
            )

        # Word features are high-dimensional and sparse, so they need stronger regularisation.
        penalties = np.repeat(
            [1.0, 20.0], [_NUM_STATISTICS, _METADATA_BUCKETS + _WORD_BUCKETS]
        ) / max(len(order), 1)
        machine = FactorisationMachine.fit(
            build_batch, targets.to_numpy()[order], penalties, rank, steps, seed
        )
        return cls(machine, centre, scale, metadata)

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is high quality. Null text is treated as empty."""

        def score_batch(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(
                    _build_sparse_rows(
                        _extract_text_features(texts),
                        metadata_buckets,
                        self.centre,
                        self.scale,
                    )
                )
            )

        return apply_to_texts(
            score_batch, "double", "text", _hash_metadata(self.metadata)
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``. Rows are scored independently and not deduplicated."""
        return spread(docs).filter(self.score() >= threshold)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return in_fold(5, 0)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on the ``documents`` and ``labels`` tables in ``data_dir``, excluding held-out labels."""
    return QualityModel.fit(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    score = train_quality_model(spark, data_dir).score()
    docs = spread(table(spark, data_dir, "documents"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    buckets = (
        F.pmod(F.xxhash64(F.lit(expr), F.expr(expr)), F.lit(_METADATA_BUCKETS))
        for expr in metadata
    )
    return F.array(*buckets).cast("array<int>")


def _extract_text_features(texts: pa.Array) -> pa.Array:
    """Compute each text's structural statistics and word counts per hash bucket."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    class_counts = np.array(
        [
            np.bincount(byte_to_class[text], minlength=num_classes)
            for text in np.split(data, offsets[1:-1])
        ]
    )

    words, text_idx = split_words(texts)
    encoded = words.view(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.int64)[
        encoded.indices.to_numpy()
    ]
    entries, counts = np.unique(
        text_idx * _WORD_BUCKETS + hashes % _WORD_BUCKETS, return_counts=True
    )
    entry_text_idx, buckets = np.divmod(entries, _WORD_BUCKETS)
    trigrams = (hashes[:-2] * 1_000_003 + hashes[1:-1] * 8191 + hashes[2:]) & 0xFFFFFFFF
    trigrams = np.sort((text_idx[2:] << 32 | trigrams)[text_idx[2:] == text_idx[:-2]])

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    num_words = np.maximum(count_per_text(text_idx), 1)
    statistics = [
        np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
        np.log1p(count_per_text(text_idx)),
        np.log1p(sizes / num_words),
        # Repetition features: duplicate words, word concentration, consecutive duplicates, and duplicate trigrams.
        (count_per_text(text_idx) - count_per_text(entry_text_idx)) / num_words,
        np.sqrt(count_per_text(entry_text_idx, counts * (counts - 1.0))) / num_words,
        count_per_text(
            text_idx[1:][(hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])]
        )
        / num_words,
        count_per_text(trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 32) / num_words,
    ]
    entry_offsets = lengths_to_offsets(count_per_text(entry_text_idx))
    fields = [
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _NUM_STATISTICS,
            np.column_stack(statistics).ravel(),
        ),
        pa.ListArray.from_arrays(entry_offsets, buckets.astype(np.int16)),
        pa.ListArray.from_arrays(entry_offsets, counts.astype(np.int32)),
    ]
    return pa.StructArray.from_arrays(fields, ["statistics", "buckets", "counts"])


def _to_statistics_matrix(features: pa.Array) -> np.ndarray:
    return (
        features.field("statistics").flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
    )


def _build_sparse_rows(
    features: pa.Array,
    metadata_buckets: pa.Array,
    centre: np.ndarray,
    scale: np.ndarray,
) -> SparseRows:
    """Build sparse rows from standardised statistics, one-hot metadata and an L2-normalised bag of words."""
    rows = np.arange(len(features))
    metadata_rows, word_rows = (
        np.repeat(rows, lists.value_lengths())
        for lists in (metadata_buckets, features.field("buckets"))
    )
    buckets, counts = (
        features.field(name).flatten().to_numpy() for name in ("buckets", "counts")
    )
    row_idx = np.concatenate(
        [np.repeat(rows, _NUM_STATISTICS), metadata_rows, word_rows]
    )
    feature_idx = [
        np.tile(np.arange(_NUM_STATISTICS, dtype=np.int32), len(rows)),
        _NUM_STATISTICS + metadata_buckets.flatten().to_numpy(),
        _NUM_STATISTICS + _METADATA_BUCKETS + buckets,
    ]
    values = [
        np.clip((_to_statistics_matrix(features) - centre) / scale, -6, 6).ravel(),
        np.ones(len(metadata_rows)),
        np.sqrt(counts / np.bincount(word_rows, counts)[word_rows]),
    ]
    order = np.argsort(row_idx, kind="stable")
    return SparseRows(
        lengths_to_offsets(np.bincount(row_idx)),
        np.concatenate(feature_idx)[order],
        np.concatenate(values)[order],
    )
