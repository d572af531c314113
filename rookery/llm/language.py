"""Language identification using unigram models marginalised over segmentations.

Each language has its own probability distribution over the pieces of a fixed public vocabulary. The forward
algorithm sums a text's likelihood over all segmentations, and the probabilities are fitted by expectation
maximisation (as in Kudo, "Subword regularization", 2018). Pieces never cross word boundaries, so the
likelihood factorises over words and each distinct word is scored only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import checkpoint_to_parquet, in_fold, table
from rookery.llm.lattice import MAX_WORD_BYTES, Lattice, Vocabulary
from rookery.llm.texts import (
    WordCache,
    apply_to_texts,
    split_at_offsets,
    flatten_bytes,
    slice_by_bytes,
    split_words,
    text_bytes,
    expand_run_lengths,
)
from rookery.llm.tokens import get_vocabulary_path
from rookery.sources.inputs import spread
from rookery.sources.scratch import delete_materialized

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000

# Limits the size of the model serialised with each task. Exceeding it raises an error instead of dropping languages.
MAX_LANGUAGES = 256

# Interpolation weight of the cross-language mean, so a single foreign word cannot dominate a prediction.
_SMOOTHING_WEIGHT = 0.001
_LATTICE_BYTES = 128 << 10
_SCORING_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with ``probabilities`` indexed by (piece, language) and ``priors`` from document counts."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    priors: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary | None = None,
        documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
        passes: int = 3,
    ) -> Self:
        """Fit the model on the ``text`` of rows with a non-null ``lang``.

        Priors are computed from all labelled rows. Piece probabilities are estimated from about
        ``documents_per_language`` full texts per language, sampled by the hash of ``doc_id``.
        """
        vocabulary = vocabulary or Vocabulary.from_rank_file(
            get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
        )
        labelled = docs.select("doc_id", "text", "lang").filter(F.isnotnull("lang"))
        counts_by_lang = dict(
            sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
        )
        if len(counts_by_lang) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = list(counts_by_lang)
        doc_counts = np.array(list(counts_by_lang.values()), np.int64)
        probabilities = np.full((len(vocabulary), len(languages)), 1 / len(vocabulary))
        if languages:
            lang_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
            sample = labelled.filter(
                F.pmod(F.xxhash64("doc_id"), F.get(F.lit(doc_counts), lang_idx))
                < documents_per_language
            )
            texts = spread(
                sample.select(lang_idx, text_bytes(F.make_valid_utf8("text")))
            )
            word_counts = checkpoint_to_parquet(_count_words(texts), "words")
            for _ in range(passes):
                probabilities = _run_em_step(
                    spread(word_counts), vocabulary, probabilities
                )
            delete_materialized(word_counts)
            probabilities += _SMOOTHING_WEIGHT * (
                probabilities.mean(axis=1, keepdims=True) - probabilities
            )
        return cls(
            vocabulary, languages, doc_counts / max(doc_counts.sum(), 1), probabilities
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Set ``lang_pred`` to the most likely language of each row's full ``text``, and ``score`` to its posterior.

        Ties are broken by language sort order. Null texts and texts without letters get ``und`` with score 0,
        as do all texts if the model has no languages. Rows are scored independently and other columns are preserved.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        vocabulary = self.vocabulary
        weights = self.vocabulary.scaled(self.probabilities)
        labels = [*self.languages, UNDETERMINED]
        num_langs = len(self.languages)
        log_priors = np.log(self.priors)

        @WordCache
        def score_words(words: pa.Array) -> pa.Array:
            lattices = (
                Lattice(vocabulary, words[rows])
                for rows in slice_by_bytes(words, _LATTICE_BYTES)
            )
            chunks = [lattice.log_likelihoods(weights) for lattice in lattices]
            return pa.FixedSizeListArray.from_arrays(
                np.concatenate([[], *chunks], axis=None, dtype=np.float32), num_langs
            )

        def predict(texts: pa.Array) -> pa.Array:
            words, text_idx = _pretokenize(texts)
            word_scores = score_words(words).flatten().to_numpy().reshape(-1, num_langs)
            scores = log_priors + np.column_stack(
                [np.bincount(text_idx, column, len(texts)) for column in word_scores.T]
            )
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = pc.match_substring_regex(
                texts.cast(pa.string()), r"\pL"
            ).to_numpy(zero_copy_only=False)
            predicted = pa.array(labels).take(
                np.where(has_letter, scores.argmax(axis=1), num_langs)
            )
            return pa.StructArray.from_arrays(
                [predicted, pa.array(posterior * has_letter)], ["language", "posterior"]
            )

        return_type = "struct<language: string, posterior: double>"
        max_bytes = _SCORING_BATCH_BYTES // max(num_langs, 4)
        scored = docs.withColumn(
            "score",
            apply_to_texts(
                predict, return_type, F.make_valid_utf8("text"), limit=max_bytes
            ),
        )
        return scored.withColumns(
            {"lang_pred": F.col("score.language"), "score": F.col("score.posterior")}
        )


def query_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one quarter of the documents from training."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", in_fold(4, 2))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(spread(docs)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased, space-prefixed words and their text indices. Overlong words are split into chunks."""
    words, text_idx = split_words(pc.utf8_lower(texts.cast(pa.string())))
    data, offsets = flatten_bytes(pc.binary_replace_slice(words, 0, 0, " "))
    word_idx, chunk_idx = expand_run_lengths(-(-np.diff(offsets) // MAX_WORD_BYTES))
    return (
        split_at_offsets(
            data, np.append(offsets[word_idx] + chunk_idx * MAX_WORD_BYTES, len(data))
        ),
        text_idx[word_idx],
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` per ``language``, given rows of (language index, text)."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, batch_texts in (batch.columns for batch in batches):
            for rows in slice_by_bytes(batch_texts):
                words, text_idx = _pretokenize(batch_texts[rows])
                occurrences = pa.table(
                    {"language": languages[rows].take(text_idx), "word": words}
                )
                groups = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                )
                yield from groups.aggregate([([], "count_all")]).to_batches()

    partial_counts = texts.mapInArrow(
        count_per_batch, "language bigint, word binary, count_all bigint"
    )
    return partial_counts.groupBy("language", "word").agg(
        F.sum("count_all").alias("count")
    )


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Run one expectation maximisation step. The driver collects at most one sum per (piece, language)."""
    weights = vocabulary.scaled(probabilities)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(weights)
        for batch in batches:
            for lang_idx in batch["language"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], lang_idx))
                lattice = Lattice(vocabulary, lang_batch["word"])
                sums[:, lang_idx] += lattice.expected_counts(
                    weights[:, lang_idx].copy(), lang_batch["count"].to_numpy()
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(sums), "expected": sums[sums != 0]}
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "cell bigint, expected double")
        .groupBy("cell")
        .sum("expected")
        .toArrow()
    )
    expected_counts = np.zeros_like(probabilities)
    expected_counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
