from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from rookery.llm.corpus import LABELS_SCHEMA, checkpoint_to_parquet, table
from rookery.llm.tokens import get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_dataframe,
    with_conflicting_columns,
)
from tests.support import values
from tests.test_recovery import drop_cached_blocks

SHARED_PASSAGE = random_text(1000, 60)
CLEAN_DOCS = {
    doc_id: random_text(doc_id, 40 + 60 * (doc_id % 50)) for doc_id in range(60)
}
# Synthetic low-quality documents, duplicates and documents that share a passage.
LOW_QUALITY_DOCS = {
    doc_id: random_text(doc_id, 40 + 90 * (doc_id % 30)).upper().replace(" ", "!! ")
    for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[49], 201: CLEAN_DOCS[49] + " more"}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{random_text(doc_id, 200)}{doc_id}{SHARED_PASSAGE}{doc_id % 10}{random_text(-doc_id - 9, 200)}"
    for doc_id in (300, 301)
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).items(),
        *enumerate(EDGE_CASE_TEXTS, 400),
        (5, CLEAN_DOCS[5]),
        (None, "no id"),
    ]
    docs_df = documents(
        spark, texts, source=lambda doc_id: ["a", "b", None][(doc_id or 0) % 3]
    )
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    create_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, corpus):
    stage_dfs = [table(spark, corpus, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_to_parquet(stage(spark, stage_dfs[-1], corpus), name)
        )
    return stage_dfs


def test_each_stage_takes_effect_and_preserves_clean_documents(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    filtered, deduplicated, trimmed = (
        dict(values(df, "doc_id", "text")) for df in results[1:4]
    )
    assert (
        filtered.keys() >= (CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).keys()
        and not filtered.keys() & LOW_QUALITY_DOCS.keys()
    )
    assert (
        deduplicated.items() >= (CLEAN_DOCS | SHARED_PASSAGE_DOCS).items()
        and not deduplicated.keys() & DUPLICATE_DOCS.keys()
    )
    assert (
        trimmed.items()
        >= (
            CLEAN_DOCS
            | SHARED_PASSAGE_DOCS
            | {301: SHARED_PASSAGE_DOCS[301].replace(SHARED_PASSAGE, "")}
        ).items()
    )

    mixture_counts = Counter(values(results[4], "doc_id", "text"))
    assert mixture_counts.keys() <= trimmed.items() and set(
        mixture_counts.values()
    ) == {1, 2}
    token_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    for (doc_id, _, chunk), count in Counter(
        values(results[5], "doc_id", "piece", "ids")
    ).items():
        token_ids[doc_id, count] += np.frombuffer(chunk, "<u4").tolist()
    assert {
        (doc_id, tokenizer.decode(ids[:-1])): count
        for (doc_id, count), ids in token_ids.items()
    } == mixture_counts


def test_output_is_unchanged_by_shuffle_data_loss_after_each_write(
    spark, corpus, results, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_and_drop_blocks(writer, path):
        original_write(writer, path)
        drop_cached_blocks(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_blocks)
    columns = "doc_id", "piece", "ids"
    assert values(corpus_pipeline.run(spark, corpus), *columns) == values(
        results[-1], *columns
    )
