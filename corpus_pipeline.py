"""From raw documents to packed training sequences.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage's result is written to the shared
checkpoint folder and read again by the next, so a lost executor costs part of one stage at most.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rookery.llm import mixing, packing, quality, repeats, simhash
from rookery.llm.corpus import checkpoint_to_parquet, table
from rookery.session import build_session
from rookery.sources.scratch import delete_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return quality.train_quality_model(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one document per near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence of each."""
    return repeats.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep the original ID."""
    return mixing.Mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token IDs a position in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
        delete_materialized(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output_dir
    )
